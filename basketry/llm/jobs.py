"""Corpus jobs: read tables of a folder, apply one operator to all their rows, return its result."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.idfiles import read_token_ids, write_token_ids
from basketry.llm.langid import fit_languages, identify_language
from basketry.llm.likelihood import fit_likelihood, score_likelihood
from basketry.llm.mixing import mix_sources
from basketry.llm.neartext import near_duplicate_texts
from basketry.llm.pieces import encode_pieces, read_vocabulary
from basketry.llm.quality import quality_rules
from basketry.llm.secrets import find_secrets
from basketry.llm.toxicity import fit_toxicity, score_toxicity
from basketry.llm.urls import filter_urls
from basketry.llm.vectors import near_duplicate_vectors
from basketry.session import run_dir

#: Host, path and verdict: English pages of one domain are blocked but for its main host, and two languages under .net.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Characters below which a text is less wanted in a mix.
SHORT_TEXT = 300


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def split_number(key: str, parts: int) -> Column:
    """A fixed split of rows: the CRC-32 of the key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans as text."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of each document; very short ones are wanted half as much."""
    short = F.length(F.coalesce("text", F.lit(""))) < SHORT_TEXT
    docs = table(spark, root, "documents").select("doc_id", "text", "source", F.when(short, 0.5).otherwise(1.0).alias("wanted"))
    mixed = mix_sources(docs, prior="wanted")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = split_number("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules(table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules", "n_stop_words", "n_lines",
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of a third of the documents are held out from learning."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    held_out = split_number("doc_id", 3) == 1
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = filter_urls(table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely the tokens of every document are, judged by all other documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return score_likelihood(docs, fit_likelihood(docs))


def with_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add piece_ids, n_pieces and whether they decode to the same text; ``model`` defaults to a file in TOKENIZER_DIR."""
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = encode_pieces(docs, vocabulary, back="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumns({"n_pieces": F.size("piece_ids"), "same_text": same}).drop("decoded")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    return with_pieces(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    linked = near_duplicate_vectors(table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85; the first of each group is kept."""
    grouped = near_duplicate_texts(table(spark, root, "documents"), percent=85)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _with_checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ids of each row by the CRC-32 of their bytes (32 bits each, lowest byte first)."""
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Where the token ids of every document lie in the written files, how many there are, and their checksum."""
    path = run_dir(spark, "token_ids")
    write_token_ids(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    stored_ids = read_token_ids(spark, path)
    return stored_ids.mapInArrow(_with_checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
