"""Prepare a corpus: five stages, each written as Parquet and read again by the next.

Language, near-duplicates, secrets, source mix and pieces, in this order. All
stages but the last return the columns of ``documents``. Run it with
``run(spark, folder)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.jobs import with_pieces
from basketry.llm.langid import fit_languages, identify_language
from basketry.llm.mixing import mix_sources
from basketry.llm.neartext import near_duplicate_texts
from basketry.llm.secrets import find_secrets, redact
from basketry.llm.storage import stored
from basketry.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter; others get the predicted language, or keep theirs where no label exists to learn from."""
    lettered, model = docs.filter(F.col("text").rlike(r"\p{L}")), fit_languages(docs)
    if model.languages == ["und"]:
        return lettered
    return identify_language(lettered, model).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a whole number for each row: its doc_id, or a new number where any doc_id is null or repeated."""
    unclear = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()))  # stored, as a second read may number rows anew


def first_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, repeated rows included."""
    keyed = with_row_key(docs)
    first = near_duplicate_texts(keyed, key="row_key").filter("row_key = component_id").select("row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask the secrets in the texts; all documents stay."""
    masked = redact(find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    keyed = with_row_key(docs)
    rows = keyed.select(F.col("row_key").alias("doc_id"), "text", "source")
    copies = mix_sources(rows).filter("copies > 0").select(F.col("doc_id").alias("row_key"), "copies")
    repeated = keyed.join(copies, "row_key").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids that a model trains on, and whether they give the text back."""
    return with_pieces(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_copies),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents of a folder and return the last one's rows."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
