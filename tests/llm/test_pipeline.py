"""Stages of the corpus pipeline on small tables built here, and the whole pipeline on the smallest tables."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import as_pieces, first_of_copies, known_language, mixed_sources, without_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], SCHEMA)


def made_up_text(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(words))


def test_documents_without_labels_stay(spark):
    texts = ["a plain text", "один текст", "12 345 !", "", None]
    docs = frame(spark, [(i, t, "web") for i, t in enumerate(texts)])
    assert sorted(known_language(spark, docs, "").collect()) == sorted(docs.filter("doc_id < 2").collect())


def test_one_of_each_group_stays(spark):
    base = made_up_text(1)
    near = base.rsplit(" ", 1)[0] + " changed"
    unique = [(7, base, "a"), (3, near, "b"), (9, made_up_text(2), "a"), (4, None, "a"), (5, "", "a")]
    assert {r["doc_id"] for r in first_of_copies(spark, frame(spark, unique), "").collect()} == {3, 9, 4, 5}
    repeated = [(7, base, "a")] * 4 + [(None, made_up_text(3), "a")] * 2 + [(9, made_up_text(2), "a")]
    assert sorted(r["text"] for r in first_of_copies(spark, frame(spark, repeated), "").collect()) == sorted(made_up_text(n) for n in (1, 2, 3))


def test_repeated_rows_meet_only_their_own_copies(spark):
    rows = [(1, made_up_text(1), "a")] * 4 + [(i, made_up_text(i), "b") for i in range(10, 14)] + [(None, made_up_text(5), "a"), (99, "", "a")]
    mixed = mixed_sources(spark, frame(spark, rows), "").collect()
    words = {s: sum(len(r["text"].split()) for r in mixed if r["source"] == s) for s in "ab"}
    # 540 words in all; the weights are 5 and 2.
    assert abs(words["a"] - 540 * 5 / 7) <= 60 and abs(words["b"] - 540 * 2 / 7) <= 60


def test_secrets_are_masked_and_pieces_decode(spark):
    # The credential is made up for this test.
    docs = frame(spark, [(1, "before password = Zx81kQ0pLm after", "a"), (2, None, "a"), (2, "clean text", "a")])
    masked = {r["text"]: r["n_chars"] for r in without_secrets(spark, docs, "").collect()}
    assert not any("Zx81kQ0pLm" in (t or "") for t in masked) and masked["clean text"] == 10 and len(masked) == 3
    assert all(r["same_text"] for r in as_pieces(spark, docs, "").collect())


def test_the_whole_pipeline(spark, small):
    docs, ready = spark.read.parquet(f"{small}/documents.parquet"), corpus_pipeline.run(spark, small)
    assert set(docs.columns) < set(ready.columns)
    assert 0 < ready.select("doc_id").distinct().count() <= docs.count()
    assert ready.filter("not same_text").isEmpty()
