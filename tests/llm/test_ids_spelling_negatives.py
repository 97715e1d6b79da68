"""Token-id files, spelling variants and hard negatives against plain versions on rows built here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import negatives
from basketry.llm.idfiles import read_token_ids, write_token_ids
from basketry.llm.negatives import mine_hard_negatives
from basketry.llm.spelling import group_spellings, word_runs
from basketry.session import run_dir


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [
    None, "", " ", "\n", "  two  blanks  ", "it's we'll, don't!", "tab\tand hard blank　wide", "Übung è à ß ï x", "Привет, мир", "日本語 テキスト。",
    "end <|endoftext|> inside", "word" * 5000, "1,234.5 (a)b", "same", "same", " lead", "trail ", "a\x1cb \x1f c",
]


def test_token_ids_equal_the_library(spark, tokenizer):
    rows = [(i * 7 % 18, text, "x") for i, text in enumerate(ODD_TEXTS)]
    path = run_dir(spark, "ids_test")
    write_token_ids(spark.createDataFrame(rows, "doc_id bigint, text string, ids string"), path, tokenizer)
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    start, expected = 0, []
    for key, text, _ in sorted(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((key, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, read_token_ids(spark, path).collect())) == expected
    assert [r["n_tokens"] for r in read_token_ids(spark, path, keys=[3]).collect()] == [expected[3][2]]


def test_token_ids_of_an_empty_table_and_of_repeated_keys(spark, tokenizer):
    path = run_dir(spark, "ids_test")
    write_token_ids(spark.createDataFrame([], "doc_id bigint, text string"), path, tokenizer)
    assert read_token_ids(spark, path).isEmpty()
    path = run_dir(spark, "ids_test")
    write_token_ids(spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (None, None)], "doc_id bigint, text string"), path, tokenizer)
    assert sorted(r["start"] for r in read_token_ids(spark, path).collect())[0] == 0
    assert read_token_ids(spark, path).agg(F.sum("n_tokens")).first()[0] == 7


def test_a_lookup_skips_row_groups(spark, tokenizer):
    path = run_dir(spark, "ids_test")
    write_token_ids(spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")).coalesce(1), path, tokenizer)
    found = spark.read.orc(f"{path}/ids").filter("key = 4321")
    assert "EqualTo(key,4321)" in found._jdf.queryExecution().executedPlan().toString()
    plan = found._jdf.queryExecution().executedPlan()
    assert plan.executeCollectPublic()  # runs this plan, so its counters can be read
    scan = plan
    while scan.children().size():
        scan = scan.children().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter tells the words apart."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def test_spellings_match_all_pairs(spark):
    pick = random.Random(5)
    stems = ["".join(pick.choices("abé", k=pick.randint(7, 10))) for _ in range(60)] + ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa"]
    words = ["chainéd"] * 200 + ["chainéda"] * 20 + ["chainédab"] * 2
    for stem in stems:
        words += [stem] * pick.choice([1, 2, 30, 400])
        for _ in range(6):
            at = pick.randrange(len(stem))
            words += [stem[:at] + pick.choice(["", "b", "éa"]) + stem[at + 1 :]] * pick.choice([1, 2, 3, 25])
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    forms, expected = {}, set()
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (len(others), best if best and counts[best] >= 10 * n else None)
    for word, (n_near, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        expected.add((word, counts[word], n_near, form, counts.get(form), root))
    assert any(root != form for _, _, _, form, _, root in expected if form)
    got = group_spellings(spark.createDataFrame([(w,) for w in words + [None, ""]], "word string"))
    assert set(map(tuple, got.select("word", "n", "n_near", "form", "form_n", "root").collect())) == expected


def test_words_of_texts(spark):
    texts = ["Straßen-BAHNHOF, Äpfelchen x1234567 abcdefg7hijklmn", None, "", "kurz", "ÄÖÜÄÖÜÄ"]
    found = word_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert sorted(map(tuple, found)) == sorted((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 6)
    assert group_spellings(spark.createDataFrame([], "word string")).isEmpty()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 4)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(4, 12))
    labels = pick.integers(0, 4, 160)
    points = centres[labels] * 0.5 + pick.normal(size=(160, 12)) * 0.7
    points[20:40] = points[:20]  # ties
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(points, labels))]
    odd = [(900, None, 1), (910, [1.0] * 12, None), (920, [float("nan")] * 12, 1), (930, [None] * 12, 1), (940, [1.0] * 3, 1), (None, [1.0] * 12, 1), (950, [], 1)]
    frame = spark.createDataFrame(rows + rows[:5] + odd, "vec_id bigint, embedding array<double>, label int")
    whole, expected = np.floor(256 * points).astype(int), set()
    for a in range(0, 160, 10):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(160), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fitting[:10], 1)}
    mined = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    got = mined.collect()
    assert mined.count() == len(got)  # counting reads no column
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
