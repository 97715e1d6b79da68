"""Toxicity scores from weak supervision.

Many weak voters look at a text: each stands for one word beginning that is
commoner in toxic than in clean texts, found by counting over labelled
texts, and says how often it occurs. A generative model estimates how
reliable each voter is for both classes and how far voters repeat each other,
and turns their votes into probable labels. A linear classifier on the votes'
counts is then fitted to the probable labels and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.text import hash_share

_WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that can become voters.
LENGTHS = range(4, 9)


class ToxicityModel(NamedTuple):
    """Word beginnings, the weight of each one's log count, the weight of their log rate in 100 words, and the bias."""

    entries: list[str]
    weights: np.ndarray
    rate_weight: float
    bias: float


def _finder(entries: list[str]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for number, entry in enumerate(entries):
        finder.add_word(entry, (number, len(entry)))
    finder.make_automaton()
    return finder


def _votes(text: str, finder: ahocorasick.Automaton) -> tuple[Counter, float]:
    """How often each entry begins a word of the text, and the log of 1 + hits in 100 words."""
    text = text.lower()
    hits = Counter(
        number for end, (number, length) in finder.iter(text) if end < length or not text[end - length].isalpha()
    )
    return hits, float(np.log1p(100 * sum(hits.values()) / (1 + text.count(" ")))) if hits else 0.0


def _voters(sample: DataFrame, most: int) -> list[str]:
    """The word beginnings that tell toxic from clean texts best."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = set(_WORD.findall(text.lower()))
                (toxic if label else clean).update({word[:k] for word in found for k in LENGTHS if len(word) >= k})
        rows = [(entry, n, clean[entry]) for entry, n in toxic.items()]
        rows += [(entry, 0, n) for entry, n in clean.items() if entry not in toxic]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)] if rows else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())], ["entry", "toxic", "clean"])

    sizes = {bool(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    gain = F.col("toxic") / sizes.get(True, 1) - 3 * F.col("clean") / sizes.get(False, 1)
    counts = sample.select("label", "text").mapInArrow(count, "entry string, toxic bigint, clean bigint")
    best = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = best.filter((F.col("toxic") >= 3) & (gain > 0)).orderBy(gain.desc(), F.length("entry"), "entry").limit(most)
    chosen: dict[str, tuple[int, int]] = {}
    for row in best.collect():  # a longer beginning that marks the same texts adds nothing
        counted = (row["toxic"], row["clean"])
        if not any(chosen.get(row["entry"][:k]) == counted for k in LENGTHS if k < len(row["entry"])):
            chosen[row["entry"]] = counted
    return list(chosen)


def probable_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20, trust: float = 0.9) -> np.ndarray:
    """The chance that each row is toxic, by a generative model of the votes.

    Expectation maximisation estimates how often each voter fires in either
    class. Voters that repeat each other within a class share one voice: each
    weighs one over the sum of its correlations. The given label counts as one
    more voter that is right with the chance ``trust``.
    """
    chance = np.where(labels > 0, trust, 1 - trust)
    own = np.log(trust / (1 - trust)) * (2 * labels - 1)
    for _ in range(rounds):
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - chance, chance)]
        rest = votes - np.outer(1 - chance, rates[0]) - np.outer(chance, rates[1])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        voice = 1 / np.maximum(1, np.abs((rest.T @ rest) / np.outer(spread, spread)).sum(axis=1))
        odds = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        total = own + votes @ (voice * odds[0]) + (1 - votes) @ (voice * odds[1])
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return chance


def _fit_linear(x: np.ndarray, chance: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probable labels by Newton steps."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = ridge * np.eye(len(weights))
    penalty[-1, -1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - chance) + penalty @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_rows: int = 6000, most_voters: int = 400) -> ToxicityModel:
    """Fit the model on a fixed pseudo-random sample of about ``most_rows`` labelled texts.

    Up to half of the sample is toxic. Rows without label or text are left out;
    without any toxic text the model scores all texts alike.
    """
    known = labels.filter(F.col(label).isNotNull()).select(key, (F.col(label) > 0).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, most_rows / 2 / counts.get(1, 1)).otherwise(most_rows / 2 / counts.get(0, 1))
    chosen = known.filter(hash_share(key, "toxicity sample") < share)
    sample = stored(docs.filter(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("label", "text"))
    entries = _voters(sample, most_voters)
    if not entries:
        return ToxicityModel([], np.zeros(0), 0.0, -3.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(entries)
        for batch in batches:
            found = [_votes(text, finder) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(h) for h, _ in found], pa.list_(pa.int64())),
                 pa.array([list(h.values()) for h, _ in found], pa.list_(pa.int64())), pa.array([r for _, r in found], pa.float64())],
                ["label", "voters", "counts", "rate"])

    rows = sample.mapInArrow(vote, "label int, voters array<bigint>, counts array<bigint>, rate double").collect()
    counted = np.zeros((len(rows), len(entries)))
    for i, row in enumerate(rows):
        counted[i, row["voters"]] = row["counts"]
    chance = probable_labels((counted > 0).astype(float), np.array([row["label"] for row in rows]))
    weights = _fit_linear(np.column_stack([np.log1p(counted), [row["rate"] for row in rows]]), chance)
    return ToxicityModel(entries, weights[:-2], float(weights[-2]), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a whole text is toxic.

    Null and empty texts get the score of a text without any vote. A column
    named ``score`` is replaced; all others stay.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(model.entries) if model.entries else None
        for batch in batches:
            totals = []
            for value in batch.column(batch.schema.names.index(text)):
                hits, rate = _votes(value.as_py() or "", finder) if finder else ({}, 0.0)
                totals.append(model.bias + rate * model.rate_weight + sum(model.weights[k] * np.log1p(n) for k, n in hits.items()))
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, score double")
