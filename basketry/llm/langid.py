"""Language identification with string kernels.

A text is the set of its letter n-grams of one to three letters. The blended
spectrum kernel of two texts averages, over the three lengths, the cosine of
their presence vectors. Nystroem landmarks turn the kernel into a short
feature vector, on which one ridge regression per language is fitted. A batch
of texts is scored with three matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import blocks, hash_share, utf8

#: Hashed columns for n-grams of one, two and three bytes.
WIDTHS = (256, 4096, 8192)
_EDGES = np.concatenate([[0], np.cumsum(WIDTHS)])

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


class LanguageModel(NamedTuple):
    """Languages, landmark vectors (one row each) and ridge weights (landmarks x languages)."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which n-grams each text holds, scaled so that a product of two rows is their kernel value."""
    n = len(starts) - 1
    found = np.zeros((n, _EDGES[-1]), dtype=np.float32)
    letters = _LETTERS[data].astype(np.int64)
    rows = np.repeat(np.arange(n) * _EDGES[-1], np.diff(starts))
    flat, codes = found.reshape(-1), letters
    flat[rows + codes] = 1
    for k in (1, 2):
        codes = codes[:-1] * 257 + letters[k:] if len(codes) > 1 else codes[:0]
        same = rows[: len(codes)] == rows[k:] if len(codes) else np.zeros(0, bool)
        spread = (codes * 0x9E3779B1 >> 12) % WIDTHS[k]
        flat[(rows[: len(codes)] + _EDGES[k] + spread)[same]] = 1
    for low, high in zip(_EDGES[:-1], _EDGES[1:]):
        part = found[:, low:high]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(WIDTHS))
    return found


def _by_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    data, starts = utf8(column)
    for at, to in blocks(np.maximum(starts, np.arange(len(starts)) * 4096), 1 << 20):
        yield presence(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])


def fit_languages(labelled: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", most_rows: int = 3000, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit the model on a fixed pseudo-random sample of labelled texts.

    About ``most_rows`` texts, picked by ``key``, are used, shared evenly between the languages (a
    rarer one gives all it has). Only their hashed n-grams reach the driver.
    """
    known = labelled.filter(F.col(label).isNotNull() & F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}"))
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return LanguageModel(["und"], np.zeros((1, _EDGES[-1]), np.float32), np.zeros((1, 1), np.float32))
    languages = sorted(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, most_rows / len(counts) / n)]), F.col(label))
    chosen = known.filter(hash_share(key, "language sample") < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(x > 0, axis=1) for x in _by_blocks(batch.column(1))]
            rows = [row.tobytes() for part in bits for row in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "bits"])

    rows = sorted((r["label"], bytes(r["bits"])) for r in chosen.select(label, text).mapInArrow(features, "label string, bits binary").collect())
    x = np.unpackbits(np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)[:, : _EDGES[-1]].astype(np.float32)
    for low, high in zip(_EDGES[:-1], _EDGES[1:]):
        x[:, low:high] /= np.sqrt(np.maximum(x[:, low:high].sum(axis=1, keepdims=True), 1) * len(WIDTHS))
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    phi = (x @ marks.T) @ root
    wanted = np.array([[2.0 * (r[0] == k) - 1 for k in languages] for r in rows])
    solved = np.linalg.solve(phi.T @ phi + ridge * len(x) * np.eye(phi.shape[1]), phi.T @ wanted)
    return LanguageModel(languages, marks, (root @ solved).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts that are null, empty or hold no letter get ``und`` and score 0.
    Columns of these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, marks, weights = shared.value
        for batch in batches:
            column = batch.column(batch.schema.names.index(text))
            values = np.concatenate([(x @ marks.T) @ weights for x in _by_blocks(column)] or [np.zeros((0, len(languages)))])
            odds = np.exp(4 * (values - values.max(axis=1, keepdims=True))) if len(values) else values
            lettered = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.where(lettered, values.argmax(axis=1) if len(values) else 0, len(languages))
            sure = np.where(lettered, odds.max(axis=1) / odds.sum(axis=1) if len(values) else 0.0, 0.0)
            names = pa.array([*languages, "und"]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(sure.astype(np.float64))], [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, lang_pred string, score double")
