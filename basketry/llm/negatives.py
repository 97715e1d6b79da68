"""Hard negatives for contrastive training: rows of other classes that score almost like an anchor's own.

Anchors and rows meet in blocks. Within a block, anchors form a tree: a few hubs,
far apart, are scored against all rows, and every other anchor hangs on its nearest
hub. Its score with a row differs from the hub's by no more than the length of that
edge times the norm of the row. Only rows that can reach the anchor's window by
this bound are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.text import hash_share

#: Anchors and rows that meet in one task at a time.
BLOCK_ANCHORS, BLOCK_ROWS = 1024, 8192
#: Anchors of one hub that are bounded in one step.
STEP = 128


class Rows(NamedTuple):
    """Rows of a block in the order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


def _rows(frame: pd.DataFrame, scale: float) -> Rows:
    frame = frame.sort_values("id", kind="stable")
    points = np.floor(scale * np.stack(frame["vector"].to_numpy()).astype(np.float64))
    return Rows(frame["id"].to_numpy(), frame["label"].to_numpy(), points)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hubs, each point's hub (by its place among them), and the distance to it.

    Each new hub is the point farthest from all earlier ones.
    """
    hubs, parent, edge = [], np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    for k in range(int(np.ceil(np.sqrt(len(points))))):
        hubs.append(int(edge.argmax()))
        away = np.linalg.norm(points - points[hubs[-1]], axis=1)
        parent[away < edge] = k
        edge = np.minimum(edge, away)
    return np.array(hubs), parent, edge


def _bounded(anchors: Rows, rows: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some anchors at a time, with the least and greatest score each may have with every row."""
    hubs, parent, edge = spanning_tree(anchors.points)
    norms = np.linalg.norm(rows.points, axis=1)
    at_hubs = anchors.points[hubs] @ rows.points.T
    for hub, scores in enumerate(at_hubs):
        children = np.flatnonzero(parent == hub)
        for a in range(0, len(children), STEP):
            some = children[a : a + STEP]
            slack = edge[some][:, None] * norms * (1 + 1e-9) + 1e-6  # covers rounding
            yield some, scores - slack, scores + slack


def _first(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n greatest scores, greatest first; of equal ones the first places."""
    if len(scores) > n:
        least = np.partition(scores, -n)[-n]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:n]


def best_positives(anchors: Rows, rows: Rows, n: int) -> Iterator[tuple]:
    """(anchor, row, score) of the n best rows of each anchor's own label in this block."""
    for some, low, high in _bounded(anchors, rows):
        own = (anchors.labels[some][:, None] == rows.labels) & (anchors.ids[some][:, None] != rows.ids)
        least = np.partition(np.where(own, low, -np.inf), -min(n, len(rows.ids)), axis=1)[:, -min(n, len(rows.ids))]
        own &= high >= least[:, None]
        reached = np.flatnonzero(own.any(axis=0))
        scores = anchors.points[some] @ rows.points[reached].T
        for anchor, line, fits in zip(some, scores, own[:, reached]):
            places = np.flatnonzero(fits)
            for k in places[_first(line[places], n)]:
                yield anchors.ids[anchor], rows.ids[reached[k]], int(line[k])


def best_negatives(anchors: Rows, positives: list, rows: Rows, n: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor, positive, row, positive's score, row's score) of the n best rows of other labels in each positive's window."""
    scores_of = [np.array([p["score"] for p in own], np.float64) for own in positives]
    least = np.array([own.min() * window[0] / 100 for own in scores_of])
    most = np.array([own.max() * window[1] / 100 for own in scores_of])
    for some, low, high in _bounded(anchors, rows):
        other = anchors.labels[some][:, None] != rows.labels
        other &= (high >= least[some][:, None]) & (low <= most[some][:, None])
        reached = np.flatnonzero(other.any(axis=0))
        scores = anchors.points[some] @ rows.points[reached].T
        for anchor, line, fits in zip(some, scores, other[:, reached]):
            for positive in positives[anchor]:
                inside = fits & (100 * line >= window[0] * positive["score"]) & (100 * line <= window[1] * positive["score"])
                places = np.flatnonzero(inside)
                for k in places[_first(line[places], n)]:
                    yield anchors.ids[anchor], positive["id"], rows.ids[reached[k]], positive["score"], int(line[k])


def _met(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], scale: float, compare, schema: str) -> DataFrame:
    """Run ``compare`` on every pair of a block of anchors and a block of rows whose vectors are equally long."""
    place = lambda n, seed: F.floor(hash_share("id", seed) * n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumns({"i": place(sizes[0], "anchors"), "j": every(sizes[1])})
    # Aliased, as Spark may drop columns of a side whose columns both sides have from one source.
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumns({"j": place(sizes[1], "rows"), "i": every(sizes[0])})

    def meet(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            some = some.sort_values("id", kind="stable")
            found = list(compare(some, _rows(some, scale), _rows(others, scale)))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    keys = ["size", "i", "j"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(meet, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    n_positives: int = 5, n_negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of the positive's score.

    Components are multiplied by ``scale`` and rounded down; scores are inner
    products of these whole numbers (exact up to 2**53). Greater scores come
    first, then smaller keys. An anchor's positives are its ``n_positives`` best
    other rows of the same label; a negative scores from ``window[0]`` to
    ``window[1]`` percent of the positive. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows with a null key, label, vector or component, or with a component that is
    not finite, take no part; rows of other lengths than the anchor are not
    compared with it. Of rows that share a key, the one with the smallest label,
    then vector, counts. Every anchor meets every row, so time grows with their
    product; memory does not.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & finite & (F.size(vector) > 0))
    rows = usable.groupBy(F.col(key).alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("asks"))).alias("row"))
    rows = stored(rows.select("id", "row.*", F.size("row.vector").alias("size")))
    n_anchors, n_rows = rows.agg(F.count_if("asks"), F.count("*")).first()
    sizes = -(-n_anchors // BLOCK_ANCHORS) or 1, -(-n_rows // BLOCK_ROWS) or 1
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    ids = rows.schema["id"].dataType.simpleString()

    positives = _met(anchors, rows, sizes, scale, lambda _, some, others: best_positives(some, others, n_positives), f"anchor {ids}, id {ids}, score bigint")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = positives.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n_positives)
    best = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = stored(anchors.join(best, "id"))

    negatives = _met(
        asking, rows, sizes, scale, lambda frame, some, others: best_negatives(some, frame["positives"].tolist(), others, n_negatives, window),
        f"anchor_id {ids}, positive_id {ids}, negative_id {ids}, positive_score bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = negatives.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
