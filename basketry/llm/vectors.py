"""Near-duplicate vectors through an inverted multi-index.

Unit vectors are cut into halves, each with a codebook of its own; the pairs
of nearest code words form a grid of cells. A vector looks for its neighbours
in the cells around it, the nearest first, until those left are too far to
hold more than a tiny share of them. Cosines are then computed exactly, in
blocks, and only sums and a spanning set of links leave a block.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.storage import stored
from basketry.llm.text import hash_share

#: Vectors on either side of one block of cosines.
BLOCK = 1500


class Grid(NamedTuple):
    """The code words of both halves, and how far (squared) a cell worth a visit may be."""

    words: tuple[np.ndarray, np.ndarray]
    reach: float


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme numbers finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _halves(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (units.shape[1] + 1) // 2
    return units[:, :middle], units[:, middle:]


def _squares(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ words.T + (words**2).sum(axis=1), 0)


def _bounds(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Least squared distance from each point to the region of each code word."""
    away = _squares(points, words)
    near = away.argmin(axis=1)
    apart = np.sqrt(_squares(words, words))[near]
    gap = away - away[np.arange(len(points)), near][:, None]
    return (gap / np.maximum(2 * apart, 1e-12)) ** 2 * (apart > 0)


def fit_grid(sample: np.ndarray, words: int, least: float, recall: float, rounds: int = 12) -> Grid:
    """Codebooks by k-means on unit vectors, and the reach that finds ``recall`` of all neighbours as far off as ``least``."""
    random = np.random.default_rng(0)
    books = []
    for half in _halves(sample):
        book = half[random.choice(len(half), min(words, len(half)), replace=False)]
        for _ in range(rounds):
            nearest = _squares(half, book).argmin(axis=1)
            for k in np.unique(nearest):
                book[k] = half[nearest == k].mean(axis=0)
        books.append(book)
    noise = random.normal(size=(8, *sample.shape))
    noise -= (noise * sample).sum(axis=2, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=2, keepdims=True), 1e-12)
    others = (least * sample + np.sqrt(max(0.0, 1 - least**2)) * noise).reshape(-1, sample.shape[1])
    needed = sum(
        np.tile(_bounds(own, book), (8, 1))[np.arange(len(others)), _squares(other, book).argmin(axis=1)]
        for own, other, book in zip(_halves(sample), _halves(others), books)
    )
    return Grid(tuple(books), float(np.quantile(needed, recall)) + 1e-12)


def nearest_cells(units: np.ndarray, grid: Grid) -> list[list[int]]:
    """The cells that each vector visits, the nearest first; its own leads.

    Each half's code words are put in order of their bounds. The pairs are then
    taken from a queue by the sum of both (the multi-sequence way): a pair joins
    the queue when the pairs before it in both orders were taken, so only the
    cells visited and their neighbours are ever looked at.
    """
    bounds = [_bounds(half, book) for half, book in zip(_halves(units), grid.words)]
    orders = [b.argsort(axis=1, kind="stable") for b in bounds]
    first, second = (np.take_along_axis(b, o, axis=1).tolist() for b, o in zip(bounds, orders))
    width, visits = len(grid.words[1]), []
    for a, b, rows, columns in zip(first, second, *orders):
        queue, taken, cells = [(a[0] + b[0], 0, 0)], [0] * (len(a) + 1), []  # taken[i]: pairs taken of row i
        while queue and queue[0][0] <= grid.reach:
            _, i, j = heappop(queue)
            cells.append(int(rows[i]) * width + int(columns[j]))
            taken[i] = j + 1
            if i + 1 < len(a) and taken[i + 1] == j:
                heappush(queue, (a[i + 1] + b[j], i + 1, j))
            if j + 1 < len(b) and (i == 0 or taken[i - 1] > j + 1):
                heappush(queue, (a[i] + b[j + 1], i, j + 1))
        visits.append(cells)
    return visits


def _compare(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the searching and the stored vectors of one block: how many each has, and which hang together."""
        asks = rows["asks"].to_numpy()
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"rep": ids[:0], "n": copies[:0], "root": ids[:0]})
        units = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
        linked = units[asks] @ units[~asks].T >= least
        linked &= ids[asks][:, None] != ids[~asks]
        top = np.iinfo(np.int64).max
        left, right = ids[asks].copy(), ids[~asks].copy()
        while linked.any():
            new_left = np.minimum(left, np.where(linked, right, top).min(axis=1))
            new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        counts = linked @ copies[~asks]
        out = pd.DataFrame({"rep": np.append(ids[asks], ids[~asks]), "n": np.append(counts, np.zeros(len(right), np.int64)), "root": np.append(left, right)})
        return out[(out["n"] > 0) | (out["rep"] != out["root"])]

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
    recall: float = 0.9999, sample_rows: int = 4000, cell_rows: int = 150,
) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns key, n_links (other vectors linked directly) and component_id (the
    smallest key that links lead to, its own included). Equal vectors are
    compared once and counted each. Vectors that are null, zero, or hold null or
    non-finite numbers link with nothing. Only vectors of equal length are
    compared; each length has a grid of its own, whose codebooks are fitted on
    about ``sample_rows`` vectors. All vectors are indexed.
    """
    coded = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # false for null and NaN
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    coded = coded.withColumns({"code": F.when(usable, F.xxhash64("vector")), "more": F.xxhash64(F.lit(1), "vector")})
    reps = stored(coded.filter("code is not null").groupBy("code", "more").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn("size", F.size("vector")))
    rows = {r["size"]: r["count"] for r in reps.groupBy("size").count().collect()}  # one row per vector length
    if not rows:
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"))
    share = F.create_map(*[F.lit(x) for size, n in rows.items() for x in (size, sample_rows / n)])
    sample: dict[int, list] = {size: [] for size in rows}
    for row in reps.filter(hash_share("rep", "codebooks") < share[F.col("size")]).select("rep", "size", "vector").orderBy("rep").toLocalIterator():
        sample[row["size"]].append(row["vector"])
    words = lambda size: int(np.clip((rows[size] / cell_rows) ** 0.5, 1, max(1, len(sample[size]) // 8)))
    grids = {size: fit_grid(_unit(np.array(found)), words(size), least, recall) for size, found in sample.items()}

    @F.pandas_udf("array<int>")
    def visits(column: pd.Series) -> pd.Series:
        cells, sizes = pd.Series([None] * len(column), dtype=object), column.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for k, found in zip(at, nearest_cells(_unit(np.stack(column.to_numpy()[at]).astype(np.float64)), grids[int(size)])):
                cells.iat[k] = found
        return cells

    placed = stored(reps.select("rep", "copies", "size", "vector", visits("vector").alias("cells")))
    place = ["size", "cell"]
    homes, guests = placed.select("size", F.col("cells")[0].alias("cell")), placed.select("size", F.explode("cells").alias("cell"))
    parts = lambda frame, name: frame.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = stored(parts(homes, "stored_parts").join(parts(guests, "asking_parts"), place))  # one row per cell of a grid
    own = lambda n, seed: F.floor(hash_share("rep", seed) * F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["rep", "copies", "vector", *place]
    kept = placed.select("rep", "copies", "vector", "size", F.col("cells")[0].alias("cell")).join(F.broadcast(blocks), place)
    kept = kept.select(*columns, F.lit(False).alias("asks"), own("stored_parts", "stored").alias("i"), every("asking_parts").alias("j"))
    asking = placed.select("rep", "copies", "vector", "size", F.explode("cells").alias("cell")).join(F.broadcast(blocks), place)
    asking = asking.select(*columns, F.lit(True).alias("asks"), every("stored_parts").alias("i"), own("asking_parts", "asking").alias("j"))
    found = stored(kept.union(asking).groupBy(*place, "i", "j").applyInPandas(_compare(least), "rep bigint, n bigint, root bigint"))
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = reps.select("code", "more", "rep", "copies").join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    known = known.select("code", "more", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    return coded.select("id", "code", "more").join(known, ["code", "more"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
