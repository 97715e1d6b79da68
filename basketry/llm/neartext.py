"""Near-duplicate texts with SetSketch registers.

A text is the set of its distinct word shingles. A sketch holds, for each of
many hash functions, the smallest hash of the set as a whole number on an
exponential scale, so sketches of parts merge by maximum, and similar sets
agree in many registers. Texts that agree in a whole band of registers are
candidates; a joint likelihood of two sketches estimates their similarity, and
the full sets confirm it.

Large groups never turn into all their pairs. Copies are compared once.
Texts with too many shingles of their own are dropped, as they can have no
partner. In each bucket the text with the fewest of them is compared with all
others first; only texts that this leaves in different groups meet again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketry.llm.components import components
from basketry.llm.storage import stored
from basketry.llm.text import blocks, mix, utf8, word_codes

#: Registers in a band, and how often a pair at the least similarity may miss each other in all bands.
ROWS, MISSES = 5, 1e-5
#: Bytes of text sketched in one step.
STEP_TEXT = 4 << 20
#: Base of the exponential scale and rate of the hashes.
BASE, RATE = 1.001, 20.0

_PLACES = np.random.default_rng(6).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def factors(percent: int) -> np.ndarray:
    """One hash factor per register, for as many bands as texts of this similarity need to meet."""
    bands = int(np.ceil(np.log(MISSES) / np.log1p(-min(percent / 100, 0.999) ** ROWS)))
    return np.random.default_rng(7).integers(0, 2**63, bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the sorted distinct shingle codes of all, and where each text's codes start."""
    data, starts = utf8(column)
    codes, firsts = word_codes(data, starts)
    for at, to in blocks(firsts, 1 << 18):
        words, begin = codes[firsts[at] : firsts[to]], firsts[at : to + 1] - firsts[at]
        padded = np.append(words, np.zeros(width, np.uint64))
        sums = sum(padded[k : k + len(words)] * _PLACES[k] for k in range(width)) if len(words) else words
        sets = []
        for a, b in zip(begin[:-1], begin[1:]):
            if b - a >= width:
                sets.append(np.unique(mix(sums[a : b - width + 1])))
            elif b > a:  # the whole short text is one shingle, told apart by its length
                sets.append(mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def sketch(codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    lowest = np.empty((len(starts) - 1, len(hashes)), np.uint64)
    for k, factor in enumerate(hashes):
        lowest[:, k] = np.minimum.reduceat(codes * factor, starts[:-1])
    exponential = -np.log1p(-(lowest.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_similarity(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the order of two sketches' registers most likely, given the sets' sizes."""
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    u = (sizes / (sizes + others))[:, None]
    v = 1 - u
    tried = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - v * tried), chance(v - u * tried)
    same = np.maximum(1 - more - less, 1e-12)
    likelihood = above * np.log(more) + below * np.log(less) + (left.shape[1] - above - below) * np.log(same)
    return tried[np.arange(len(u)), likelihood.argmax(axis=1)]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most STEP_TEXT bytes of text, or one text."""
    for batch in batches:
        for at, to in blocks(utf8(batch.column(1))[1], STEP_TEXT):
            yield batch.slice(at, to - at)


def _sketch_batches(width: int, percent: int):
    hashes = factors(percent)
    salts = np.arange(len(hashes) // ROWS, dtype=np.uint64) * _PLACES[ROWS]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            at = 0
            for codes, starts in shingle_sets(batch.column(1), width):
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                bands, registers = [[]] * len(sizes), [b""] * len(sizes)
                sums = np.zeros((2, len(sizes)), np.int64)
                if len(full):
                    found = sketch(codes, np.append(starts[full], len(codes)), hashes)
                    parts = found.reshape(len(full), -1, ROWS).astype(np.uint64)
                    keys = mix((parts * _PLACES[:ROWS]).sum(axis=2) + salts).view(np.int64)
                    sums[:, full] = [np.add.reduceat(x, starts[full]).view(np.int64) for x in (codes, mix(codes + np.uint64(1)))]
                    for row, own, register in zip(full.tolist(), keys, found):
                        bands[row], registers[row] = own, register.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]), pa.array(bands, pa.list_(pa.int64())), pa.array(registers, pa.binary())],
                    ["id", "n", "code", "more", "bands", "registers"])
                at += len(sizes)

    return sketched


def _set_batches(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            at = 0
            for codes, starts in shingle_sets(batch.column(1), width):
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], ["rep", "shingles"])
                at += len(lists)

    return sets


@F.pandas_udf(DoubleType())
def _estimate(left: pd.Series, right: pd.Series, n: pd.Series, other: pd.Series) -> pd.Series:
    rows = lambda column: np.frombuffer(b"".join(column), np.uint16).reshape(len(column), -1)
    return pd.Series(likely_similarity(rows(left), rows(right), n.to_numpy(float), other.to_numpy(float)) if len(n) else np.zeros(0))


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    for end in "ab":
        pairs = pairs.join(sketches.select(F.col("rep").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"registers_{end}")), end)
    slack = 6 * (0.25 / len(factors(percent))) ** 0.5  # six standard errors at least
    likely = pairs.filter(_estimate("registers_a", "registers_b", "n_a", "n_b") >= percent / 100 - slack).select("a", "b", "n_a", "n_b")
    for end in "ab":
        likely = likely.join(sets.select(F.col("rep").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return likely.filter(common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _with_partners(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop texts from buckets that cannot hold a partner for them.

    ``rows`` has the buckets' band, rep and n. Shingles that no other of the
    ``sets`` has are in no intersection; ``shared`` counts the rest. Adds it and
    the bucket's ``leader``, the text with the greatest shared part.
    """
    alone = sets.select("rep", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("_texts"), F.min("rep").alias("rep"))
    alone = alone.filter("_texts = 1").groupBy("rep").agg(F.count("*").alias("own"))
    rows = rows.join(alone, "rep", "left").select("band", "rep", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))
    rows = stored(rows.filter(f"{percent} * n <= 100 * shared"))
    order = F.struct((-F.col("shared") / F.col("n")).alias("order"), "rep")
    buckets = rows.groupBy("band").agg(F.min("n").alias("least"), F.min(order)["rep"].alias("leader"), F.count("*").alias("_rows"))
    best = "greatest(least, shared)"  # the size of the best partner that the bucket may hold
    fits = rows.join(buckets.filter("_rows > 1").drop("_rows"), "band").filter(f"{100 + percent} * shared >= {percent} * (n + {best})")
    return stored(fits.drop("least"))


def _linked_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of texts which share buckets.

    ``members`` has the texts (rep, n, component) around each main component. A
    text's edits are the shingles in which it differs from the typical ones, those
    that most texts around the same component have. Two texts have in common what
    both kept of the typical shingles, and their common edits. Pairs similar without common
    edits are also similar to the text with the least edits, so one link each
    will do; all others meet through an edit, which few texts share.
    """
    members = stored(members.join(sets, "rep"))
    counts = members.select("main", F.explode("shingles").alias("shingle")).groupBy("main", "shingle").agg(F.count("*").alias("_having"))
    most = counts.join(members.groupBy("main").agg(F.count("*").alias("_texts")), "main").filter("2 * _having > _texts")
    typical = most.groupBy("main").agg(F.collect_list("shingle").alias("typical"))  # at most twice as many as a text has on average
    members = members.join(typical, "main", "left").withColumn("typical", F.coalesce("typical", F.array().cast("array<bigint>")))
    lost = F.array_except("typical", "shingles")
    members = stored(members.select("main", "rep", "component", F.size("typical").alias("typical"), F.concat(lost, F.array_except("shingles", "typical")).alias("edits"),
                                    ((100 + percent) * F.size(lost) + percent * F.col("n")).alias("cost")))  # similar: costs <= (100 + percent) * (typical + common edits)
    least = members.groupBy("main").agg(F.min(F.struct("cost", "rep", "component")).alias("least"))
    plain = members.join(least, "main").filter(f"component != least.component and cost + least.cost <= {100 + percent} * typical")

    edits = members.select("main", "rep", "component", "typical", "cost", F.explode("edits").alias("edit"))
    x, y = edits.filter("component != main").alias("x"), edits.alias("y")
    meet = F.expr("x.main = y.main and x.edit = y.edit and x.component != y.component and (y.component = y.main or x.rep < y.rep)")
    common = x.join(y, meet).groupBy("x.main", F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).agg(
        F.count("*").alias("common"), F.first("x.typical").alias("typical"), F.first(F.col("x.cost") + F.col("y.cost")).alias("cost"))
    edited = common.filter(f"cost <= {100 + percent} * (typical + common)")
    return plain.select(F.col("least.rep").alias("a"), F.col("rep").alias("b")).union(edited.select("a", "b"))


def near_duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns key, n_shingles and component_id (the smallest key that similar
    texts lead to, its own included), one row per row of ``docs``. A-Z count as
    a-z; a text of fewer than ``width`` words is one shingle. Null texts and
    texts without words have no shingles and are alone. Keys are whole numbers
    and should be unique.
    """
    sketched = stored(docs.select(key, text).mapInArrow(
        _sketch_batches(width, percent), "id bigint, n bigint, code bigint, more bigint, bands array<bigint>, registers binary"))
    reps = stored(sketched.filter("n > 0").groupBy("code", "more").agg(
        F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("registers").alias("registers")))
    spread = reps.select("rep", "n", F.explode("bands").alias("band"))
    crowded = spread.groupBy("band").agg(F.count("*").alias("_rows")).filter("_rows > 1").select("band")
    rows = stored(spread.join(crowded, "band"))
    chosen = rows.select(F.col("rep").alias(key)).distinct()
    sets = stored(docs.select(key, text).join(chosen, key).mapInArrow(_set_batches(width), "rep bigint, shingles array<bigint>").dropDuplicates(["rep"]))

    rows = _with_partners(rows, sets, percent)
    near = sets.join(rows.select("rep").distinct(), "rep", "left_semi")
    rows = _with_partners(rows.select("band", "rep", "n"), near, percent)  # those dropped left others without a partner
    links = stored(_confirmed(rows.filter("rep != leader").select(F.col("leader").alias("a"), F.col("rep").alias("b")).distinct(), reps, sets, percent))

    groups = components(links).withColumnRenamed("node", "rep")
    rows = stored(rows.join(groups, "rep", "left").select("band", "rep", "n", "shared", "leader", F.coalesce("component", "rep").alias("component")))
    first = F.min(F.struct((F.col("rep") != F.col("leader")).alias("order"), "component"))["component"]
    split = rows.groupBy("band").agg(first.alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    members = rows.join(split.select("band", "main"), "band").select("main", "rep", "n", "component").distinct()
    across = stored(_linked_across(members, sets, percent))
    if not across.isEmpty():
        groups = components(links.union(across)).withColumnRenamed("node", "rep")
    known = reps.select("code", "more", "rep").join(groups, "rep", "left").select("code", "more", F.coalesce("component", "rep").alias("component_id"))
    return sketched.select("id", "n", "code", "more").join(known, ["code", "more"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
