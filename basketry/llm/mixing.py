"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it. Of all rates
that give each source its target number of words, entropy balancing picks
those closest to the documents' prior rates. They have the form
``min(cap, prior * exp(tilt of the source))``; Newton steps on the convex dual
find the tilts from sums over the documents. Rates are then rounded to whole
copies so that errors cancel out within each source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.text import hash_share, word_count

#: Documents rounded together; one task holds this many small rows at once.
ROUNDING_GROUP = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Add the ``target`` words of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    order of code points (null last) get the repeating ``weights``. The targets
    add up to all words; one that would pass ``cap`` times its source's size
    stops there, and the others share the excess by weight.
    """
    ordered = stored(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("_row", F.monotonically_increasing_id()))
    part, row = F.shiftrightunsigned("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_before") + row) % len(weights)).cast("int"))
    weighted = ordered.withColumn("_part", part).join(offsets, "_part").withColumn("_weight", weight).drop("_part", "_row", "_before")
    most, level = F.col("source_size") * cap, 0.0
    while True:  # every pass but the last stops at least one more source at its cap
        over = F.col("_weight") * level >= most
        sums = weighted.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(over, most).otherwise(0.0)).alias("stopped"),
            F.sum(F.when(over, 0.0).otherwise(F.col("_weight"))).alias("weights"),
        ).first()
        share = (sums["all"] - sums["stopped"]) / sums["weights"] if sums["weights"] else level
        if share <= level * (1 + 1e-12):
            return weighted.withColumn("target", F.least(most, F.col("_weight") * level)).drop("_weight")
        level = share


def source_tilts(cells: DataFrame, sources: DataFrame, cap: float, tolerance: float = 1e-6, most_steps: int = 50) -> DataFrame:
    """Add the ``tilt`` of each source, found by Newton steps on the dual.

    ``cells`` has the ``words`` of each (``source``, ``prior``); every step sums
    over them what the present tilts would take and how fast that changes.
    """
    start = F.when(F.col("target") > 0, F.log(F.col("target") / F.col("source_size")))
    tilts = stored(sources.withColumn("tilt", start))
    rate = F.col("prior") * F.exp("tilt")
    for _ in range(most_steps):
        known = tilts.withColumnRenamed("source", "_source")
        sums = cells.join(known, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source", *[c for c in tilts.columns if c != "source"]).agg(
            F.sum(F.col("words") * F.least(rate, F.lit(float(cap)))).alias("_taken"),
            F.sum(F.when(rate < cap, F.col("words") * rate).otherwise(0.0)).alias("_slope"),
        )
        gap = F.col("target") - F.col("_taken")
        off = F.coalesce((F.abs(gap) > F.col("target") * tolerance) & (F.col("_slope") > 0), F.lit(False))
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.col("_slope")))
        moved = sums.withColumn("_off", off).withColumn("tilt", F.when(off, F.col("tilt") + step).otherwise(F.col("tilt")))
        moved = stored(moved.drop("_taken", "_slope"))
        tilts = moved.drop("_off")
        if moved.filter("_off").isEmpty():
            break
    return tilts


def _whole_copies(cap: int):
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        """Copies of one group's documents, the largest first, so that small ones even out the error."""
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        owed, copies = 0.0, []
        for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
            owed += size * rate
            n = min(cap, max(0, int(owed / size + 0.5))) if size else 0
            owed -= n * size
            copies.append(n)
        return rows.assign(copies=copies).drop(columns=["rate", "_group"])

    return rounded


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: int = 3, prior: str | None = None) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``prior`` may name a
    column of prior rates (default 1 each; null or less than 0 counts as 0).
    Returns doc_id, size (words), source, source_size, target and copies (0 to
    ``cap``). The same rows always give the same copies. Documents without
    words get no copies, a null source is a source of its own, repeated rows
    are rounded one by one, and an empty table gives no rows.
    """
    rate = F.greatest(F.coalesce(F.col(prior).cast("double"), F.lit(0.0)), F.lit(0.0)) if prior else F.lit(1.0)
    sized = stored(docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", rate.alias("prior")))
    cells = stored(sized.groupBy("source", "prior").agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("rows").alias("source_rows"))
    tilts = source_tilts(cells, source_targets(sizes, weights, cap), cap).withColumnRenamed("source", "_source")
    group = F.floor(hash_share("doc_id", "rounding") * F.ceil(F.col("source_rows") / ROUNDING_GROUP))
    rated = sized.join(tilts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source", "source_size", "target",
        F.coalesce(F.least(F.lit(float(cap)), F.col("prior") * F.exp("tilt")), F.lit(0.0)).alias("rate"),
        group.alias("_group"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in rated.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", "size", "source", "source_size", "target")) + ", copies bigint"
    return rated.groupBy("source", "_group").applyInPandas(_whole_copies(cap), schema)
