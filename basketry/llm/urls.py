"""Judge URLs by host and path rules with a sort-merge range join.

A host is written backwards, ``com.example.www.``, so that a rule's host and
all its subdomains form one interval of sorted keys. URLs and rules are dealt
out by key range and sorted; a sweep over each range keeps a stack of the
rules whose interval is open, one level for each nested host.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import without_clashes

#: Ends the host and the path in a sort key.
_END = "\x01"
_LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_starts(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the rows into ranges of about equal size, from a sample. They shape the layout, not the result."""
    rows = keys.count()
    sample = sorted(r[0] for r in keys.sample(min(1.0, 30 * ranges / max(1, rows)), seed=1).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match sorted URLs with the open rules; drops the rule rows."""
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    part = None
    for batch in batches:
        found: list[tuple[str | None, str | None]] = []
        for own, key, path, is_rule, rule_host, verdict in zip(*(batch[c] for c in ("_range", "_key", "path", "_is_rule", "_rule_host", "_verdict"))):
            if own != part:
                part, stack = own, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_rule:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                known = stack[-1][1].get(path)
                if known is None or verdict == "block":
                    stack[-1][1][path] = (rule_host + path, verdict)
                found.append((None, None))
                continue
            best: tuple[str | None, str | None] = (None, None)
            for _, rules in reversed(stack):  # the deepest host first, so that it wins a tie
                for length in sorted({len(p) for p in rules}, reverse=True):
                    match = rules.get(path[:length]) if length <= len(path) else None
                    if match:
                        best = match if best[0] is None or len(match[0]) > len(best[0]) else best
                        break
            found.append(best)
        batch["rule"], batch["verdict"] = [f[0] for f in found], [f[1] for f in found]
        yield batch[~batch["_is_rule"]].drop(columns=["_range", "_key", "_is_rule", "_rule_host", "_verdict"])


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, ``rule`` and ``verdict`` to every row.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains where the URL's path starts with the rule's path. The
    longest rule (host and path together) wins, of equally long ones the one
    with the longer host, and of equal ones ``block``. URLs without a rule, null and
    malformed ones among them, get a null rule and the ``default`` verdict.
    Rules without host or verdict are ignored. Columns of the added names are replaced.
    """
    pages, url, own_names = without_clashes(pages, url)
    host, path = host_and_path(F.col(url))
    keyed = pages.withColumns({"host": host, "path": path})
    spread = F.hex(F.xxhash64(*[F.col(f"`{c}`") for c in pages.columns]))  # lets one URL's rows lie in several ranges
    keyed = keyed.withColumn("_key", F.concat(_host_key(F.col("host")), F.lit(_END), F.col("path"), F.lit(_END), spread))
    ranges = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = _range_starts(keyed.select("_key"), ranges)
    place = F.pandas_udf(lambda keys: keys.map(lambda key: bisect_right(starts, key)), "int")
    rows = keyed.drop("rule", "verdict").withColumns({
        "_range": place("_key"), "_is_rule": F.lit(False), "_rule_host": F.lit(None).cast("string"), "_verdict": F.lit(None).cast("string"),
    })
    known = rules.filter("host is not null and verdict is not null").select(
        F.coalesce("path", F.lit("")).alias("path"), F.lower("host").alias("_rule_host"), F.col("verdict").alias("_verdict"),
        _host_key(F.lower("host")).alias("_key"), F.lit(True).alias("_is_rule"),
    ).distinct()
    known = known.withColumn("_range", F.explode(F.sequence(place("_key"), place(F.concat("_key", F.lit(_LAST))))))
    swept = rows.unionByName(known, allowMissingColumns=True).repartition("_range").sortWithinPartitions("_range", "_key")
    names = [c for c in rows.columns if c[0] != "_"]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    judged = swept.mapInPandas(_sweep, f"{schema}, rule string, verdict string").fillna({"verdict": default})
    return judged.withColumnsRenamed(own_names)
