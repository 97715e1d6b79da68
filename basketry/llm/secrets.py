"""Find secrets in texts: one automaton scans for all rules at once, then spans are read exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.automaton import compile_patterns, matching_lines
from basketry.llm.text import utf8


class Rule(NamedTuple):
    """A kind of secret.

    ``least`` is the least length of ``group``. A line is looked at only if the
    automaton finds ``scan`` in it (default: the pattern); ``scan`` must occur
    wherever a long enough match does, and keeps common short matches out.
    """

    kind: str
    pattern: str
    group: int
    least: int
    any_case: bool = False
    scan: str | None = None


#: No pattern matches across a line break, so texts are scanned line by line.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32, scan=r"[0-9a-f]{32}"),
    Rule("bearer", r"bearer\x20+([A-Za-z0-9+/_.=-]+)", 1, 20, True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 0, 30),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _line_spans(line: str, rules: tuple[Rule, ...], compiled: list[re.Pattern]) -> Iterator[tuple[int, int, int]]:
    for number, (rule, pattern) in enumerate(zip(rules, compiled)):
        for match in pattern.finditer(line):
            if len(match[rule.group]) >= rule.least:
                yield match.start(), number, match.end()


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every secret of a text.

    Matches are leftmost and do not overlap within a kind; those shorter than
    the rule's least length are dropped. They are ordered by start, then by the
    order of the rules. Texts without secrets, null and empty ones get an empty
    list. A column named ``secrets`` is replaced; all other columns stay.
    """
    automaton = compile_patterns([(rule.scan or rule.pattern, rule.any_case) for rule in rules])
    flags = [re.ASCII | (re.IGNORECASE if rule.any_case else 0) for rule in rules]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern, flag) for rule, flag in zip(rules, flags)]
        for batch in batches:
            data, starts = utf8(batch.column(batch.schema.names.index(text)))
            breaks = np.flatnonzero(data == 10)
            begins = np.union1d(breaks + 1, starts)
            ends = np.minimum(np.append(begins[1:], len(data)), len(data))
            hits = np.flatnonzero(matching_lines(automaton, data, begins, ends))
            owners = np.searchsorted(starts, begins[hits], side="right") - 1
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            for owner in np.unique(owners):
                at, chars, rows = int(starts[owner]), 0, []
                for line in hits[owners == owner]:
                    begin, end = int(begins[line]), int(ends[line])
                    chars += len(data[at:begin].tobytes().decode())
                    rows += [(s + chars, k, e + chars) for s, k, e in _line_spans(data[begin:end].tobytes().decode(), rules, compiled)]
                    at = begin
                spans[owner] = [{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(kind))], [*batch.schema.names, "secrets"])

    kept = docs.drop("secrets")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scan, f"{schema}, secrets {SPANS}")


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace the found ``secrets`` of each text by ``mask``; overlapping ones are replaced together."""
    body, spans = F.col(text), F.col("secrets")
    step = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at")),
        lambda acc, s: F.when(
            s["end"] <= acc["at"], acc
        ).otherwise(F.struct(
            F.concat(acc["done"], F.when(s["start"] < acc["at"], F.lit("")).otherwise(
                F.concat(F.substring(body, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mask)))).alias("done"),
            s["end"].alias("at"),
        )),
    )
    rest = docs.withColumn("_cut", F.when(F.size(spans) > 0, step))
    rebuilt = F.concat(F.col("_cut")["done"], F.substring(body, (F.col("_cut")["at"] + 1).cast("int"), F.length(body)))
    return rest.withColumn(text, F.when(F.col("_cut").isNull(), body).otherwise(rebuilt)).drop("_cut")
