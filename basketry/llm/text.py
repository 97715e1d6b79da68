"""Shared text helpers: words as Spark expressions and as numpy arrays over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points that separate words: the blank and the controls 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"

#: Bytes of text handled by one numpy step; temporaries take a few times eight times this.
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[ord(c) for c in BLANKS]] = False

_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_BYTE_CODES[~_IS_WORD] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.cumprod(np.full(1 << 16, _STEP, dtype=np.uint64))


def without_clashes(frame: DataFrame, used: str) -> tuple[DataFrame, str, dict[str, str]]:
    """Rename columns that start with an underscore, as helper columns do.

    Returns the frame, the new name of the column ``used``, and the names that
    ``withColumnsRenamed`` needs to give all columns their own back.
    """
    names = {c: f"column {i}" for i, c in enumerate(frame.columns) if c.startswith("_")}
    return frame.withColumnsRenamed(names), names.get(used, used), {new: old for old, new in names.items()}


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    blanks_alike = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(blanks_alike, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.size(words(text)).cast("long")


def hash_share(column: str | Column, of: str) -> Column:
    """A fixed pseudo-random number from 0 up to 1 for each value of ``column``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(of), F.col(column) if isinstance(column, str) else column), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (with the end at last)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _cuts(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK_BYTES that split no word."""
    at, end = 0, len(data)
    while at < end:
        to = min(end, at + BLOCK_BYTES)
        while to < end and _IS_WORD[data[to]]:
            blanks = np.flatnonzero(~_IS_WORD[data[to : to + BLOCK_BYTES]])
            to = to + int(blanks[0]) if len(blanks) else min(end, to + BLOCK_BYTES)
        yield at, to
        at = to


def word_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of each text, and where each text's words start.

    Words that differ only in the case of A-Z get the same code.
    """
    codes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, to in _cuts(data, starts):
        part = data[at:to]
        first = _IS_WORD[part]
        inside = first.copy()
        first[1:] &= ~inside[:-1]
        edges = starts[np.searchsorted(starts, at) : np.searchsorted(starts, to)] - at
        first[edges] = inside[edges]
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        place = np.arange(len(part)) - begin[np.maximum(np.cumsum(first) - 1, 0)]
        values = _BYTE_CODES[part] * _PLACES[place & 0xFFFF]
        if len(part) > 1 << 16:
            values *= (2 * (place >> 16) + 1).astype(np.uint64)
        values[: begin[0]] = 0
        codes.append(mix(np.add.reduceat(values, begin)))
        places.append(begin + at)
    return np.concatenate(codes), np.searchsorted(np.concatenate(places), starts)


def blocks(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``size`` items together, or one text."""
    at, n = 0, len(starts) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, side="right")) - 1)
        yield at, min(to, n)
        at = min(to, n)
