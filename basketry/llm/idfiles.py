"""Token ids of texts in ORC files, for training jobs that read them many times.

Rows lie in ascending order of their key over all files, so that ORC's stripe
and row-group statistics and its Bloom filters on the key let a reader skip what
it does not need. Ids are plain integer arrays, which ORC run-length encodes;
every stripe can be read on its own.

Tokenizing goes by distinct pieces of text: the library encodes each piece once
and its ids are then copied to all places where the piece occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text import blocks, utf8

#: Bytes of text tokenized in one step.
STEP_BYTES = 2 << 20
#: Pieces that a worker remembers before it starts anew.
MEMO_PIECES = 600_000

#: ORC settings: rows per index entry, bytes per stripe, share of false hits in the Bloom filters.
ORC_OPTIONS = {"orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "orc.bloom.filter.fpp": "0.01"}

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: First bytes of characters that are surely no white space; those of C2, E1, E2 and E3 may be.
_STARTS_WORD = ~_SPACE
_STARTS_WORD[0x80:0xC3] = False
_STARTS_WORD[[0xE1, 0xE2, 0xE3]] = False
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(b",.;:!?)")] = True


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where to cut texts so that their pieces have the same ids alone as in the text.

    A cut is made before a blank between two characters that are surely no white
    space and before a mark that follows a letter: there, byte-level tokenizers
    with the usual split pattern always start a token.
    """
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        before = (data[1:-1] < 0x80) & ~_SPACE[data[1:-1]]
        before |= (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        cut[2:-1] = (data[2:-1] == 32) & before[:-1] & _STARTS_WORD[data[3:]]
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[texts[texts < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer that remembers the ids of the pieces it has met."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # of piece k; it starts where piece k - 1 ends

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > MEMO_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            at, n = self.ends[len(self.known) - 1] if self.known else 0, len(self.known)
            ends = at + np.cumsum([len(x) for x in lists])
            self.ids = _room(self.ids, int(ends[-1]))
            self.ids[at : ends[-1]] = np.concatenate([np.asarray(x, np.int32) for x in lists])
            self.ends = _room(self.ends, n + len(new))
            self.ends[n : n + len(new)] = ends
            self.known.update(zip(new, range(n, n + len(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        data, starts = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        cuts = piece_starts(data, starts[:-1])
        offsets = np.append(cuts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        begins = np.where(place > 0, self.ends[place - 1], 0)
        sizes = self.ends[place] - begins
        totals = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(begins - totals[:-1], sizes) + np.arange(totals[-1])]
        return ids, np.diff(totals[np.searchsorted(cuts, starts)])


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, made at least twice as long if it has no room for ``size`` items."""
    if size <= len(array):
        return array
    return np.append(array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype))


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer; it outlives a task."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Write the token ids of whole texts, each followed by ``end_id``, in ascending order of the key.

    ``tokenizer`` is the file of a byte-level tokenizer in the tokenizers
    library's format. Null and empty texts have the end id only. Rows without a
    key come first; rows that share a key are ordered by a hash of their text.
    Other columns are not written.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, at = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in blocks(utf8(batch.column(1))[1], STEP_BYTES):
                ids, sizes = coder.encode(batch.column(1).slice(a, b - a))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)
                columns = [batch.column(0).slice(a, b - a), np.full(b - a, part), at + ends - sizes, sizes, lists]
                at += int(ends[-1])
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "part", "at", "n_tokens", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    coded = ordered.mapInArrow(encode, f"key {kind}, part bigint, at bigint, n_tokens bigint, ids array<int>")
    coded.write.options(**ORC_OPTIONS, **{"orc.bloom.filter.columns": "key"}).orc(f"{path}/ids")
    # One row per file: where its ids start among those of all files.
    parts = docs.sparkSession.read.orc(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts.select("part", before.alias("first")).coalesce(1).write.orc(f"{path}/parts")


def read_token_ids(spark: SparkSession, path: str, keys: list | None = None, key: str = "doc_id") -> DataFrame:
    """Key, start (ids of all texts before it), n_tokens (with the end id) and ids of every text, or of some keys.

    A filter on the key, such as ``keys``, reaches the files: stripes and row
    groups that cannot hold the keys are not read.
    """
    rows = spark.read.orc(f"{path}/ids")
    if keys is not None:
        rows = rows.filter(F.col("key").isin(keys))
    parts = F.broadcast(spark.read.orc(f"{path}/parts"))  # one row per file
    return rows.join(parts, "part").select(F.col("key").alias(key), (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")
