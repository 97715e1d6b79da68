"""Encode texts to SentencePiece ids and decode them, in numpy over batches of words.

A text is cut before every run of blanks, as no piece goes on behind a word's
end, and around line breaks unless longer pieces hold them. New words of equal
length advance together, one step at a time.

Unigram models take the cut with the greatest sum of scores: substring hashes
probe the sorted keys of all pieces, and Viterbi's algorithm stores a back
pointer for each position. BPE models mean something else: they join the
best-scored neighbours first. For them each step joins one pair in every word,
found by probing the sorted keys of all pairs that form a piece; very long words
have a queue of pairs each.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Words of more signs than this are joined one by one.
LONG_WORD = 400

_SPACE = "▁"
_BASE = 0x9E3779B97F4A7C15


class Vocabulary(NamedTuple):
    """Pieces by id with their scores; ``byte_ids`` (256 or none) stand for single bytes of unknown signs."""

    texts: list[str]
    scores: list[float]
    plain: list[bool]
    unknown: int
    byte_ids: list[int]
    unigram: bool = False


def read_vocabulary(path: str, unigram: bool = False) -> Vocabulary:
    """Read a SentencePiece model file; say whether it is of the unigram or the BPE kind."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in ids]
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(model.is_byte(i) for i in ids) else []
    return Vocabulary(texts, [model.get_score(i) for i in ids], [not s for s in special], model.unk_id(), byte_ids, unigram)


def _packed(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), np.int32).tobytes()


class Coder:
    """Encodes and decodes with one vocabulary; keeps the ids of about ``memory`` words."""

    def __init__(self, vocabulary: Vocabulary, memory: int = 250_000) -> None:
        self.vocabulary, self.memory = vocabulary, memory
        self.known: dict[str, bytes] = {}  # the ids as 32-bit numbers
        self.ids = {t: i for i, (t, plain) in enumerate(zip(vocabulary.texts, vocabulary.plain)) if plain}
        breaks = "" if any("\n" in t for t in self.ids if len(t) > 1) else "\n"
        self.word = re.compile(f"{_SPACE}*[^{_SPACE}{breaks}]+|{_SPACE}+" + "|\n+" * bool(breaks))
        self.out = [t.replace(_SPACE, " ").encode() if plain else b"" for t, plain in zip(vocabulary.texts, vocabulary.plain)]
        self.out[vocabulary.unknown] = " ⁇ ".encode()
        for byte, i in enumerate(vocabulary.byte_ids):
            self.out[i] = bytes([byte])
        if vocabulary.unigram:
            longest = max(map(len, self.ids), default=1)
            self.longest = longest
            keys = np.array([self._hash(np.array([[ord(c) for c in t]], np.uint64))[0, -1] for t in self.ids], np.uint64)
            order = np.argsort(keys)
            self.keys, self.values = keys[order], np.array(list(self.ids.values()))[order]
            self.scores = np.array(vocabulary.scores)
        else:
            size, ranks = len(vocabulary.texts), np.argsort(np.argsort(-np.array(vocabulary.scores), kind="stable"))
            pairs = {
                self.ids[t[:k]] * size + self.ids[t[k:]]: i
                for t, i in self.ids.items() for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids
            }
            self.kind = np.int32 if size < 46_000 else np.int64  # what the key of a pair fits into
            self.pairs = np.array(sorted(pairs), dtype=self.kind)
            self.joined = np.array([pairs[k] for k in self.pairs.tolist()], dtype=self.kind)
            self.signs = -1 - np.arange(1 << 21, dtype=self.kind)  # ids of single signs; below 0 if unknown
            for text, i in self.ids.items():
                if len(text) == 1:
                    self.signs[ord(text)] = i
            self.ranks = ranks[self.joined].astype(self.kind) if len(pairs) else self.joined
            self.at_rank = np.argsort(ranks).astype(self.kind)

    @staticmethod
    def _hash(points: np.ndarray) -> np.ndarray:
        """Rolling hashes of the first 1, 2, ... signs of each row."""
        sums = np.zeros((len(points), points.shape[1] + 1), np.uint64)
        for k in range(points.shape[1]):
            sums[:, k + 1] = sums[:, k] * np.uint64(_BASE) + points[:, k] + np.uint64(1)
        return sums

    def _best_sums(self, words: list[str]) -> list[bytes]:
        """Viterbi over words of equal length: the cut with the greatest sum of scores."""
        length = len(words[0])
        sums = self._hash(np.array([[ord(c) for c in w] for w in words], np.uint64))
        powers = np.cumprod(np.full(self.longest + 1, _BASE, np.uint64))
        best = np.full((len(words), length + 1), -np.inf)
        back, piece = np.zeros((2, len(words), length + 1), np.int64)
        best[:, 0] = 0
        worst = self.scores.min(initial=0.0) - 10
        for end in range(1, length + 1):
            begins = np.arange(max(0, end - self.longest), end)
            keys = sums[:, end : end + 1] - sums[:, begins] * powers[end - begins - 1]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[place] == keys
            gain = np.where(found, self.scores[self.values[place]], -np.inf)
            gain[:, -1] = np.where(found[:, -1], gain[:, -1], worst)  # a sign of its own, if unknown
            total = best[:, begins] + gain
            choice = total.argmax(axis=1)
            rows = np.arange(len(words))
            best[:, end], back[:, end] = total[rows, choice], begins[choice]
            piece[:, end] = np.where(found[rows, choice], self.values[place[rows, choice]], -1)
        cuts = []
        for row, word in enumerate(words):
            end, ids = length, []
            while end:
                begin = int(back[row, end])
                ids.append([int(piece[row, end])] if piece[row, end] >= 0 else self._unknown(word[begin:end]))
                end = begin
            cuts.append(_packed(chain.from_iterable(reversed(ids))))
        return cuts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early two neighbours are joined; a large number if they form no piece."""
        keys = np.where((left < 0) | (right < 0), self.kind(-1), np.maximum(left, 0) * self.kind(len(self.vocabulary.texts)) + right)
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.ranks[place], self.kind(len(self.vocabulary.texts)))

    def _best_joins(self, words: list[str]) -> list[bytes]:
        """Join the best pair of every word, all words of equal length together, until none is left."""
        none = len(self.vocabulary.texts)
        signs = self.signs[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(len(words), -1)
        rank = self._rank(signs[:, :-1], signs[:, 1:]) if len(self.pairs) and signs.shape[1] > 1 else np.zeros((len(words), 0), self.kind)
        rows, cuts = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            best = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
            lowest = rank[np.arange(len(rows)), best] if rank.shape[1] else np.full(len(rows), none)
            done, ends = signs[lowest == none], rows[lowest == none].tolist()
            packed, width = done.astype(np.int32).tobytes(), 4 * signs.shape[1]
            for at, row in enumerate(ends):
                cuts[row] = packed[at * width : (at + 1) * width]
            for at in np.flatnonzero(done.min(axis=1) < 0).tolist():
                cuts[ends[at]] = _packed(chain.from_iterable([i] if i >= 0 else self._unknown(chr(-1 - i)) for i in done[at].tolist()))
            left = lowest < none
            rows, signs, rank, best, lowest = rows[left], signs[left], rank[left], best[left], lowest[left]
            if not len(rows):
                break
            every, place = np.arange(len(rows)), np.arange(signs.shape[1] - 1)
            signs = np.where(place <= best[:, None], signs[:, :-1], signs[:, 1:])
            signs[every, best] = self.at_rank[lowest]
            rank = np.where(place[:-1] < best[:, None], rank[:, :-1], rank[:, 1:])
            for beside in (best - 1, best):
                ok = (beside >= 0) & (beside < rank.shape[1])
                rank[every[ok], beside[ok]] = self._rank(signs[every[ok], beside[ok]], signs[every[ok], beside[ok] + 1])
        return cuts

    @functools.cached_property
    def _rank_of(self) -> dict[int, int]:
        """Rank by pair key, for single look-ups."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _queued_joins(self, word: str) -> bytes:
        """The same joins for one long word, with a queue of its pairs: time grows with its length, not the square."""
        signs = self.signs[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        n, size, none = len(signs), len(self.vocabulary.texts), len(self.vocabulary.texts)
        ranks = [*self._rank(signs[:-1], signs[1:]).tolist(), none]
        signs, after, before = signs.tolist(), list(range(1, n + 1)), list(range(-1, n))
        queue = [rank * n + at for at, rank in enumerate(ranks) if rank < none]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            if ranks[at] != rank:  # one of the two was joined with another since
                continue
            gone = after[at]
            signs[at], after[at], ranks[gone] = int(self.at_rank[rank]), after[gone], none
            before[after[at]] = at
            signs[gone] = None
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    known = right < n and signs[left] >= 0 and signs[right] >= 0
                    ranks[left] = self._rank_of.get(signs[left] * size + signs[right], none) if known else none
                    if ranks[left] < none:
                        heappush(queue, ranks[left] * n + left)
        return _packed(chain.from_iterable([i] if i >= 0 else self._unknown(chr(-1 - i)) for i in signs if i is not None))

    def _unknown(self, sign: str) -> list[int]:
        ids = self.vocabulary.byte_ids
        return [ids[b] for b in sign.encode()] if ids else [self.vocabulary.unknown]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts."""
        cut = [self.word.findall(_SPACE + text.replace(" ", _SPACE)) if text else [] for text in texts]
        if len(self.known) > self.memory:
            self.known = {}
        known, fresh = self.known, defaultdict(list)
        for word in set().union(*cut).difference(known):
            fresh[len(word)].append(word)
        solve = self._best_sums if self.vocabulary.unigram else self._best_joins
        for length, words in fresh.items():
            if length > LONG_WORD and not self.vocabulary.unigram:
                known.update((word, self._queued_joins(word)) for word in words)
                continue
            step = max(1, 200_000 // length)
            for at in range(0, len(words), step):
                known.update(zip(words[at : at + step], solve(words[at : at + step])))
        ids = [b"".join(map(known.__getitem__, words)) for words in cut]
        return np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the blank that encoding puts in front."""
        return b"".join(map(self.out.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "piece_ids", back: str | None = None) -> DataFrame:
    """Add the ids of every whole text; an empty list for null and empty texts. Replaces a column named like it.

    ``back`` names a column for the text that the ids decode to, worked out in
    the same Python worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = [to, back] if back else [to]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in chain.from_iterable(map(_batches, batches)):
            ids, starts = coder.encode(batch.column(batch.schema.names.index(text)).fill_null("").to_pylist())
            columns = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))]
            if back:
                columns.append(pa.array([coder.decode(ids[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    kept = docs.drop(*added)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(encode, f"{schema}, `{to}` array<int>" + (f", `{back}` string" if back else ""))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """Add the text of every list of ids; null for null. Replaces a column named like it."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in chain.from_iterable(map(_batches, batches)):
            texts = [None if x is None else coder.decode(x) for x in batch.column(batch.schema.names.index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])

    kept = encoded.drop(to)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(decode, f"{schema}, `{to}` string")
