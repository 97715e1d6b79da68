"""Score documents by masked pseudo-likelihood.

Every token (a word, a mark, or a character of a script without blanks) is
hidden in turn and predicted from the two tokens before and the two after it. A
small network, trained in numpy inside the partitions, gives the chance of the
token's class; frequent tokens are classes of their own, all others are grouped
by last letter and length. The chance of a token within its class comes from
counts over the whole corpus. Those counts grow with the corpus and stay
distributed: only the most frequent tokens are sent to all tasks, the rest of a
document's tokens look up their counts through a join.

Training takes a few rounds. Each document trains the network in one of them, in
its own partition; between rounds the partitions' weights are averaged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.text import blocks, hash_share, mix, utf8

#: Bytes of text handled in one step.
STEP_TEXT = 4 << 20
#: Tokens whose counts every task gets (at most 16 bytes each); all others are looked up by a join.
FREQUENT = 1 << 18
#: Frequent tokens that the network tells apart in the window and as its answer, and groups of all others.
SEEN, ANSWERS, GROUPS = 3840, 192, 256
#: Places in the window, width of the hidden layer, and all classes: the network has about 270,000 weights at any corpus size.
WINDOW, HIDDEN, CLASSES = (-2, -1, 1, 2), 16, ANSWERS + GROUPS // 4
#: Share of the documents that have trained when each round ends.
ROUNDS = (0.1, 0.4, 1.0)
#: One token in so many is hidden for training.
HIDE = 4
#: Tokens per training step, the fewest steps of a partition in a round, and the rate.
BATCH, LEAST_STEPS, RATE = 2048, 60, 0.1

#: Networks that one task, or the driver in the end, averages.
MERGED = 16

_POINTS = 0x110000
_PLACES = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))
#: Scripts written without blanks between words: Thai to Tibetan, Burmese, Khmer, and from the CJK radicals on.
_UNSPACED = [(0xE00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0xABFF), (0xF900, 0xFB00), (0x1B000, 0x1B300), (0x20000, 0x40000)]


class Tokens(NamedTuple):
    """Tokens of some texts: a code, a group by last letter and length, and the text of each; characters per text."""

    codes: np.ndarray
    groups: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray


class Network(NamedTuple):
    """Weights from each place's token to the hidden layer, its bias, and those from there to the classes."""

    inputs: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class Frequent(NamedTuple):
    """Codes of the most frequent tokens in ascending order, their rank, and their count."""

    codes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray


class LikelihoodModel(NamedTuple):
    """The texts it was fitted on, counts of all their tokens (code, n), the frequent ones, the logarithm of each class's size, and the network."""

    docs: DataFrame
    counts: DataFrame
    frequent: Frequent
    sizes: np.ndarray
    network: Network


@functools.cache
def _in_words() -> np.ndarray:
    """Which characters join with their neighbours to words."""
    joined = np.array([chr(p).isalnum() or 0x300 <= p < 0x370 or 0x900 <= p < 0xE00 for p in range(_POINTS)])
    for low, high in _UNSPACED:
        joined[low:high] = False
    return joined


def tokens(column: pa.Array) -> Tokens:
    """The tokens of lower-cased texts.

    Single blanks only part tokens; line breaks, tabs and further blanks are tokens.
    """
    texts = [t.lower() for t in column.fill_null("").to_pylist()]
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(lengths)
    edge = np.zeros(len(points) + 1, dtype=bool)
    edge[ends - lengths] = True
    word, blank = _in_words()[points], points == 32
    first = ~word
    first[1:] |= ~word[:-1]
    first |= edge[:-1]
    first[1:] &= ~(blank[1:] & ~(blank[:-1] & ~edge[1:-1]))
    first[:1] &= ~blank[:1]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Tokens(none, none, none, lengths)
    apart = blank & ~first
    size = np.diff(np.append(starts, len(points)))
    place = np.arange(len(points)) - np.repeat(np.append(0, starts), np.append(starts[0], size))
    values = (points.astype(np.uint64) + np.uint64(1)) * _PLACES[place & 0xFFFF]
    values[apart] = 0
    codes = mix(np.add.reduceat(values, starts)).view(np.int64)
    last = starts + size - 1
    size = size - apart[last]
    letter = points[np.maximum(last - apart[last], starts)].astype(np.int64)
    groups = (letter * 5 + np.minimum(size, 12) // 3) * 40503 % 65521 % GROUPS
    return Tokens(codes, groups, np.searchsorted(ends, starts, side="right"), lengths)


def _steps(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        column = batch.column(batch.schema.names.index(text))
        for at, to in blocks(utf8(column)[1], STEP_TEXT):
            yield batch.slice(at, to - at), tokens(column.slice(at, to - at))


def _ranked(found: Tokens, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each token among the frequent ones (-1: not one of them), and its count."""
    if not len(frequent.codes):
        return np.full(len(found.codes), -1), np.zeros(len(found.codes), np.int64)
    at = np.minimum(np.searchsorted(frequent.codes, found.codes), len(frequent.codes) - 1)
    known = frequent.codes[at] == found.codes
    return np.where(known, frequent.ranks[at], -1), np.where(known, frequent.counts[at], 0)


def repeats(found: Tokens) -> np.ndarray:
    """How often the text of each token holds it."""
    keys = mix(found.codes.view(np.uint64) + found.owner.astype(np.uint64) * _PLACES[0])
    order = np.argsort(keys)
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    counts = np.diff(np.append(new, len(keys)))
    times = np.empty(len(keys), np.int64)
    times[order] = np.repeat(counts, counts)
    return times


def _class(rank: np.ndarray, group: np.ndarray) -> np.ndarray:
    return np.where((rank >= 0) & (rank < ANSWERS), rank, ANSWERS + group // 4)


def windows(found: Tokens, rank: np.ndarray) -> np.ndarray:
    """What the network sees around each token: one row per token, one column per place; 0 is beyond the text."""
    seen = 1 + np.where((rank >= 0) & (rank < SEEN), rank, SEEN + found.groups)
    around = np.zeros((len(seen), len(WINDOW)), np.int16)
    for column, gap in enumerate(WINDOW):
        a, b = max(0, -gap), len(seen) - max(0, gap)
        if a < b:
            same = found.owner[a:b] == found.owner[a + gap : b + gap]
            around[a:b, column] = seen[a + gap : b + gap] * same
    return around


def _hidden(network: Network, around: np.ndarray) -> np.ndarray:
    return np.tanh(sum(table[column] for table, column in zip(network.inputs, around.T)) + network.hidden)


def class_chances(network: Network, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Logarithm of the chance of each token's class, given its window."""
    out = np.empty(len(classes), np.float32)
    for a in range(0, len(classes), BATCH):
        scores = _hidden(network, around[a : a + BATCH]) @ network.outputs + network.bias
        own = scores[np.arange(len(scores)), classes[a : a + BATCH]]
        top = scores.max(axis=1, keepdims=True)
        out[a : a + BATCH] = own - top[:, 0] - np.log(np.exp(scores - top).sum(axis=1))
    return out


class Trainer:
    """Trains a copy of a network in small steps whose rate falls with what a weight has moved (Adagrad)."""

    def __init__(self, network: Network):
        self.network = Network(*[w.copy() for w in network])
        self.moved = [np.full_like(w, 1e-6) for w in network]

    def _move(self, k: int, change: np.ndarray, at=...) -> None:
        moved = self.moved[k][at] + change**2
        self.moved[k][at] = moved
        self.network[k][at] -= RATE * change / np.sqrt(moved)

    def step(self, around: np.ndarray, classes: np.ndarray) -> None:
        n, net = len(classes), self.network
        hidden = _hidden(net, around)
        chances = hidden @ net.outputs + net.bias
        chances -= chances.max(axis=1, keepdims=True)
        np.exp(chances, out=chances)
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(n), classes] -= 1
        chances /= n
        back = (chances @ net.outputs.T) * (1 - hidden**2)
        self._move(2, hidden.T @ chances)
        self._move(3, chances.sum(axis=0))
        self._move(1, back.sum(axis=0))
        for place, column in enumerate(around.T):
            order = np.argsort(column, kind="stable")
            ids = column[order]
            new = np.flatnonzero(np.diff(ids, prepend=-1))
            self._move(0, np.add.reduceat(back[order], new), (place, ids[new]))


def _new_network(shares: np.ndarray) -> Network:
    """A network that answers with the shares of the classes, whatever it sees."""
    pick = np.random.default_rng(0)
    inputs = pick.normal(scale=0.1, size=(len(WINDOW), 1 + SEEN + GROUPS, HIDDEN)).astype(np.float32)
    outputs = pick.normal(scale=0.1, size=(HIDDEN, CLASSES)).astype(np.float32)
    return Network(inputs, np.zeros(HIDDEN, np.float32), outputs, np.log(shares).astype(np.float32))


def _averaged(docs: DataFrame, text: str, network: Network, frequent: Frequent) -> Network:
    """Train the network on each partition's documents and average the results, weighted by tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((network, frequent))
    shapes = [w.shape for w in network]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, known = shared.value
        trainer, n, examples = Trainer(start), 0, []
        for _, found in _steps(batches, text):
            rank, _ = _ranked(found, known)
            hide = slice(len(found.codes) % HIDE, None, HIDE)
            around, classes = windows(found, rank)[hide], _class(rank, found.groups)[hide]
            n += len(classes)
            examples = [*(examples if n < LEAST_STEPS * BATCH else []), (around, classes)]
            for a in range(0, len(classes), BATCH):
                trainer.step(around[a : a + BATCH], classes[a : a + BATCH])
        if 0 < n < LEAST_STEPS * BATCH:  # few tokens are seen several times
            around, classes = (np.concatenate(x) for x in zip(*examples))
            parts = -(-n // BATCH)
            for k in range(LEAST_STEPS - parts):
                trainer.step(around[k % parts :: parts], classes[k % parts :: parts])
        if n:
            weights = np.concatenate([w.ravel() for w in trainer.network]).astype(np.float64) * n
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([float(n)])], ["weights", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0.0
        for batch in batches:
            for weights, size in zip(batch.column(0), batch.column(1)):
                total, n = total + np.frombuffer(weights.as_buffer(), np.float64), n + size.as_py()
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([n])], ["weights", "n"])

    shape = "weights binary, n double"
    sums = stored(docs.select(text).mapInArrow(train, shape))
    left = sums.count()
    while left > MERGED:  # so that no task and not the driver gets the weights of all partitions
        left = -(-left // MERGED)
        sums = stored(sums.repartition(left).mapInArrow(add, shape))
    sums = sums.collect()
    if not sums:
        return network
    mean = sum(np.frombuffer(r["weights"], np.float64) for r in sums) / sum(r["n"] for r in sums)
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return Network(*[w.reshape(s).astype(np.float32) for w, s in zip(np.split(mean, cuts), shapes)])


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The tokens that occur most often, as many as FREQUENT allows; all have higher counts than those left out."""
    level = F.floor(16 * F.log2("n"))  # under a thousand levels at any corpus size
    least, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["level"]
    return counts.filter(level >= F.lit(least)) if least is not None else counts.limit(0)


def fit_likelihood(docs: DataFrame, text: str = "text") -> LikelihoodModel:
    """Count the tokens of all documents and train the network on them.

    Null and empty texts add nothing. Copies of a text count each, so they make each other likelier.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _steps(batches, text):
            codes, at, n = np.unique(found.codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(found.groups[at]), pa.array(n)], ["code", "group", "n"])

    counted = docs.select(text).mapInArrow(count, "code bigint, group bigint, n bigint")
    counts = stored(counted.groupBy("code").agg(F.first("group").alias("group"), F.sum("n").alias("n")))
    top = _most_frequent(counts).toPandas().sort_values(["n", "code"], ascending=[False, True], ignore_index=True)
    order = np.argsort(top["code"].to_numpy(np.int64))
    frequent = Frequent(top["code"].to_numpy(np.int64)[order], order.astype(np.int32), top["n"].to_numpy(np.int64)[order])
    # Each class's tokens, counted once more than they occur, and one place for all that never did.
    sizes = np.ones(CLASSES)
    for row in counts.groupBy("group").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sizes[ANSWERS + row["group"] // 4] += row["n"]
    own = top.iloc[:ANSWERS]
    np.subtract.at(sizes, ANSWERS + own["group"].to_numpy(int) // 4, own["n"].to_numpy(float) + 1)
    sizes[: len(own)] = own["n"].to_numpy(float) + 1
    network, before = _new_network(sizes / sizes.sum()), 0.0
    share = hash_share(F.col(text), "rounds")
    for until in ROUNDS:
        network = _averaged(docs.filter((share >= before) & (share < until)), text, network, frequent)
        before = until
    return LikelihoodModel(docs, counts.select("code", "n"), frequent, np.log(sizes), network)


def score_likelihood(docs: DataFrame, model: LikelihoodModel, text: str = "text") -> DataFrame:
    """Replace the text by ``n_signs`` (characters), ``n_tokens``, ``log_likelihood`` (summed over all tokens) and ``mean_log_likelihood`` (per token).

    For the DataFrame that the model was fitted on, a text's own tokens are left
    out of the counts, so that it cannot vouch for itself. Texts without tokens,
    such as null and empty ones, have the sum 0 and a null mean. Columns of these names are replaced; all others stay. Tokens that the
    corpus does not hold share one place in their class.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.sizes, model.network))
    added = {"n_signs": "bigint", "n_tokens": "bigint", "log_likelihood": "double", "_rare": "array<struct<code: bigint, times: bigint>>"}
    kept = [f for f in docs.schema if f.name not in {text, *added, "mean_log_likelihood"}]
    columns, own = [f.name for f in kept], docs is model.docs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, sizes, network = shared.value
        for batch, found in _steps(batches, text):
            n = len(found.lengths)
            (rank, counts), times = _ranked(found, frequent), repeats(found)
            classes = _class(rank, found.groups)
            rare = rank < 0
            chances = class_chances(network, windows(found, rank), classes) - sizes[classes]
            chances += np.where(rare, 0, np.log1p(counts - own * np.where(rare, 0, times)))
            ends = np.append(0, np.cumsum(np.bincount(found.owner[rare], minlength=n)))
            looked_up = pa.StructArray.from_arrays([found.codes[rare], times[rare]], ["code", "times"])
            new = [found.lengths, np.bincount(found.owner, minlength=n), np.bincount(found.owner, weights=chances, minlength=n),
                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), looked_up)]
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, *[x if isinstance(x, pa.Array) else pa.array(x) for x in new]], [*columns, *added])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{k} {v}" for k, v in added.items()])
    scored = stored(docs.select(*columns, text).mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()))
    others = F.col("n") - (F.col("times") if own else F.lit(0))
    shared = model.counts.filter(F.col("n") > int(own))  # a token that no other text holds adds log(1), so it goes no further
    rare = scored.select("_row", F.inline("_rare")).join(shared, "code").filter(others > 0)
    rare = rare.groupBy("_row").agg(F.sum(F.log1p(others)).alias("_logs"))
    whole = scored.join(rare, "_row", "left").withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("_logs", F.lit(0.0)))
    return whole.drop("_row", "_rare", "_logs").withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))
