"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

The longer word of a pair (or the first in order, if they are equally long) gives
two disjoint chunks, the other word all pieces that could equal such a chunk
within a shift of one. One edit hits one chunk at most, so a pair shares the
other. Chunks of short words are shared by very many words. The chunk that may
hold the edit is therefore halved once more, and the half that survives joins
the key. Only words with equal keys are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

#: Longest run of one letter kind that counts as a word: Latin letters, with A-Z lower-cased.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]{%d,}"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 7) -> DataFrame:
    """One row (key, word) for every word of at least ``least_length`` letters; texts that are null have none."""
    found = F.regexp_extract_all(text, F.lit(WORD_PATTERN % least_length), F.lit(0))
    return docs.select(key, F.explode(found).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def _keys(length: Column, longer: int) -> Column:
    """Four keys of ``word`` as a partner of words with ``length`` letters, ``longer`` more than it has.

    Each leaves out one quarter of the longer word, where the edit may be.
    """
    cut = [F.lit(0), F.floor(length / 4), F.floor(length / 2), F.floor(length * 3 / 4), length]
    holes = zip(cut[:-1], cut[1:])
    rest = lambda a, b: F.concat(F.substring("word", F.lit(1), a.cast("int")), F.lit(" "), F.substring("word", (b - longer + 1).cast("int"), length.cast("int")))
    return F.array(*[F.xxhash64(length, F.lit(k), rest(a, b)) for k, (a, b) in enumerate(holes)])


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words (word, n, other, other_n) that one edit tells apart, each pair in both directions.

    ``counts`` has distinct words of at least 4 letters and their frequency n.
    """
    length = F.char_length("word")
    chunks = counts.select("word", "n", F.explode(_keys(length, 0)).alias("key"))
    grams = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(_keys(length, 0), _keys(length + 1, 1))).alias("key"))
    ordered = (F.char_length("word") > F.char_length("other")) | (F.col("word") < F.col("other"))
    pairs = chunks.join(grams, (chunks["key"] == grams["key"]) & ordered & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_spellings(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Map each frequent word to the far more frequent one that it is probably a variant of.

    Takes one row per occurrence. Returns, for each distinct word of at least
    ``least_length`` letters and ``least_count`` occurrences: word, n, n_near
    (words one edit away), form (the most frequent of those, the first in
    code-point order if they tie, where it occurs at least ``ratio`` times as
    often as the word, else null), form_n, and root (where forms lead to in the
    end; the word itself without a form). Null words are left out.
    """
    counts = words.select(F.col(word).alias("word")).filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.filter(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    known = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")))
    steps = known.filter("form is not null").select("word", F.col("form").alias("root"))
    top = counts.agg(F.max("n")).first()[0] or 1
    # A form is ``ratio`` times as frequent, so chains are short; each round doubles the steps taken.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(top, ratio)))) if ratio > 1 else 0):
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stored(steps.join(beyond, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return known.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
