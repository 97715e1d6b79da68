"""Quality rules: one table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import without_clashes, words

#: Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in is it that for on with as was are be this by an at from "
    "der die das und ist nicht ein eine mit von zu für auf den im sich "
    "le la les et des est un une pour dans que sur par avec du en "
    "el los las y del se por con para una como más no su al de"
).split()

#: Rule, measure in SQL, least and greatest value that passes (None: no bound).
RULES = (
    ("word_count", "n_words", 50, None),
    ("repeated_words", "100 * n_repeat_words / n_words", None, 50),
    ("mean_word_length", "word_chars / n_words", 2, 20),
    ("symbols_per_word", "n_symbols / n_words", None, 0.5),
    # The list has no words of other scripts: texts mostly written in them pass.
    ("stop_word_share", "if(2 * n_other_letters > word_chars, n_words, n_stop_words) / n_words", 0.01, None),
    ("duplicate_line_share", "n_dup_lines / n_lines", None, 0.5),
)

#: Rules that are part of the base verdict.
BASE_RULES = ("word_count", "repeated_words")


def _windows(codes: Column) -> Column:
    """A code for every three-word window, in order."""
    firsts = F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 2, F.lit(0)))
    return F.transform(firsts, lambda code, i: F.xxhash64(code, F.get(codes, i + 1), F.get(codes, i + 2)))


def _grouped(windows: Column) -> Column:
    """(code, position) of every window, equal codes side by side; nothing for texts that repeat none."""
    pairs = F.transform(windows, lambda code, i: F.struct(code.alias("code"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(pairs)).otherwise(F.array())


def _repeated(windows: Column) -> Column:
    """Positions, in order, of the windows that have an equal one beside them."""
    same = lambda window, i: F.coalesce(F.get(windows, i)["code"] == window["code"], F.lit(False))
    twice = F.filter(windows, lambda window, i: same(window, i + 1) | ((i > 0) & same(window, F.greatest(i - 1, F.lit(0)))))
    return F.sort_array(F.transform(twice, lambda window: window["at"]))


def _covered(places: Column) -> Column:
    """How many words lie in three-word windows that start at these positions."""
    own = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    Added: n_words, word_chars (code points in words), n_symbols, n_lines
    (lines with a word), n_dup_lines (those equal to an earlier one),
    n_repeat_words (words in three-word windows found twice or more),
    n_stop_words (in any case) and n_other_letters (not Latin ones). Columns of these names are replaced.
    """
    docs, text, own_names = without_clashes(docs, text)
    body = F.coalesce(F.col(text), F.lit(""))
    steps = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_other_letters": F.length(F.regexp_replace(body, r"[\p{IsLatin}\P{L}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    steps = steps.withColumns({
        "_codes": F.transform("_words", lambda word: F.xxhash64(word)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    steps = steps.withColumn("_windows", _windows(F.col("_codes"))).drop("_codes")
    steps = steps.withColumn("_groups", _grouped(F.col("_windows"))).drop("_windows")
    steps = steps.withColumn("_places", _repeated(F.col("_groups"))).drop("_groups")
    return steps.withColumn("n_repeat_words", _covered(F.col("_places"))).drop("_places").withColumnsRenamed(own_names)


def _passes(measure: str, least: float | None, most: float | None) -> Column:
    value = F.expr(f"try_divide(({measure.split(' / ')[0]}), {measure.split(' / ')[1]})") if " / " in measure else F.expr(measure)
    bounds = [value >= least] if least is not None else []
    bounds += [value <= most] if most is not None else []
    return F.coalesce(*[bounds[0] if len(bounds) == 1 else bounds[0] & bounds[1]], F.lit(False))


def quality_rules(docs: DataFrame, rules: tuple = RULES, base: tuple = BASE_RULES, text: str = "text") -> DataFrame:
    """Judge every document by a table of thresholds.

    Adds the measures of ``text_measures``, ``failed_rules`` (names of failed
    rules, in the table's order), ``base_failed`` (a base rule failed) and
    ``kept`` (no rule failed). A measure that divides by zero fails its rule,
    so texts that are null, empty or blank are never kept.
    """
    measured = text_measures(docs, text)
    verdicts = [F.when(~_passes(*rule[1:]), F.lit(rule[0])) for rule in rules]
    judged = measured.withColumn("failed_rules", F.array_compact(F.array(*verdicts)))
    # The random number, always under 1, keeps Spark from moving a later filter
    # on the verdict below the measures, where it would compute them again and again.
    return judged.withColumns({
        "base_failed": F.arrays_overlap("failed_rules", F.array(*map(F.lit, base))),
        "kept": (F.size("failed_rules") == 0) & (F.rand(0) < 1),
    })
