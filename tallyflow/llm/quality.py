"""Text quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
              "das", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu", "für", "auf",
              "au", "dans", "de", "des", "du", "elle", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
              "con", "del", "el", "las", "lo", "los", "no", "por", "se", "su", "una", "y")
#: (ratio, least, most): a text passes if every ratio lies within its limits; None leaves a side open.
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(starts: Column, width: int) -> Column:
    """Number of places covered by windows of this width at ascending starts."""
    zero = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    step = lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(width), x - a["last"])).alias("n"))
    return F.aggregate(starts, zero, step, lambda a: a["n"])


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words that lie in windows of ``width`` words found more than once in the array, first ones included."""
    def of(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

        def count(h: Column) -> Column:
            ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
            same = lambda s, i, j: F.coalesce(F.get(s, j)["h"] == F.get(s, i)["h"], F.lit(False))
            # F.get gives null, thus no match, before the first place and after the last.
            starts = lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: same(s, i, i - 1) | same(s, i, i + 1)), lambda x: x["i"]))
            return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(_let(ordered, starts), width))

        return F.when(F.size(w) < width, 0).otherwise(_let(windows, count))

    return _let(words, of)


def quality_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules are made of: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_stop_words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.trim(x, F.lit(BLANK))) > 0)
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("stop"), repeated_words(w).alias("again")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    # Arrays of one struct stay arrays until after this projection, so that no later column computes them again.
    found = docs.select("*", F.inline(F.array(F.struct(
        of_words.alias("_w"), of_lines.alias("_l"),
        F.length(F.translate(whole, BLANK, "")).alias("_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).alias("_symbols")))))
    counts = {"n_words": "_w.n", "word_chars": "_chars", "n_symbols": "_symbols", "n_lines": "_l.n", "n_dup_lines": "_l.again",
              "n_repeat_words": "_w.again", "n_stop_words": "_w.stop"}
    return found.select(*[F.col(c) for c in docs.columns if c not in counts], *[F.col(c).cast("long").alias(n) for n, c in counts.items()])


def passes(rules: tuple[tuple[str, float | None, float | None], ...] = RULES) -> Column:
    """The rules as one condition on the measures; a text without words passes none."""
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    ratios = {"mean_word_length": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"), "stop_word_share": per_word("n_stop_words"),
              "repeated_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")), "repeated_word_share": per_word("n_repeat_words"), "words": F.col("n_words")}
    limits = [ratios[r] >= low for r, low, _ in rules if low is not None] + [ratios[r] <= high for r, _, high in rules if high is not None]
    return F.coalesce(reduce(lambda a, b: a & b, limits), F.lit(False))


def judge(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: int = 50,
          rules: tuple[tuple[str, float | None, float | None], ...] = RULES) -> DataFrame:
    """The measures of every text, ``base_failed`` and ``kept``.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated``
    percent of them in repeated three-word windows.  kept: not failed, and
    within all ``rules``.  Null and blank texts have no words and fail; columns
    of the input named like a measure are replaced.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return quality_measures(docs, text).withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))
