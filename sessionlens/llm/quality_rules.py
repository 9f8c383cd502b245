"""Quality rules over text statistics, compiled into one projection.

The statistics and the verdict are built-in column functions evaluated inside
each row; no row meets another and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was be this are by from at "
    "le la les de des du un une et est en que qui dans pour sur pas au avec par "
    "der die das und ist nicht von zu mit den dem ein eine im auf sich auch "
    "el los las y del se una por con para no su al lo como"
).split()


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``low <= ratio <= high``; the ratio is SQL over the statistics."""

    name: str
    ratio: str
    low: float = float("-inf")
    high: float = float("inf")


#: Statistics usable in ratios.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

THRESHOLDS = (
    Threshold("mean_word_length", "word_chars / n_words", 2, 15),
    Threshold("symbols_per_word", "n_symbols / n_words", high=0.1),
    Threshold("stop_word_share", "n_stop_words / n_words", low=0.02),
    Threshold("repeated_line_share", "n_dup_lines / n_lines", high=0.6),
)


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


#: Each three-word window as 40 bits of its hash and 24 bits of its place, sorted.
_WINDOWS = """sort_array(transform(__words, (w, i) ->
    (xxhash64(w, get(__words, i + 1), get(__words, i + 2)) & -16777216L) | (i & 16777215L)))"""

#: Places of windows whose neighbour in that order has the same bits, and all places of texts too long for 24 bits.
_LIKELY = """CASE WHEN n_words > 16777216 THEN sequence(0, int(n_words) - 1) ELSE
    transform(filter(__windows, (x, i) -> coalesce(
        shiftright(x, 24) = shiftright(get(__windows, i - 1), 24), false) OR coalesce(
        shiftright(x, 24) = shiftright(get(__windows, i + 1), 24), false)), x -> int(x & 16777215L)) END"""

#: The likely ones by their full hash.  The last two places start no window.
_EXACT = """array_sort(transform(filter(__likely, i -> i < n_words - 2), i ->
    struct(xxhash64(__words[i], __words[i + 1], __words[i + 2]) AS h, i AS i)))"""

_REPEAT_WORDS = """size(array_distinct(flatten(transform(filter(__exact, (x, i) ->
    coalesce(x.h = get(__exact, i - 1).h, false) OR coalesce(x.h = get(__exact, i + 1).h, false)),
    x -> array(x.i, x.i + 1, x.i + 2)))))"""


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the statistics as added columns; a null text counts as empty."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = lambda c: F.size(c).cast("long")
    rows = docs.withColumn("__words", words_of(text))
    rows = rows.withColumn("__lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")))
    rows = rows.withColumns(
        {
            "n_words": size("__words"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": size("__lines"),
            "n_dup_lines": size("__lines") - size(F.array_distinct("__lines")),
            "n_stop_words": size(F.filter("__words", lambda w: F.lower(w).isin(STOP_WORDS))),
        }
    )
    # words inside windows that occur twice: by sorting, so that long texts need no comparison of all pairs
    for name, made in (("__windows", _WINDOWS), ("__likely", _LIKELY), ("__exact", _EXACT)):
        rows = rows.withColumn(name, F.expr(made))
    rows = rows.withColumn("n_repeat_words", F.expr(_REPEAT_WORDS).cast("long"))
    kept = [f"`{c}`" for c in docs.columns if c not in STATISTICS]
    # a generator keeps later filters from being moved, and the work repeated, below this point
    return rows.select(*kept, F.inline(F.array(F.struct(*STATISTICS))))


def quality_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, text_col: str = "text") -> DataFrame:
    """``docs`` with statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base rules with fewer than 50 words or when more than half
    of its words stand in repeated three-word windows.  It is kept when it passes
    those and every threshold.  Null and empty texts have zero statistics and
    fail.  Columns of ``docs`` with the names of results are replaced.
    """
    rows = text_statistics(docs, text_col)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    broken = []
    for rule in thresholds:
        ratio = F.try_divide(*(F.expr(side).cast("double") for side in rule.ratio.split(" / ")))
        broken.append(F.when(~F.coalesce(ratio.between(rule.low, rule.high), F.lit(False)), F.lit(rule.name)))
    rows = rows.withColumns({"base_failed": failed, "failed_rules": F.array_compact(F.array(*broken))})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
