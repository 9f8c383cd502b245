"""Regular-expression tests with POSIX-style anchors on Spark's Java engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def end_anchored(pattern: str) -> str:
    """A Java regex that matches like ``pattern`` read as a POSIX-style regex.

    Java's ``$`` also matches before a final new line and its ``.`` excludes
    other line terminators too; here ``$`` outside a character class becomes
    ``\\z`` (end of text) and ``(?d)`` leaves only the new line special.
    """
    out, in_class, escaped = [], False, False
    for ch in pattern:
        if escaped:
            out.append(ch)
            escaped = False
        elif ch == "\\":
            out.append(ch)
            escaped = True
        elif in_class:
            in_class = ch != "]"
            out.append(ch)
        elif ch == "[":
            in_class = True
            out.append(ch)
        elif ch == "$":
            out.append("\\z")
        else:
            out.append(ch)
    return "(?d)" + "".join(out)


# An escaped character, a character class or any other single character.
_PATTERN_PARTS = r"(?s)\\.|\[(?:\\.|[^\]\\])*\]|."


def end_anchored_column(pattern: Column) -> Column:
    """:func:`end_anchored` for patterns held in a column."""
    parts = F.regexp_extract_all(pattern, F.lit(_PATTERN_PARTS), F.lit(0))
    anchored = F.transform(parts, lambda part: F.when(part == "$", F.lit(r"\z")).otherwise(part))
    return F.concat(F.lit("(?d)"), F.array_join(anchored, ""))


def matches(s, pattern) -> Column:
    """Unanchored regex test of ``s``; ``pattern`` is a literal string or a column.

    ``$`` means the very end of the text and ``.`` excludes only a new line.
    NULL input or pattern gives NULL.
    """
    value = F.col(s) if isinstance(s, str) else s
    if isinstance(pattern, str):
        return value.rlike(end_anchored(pattern))
    return F.regexp_like(value, end_anchored_column(pattern))
