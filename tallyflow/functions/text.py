"""Tokenizers over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace: space, tab, line feed, carriage return, form feed
# and vertical tab.  Java's \s matches exactly this set; other Unicode spaces
# stay inside tokens.
ASCII_WHITESPACE = r"\s+"

# Characters deleted from each token by the cleaned word count.
PUNCTUATION = "(),.:;'?!"

# Stop words dropped by the cleaned word count.
STOP_WORDS = ("in", "on", "to", "a", "an", "the", "are", "were", "is", "was", "some", "any")


def as_column(col: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(col) if isinstance(col, str) else col


def tokens(col: str | Column, pattern: str = ASCII_WHITESPACE) -> Column:
    """Array of the non-empty pieces of ``col`` split on ``pattern``; NULL stays NULL."""
    return F.filter(F.split(as_column(col), pattern), lambda t: t != F.lit(""))


def delete_chars(col: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(as_column(col), chars, "")


def code_point_length(col: str | Column) -> Column:
    """Number of Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(as_column(col))
