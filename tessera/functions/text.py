"""Splitting text into words and hashtags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space (space, tab, newline, carriage return, form feed, vertical tab) separate words.
WHITESPACE_RUN = r"\s+"


def words(col: Column | str, delimiters: str = WHITESPACE_RUN) -> Column:
    """Array of the non-empty tokens of ``col`` split on ``delimiters``; null text gives []."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), delimiters)
    return F.filter(parts, lambda w: w != F.lit(""))


def hashtags(col: Column | str) -> Column:
    """Array of the words that start with '#' and have at least one more character."""
    return F.filter(words(col), lambda w: w.startswith("#") & (F.length(w) > 1))
