"""Tokenising and cleaning of item codes.

Items are opaque, case-sensitive strings compared by their UTF-8 bytes, which
is Spark's native string order: ``"10"`` sorts before ``"2"`` and upper case
before lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item separators in basket text: space, tab, line feed, carriage return and
# form feed.  Vertical tab and no-break space are ordinary token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(line) -> Column:
    """All tokens of a text line in order, repeats kept; empty for null."""
    return F.coalesce(
        F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0), empty_strings()
    )


def distinct_tokens(line) -> Column:
    """Distinct tokens of a line in first-appearance order; empty for null."""
    return F.array_distinct(line_tokens(line))


def clean_item(item) -> Column:
    """An item value with surrounding spaces removed; null when empty."""
    trimmed = F.trim(_col(item))
    return F.when(trimmed != "", trimmed)


def sort_items(items) -> Column:
    """Sort an item array ascending by UTF-8 bytes."""
    return F.array_sort(_col(items))


def bracket_text(items, support) -> Column:
    """The result-file line ``[a, b] : <TAB>N`` of one itemset."""
    return F.concat(
        F.lit("["), F.array_join(_col(items), ", "), F.lit("] : \t"), _col(support).cast("string")
    )


def has_whitespace(item) -> Column:
    """Whether an item holds one of the separators of basket text."""
    return _col(item).rlike(r"[ \t\n\r\f]")
