"""Column expressions shared by the operators."""

from basketry.functions.text import (
    TOKEN_PATTERN,
    clean_item,
    distinct_tokens,
    line_tokens,
    sort_items,
)
from basketry.functions.time import day_of, hour_start, week_start

__all__ = [
    "TOKEN_PATTERN",
    "clean_item",
    "distinct_tokens",
    "line_tokens",
    "sort_items",
    "day_of",
    "hour_start",
    "week_start",
]
