"""Item counts, support thresholds and the ranked frequent-item list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validate_support(min_support: float) -> float:
    """Reject a relative support outside (0, 1]."""
    s = float(min_support)
    if not (0.0 < s <= 1.0) or math.isnan(s):
        raise ValueError(f"min_support must lie in (0, 1], got {min_support!r}")
    return s


def validate_max_len(max_len: int | None) -> int | None:
    if max_len is None:
        return None
    if int(max_len) < 1:
        raise ValueError(f"max_len must be at least 1, got {max_len!r}")
    return int(max_len)


def min_count_for(min_support: float, num_baskets: int) -> int:
    """Absolute threshold ``ceil(s * N)`` in double arithmetic, so that
    ``0.07 * 100`` gives 8.  No baskets give 0."""
    s = validate_support(min_support)
    if num_baskets <= 0:
        return 0
    return int(math.ceil(s * float(num_baskets)))


def min_count_column(min_support: float, num_baskets) -> F.Column:
    """``ceil(s * N)`` as a column, for per-group basket counts."""
    s = validate_support(min_support)
    n = F.col(num_baskets) if isinstance(num_baskets, str) else num_baskets
    return F.when(n <= 0, F.lit(0).cast("bigint")).otherwise(
        F.ceil(F.lit(s).cast("double") * n.cast("double")).cast("bigint")
    )


def count_baskets(baskets: DataFrame, weight_col: str | None = None) -> int:
    """Number of baskets (or total weight), empty baskets included."""
    if weight_col is None:
        return baskets.count()
    total = baskets.agg(F.sum(F.col(weight_col).cast("bigint"))).first()[0]
    return int(total or 0)


def support_threshold(
    baskets: DataFrame,
    min_support: float,
    num_baskets: int | None = None,
    weight_col: str | None = None,
) -> tuple[int, int]:
    """Resolve a relative support into ``(num_baskets, min_count)``.

    The basket count is taken before any pruning; a declared count replaces
    it, as a caller who knows the full data set size may want.
    """
    validate_support(min_support)
    n = count_baskets(baskets, weight_col) if num_baskets is None else int(num_baskets)
    return n, min_count_for(min_support, n)


def item_counts(
    baskets: DataFrame,
    items_col: str = "items",
    weight_col: str | None = None,
    occurrences: bool = False,
) -> DataFrame:
    """Baskets per item, or summed weights, or raw token occurrences.

    With ``occurrences=True`` the items column is expected to keep repeated
    tokens and every occurrence counts.  Otherwise each basket counts once per
    item.  Partial aggregation keeps a hot item from overloading one task.
    """
    items = F.col(items_col) if occurrences else F.array_distinct(F.col(items_col))
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    return (
        baskets.select(F.explode(items).alias("item"), w.alias("_w"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("_w").alias("support"))
    )


def frequent_items(counts: DataFrame, min_count: int, count_col: str = "support") -> DataFrame:
    """Items whose count reaches the threshold (inclusive)."""
    return counts.where(F.col(count_col) >= F.lit(int(min_count)))


def rank_items(frequent: DataFrame, count_col: str = "support") -> DataFrame:
    """Number frequent items 1.. by count descending, then item ascending.

    The ranking window runs over the frequent items only, whose number is at
    most the total item occurrences divided by the threshold.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col("item").asc())
    return frequent.withColumn("rank", F.row_number().over(w).cast("int"))
