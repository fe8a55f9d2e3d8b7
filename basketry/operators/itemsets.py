"""Operations on itemset tables ``(items, support)``: canonical order, size
caps, sorting, merging result shards, the per-item index and condensed
representations (closed and maximal itemsets)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.items import validate_max_len
from basketry.operators.ordering import number_within
from basketry.runtime import broadcast_if_small, materialize


def canonicalize_itemsets(df: DataFrame, items_col: str = "items") -> DataFrame:
    """Sort each itemset's items by UTF-8 bytes (``"10"`` before ``"2"``) so
    equal sets compare equal; ``reordered`` tells whether the order changed.
    Repeated items are kept."""
    sorted_items = F.array_sort(F.col(items_col))
    return df.withColumn("reordered", sorted_items != F.col(items_col)).withColumn(
        items_col, sorted_items
    )


def limit_itemset_size(df: DataFrame, max_len: int, items_col: str = "items") -> DataFrame:
    """Keep itemsets of at most ``max_len`` items; ``max_len`` below 1 is an error."""
    max_len = validate_max_len(max_len)
    return df.where(F.size(items_col) <= max_len)


def sort_itemsets(df: DataFrame, group_cols=(), name: str = "position") -> DataFrame:
    """Number itemsets by support descending, then items ascending
    (element-wise by UTF-8 bytes, a shorter prefix first)."""
    return number_within(df, list(group_cols), [F.col("support").desc(), F.col("items").asc()], name)


def merge_itemsets(*frames: DataFrame, group_cols=()) -> DataFrame:
    """One row per itemset with the largest support seen.

    Merging removes repeats and partial counts of the same itemset; it never
    adds counts up.  Items are sorted first so any written order matches.
    """
    keys = list(group_cols)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return (
        union.select(*keys, F.array_sort("items").alias("items"), F.col("support").cast("bigint"))
        .groupBy(*keys, "items")
        .agg(F.max("support").alias("support"))
    )


def item_index(itemsets: DataFrame, group_cols=()) -> DataFrame:
    """Inverted index: for every item, each itemset containing it, numbered
    by support descending then items ascending, without truncation."""
    keys = list(group_cols)
    exploded = itemsets.select(
        *keys, F.explode(F.array_distinct("items")).alias("item"), "items", "support"
    )
    return number_within(
        exploded, [*keys, "item"], [F.col("support").desc(), F.col("items").asc()], "position"
    ).withColumn("position", F.col("position").cast("int"))


def _drop_each(items: str) -> Column:
    """The subsets of an array with one position removed."""
    n = F.size(items)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.concat(F.slice(items, 1, i), F.slice(items, i + 2, n)),
    )


def immediate_subsets(itemsets: DataFrame, group_cols=()) -> DataFrame:
    """``(group, items, support, subset)`` for every itemset of two or more
    items and each subset one item smaller."""
    keys = list(group_cols)
    return (
        itemsets.where(F.size("items") >= 2)
        .select(*keys, "items", "support", F.explode(_drop_each("items")).alias("subset"))
        .dropDuplicates([*keys, "items", "subset"])
    )


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets contained in no larger frequent itemset.

    The input must be closed under subsets; then it suffices to rule out the
    itemsets that are an immediate subset of another one.
    """
    covered = immediate_subsets(frequent).select(F.col("subset").alias("items")).distinct()
    return frequent.join(covered, "items", "left_anti")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets whose every proper superset has smaller support.

    If some superset has equal support, so has an immediate superset lying
    between them, and that superset is frequent.  So an itemset is dropped
    exactly when an immediate superset shares its support.
    """
    equal = (
        immediate_subsets(frequent)
        .select(F.col("subset").alias("items"), F.col("support").alias("_sup"))
        .distinct()
    )
    absorbed = frequent.join(equal, "items").where(F.col("_sup") == F.col("support")).select("items")
    return frequent.join(absorbed.distinct(), "items", "left_anti")


def subset_violations(itemsets: DataFrame, group_cols=()) -> DataFrame:
    """Check that a result is closed under subsets with monotone supports.

    For every itemset ``X`` of two or more items and each ``Y`` one item
    smaller: ``missing`` when ``Y`` is absent, ``lower`` when its support is
    below ``X``'s.
    """
    keys = list(group_cols)
    subs = immediate_subsets(itemsets, keys)
    known = itemsets.select(*keys, F.col("items").alias("subset"), F.col("support").alias("subset_support"))
    joined = subs.join(known, [*keys, "subset"], "left")
    kind = F.when(F.col("subset_support").isNull(), F.lit("missing")).when(
        F.col("subset_support") < F.col("support"), F.lit("lower")
    )
    return joined.select(
        *keys, "items", "subset", kind.alias("kind"), "support", "subset_support"
    ).where(F.col("kind").isNotNull())


def attach_supports(df: DataFrame, itemsets: DataFrame, on: str, alias: str, n_itemsets: int) -> DataFrame:
    """Look up the support of the itemset in column ``on``."""
    lookup = broadcast_if_small(
        itemsets.select(F.col("items").alias(on), F.col("support").alias(alias)), n_itemsets
    )
    return df.join(lookup, on)


def materialized_count(df: DataFrame) -> tuple[DataFrame, int]:
    stored = materialize(df)
    return stored, stored.count()
