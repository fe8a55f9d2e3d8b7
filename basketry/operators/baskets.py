"""Building baskets and reshaping them for mining.

A basket is an ``array<string>`` of distinct, non-null items.  Order rows are
grouped per basket id in one shuffle; basket text is tokenised in place
without a shuffle.  The rank-ordered forms (``order_by_rank`` and the
operators after it) are the tabular counterparts of an FP-tree: compressed
baskets are its paths and the conditional pattern base is what each item's
subtree holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import (
    empty_strings,
    clean_item,
    distinct_tokens,
    line_tokens,
    sort_items,
)
from basketry.runtime import broadcast_if_small


def baskets_from_rows(df: DataFrame, id_col: str, item_col: str) -> DataFrame:
    """One basket per id from a long ``(id, item)`` table.

    Items are trimmed of surrounding spaces; null and empty values are
    dropped, so an id whose items are all null keeps an empty basket.  The
    set collection is partially aggregated before the shuffle, which absorbs
    re-sent rows and repeated lines on the map side.
    """
    return df.groupBy(id_col).agg(
        sort_items(F.collect_set(clean_item(item_col))).alias("items")
    )


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """Order rows to one basket per ``tid`` with its header facts.

    Columns: tid, items (distinct trimmed items, sorted by UTF-8 bytes),
    n_lines (distinct line numbers), basket_ts (earliest scan time),
    arrival (earliest warehouse arrival) and store (store of the first line).
    """
    return order_lines.groupBy("tid").agg(
        sort_items(F.collect_set(clean_item("item"))).alias("items"),
        F.count_distinct("line_no").cast("int").alias("n_lines"),
        F.min("ts").alias("basket_ts"),
        F.min("ingested_at").alias("arrival"),
        # rows sharing the first line number are told apart by their times, then by store
        F.min(
            F.when(F.col("line_no").isNotNull(), F.struct("line_no", "ts", "ingested_at", "store"))
        )["store"].alias("store"),
    )


def baskets_from_text(df: DataFrame, text_col: str, distinct: bool = True) -> DataFrame:
    """Tokenise a text column into a basket column ``items``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed.  ``distinct=False`` keeps repeated tokens, as a raw token count
    needs.  A null or blank line gives an empty basket.
    """
    tokens = distinct_tokens(text_col) if distinct else line_tokens(text_col)
    return df.withColumn("items", tokens)


def first_loads(basket_lines: DataFrame) -> DataFrame:
    """Keep the first load of every ``(source_file, line_no)``.

    Files delivered twice come back with new line ids; the row with the
    smallest ``line_id`` wins.  ``min`` over a struct is partially aggregated,
    so the shuffle carries at most one row per key and map task.
    """
    first = F.min(F.struct("line_id", "line", "loaded_at")).alias("first")
    return basket_lines.groupBy("source_file", "line_no").agg(first).select(
        F.col("first.line_id").alias("line_id"),
        "source_file",
        "line_no",
        F.col("first.line").alias("line"),
        F.col("first.loaded_at").alias("loaded_at"),
    )


def line_baskets(basket_lines: DataFrame) -> DataFrame:
    """Baskets of the text feed: first load of each file line, tokenised.

    Columns: basket_id (the kept line_id), source_file, line_no, items
    (distinct tokens in first-appearance order), n_tokens, loaded_at, day
    (the ``YYYY-MM-DD`` folder of the file, null when the path has none).
    """
    first = first_loads(basket_lines)
    tokens = line_tokens("line")
    return first.select(
        F.col("line_id").alias("basket_id"),
        "source_file",
        "line_no",
        F.array_distinct(tokens).alias("items"),
        F.size(tokens).cast("int").alias("n_tokens"),
        "loaded_at",
        feed_day("source_file").alias("day"),
    )


def feed_day(path_col: str):
    """The business day of a feed file: its ``YYYY-MM-DD`` folder."""
    folder = F.regexp_extract(F.col(path_col), r"(^|/)(\d{4}-\d{2}-\d{2})/", 2)
    return F.try_to_date(F.when(folder != "", folder), "yyyy-MM-dd")


def order_by_rank(
    baskets: DataFrame,
    ranked_items: DataFrame,
    num_ranked: int,
    id_col: str = "tid",
    items_col: str = "items",
) -> DataFrame:
    """Keep the frequent items of each basket, in rank order.

    ``ranked_items`` is ``(item, rank)``; baskets left without a frequent item
    disappear.  The ranks are joined after an explode; they are broadcast
    when ``num_ranked`` is under the broadcast limit and shuffled otherwise.
    """
    ranks = broadcast_if_small(ranked_items.select("item", "rank"), num_ranked)
    exploded = baskets.select(id_col, F.explode(items_col).alias("item"))
    ordered = F.array_sort(F.collect_list(F.struct("rank", "item")))
    return (
        exploded.join(ranks, "item")
        .groupBy(id_col)
        .agg(ordered.alias("_ranked"))
        .select(id_col, F.col("_ranked.item").alias("items"))
    )


def compress_baskets(
    baskets: DataFrame, items_col: str = "items", weight_col: str | None = None
) -> DataFrame:
    """Collapse identical baskets into one row with a ``weight``.

    Applied to rank-ordered baskets this is the path table of an FP-tree.
    Weights add up when the input is already weighted.
    """
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    return baskets.groupBy(F.col(items_col).alias("items")).agg(F.sum(w).alias("weight"))


def project_baskets(ordered: DataFrame, id_col: str = "tid") -> DataFrame:
    """For each item of a rank-ordered basket, the prefix ending at it.

    The rows for one item form its projected database: what the item's
    conditional mining needs to see.
    """
    return ordered.select(id_col, F.posexplode("items").alias("pos", "item"), "items").select(
        id_col, "item", F.slice("items", F.lit(1), F.col("pos") + 1).alias("prefix")
    )


def conditional_baskets(projected: DataFrame) -> DataFrame:
    """The conditional pattern base: for every item, each distinct non-empty
    set of better-ranked items bought with it and how many baskets gave it."""
    context = F.slice("prefix", F.lit(1), F.size("prefix") - 1)
    return (
        projected.select("item", context.alias("context"))
        .where(F.size("context") > 0)
        .groupBy("item", "context")
        .agg(F.count("*").cast("bigint").alias("weight"))
    )


def conditional_item_counts(conditional: DataFrame, min_count: int) -> DataFrame:
    """Frequent co-items per item from its conditional pattern base.

    Summing the weights of the contexts holding ``co_item`` gives the number
    of baskets holding both items, so this lists every frequent pair once,
    with the better-ranked item as ``co_item``.
    """
    return (
        conditional.select("item", F.explode("context").alias("co_item"), "weight")
        .groupBy("item", "co_item")
        .agg(F.sum("weight").alias("support"))
        .where(F.col("support") >= F.lit(min_count))
    )


def weighted_rows(df: DataFrame, items_col: str = "items", weight_col: str = "weight") -> DataFrame:
    """Split collapsed baskets into usable rows and rows to report.

    A row is usable when its weight is at least 1.  Its basket is the distinct
    non-null elements of the array; a null array is an empty basket.
    Returns ``(usable, unusable)``.
    """
    items = F.array_distinct(F.array_compact(F.coalesce(F.col(items_col), empty_strings())))
    usable = df.where(F.col(weight_col) >= 1).withColumn(items_col, items)
    unusable = df.where(F.col(weight_col).isNull() | (F.col(weight_col) < 1))
    return usable, unusable
