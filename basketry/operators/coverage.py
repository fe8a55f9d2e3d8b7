"""Choosing itemsets that together reach as many baskets as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import materialize


def contained_itemsets(baskets: DataFrame, itemsets: DataFrame, id_col: str, max_len: int) -> DataFrame:
    """``id_col, itemset_id`` for every itemset of two or more items that a basket holds.

    ``baskets`` has sorted distinct ``items``; ``itemsets`` has sorted ``items``
    and an ``itemset_id``.  Baskets grow only prefixes that some itemset has.
    """
    rows = baskets.select(id_col, "items", F.array().cast("array<string>").alias("prefix"), F.lit(0).alias("pos"))
    found = None
    for size in range(1, max_len + 1):
        rest = F.slice("items", F.col("pos") + 1, F.size("items"))
        starts = itemsets.where(F.size("items") >= size).select(F.slice("items", 1, size).alias("prefix")).distinct()
        rows = (
            rows.select(id_col, "items", "prefix", "pos", F.posexplode(rest).alias("_p", "_item"))
            .select(id_col, "items", F.array_append("prefix", F.col("_item")).alias("prefix"), (F.col("pos") + F.col("_p") + 1).alias("pos"))
            .join(starts, "prefix", "left_semi")
        )
        if size > 1:
            whole = rows.join(itemsets.select(F.col("items").alias("prefix"), "itemset_id"), "prefix").select(id_col, "itemset_id")
            found = whole if found is None else found.unionByName(whole)
    return found


def greedy_cover(held: DataFrame, itemsets: DataFrame, most: int) -> list[tuple[int, int]]:
    """Up to ``most`` itemsets, each reaching the most baskets that the ones before don't: (itemset_id, new baskets).

    ``held`` has one row per basket with the ``itemset_ids`` it holds,
    ``itemsets`` the ``items`` and ``itemset_id`` of all candidates.  Baskets
    that a choice reaches leave the table, so each candidate only counts what it
    still adds; only the winner of each round comes to the driver.  Ties go to
    the itemset that sorts first.
    """
    chosen: list[tuple[int, int]] = []
    while len(chosen) < most:
        reached = F.array(*[F.lit(i) for i, _ in chosen]).cast("array<bigint>")
        left = held.where(~F.arrays_overlap("itemset_ids", reached)) if chosen else held
        adds = left.select(F.explode("itemset_ids").alias("itemset_id")).groupBy("itemset_id").count()
        best = adds.join(itemsets, "itemset_id").orderBy(F.desc("count"), "items").select("itemset_id", "count").first()
        if best is None:
            break
        chosen.append((best["itemset_id"], best["count"]))
    return chosen


def reaching_itemsets(baskets: DataFrame, itemsets: DataFrame, num_baskets: int, most: int, id_col: str) -> DataFrame:
    """The choices of ``greedy_cover`` among ``itemsets`` (items, size, support), in order.

    Columns: ``position`` from 1, ``items``, ``support``, ``new_orders`` and
    ``reach``, the share of all ``num_baskets`` reached so far.
    """
    spark = baskets.sparkSession
    named = materialize(itemsets.select(F.monotonically_increasing_id().alias("itemset_id"), "items", "support"))
    longest = named.agg(F.max(F.size("items"))).first()[0] or 0
    schema = "position int, itemset_id bigint, new_orders bigint, reached bigint"
    chosen, reached = [], 0
    if longest > 1:
        pairs = contained_itemsets(baskets, named, id_col, longest)
        held = materialize(pairs.groupBy(id_col).agg(F.collect_list("itemset_id").alias("itemset_ids")))
        for position, (itemset, new) in enumerate(greedy_cover(held, named, most), 1):
            reached += new
            chosen.append((position, itemset, new, reached))
    return spark.createDataFrame(chosen, schema).join(named, "itemset_id").select(
        "position", "items", "support", "new_orders", (F.col("reached") / F.lit(num_baskets)).alias("reach")
    )
