"""Itemsets by the money they bring instead of by how often they are bought.

A larger set can be worth more than its parts, so a set's own value says
nothing about its supersets.  What does is an upper bound: within a basket, no
set of up to ``max_len`` items that holds an item can be worth more than that
item and the best others together, with returns counted as nothing.  Summed
over baskets, this bound only falls as sets grow, so items and sets whose bound
misses the wanted value are left out for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.runtime import materialize


def _bound(worth: Column, known: int, max_len: int) -> Column:
    """The most that a set holding ``known`` items of this ``worth`` can bring in its basket."""
    best = lambda n: F.aggregate(F.slice("best", 1, n), F.lit(0.0), lambda a, x: a + x) if n else F.lit(0.0)
    return F.least(worth + best(max_len - known), best(max_len))


def _with_best(baskets: DataFrame, max_len: int) -> DataFrame:
    gains = F.transform("entries", lambda e: F.greatest(e["value"], F.lit(0.0)))
    return baskets.withColumn("best", F.slice(F.sort_array(gains, asc=False), 1, max_len))


def valuable_itemsets(baskets: DataFrame, least: float, max_len: int = 3, min_len: int = 2) -> DataFrame:
    """Every itemset of ``min_len`` to ``max_len`` items whose value is at least ``least``.

    ``baskets`` has one row per basket with its distinct items and what each
    brought (``entries``: array of (item, value), by item); values may be
    negative.  The value of an itemset is the sum of its items' values over all
    baskets that hold all of them.  Columns: ``items, size, orders, value``.
    No basket count is required, so a single costly order can be enough.
    """
    # bounds are sums of doubles, which may round down
    wanted = least - 1e-9 * abs(least)
    entry = F.explode("entries").alias("e")
    hopeful = (
        _with_best(baskets, max_len).select("best", entry)
        .groupBy(F.col("e.item").alias("item")).agg(F.sum(_bound(F.greatest("e.value", F.lit(0.0)), 1, max_len)).alias("bound"))
        .where(F.col("bound") >= wanted).select("item")
    )
    numbered = baskets.withColumn("_basket", F.monotonically_increasing_id())
    kept = (
        materialize(numbered.select("_basket", entry)).select("_basket", "e", F.col("e.item").alias("item"))
        .join(hopeful, "item", "left_semi").groupBy("_basket").agg(F.array_sort(F.collect_list("e")).alias("entries"))
    )
    pruned = materialize(_with_best(kept, max_len))
    # rows grow item by item: the items so far, their value and gain, and the place of the last one
    rows = pruned.select(
        "entries", "best", F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("value"), F.lit(0.0).alias("gain"),
        F.lit(0).alias("pos"),
    )
    found = None
    for size in range(1, max_len + 1):
        rest = F.slice("entries", F.col("pos") + 1, F.size("entries"))
        rows = rows.select("*", F.posexplode(rest).alias("_p", "_e")).select(
            "entries", "best", F.array_append("items", F.col("_e.item")).alias("items"),
            (F.col("value") + F.col("_e.value")).alias("value"),
            (F.col("gain") + F.greatest("_e.value", F.lit(0.0))).alias("gain"),
            (F.col("pos") + F.col("_p") + 1).alias("pos"),
        )
        if size == 1 and min_len > 1:
            continue
        sets = materialize(
            rows.groupBy("items").agg(
                F.count("*").alias("orders"), F.sum("value").alias("value"), F.sum(_bound(F.col("gain"), size, max_len)).alias("bound")
            ).where((F.col("value") >= least) | (F.col("bound") >= wanted))
        )
        good = sets.where(F.col("value") >= least).select("items", F.lit(size).alias("size"), "orders", "value")
        found = good if found is None else found.unionByName(good)
        if size < max_len:
            rows = rows.join(sets.where(F.col("bound") >= wanted).select("items"), "items", "left_semi")
    return found
