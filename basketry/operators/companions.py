"""The closest companions of every item, without a support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.items import item_counts


def closest_companions(baskets: DataFrame, most: int = 10) -> DataFrame:
    """For every item the ``most`` items closest to it: ``item, position, companion, together, closeness``.

    ``baskets`` has sorted distinct ``items``.  ``together`` counts the baskets
    with both, ``closeness`` divides it by those with at least one.  Ties go to
    more baskets, then to the companion that sorts first.  Each pair is counted
    once, and a popular item's companions are cut to the best ones before they
    meet in one task.
    """
    later = lambda item, k: F.transform(F.slice("items", k + 2, F.size("items")), lambda other: F.struct(item.alias("a"), other.alias("b")))
    pairs = baskets.where(F.size("items") > 1).select(F.explode(F.flatten(F.transform("items", later))).alias("p"))
    together = pairs.groupBy("p.a", "p.b").agg(F.count("*").alias("together"))
    counts = item_counts(baskets)
    of = lambda side: counts.select(F.col("item").alias(side), F.col("support").alias(f"{side}_count"))
    close = together.join(of("a"), "a").join(of("b"), "b").withColumn(
        "closeness", F.col("together") / (F.col("a_count") + F.col("b_count") - F.col("together"))
    )
    both = close.select(
        F.explode(F.array(
            F.struct(F.col("a").alias("item"), F.col("b").alias("companion")), F.struct(F.col("b").alias("item"), F.col("a").alias("companion"))
        )).alias("s"), "together", "closeness",
    ).select("s.*", "together", "closeness")
    order = [F.desc("closeness"), F.desc("together"), "companion"]
    share = both.withColumn("share", F.pmod(F.xxhash64("companion"), F.lit(32)))
    best = share.withColumn("place", F.row_number().over(Window.partitionBy("item", "share").orderBy(*order))).where(F.col("place") <= most)
    ranked = best.withColumn("position", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("position") <= most)
    return ranked.select("item", "position", "companion", "together", "closeness")
