"""When itemsets become frequent and stop being so, as baskets arrive.

The threshold is a share of all baskets so far, so it rises with every
arrival.  Mining again for each day would cost days times the data.  Instead
the days are cut into spans in which the number of baskets at most doubles.
An itemset that is frequent on any day of a span reaches the threshold of the
span's first day by its end, so one search per span finds every candidate.
The spans' sizes double, so all searches together read about twice the data.
The candidates are then counted per day.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.items import min_count_for
from basketry.operators.mining import frequent_itemsets
from basketry.runtime import materialize


def itemset_changes(baskets: DataFrame, min_support: float, max_len: int) -> DataFrame:
    """One row per day and itemset that became frequent or stopped being so.

    ``baskets`` has basket_id, items (distinct) and load_day.  Returns
    load_day, items, change ('entered' or 'left'), and support and min_count
    at that day.  Baskets without a load_day are left out.
    """
    spark = baskets.sparkSession
    baskets = baskets.where(F.col("load_day").isNotNull())
    # one row per calendar date, however many baskets there are
    arrivals = baskets.groupBy("load_day").count().orderBy("load_day").collect()
    if not arrivals:
        return spark.createDataFrame(
            [], "load_day date, items array<string>, change string, support bigint, min_count bigint"
        )
    totals = list(itertools.accumulate(r["count"] for r in arrivals))
    least = [min_count_for(min_support, n) for n in totals]
    spans = [n.bit_length() for n in totals]
    first_least = {}
    for span, m in zip(spans, least):
        first_least.setdefault(span, m)
    calendar = spark.createDataFrame(
        [
            (r["load_day"], m, before, [(s, t) for s, t in first_least.items() if s >= span])
            for r, m, before, span in zip(arrivals, least, [0, *least], spans)
        ],
        "load_day date, min_count bigint, min_before bigint, spans array<struct<span: int, least: bigint>>",
    )
    candidates = frequent_itemsets(
        baskets.join(calendar.select("load_day", F.explode("spans").alias("s")), "load_day").select(
            "basket_id", "items", "s.span", "s.least"
        ),
        "least",
        max_len,
        id_col="basket_id",
        group_cols=["span"],
        strategy="basket_sets",
    )
    daily = _daily_supports(baskets, materialize(candidates.select("items").distinct()))

    by_day = Window.partitionBy("items").orderBy("load_day")
    counted = (
        daily.withColumn("support", F.sum("n").over(by_day))
        .withColumn("earlier", F.coalesce(F.lag("support").over(by_day), F.lit(0)))
        .withColumn("next_day", F.lead("load_day").over(by_day))
        .join(calendar.drop("spans"), "load_day")
    )
    frequent = F.col("support") >= F.col("min_count")
    was_frequent = (F.col("earlier") > 0) & (F.col("earlier") >= F.col("min_before"))
    on_arrival = counted.where(frequent != was_frequent).select(
        "load_day", "items", F.when(frequent, "entered").otherwise("left").alias("change"), "support", "min_count"
    )
    # between two arrivals the support stands still while the threshold may pass it
    thresholds = F.array(*[F.struct(F.lit(r["load_day"]).alias("day"), F.lit(m).cast("bigint").alias("least")) for r, m in zip(arrivals, least)])
    outgrown = F.get(F.filter(thresholds, lambda d: d["least"] > F.col("support")), F.lit(0))
    later = (
        counted.where(frequent)
        .withColumn("end", outgrown)
        .where(F.col("end").isNotNull() & (F.col("next_day").isNull() | (F.col("end.day") < F.col("next_day"))))
        .select(
            F.col("end.day").alias("load_day"), "items", F.lit("left").alias("change"), "support",
            F.col("end.least").alias("min_count"),
        )
    )
    return on_arrival.unionByName(later)


def _daily_supports(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``(items, load_day, n)``: baskets of each day that hold all of an itemset.

    Baskets meet an itemset through its rarest item, which keeps common items
    from bringing all baskets and all itemsets together.
    """
    occurrences = baskets.select("load_day", F.col("items").alias("basket"), F.explode("items").alias("item"))
    counts = occurrences.groupBy("item").agg(F.count("*").alias("n"))
    wanted = (
        itemsets.select(F.col("items").alias("itemset"), F.explode("items").alias("item"))
        .join(counts, "item")
        .groupBy("itemset")
        .agg(F.min(F.struct("n", "item"))["item"].alias("item"))
    )
    return (
        occurrences.join(wanted, "item")
        .where(F.forall("itemset", lambda i: F.array_contains("basket", i)))
        .groupBy(F.col("itemset").alias("items"), "load_day")
        .agg(F.count("*").alias("n"))
    )
