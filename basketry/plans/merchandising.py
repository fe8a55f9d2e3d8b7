"""Jobs that help a shop decide what to show, promote and keep in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import clean_item
from basketry.operators.companions import closest_companions
from basketry.operators.coverage import reaching_itemsets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.value import valuable_itemsets
from basketry.plans.common import orders, resolved_orders
from basketry.runtime import materialize
from basketry.sources.tables import read_table


def revenue_itemsets(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Pairs and triples of items that bring at least ``share`` of all revenue
    where they are bought together, however few orders that takes.

    A row brings ``qty * list_price``: nothing where either is unknown, less
    than nothing for returned units.  Re-sent rows count once."""
    prices = read_table(spark, data_dir, "item_catalog").select("item", "list_price")
    lines = read_table(spark, data_dir, "order_lines").distinct().select("tid", clean_item("item").alias("item"), "qty")
    sold = (
        lines.where("item is not null").join(prices, "item", "left")
        .groupBy("tid", "item").agg(F.sum(F.coalesce(F.col("qty") * F.col("list_price"), F.lit(0.0))).alias("value"))
    )
    baskets = materialize(sold.groupBy("tid").agg(F.array_sort(F.collect_list(F.struct("item", "value"))).alias("entries")))
    total = baskets.select(F.explode("entries").alias("e")).agg(F.sum("e.value")).first()[0] or 0.0
    found = valuable_itemsets(baskets, share * total)
    return found.select("items", "size", "orders", F.col("value").alias("revenue"), F.try_divide("value", F.lit(total)).alias("share"))


def promotion_bundles(spark: SparkSession, data_dir: str, most: int = 20, min_support: float = 0.002) -> DataFrame:
    """Up to ``most`` frequent pairs and triples that together reach as many
    orders as possible, each chosen for the orders it adds."""
    b = resolved_orders(spark, data_dir, min_support)
    found = frequent_itemsets(b.frame, max(b.min_count, 1), 3, id_col="tid").where("size > 1")
    return reaching_itemsets(b.frame, found, b.num_baskets, most, "tid")


def also_bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item sold, the ten items most closely bought with it."""
    return closest_companions(materialize(orders(spark, data_dir)))
