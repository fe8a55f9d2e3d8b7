"""Jobs over collapsed baskets (``weighted_baskets``), where a row stands for
``weight`` identical baskets.  Rows with a null, zero or negative weight are
unusable: they are left out and reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import weighted_rows
from basketry.operators.items import item_counts, min_count_for
from basketry.operators.mining import frequent_itemsets
from basketry.plans.common import feed, orders
from basketry.runtime import materialize, scratch_path
from basketry.sources.tables import read_table


def _usable(spark: SparkSession, data_dir: str, report_dir: str | None, name: str) -> DataFrame:
    usable, unusable = weighted_rows(read_table(spark, data_dir, "weighted_baskets"))
    unusable.select("tid", "weight", "snapshot_at").write.mode("error").parquet(
        report_dir or scratch_path(spark, name)
    )
    return usable


def weighted_item_counts(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per item: summed weight of the usable rows holding it and their number."""
    usable = _usable(spark, data_dir, report_dir, "unusable_weights")
    return (
        usable.select(F.explode("items").alias("item"), F.col("weight").cast("bigint").alias("w"))
        .groupBy("item")
        .agg(F.sum("w").alias("weight"), F.count("*").alias("rows"))
    )


def weighted_frequent_itemsets(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Itemsets of up to three items whose summed weight reaches 1% of the
    total usable weight."""
    usable = materialize(_usable(spark, data_dir, report_dir, "unusable_weights"))
    total = usable.agg(F.sum(F.col("weight").cast("bigint"))).first()[0] or 0
    m = max(min_count_for(0.01, int(total)), 1)
    return frequent_itemsets(usable, m, 3, id_col="tid", weight_col="weight")


def support_threshold(spark: SparkSession, data_dir: str, min_support: float = 0.002) -> DataFrame:
    """Basket count and ``ceil(s * N)`` for each source: orders (tids), lines
    (file lines, blank ones included) and weighted (summed usable weight)."""
    min_count_for(min_support, 1)
    o = read_table(spark, data_dir, "order_lines").select("tid").distinct().count()
    lines = read_table(spark, data_dir, "basket_lines").select("source_file", "line_no").distinct().count()
    w = read_table(spark, data_dir, "weighted_baskets").where(F.col("weight") >= 1)
    total = int(w.agg(F.sum(F.col("weight").cast("bigint"))).first()[0] or 0)
    rows = [(name, n, min_count_for(min_support, n)) for name, n in (("orders", o), ("lines", lines), ("weighted", total))]
    return spark.createDataFrame(rows, "source string, num_baskets bigint, min_count bigint")


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many baskets of each size every source holds (weighted rows count
    ``weight`` times; empty baskets have size 0)."""
    o = orders(spark, data_dir).select(F.lit("orders").alias("source"), F.size("items").alias("size"), F.lit(1).cast("bigint").alias("w"))
    f = feed(spark, data_dir).select(F.lit("lines").alias("source"), F.size("items").alias("size"), F.lit(1).cast("bigint").alias("w"))
    usable, _ = weighted_rows(read_table(spark, data_dir, "weighted_baskets"))
    wb = usable.select(F.lit("weighted").alias("source"), F.size("items").alias("size"), F.col("weight").cast("bigint").alias("w"))
    return (
        o.unionByName(f)
        .unionByName(wb)
        .groupBy("source", F.col("size").cast("int").alias("size"))
        .agg(F.sum("w").alias("baskets"))
    )
