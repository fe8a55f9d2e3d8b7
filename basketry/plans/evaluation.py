"""Offline evaluation of rule-based recommendations on a time split of the
orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.text import clean_item
from basketry.operators.items import min_count_for
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules
from basketry.runtime import broadcast_if_small, materialize
from basketry.sources.tables import read_table

TEST_FROM = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def holdout_baskets(order_lines: DataFrame) -> DataFrame:
    """Per tid: items, earliest scan and the item of the last line that has
    one (the item a shopper added last)."""
    item = clean_item("item")
    return order_lines.groupBy("tid").agg(
        F.array_sort(F.collect_set(item)).alias("items"),
        F.min("ts").alias("basket_ts"),
        F.max_by(item, F.when(item.isNotNull(), F.col("line_no"))).alias("held_out"),
    )


def rule_recommender_evaluation(
    spark: SparkSession,
    data_dir: str,
    split: dt.datetime = TEST_FROM,
    min_support: float = 0.002,
    min_confidence: float = 0.1,
    top_n: int = 5,
) -> DataFrame:
    """Learn pair rules ``x -> y`` on orders before ``split`` and count how
    often the top ``top_n`` suggestions for a later order, built from all
    but its last item, contain that item: ``test_baskets, hits, hit_rate``."""
    b = materialize(holdout_baskets(read_table(spark, data_dir, "order_lines")))
    train = b.where(F.col("basket_ts") < F.lit(split))
    test = materialize(
        b.where(~(F.col("basket_ts") < F.lit(split)) & (F.size("items") >= 2)).select(
            "tid", "held_out", F.array_remove("items", F.col("held_out")).alias("rest")
        )
    )
    n_train = train.count()
    m = max(min_count_for(min_support, n_train), 1)
    pairs = frequent_itemsets(train, m, 2, id_col="tid")
    rules = materialize(
        association_rules(pairs, max(n_train, 1), min_confidence).select(
            F.col("antecedent")[0].alias("x"), F.col("consequent").alias("y"), "confidence"
        )
    )
    lookup = broadcast_if_small(rules, rules.count())
    cands = (
        test.select("tid", "held_out", "rest", F.explode("rest").alias("x"))
        .join(lookup, "x")
        .where(~F.array_contains("rest", F.col("y")))
        .groupBy("tid", "held_out", "y")
        .agg(F.max("confidence").alias("confidence"))
    )
    w = Window.partitionBy("tid").orderBy(F.col("confidence").desc(), F.col("y").asc())
    hits = (
        cands.withColumn("_r", F.row_number().over(w))
        .where((F.col("_r") <= top_n) & (F.col("y") == F.col("held_out")))
        .select("tid")
        .distinct()
        .count()
    )
    total = test.count()
    rate = hits / total if total else None
    return spark.createDataFrame([(total, hits, rate)], "test_baskets bigint, hits bigint, hit_rate double")
