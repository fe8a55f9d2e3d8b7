"""Inputs shared by the jobs: order baskets and feed baskets with their
thresholds resolved once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.baskets import line_baskets, order_baskets
from basketry.operators.items import min_count_for
from basketry.runtime import materialize
from basketry.sources.tables import read_table


@dataclass
class Baskets:
    """Materialised baskets with their count and the resolved threshold."""

    frame: DataFrame
    num_baskets: int
    min_count: int


def orders(spark: SparkSession, data_dir: str, columns=("tid", "items")) -> DataFrame:
    """One basket per order ``tid`` (see ``order_baskets``), lazily."""
    return order_baskets(read_table(spark, data_dir, "order_lines")).select(*columns)


def resolved_orders(
    spark: SparkSession, data_dir: str, min_support: float, columns=("tid", "items")
) -> Baskets:
    """Order baskets, materialised, with ``ceil(s * N)`` over all tids."""
    frame = materialize(orders(spark, data_dir, columns))
    n = frame.count()
    return Baskets(frame, n, min_count_for(min_support, n))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed baskets: first load of each file line, tokenised."""
    return line_baskets(read_table(spark, data_dir, "basket_lines"))


def resolved_feed(spark: SparkSession, data_dir: str, min_support: float) -> Baskets:
    frame = materialize(feed(spark, data_dir))
    n = frame.count()
    return Baskets(frame, n, min_count_for(min_support, n))
