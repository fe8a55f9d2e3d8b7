"""Row numbering without funnelling a table, or one hot group, into a task.

A plain ``row_number()`` window needs every row of a partition key in one
task.  Here the rows are range-partitioned on the group and order columns, so
a group with many rows spans several partitions.  Each partition counts its
rows per group, a small table of per-partition offsets is summed, and every
row adds its offset to its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.runtime import broadcast_if_small, materialize


def _sort_key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list,
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``key_cols`` group in the given
    order.  With no key columns the numbering is global.  The order must be
    total (break ties) for the numbers to be deterministic."""
    keys = list(key_cols)
    order = [F.col(k).asc() for k in keys] + [_sort_key(c) for c in order_cols]
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_rows = materialize(
        df.repartitionByRange(int(parts), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    chunks = sorted_rows.groupBy("_pid", *keys).agg(
        F.min("_mid").alias("_first"), F.count("*").alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    offsets = broadcast_if_small(offsets, offsets.count())
    numbered = sorted_rows.join(offsets, ["_pid", *keys])
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_first", "_offset")
