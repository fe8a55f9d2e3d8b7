"""Declared schemas of the market-basket tables and a reader for them.

Reading with a declared schema skips inference, fails loudly on a changed
file layout and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("tid", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("store", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

BASKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

WEIGHTED_BASKETS = T.StructType(
    [
        T.StructField("tid", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("weight", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)

RESULT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

ITEM_CATALOG = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

MINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("min_support", T.StringType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("datasize", T.StringType()),
        T.StructField("child_java_opts", T.StringType()),
        T.StructField("num_mappers", T.StringType()),
        T.StructField("prefix_length", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "basket_lines": BASKET_LINES,
    "weighted_baskets": WEIGHTED_BASKETS,
    "count_lines": RESULT_LINES,
    "itemset_lines": RESULT_LINES,
    "item_catalog": ITEM_CATALOG,
    "mining_runs": MINING_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
