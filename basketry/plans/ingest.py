"""Restartable loads of the basket text feed.

``ingest_basket_files`` appends feed baskets to a basket table.  Lines whose
``(source_file, line_no)`` is already in the table are skipped, so a rerun
after a stop, a re-delivered file or a late file never duplicates a basket.
Each run appends one batch folder written through Spark's commit protocol;
an interrupted run leaves no visible batch and is simply repeated.

``merge_item_counts_incremental`` upserts per-item basket counts from the
lines not yet applied into a running count table and records the applied
file lines with the same version, so reapplying a day or a file that was
delivered in parts changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import line_baskets
from basketry.runtime import materialize, scratch_path
from basketry.sources.tables import read_table
from basketry.streaming.tables import commit_version, latest_version, read_current


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest_lines(basket_lines: DataFrame, table: str) -> DataFrame:
    """Append the baskets of ``basket_lines`` not yet in ``table``; returns
    the re-loaded duplicate lines of this input per file."""
    spark = basket_lines.sparkSession
    baskets = line_baskets(basket_lines).drop("day")
    if _exists(spark, f"{table}/baskets"):
        done = spark.read.parquet(f"{table}/baskets").select("source_file", "line_no")
        baskets = baskets.join(done, ["source_file", "line_no"], "left_anti")
    baskets.write.mode("error").parquet(f"{table}/baskets/batch={uuid.uuid4().hex}")
    return (
        basket_lines.groupBy("source_file", "line_no")
        .agg(F.count("*").alias("_loads"))
        .where(F.col("_loads") > 1)
        .groupBy("source_file")
        .agg(F.sum(F.col("_loads") - 1).alias("reloaded_lines"))
    )


def ingest_basket_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load feed baskets into a basket table (one row per file line, first
    load kept) and report re-loaded duplicate lines next to it."""
    table = table or scratch_path(spark, "basket_table")
    lines = read_table(spark, data_dir, "basket_lines")
    report = ingest_lines(lines, table)
    report.write.mode("overwrite").parquet(f"{table}/_reloaded")
    return spark.read.parquet(f"{table}/baskets").select(
        "basket_id", "source_file", "line_no", "items", "n_tokens", "loaded_at"
    )


def apply_feed(basket_lines: DataFrame, table: str) -> DataFrame:
    """Upsert item counts of files not applied yet into the count table."""
    spark = basket_lines.sparkSession
    version = latest_version(spark, f"{table}/counts")
    fresh = basket_lines
    if version is not None:
        # each version lists the lines it added; only those of published counts are applied
        applied = spark.read.parquet(*[f"{table}/applied/v={v}" for v in range(version + 1)])
        fresh = fresh.join(applied, ["source_file", "line_no"], "left_anti")
    baskets = materialize(line_baskets(fresh))
    new = baskets.select("day", F.explode("items").alias("item")).groupBy("item").agg(
        F.count("*").alias("baskets"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    current = read_current(spark, f"{table}/counts")
    if current is None:
        merged = new
    else:
        merged = (
            current.unionByName(new)
            .groupBy("item")
            .agg(
                F.sum("baskets").alias("baskets"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )
    nxt = 0 if version is None else version + 1
    # publishing the counts publishes both; after a stop in between, a rerun writes this list anew
    baskets.select("source_file", "line_no").write.mode("overwrite").parquet(f"{table}/applied/v={nxt}")
    commit_version(merged, f"{table}/counts", nxt)
    return read_current(spark, f"{table}/counts")


def merge_item_counts_incremental(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Running per-item basket counts with the first and last business day
    seen, upserted from the files not applied before."""
    table = table or scratch_path(spark, "item_count_table")
    return apply_feed(read_table(spark, data_dir, "basket_lines"), table).select(
        "item", "baskets", "first_day", "last_day"
    )
