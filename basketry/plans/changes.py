"""The feed's frequent itemsets over time: a log of changes and the current set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.time import day_of
from basketry.operators.changes import itemset_changes
from basketry.plans.common import feed
from basketry.plans.feed import FEED_SUPPORT
from basketry.runtime import materialize, scratch_path
from basketry.sources.publish import publish

CHANGES = "items array<string>, change string, support bigint, min_count bigint, load_day date"


def itemset_change_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which itemsets of up to three items entered or left the frequent ones on each day of arrival.

    Writes one folder per day to ``<output_dir>/changes`` and the itemsets
    that are frequent after the last day to ``<output_dir>/current``, in a
    folder named for that day.  Days logged by an earlier run stay as they
    are, so a rerun neither loses nor repeats changes.  Run it once a day's
    files are all there.
    """
    root = output_dir or scratch_path(spark, "itemset_changes")
    baskets = materialize(feed(spark, data_dir).select("basket_id", "items", day_of("loaded_at").alias("load_day")))
    changes = materialize(itemset_changes(baskets, FEED_SUPPORT, 3))
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    changes.repartitionByRange("load_day", "items").write.partitionBy("load_day").parquet(f"{staged}/changes")
    last = changes.groupBy("items").agg(F.max_by("change", "load_day").alias("change"))
    last.where(F.col("change") == "entered").select("items").write.parquet(f"{staged}/current")
    days = [r["load_day"] for r in baskets.where("load_day is not null").select("load_day").distinct().orderBy("load_day").collect()]
    if not days:
        return changes
    for day in days:
        publish(spark, f"{staged}/changes/load_day={day}", f"{root}/changes/load_day={day}")
    publish(spark, f"{staged}/current", f"{root}/current/load_day={days[-1]}")
    return spark.read.schema(CHANGES).parquet(f"{root}/changes").select("load_day", "items", "change", "support", "min_count")
