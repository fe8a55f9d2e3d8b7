"""The log of itemset changes against mining every day anew in plain Python."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F
from test_brute_force import brute

from basketry.operators.changes import itemset_changes
from basketry.plans.changes import itemset_change_log

START = datetime.date(2026, 1, 1)


def day_by_day(baskets, min_support, max_len):
    """Mine all baskets up to each day and compare with the day before."""
    out, before = set(), set()
    for day in sorted({d for d, _ in baskets}):
        so_far = [items for d, items in baskets if d <= day]
        least = math.ceil(min_support * len(so_far))
        supports = dict(brute(so_far, 1, max_len))
        now = {s for s, n in supports.items() if n >= least}
        out |= {(day, s, "entered", supports[s], least) for s in now - before}
        out |= {(day, s, "left", supports[s], least) for s in before - now}
        before = now
    return out


@pytest.mark.parametrize("min_support", [0.15, 0.4])
def test_equals_mining_each_day(spark, min_support):
    rng = random.Random(6)
    baskets = []
    for day, n in ((0, 3), (1, 1), (3, 30), (4, 2), (5, 9), (9, 25), (10, 40), (11, 1)):
        names = "abcde" if day < 5 else "cdefgh"
        baskets += [(START + datetime.timedelta(day), rng.sample(names, rng.randint(0, 4))) for _ in range(n)]
    df = spark.createDataFrame([(i, b, d) for i, (d, b) in enumerate(baskets)], "basket_id bigint, items array<string>, load_day date")
    found = [(r["load_day"], tuple(r["items"]), r["change"], r["support"], r["min_count"]) for r in itemset_changes(df, min_support, 3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == day_by_day(baskets, min_support, 3)


def test_no_baskets(spark):
    empty = spark.createDataFrame([], "basket_id bigint, items array<string>, load_day date")
    assert itemset_changes(empty, 0.1, 3).count() == 0


def test_later_runs_add_only_new_days(spark, scratch):
    lines = spark.range(40).select(
        F.col("id").alias("line_id"), F.lit("feed/f.txt").alias("source_file"), F.col("id").cast("int").alias("line_no"),
        F.when(F.col("id") % 2 == 0, "a b").otherwise("b c").alias("line"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.floor(F.col("id") / 10) * 86_400).alias("loaded_at"),
    )
    lines.where("id < 20").write.parquet(f"{scratch}/early/basket_lines.parquet")
    lines.write.parquet(f"{scratch}/all/basket_lines.parquet")
    itemset_change_log(spark, f"{scratch}/early", f"{scratch}/log")
    twice = [sorted(itemset_change_log(spark, f"{scratch}/all", f"{scratch}/log").collect()) for _ in range(2)]
    assert twice[0] == twice[1] == sorted(itemset_change_log(spark, f"{scratch}/all", f"{scratch}/fresh").collect())
    assert {tuple(r["items"]) for r in spark.read.parquet(f"{scratch}/log/current").collect()} == {
        ("a",), ("b",), ("c",), ("a", "b"), ("b", "c")
    }
