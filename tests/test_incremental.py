"""Restartable loads: reruns, late files and split batches give one result."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.approx import counters_for_error, heavy_hitters
from basketry.plans import ingest
from basketry.plans.feed import frequent_item_list, mine_basket_files
from basketry.plans.ingest import apply_feed, ingest_lines
from basketry.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_idempotent_and_split(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "basket_lines")
    cut = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    early, late = lines.where(F.col("loaded_at") < cut), lines.where(F.col("loaded_at") >= cut)
    cols = ["item", "baskets", "first_day", "last_day"]
    once = _rows(apply_feed(lines, f"{scratch}/a"), cols)
    apply_feed(early, f"{scratch}/b")
    apply_feed(late, f"{scratch}/b")
    again = apply_feed(late, f"{scratch}/b")
    assert _rows(again, cols) == once


def test_ingest_rerun_adds_nothing(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "basket_lines")
    ingest_lines(lines, f"{scratch}/t")
    first = spark.read.parquet(f"{scratch}/t/baskets").count()
    ingest_lines(lines, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t/baskets").count() == first
    distinct = lines.select("source_file", "line_no").distinct().count()
    assert first == distinct


def test_counts_survive_a_stop_between_the_two_tables(spark, data_root, scratch, monkeypatch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "basket_lines")
    cut = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    cols = ["item", "baskets", "first_day", "last_day"]
    once = _rows(apply_feed(lines, f"{scratch}/a"), cols)
    apply_feed(lines.where(F.col("loaded_at") < cut), f"{scratch}/b")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(ingest, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_feed(lines, f"{scratch}/b")
    assert _rows(apply_feed(lines, f"{scratch}/b"), cols) == once


def test_heavy_hitters_stay_within_bound_with_many_items(spark):
    baskets = spark.range(2000).select(
        F.explode(F.array(F.lit("hot"), *[F.concat_ws("-", F.lit(k), F.col("id")) for k in range(5)])).alias("item")
    )
    counters = counters_for_error(0.05 * 2000, 12_000)
    found = {r["item"]: r["est"] for r in heavy_hitters(baskets, counters).collect()}
    assert counters < 200 and 2000 - 0.05 * 2000 <= found["hot"] <= 2000


def test_mined_files_list_token_occurrences(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    mine_basket_files(spark, folder, f"{scratch}/out")
    listed = [r["value"] for r in spark.read.text(f"{scratch}/out/items").collect()]
    want = frequent_item_list(spark, folder, f"{scratch}/list").collect()
    assert sorted(listed) == sorted(f"{r['item']} {r['occurrences']}" for r in want)
