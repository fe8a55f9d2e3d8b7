"""Miners against brute-force counting on seeded random baskets."""

import itertools
import random

from conftest import as_set, baskets_df
from pyspark.sql import functions as F

from basketry.operators import baskets as B, mining
from basketry.operators.itemsets import closed_itemsets, maximal_itemsets
from basketry.operators.mining import (
    frequent_itemsets,
    itemsets_containing,
    subset_counts,
    support_for_budget,
    top_k_itemsets,
)


def random_baskets(seed, n=60, universe=9, max_len=6):
    rng = random.Random(seed)
    items = [str(i) for i in range(universe)] + ["10", "A", "a"]
    return [rng.sample(items, rng.randint(0, max_len)) for _ in range(n)]


def brute(rows, min_count, max_len=None, weights=None):
    weights = weights or [1] * len(rows)
    counts = {}
    for r, w in zip(rows, weights):
        s = sorted(set(r))
        top = len(s) if max_len is None else min(max_len, len(s))
        for k in range(1, top + 1):
            for c in itertools.combinations(s, k):
                counts[c] = counts.get(c, 0) + w
    return {(c, n) for c, n in counts.items() if n >= min_count}


def test_levelwise_matches_brute_force(spark):
    for seed in range(3):
        rows = random_baskets(seed)
        b = baskets_df(spark, rows)
        for m, k in ((3, None), (5, 2), (2, 3)):
            assert as_set(frequent_itemsets(b, m, k, id_col="tid")) == brute(rows, m, k)
            assert as_set(frequent_itemsets(b, m, k)) == brute(rows, m, k)


def test_levels_too_large_to_broadcast(spark):
    rows = random_baskets(4)
    b = baskets_df(spark, rows)
    spark.conf.set("spark.basketry.broadcastRowLimit", "1")
    try:
        assert as_set(frequent_itemsets(b, 2, None, id_col="tid")) == brute(rows, 2)
        assert as_set(frequent_itemsets(b, 2, 4)) == brute(rows, 2, 4)
    finally:
        spark.conf.unset("spark.basketry.broadcastRowLimit")


def test_fpgrowth_matches_brute_force(spark):
    rows = random_baskets(7)
    b = baskets_df(spark, rows)
    assert as_set(frequent_itemsets(b, 4, 3, strategy="fpgrowth")) == brute(rows, 4, 3)


def test_weighted_equals_repeated(spark):
    rows = random_baskets(11, n=30)
    weights = [1 + (i % 4) for i in range(len(rows))]
    b = baskets_df(spark, rows, weights)
    repeated = [r for r, w in zip(rows, weights) for _ in range(w)]
    assert as_set(frequent_itemsets(b, 6, 3, id_col="tid", weight_col="weight")) == brute(repeated, 6, 3)


def test_compressed_equals_plain(spark):
    rows = random_baskets(5)
    b = baskets_df(spark, rows)
    compressed = B.compress_baskets(b.withColumn("items", __import__("pyspark.sql.functions", fromlist=["x"]).array_sort("items")))
    assert as_set(frequent_itemsets(compressed, 3, None, weight_col="weight")) == brute(rows, 3)


def test_containing_equals_filtered(spark):
    rows = random_baskets(3)
    b = baskets_df(spark, rows)
    expected = {(c, n) for c, n in brute(rows, 3, 3) if "1" in c}
    assert as_set(itemsets_containing(b, "1", 3, 3, id_col="tid")) == expected


def test_subset_counts_and_threshold(spark):
    rows = random_baskets(9)
    b = baskets_df(spark, rows)
    assert as_set(subset_counts(b, 2)) == brute(rows, 1, 2)


def test_subset_counts_use_more_tasks_for_more_subsets(spark, monkeypatch):
    monkeypatch.setattr(mining, "SUBSETS_PER_TASK", 500)
    rng = random.Random(5)
    rows = [rng.sample([f"i{k}" for k in range(60)], 15) for _ in range(100)]
    counts = subset_counts(baskets_df(spark, rows), 2).cache()
    assert as_set(counts) == brute(rows, 1, 2)
    # 12,000 subsets need 24 tasks; 4 shuffle partitions would hold over 400 pairs each
    assert max(r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()) < 200
    counts.unpersist()


def test_grouped_mining(spark):
    rows = random_baskets(4, n=80)
    df = spark.createDataFrame(
        [(i + 1, r, "g%d" % (i % 3), 2 + i % 3, 1 + (i % 3)) for i, r in enumerate(rows)],
        "tid bigint, items array<string>, g string, mc bigint, ml bigint",
    )
    got = as_set(frequent_itemsets(df, "mc", "ml", id_col="tid", group_cols=["g"]), ("g", "items", "support"))
    expected = set()
    for j in range(3):
        part = [r for i, r in enumerate(rows) if i % 3 == j]
        expected |= {("g%d" % j, c, n) for c, n in brute(part, 2 + j, 1 + j)}
    assert got == expected


def test_closed_and_maximal(spark):
    rows = random_baskets(2)
    b = baskets_df(spark, rows)
    f = brute(rows, 4)
    sup = dict(f)
    maximal = {(c, n) for c, n in f if not any(set(c) < set(d) for d in sup)}
    closed = {(c, n) for c, n in f if not any(set(c) < set(d) and sup[d] == n for d in sup)}
    found = frequent_itemsets(b, 4, None, id_col="tid")
    assert as_set(maximal_itemsets(found)) == maximal
    assert as_set(closed_itemsets(found)) == closed


def test_top_k_and_budget(spark):
    rows = random_baskets(8)
    b = baskets_df(spark, rows)
    every = brute(rows, 1, 3)
    ranked = sorted((x for x in every if len(x[0]) >= 2), key=lambda x: (-x[1], x[0]))[:10]
    got = [(tuple(r["items"]), r["support"]) for r in top_k_itemsets(b, 10, 2, 3).collect()]
    assert sorted(got, key=lambda x: (-x[1], x[0])) == ranked
    supports = sorted((n for _, n in every), reverse=True)
    m = supports[29] if len(supports) >= 30 else 1
    assert support_for_budget(b, 30, 3) == (m, sum(1 for n in supports if n >= m))
