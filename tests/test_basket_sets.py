"""The miner for long baskets against brute force, whole and split into classes."""

import random

import numpy as np
import pytest
from conftest import as_set, baskets_df
from pyspark.sql import functions as F
from test_brute_force import brute, random_baskets

from basketry.operators.basket_sets import itemsets_by_basket_sets, larger_itemsets
from basketry.operators.mining import frequent_itemsets


def test_matches_brute_force(spark):
    rows = random_baskets(3)
    b = baskets_df(spark, rows)
    for m, k in ((3, None), (1, 3), (5, 1)):
        assert as_set(frequent_itemsets(b, m, k, id_col="tid", strategy="basket_sets")) == brute(rows, m, k)


def test_weights_and_groups(spark):
    rows = random_baskets(8, n=40)
    weights = [1 + (i % 3) for i in range(len(rows))]
    b = baskets_df(spark, rows, weights).withColumn("store", F.col("tid") % 2)
    found = frequent_itemsets(b, 4, 3, weight_col="weight", group_cols=["store"], strategy="basket_sets").collect()
    for store in (0, 1):
        mine = [i for i in range(len(rows)) if (i + 1) % 2 == store]
        expected = brute([rows[i] for i in mine], 4, 3, [weights[i] for i in mine])
        assert {(tuple(r["items"]), r["support"]) for r in found if r["store"] == store} == expected


@pytest.mark.parametrize("class_candidates", [1, 60])
def test_split_classes_with_rising_thresholds(spark, class_candidates):
    rows = [["hot"] + r for r in random_baskets(5)]
    thresholds = [1, 2, 4, 5]
    prepared = baskets_df(spark, rows).select(
        "tid", "items", F.lit(1).cast("bigint").alias("_w"), F.array(*map(F.lit, thresholds)).cast("array<bigint>").alias("_t")
    )
    found = itemsets_by_basket_sets(prepared, [], ["tid"], class_candidates)
    assert as_set(found) == {(s, n) for s, n in brute(rows, 1, 4) if n >= thresholds[len(s) - 1]}


def test_small_batches_find_the_same_itemsets():
    rng = random.Random(2)
    baskets = [rng.sample(range(12), rng.randint(0, 8)) for _ in range(50)]
    baskets = [sorted(b) for b in baskets]
    flat = np.array([i for b in baskets for i in b])
    lengths = np.array([len(b) for b in baskets])
    found = {}
    for sets, support in larger_itemsets(
        flat, lengths, np.ones(50, np.int64), np.array([], np.int64), [2] * 8, 12, at_once=7
    ):
        for s, n in zip(sets.tolist(), support.tolist()):
            assert tuple(s) not in found
            found[tuple(s)] = n
    assert set(found.items()) == brute(baskets, 2)


def test_no_baskets(spark):
    empty = spark.createDataFrame([], "tid bigint, items array<string>")
    assert frequent_itemsets(empty, 1, 3, strategy="basket_sets").count() == 0
    assert frequent_itemsets(baskets_df(spark, [[], []]), 1, None, strategy="basket_sets").count() == 0
