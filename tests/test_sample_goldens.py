"""Goldens on the six-basket sample mined at support 0.5 (count 3)."""

from conftest import as_set, baskets_df
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators.items import item_counts, rank_items, support_threshold
from basketry.operators.mining import frequent_itemsets, itemsets_containing

SAMPLE_LINES = ["1 3 4 2 5", "2 3 5", "1 2 3 5", "2 5 ", "2 5 6 1", "1 2 3 4"]


def sample(spark):
    text = spark.createDataFrame([(i + 1, s) for i, s in enumerate(SAMPLE_LINES)], "tid bigint, line string")
    return B.baskets_from_text(text, "line").select("tid", "items")


def test_item_counts_and_threshold(spark):
    b = sample(spark)
    counts = {r["item"]: r["support"] for r in item_counts(b).collect()}
    assert counts == {"1": 4, "2": 6, "3": 4, "4": 2, "5": 5, "6": 1}
    assert support_threshold(b, 0.5) == (6, 3)


def test_rank_order_compress_project(spark):
    b = sample(spark)
    ranked = rank_items(item_counts(b).where("support >= 3"))
    assert [(r["item"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [
        ("2", 1), ("5", 2), ("1", 3), ("3", 4)
    ]
    ordered = B.order_by_rank(b, ranked, 4)
    got = {r["tid"]: r["items"] for r in ordered.collect()}
    assert got[1] == ["2", "5", "1", "3"] and got[6] == ["2", "1", "3"] and got[4] == ["2", "5"]
    compressed = {tuple(r["items"]): r["weight"] for r in B.compress_baskets(ordered).collect()}
    assert compressed[("2", "5", "1", "3")] == 2 and sum(compressed.values()) == 6
    projected = B.project_baskets(ordered)
    per_item = {r["item"]: r["n"] for r in projected.groupBy("item").agg(F.count("*").alias("n")).collect()}
    assert per_item == {"2": 6, "5": 5, "1": 4, "3": 4}
    cond = {(r["item"], tuple(r["context"])): r["weight"] for r in B.conditional_baskets(projected).collect()}
    assert cond == {
        ("5", ("2",)): 5,
        ("1", ("2", "5")): 3,
        ("1", ("2",)): 1,
        ("3", ("2", "5", "1")): 2,
        ("3", ("2", "5")): 1,
        ("3", ("2", "1")): 1,
    }
    pairs = {(r["item"], r["co_item"]): r["support"] for r in B.conditional_item_counts(
        B.conditional_baskets(projected), 3).collect()}
    assert pairs == {("5", "2"): 5, ("1", "2"): 4, ("1", "5"): 3, ("3", "2"): 4, ("3", "5"): 3, ("3", "1"): 3}


EXPECTED_CAPPED = {
    (("1", "2"), 4), (("1", "3"), 3), (("1", "5"), 3), (("1",), 4), (("2", "3"), 4),
    (("2", "5"), 5), (("2",), 6), (("3", "5"), 3), (("3",), 4), (("5",), 5),
}


def test_mining_sample(spark):
    b = sample(spark)
    assert as_set(frequent_itemsets(b, 3, 2, id_col="tid")) == EXPECTED_CAPPED
    uncapped = as_set(frequent_itemsets(b, 3, None, id_col="tid"))
    assert uncapped == EXPECTED_CAPPED | {(("1", "2", "3"), 3), (("1", "2", "5"), 3), (("2", "3", "5"), 3)}
    assert len(as_set(frequent_itemsets(b, 2))) == 23
    assert len(as_set(frequent_itemsets(b, 1))) == 39
    fp = as_set(frequent_itemsets(b, 3, 2, strategy="fpgrowth"))
    assert fp == EXPECTED_CAPPED


def test_itemsets_containing(spark):
    got = as_set(itemsets_containing(sample(spark), "3", 3, None, id_col="tid"))
    assert got == {(("3",), 4), (("2", "3"), 4), (("1", "3"), 3), (("3", "5"), 3),
                   (("1", "2", "3"), 3), (("2", "3", "5"), 3)}


def test_tied_items_keep_every_itemset(spark):
    b = baskets_df(spark, [["a", "c", "i", "z"], ["b", "c", "i", "z"], ["a", "b", "z"], ["a", "b", "c", "i"]])
    got = as_set(frequent_itemsets(b, 1, None, id_col="tid"))
    assert len(got) == 28
    assert (("c", "i", "z"), 2) in got and (("c", "i"), 3) in got
