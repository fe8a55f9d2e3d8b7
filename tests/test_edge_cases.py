"""Edge cases of tokenising, thresholds, ordering and parsing."""

import pytest
from conftest import as_set, baskets_df

from basketry.functions.text import line_tokens
from basketry.operators import baskets as B
from basketry.operators.items import item_counts, min_count_for, support_threshold
from basketry.operators.itemsets import merge_itemsets
from basketry.operators.mining import frequent_itemsets, subset_counts


def test_repeated_token_counts(spark):
    text = spark.createDataFrame([("a a b",), ("a",)], "line string")
    occ = item_counts(B.baskets_from_text(text, "line", distinct=False), occurrences=True)
    baskets = item_counts(B.baskets_from_text(text, "line"))
    assert {r["item"]: r["support"] for r in occ.collect()}["a"] == 3
    assert {r["item"]: r["support"] for r in baskets.collect()}["a"] == 2


def test_blank_baskets_count(spark):
    text = spark.createDataFrame([("a",), ("b",), ("  ",), (None,)], "line string")
    b = B.baskets_from_text(text, "line")
    n, m = support_threshold(b, 0.5)
    assert (n, m) == (4, 2)
    assert frequent_itemsets(b, m).count() == 0


def test_rounding_in_double():
    assert min_count_for(0.07, 100) == 8
    assert min_count_for(0.002, 0) == 0
    with pytest.raises(ValueError):
        min_count_for(0.0, 10)
    with pytest.raises(ValueError):
        min_count_for(1.5, 10)


def test_delimiters(spark):
    # made-up line with each kind of white space
    df = spark.createDataFrame([("a\tb\fc\u000bd e f\r",)], "line string")
    tokens = df.select(line_tokens("line").alias("t")).first()["t"]
    assert tokens == ["a", "b", "c\u000bd e", "f"]


def test_string_order(spark):
    got = as_set(frequent_itemsets(baskets_df(spark, [["2", "10"]]), 1))
    assert (("10", "2"), 1) in got


def test_long_basket_pairs(spark):
    items = [f"i{k:02d}" for k in range(40)]
    b = baskets_df(spark, [items])
    assert frequent_itemsets(b, 1, 2).where("size = 2").count() == 780
    assert subset_counts(b, 2).count() == 820


def test_merge_keeps_largest(spark):
    a = spark.createDataFrame([(["c", "i"], 2)], "items array<string>, support bigint")
    b = spark.createDataFrame([(["i", "c"], 3)], "items array<string>, support bigint")
    assert as_set(merge_itemsets(a, b)) == {(("c", "i"), 3)}
    big = spark.createDataFrame([(["x"], 1), (["x"], 3_000_000_000)], "items array<string>, support bigint")
    assert as_set(merge_itemsets(big)) == {(("x",), 3_000_000_000)}


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "tid bigint, items array<string>")
    assert frequent_itemsets(empty, 1).count() == 0
    assert frequent_itemsets(baskets_df(spark, [["a"]]), 5).count() == 0
