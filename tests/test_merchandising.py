"""Jobs for merchandising against plain Python, on small baskets made up here."""

import itertools
import random

import pytest

from basketry.operators.coverage import reaching_itemsets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.value import valuable_itemsets
from basketry.plans import merchandising


def plain_values(baskets, least, sizes=(2, 3)):
    orders, value = {}, {}
    for basket in baskets:
        for size in sizes:
            for items in itertools.combinations(sorted(basket), size):
                orders[items] = orders.get(items, 0) + 1
                value[items] = value.get(items, 0.0) + sum(basket[i] for i in items)
    return {items: (orders[items], value[items]) for items in value if value[items] >= least}


@pytest.mark.parametrize("seed, least", [(1, 60.0), (2, 150.0), (3, 0.0), (4, -20.0)])
def test_valuable_itemsets(spark, seed, least):
    rng = random.Random(seed)
    price = {f"i{k}": 2.0 ** rng.randint(-2, 7) for k in range(14)}
    # quarters add up exactly; some units come back
    baskets = [{i: price[i] * rng.choice([1, 1, 2, -1, 0]) for i in rng.sample(sorted(price), rng.randint(0, 7))} for _ in range(80)]
    rows = [(n, sorted(b.items())) for n, b in enumerate(baskets)]
    frame = spark.createDataFrame(rows, "tid long, entries array<struct<item: string, value: double>>")
    found = {tuple(r["items"]): (r["orders"], r["value"]) for r in valuable_itemsets(frame, least).collect()}
    assert found == plain_values(baskets, least)


def plain_cover(baskets, candidates, most):
    left, chosen = [set(b) for b in baskets], []
    while len(chosen) < most:
        adds = sorted((-sum(set(c) <= b for b in left), c) for c in candidates)
        if not adds or not adds[0][0]:
            break
        chosen.append((list(adds[0][1]), -adds[0][0]))
        left = [b for b in left if not set(adds[0][1]) <= b]
    return chosen


@pytest.mark.parametrize("seed", [1, 2])
def test_bundles_add_the_most_orders(spark, seed):
    rng = random.Random(seed)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 6))) for _ in range(120)]
    frame = spark.createDataFrame(list(enumerate(baskets)), "tid long, items array<string>")
    found = frequent_itemsets(frame, 6, 3, id_col="tid").where("size > 1")
    candidates = [tuple(r["items"]) for r in found.collect()]
    rows = reaching_itemsets(frame, found, 120, 8, "tid").orderBy("position").collect()
    assert [(r["items"], r["new_orders"]) for r in rows] == plain_cover(baskets, candidates, 8)
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["support"] == sum(set(r["items"]) <= set(b) for b in baskets) for r in rows)
    assert rows[-1]["reach"] == sum(r["new_orders"] for r in rows) / 120


def test_no_bundles_without_frequent_pairs(spark):
    frame = spark.createDataFrame([(1, ["a"]), (2, [])], "tid long, items array<string>")
    found = frequent_itemsets(frame, 1, 3, id_col="tid").where("size > 1")
    assert reaching_itemsets(frame, found, 2, 5, "tid").count() == 0


def test_revenue_of_whole_orders(spark, data_root):
    data = f"{data_root}/sf0.001"
    price = {r["item"]: r["list_price"] for r in spark.read.parquet(f"{data}/item_catalog.parquet").collect()}
    baskets, total = {}, 0.0
    for row in spark.read.parquet(f"{data}/order_lines.parquet").distinct().collect():
        item = (row["item"] or "").strip(" ")
        if item:
            value = (row["qty"] or 0) * (price.get(item) or 0.0)
            own = baskets.setdefault(row["tid"], {})
            own[item] = own.get(item, 0.0) + value
            total += value
    want = plain_values(baskets.values(), 0.001 * total)
    found = {tuple(r["items"]): r for r in merchandising.revenue_itemsets(spark, data).collect()}
    assert len(want) > 5 and set(found) == set(want)
    for items, (orders, value) in want.items():
        assert (found[items]["orders"], found[items]["size"]) == (orders, len(items))
        assert found[items]["revenue"] == pytest.approx(value) and found[items]["share"] == pytest.approx(value / total)
