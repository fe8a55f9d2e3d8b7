"""Jobs over the order baskets.

An order basket is one ``tid`` of ``order_lines``: its distinct item codes
with surrounding spaces removed, null and empty codes dropped.  Re-sent copies
of a row and an item scanned on several lines count once.  ``N`` is the number
of tids, baskets left empty included, and a relative support ``s`` becomes
``ceil(s * N)`` in double arithmetic.  A basket's store is the store of its
first line and its time the earliest scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.text import clean_item
from basketry.functions.time import day_of, week_start, whole_seconds
from basketry.operators import baskets as B
from basketry.operators.graph import connected_components
from basketry.operators.items import item_counts, min_count_column, rank_items
from basketry.operators.itemsets import closed_itemsets, maximal_itemsets
from basketry.operators.itemsets import sort_itemsets as number_itemsets
from basketry.operators.mining import (
    frequent_itemsets,
    itemsets_containing,
    subset_counts,
    support_for_budget,
    top_k_itemsets,
)
from basketry.operators.rules import association_rules as rules_from, pair_lift as lift_of, recommend
from basketry.plans.common import orders, resolved_orders
from basketry.runtime import broadcast_if_small, materialize, scratch_path
from basketry.sources.tables import read_table

FLAGSHIP_SUPPORT = 0.002
FLAGSHIP_MAX_LEN = 3
UNCAPPED_SUPPORT = 0.01
RULE_CONFIDENCE = 0.3


def _flagship(spark: SparkSession, data_dir: str):
    b = resolved_orders(spark, data_dir, FLAGSHIP_SUPPORT)
    found = frequent_itemsets(b.frame, max(b.min_count, 1), FLAGSHIP_MAX_LEN, id_col="tid")
    return b, found


def frequent_itemsets_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of up to three items bought together in at least 0.2% of
    orders, with its exact support: ``items, size, support``."""
    return _flagship(spark, data_dir)[1]


def frequent_itemsets_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """All itemsets of any size in at least 1% of orders."""
    b = resolved_orders(spark, data_dir, UNCAPPED_SUPPORT)
    return frequent_itemsets(b.frame, max(b.min_count, 1), None, id_col="tid")


def item_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the number of orders containing it."""
    return item_counts(orders(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Items contained in at least ``min_count`` orders."""
    return item_counts(orders(spark, data_dir)).where(F.col("support") >= min_count)


def _ranked(spark: SparkSession, data_dir: str, min_support: float = FLAGSHIP_SUPPORT):
    b = resolved_orders(spark, data_dir, min_support)
    ranked = materialize(
        rank_items(item_counts(b.frame).where(F.col("support") >= max(b.min_count, 1)))
    )
    return b, ranked, ranked.count()


def order_baskets_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's frequent items (0.2% support) in rank order; orders left
    empty are dropped: ``tid, items``."""
    b, ranked, n = _ranked(spark, data_dir)
    return B.order_by_rank(b.frame, ranked, n)


def _ordered(spark: SparkSession, data_dir: str):
    b, ranked, n = _ranked(spark, data_dir)
    return b, materialize(B.order_by_rank(b.frame, ranked, n))


def compress_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical rank-ordered baskets collapsed into ``items, weight``."""
    return B.compress_baskets(_ordered(spark, data_dir)[1])


def projected_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item of each rank-ordered basket, the prefix ending at it:
    ``tid, item, prefix``."""
    return B.project_baskets(_ordered(spark, data_dir)[1])


def conditional_pattern_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every frequent item, the distinct sets of better-ranked items bought
    with it and how often: ``item, context, weight``."""
    return B.conditional_baskets(B.project_baskets(_ordered(spark, data_dir)[1]))


def frequent_pairs_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent pair once, as ``item`` with its better-ranked
    ``co_item``, from the conditional pattern base."""
    b, ordered = _ordered(spark, data_dir)
    cond = B.conditional_baskets(B.project_baskets(ordered))
    return B.conditional_item_counts(cond, max(b.min_count, 1))


def sort_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship itemsets numbered by support descending, then items."""
    found = _flagship(spark, data_dir)[1]
    return sort_itemsets_op(found)


def sort_itemsets_op(found: DataFrame) -> DataFrame:
    return number_itemsets(found.select("items", "support")).select("position", "items", "support")


def itemsets_containing_item(spark: SparkSession, data_dir: str, item: str = "1") -> DataFrame:
    """Frequent itemsets (0.2%, up to three items) holding ``item``; the
    threshold is resolved on all orders before filtering."""
    b = resolved_orders(spark, data_dir, FLAGSHIP_SUPPORT)
    return itemsets_containing(b.frame, item, max(b.min_count, 1), FLAGSHIP_MAX_LEN, id_col="tid")


def subset_counts_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every item and item pair occurring in any order."""
    return subset_counts(orders(spark, data_dir), 2)


def rare_pairs_absolute(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Item pairs bought together in at least ``min_count`` orders."""
    found = frequent_itemsets(orders(spark, data_dir), min_count, 2, id_col="tid")
    return found.where(F.col("size") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "support"
    )


def top_k_itemsets_orders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent itemsets of two or three items."""
    b = materialize(orders(spark, data_dir))
    top = top_k_itemsets(b, k, 2, 3, id_col="tid")
    w = Window.orderBy(F.col("support").desc(), F.col("items").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items", "support")


def support_for_itemset_budget(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """The highest support still giving ``budget`` itemsets of up to three
    items, and the number of itemsets at it."""
    b = materialize(orders(spark, data_dir))
    m, n = support_for_budget(b, budget, 3, id_col="tid")
    return spark.createDataFrame([(m, n)], "min_count bigint, itemsets bigint")


def build_order_baskets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the basket table (one row per tid with items, n_lines,
    basket_ts and store) as Parquet and return it as written."""
    out = output_dir or scratch_path(spark, "order_baskets")
    table = B.order_baskets(read_table(spark, data_dir, "order_lines")).select(
        "tid", "items", "n_lines", "basket_ts", "store"
    )
    table.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def dedupe_order_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drop exact re-sent copies of order rows (nulls equal to nulls), write
    the cleaned rows and report how many copies each row had."""
    out = output_dir or scratch_path(spark, "order_lines_clean")
    cols = ["tid", "line_no", "item", "qty", "store", "ts", "ingested_at"]
    lines = read_table(spark, data_dir, "order_lines")
    lines.groupBy(*cols).agg(F.count("*").alias("copies")).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    catalog = materialize(read_table(spark, data_dir, "item_catalog"))
    return catalog, catalog.count()


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes of the orders missing from the catalog, with how many rows
    and baskets they touch and when they were first seen."""
    catalog, n = _catalog(spark, data_dir)
    known = broadcast_if_small(catalog.select("item"), n)
    rows = read_table(spark, data_dir, "order_lines").select(
        "tid", "ts", clean_item("item").alias("item")
    ).where(F.col("item").isNotNull())
    return (
        rows.join(known, "item", "left_anti")
        .groupBy("item")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("tid").alias("baskets"),
            F.min("ts").alias("first_ts"),
        )
    )


def _attribute_baskets(spark: SparkSession, data_dir: str, attribute: DataFrame) -> DataFrame:
    """Per tid, the set of catalog attribute values (``value``) of its items;
    tids without any value keep an empty basket."""
    catalog_n = attribute.count()
    lookup = broadcast_if_small(attribute, catalog_n)
    rows = read_table(spark, data_dir, "order_lines").select("tid", clean_item("item").alias("item"))
    return rows.join(lookup, "item", "left").groupBy("tid").agg(
        F.array_sort(F.collect_set("value")).alias("items")
    )


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of up to three brands in at least 0.2% of orders.  Brands are
    trimmed and upper-cased so spellings differing in case or stray spaces
    are one brand."""
    catalog, _ = _catalog(spark, data_dir)
    brands = materialize(
        catalog.select("item", F.upper(_trim_ws(F.col("brand"))).alias("value")).where(
            F.col("value").isNotNull()
        )
    )
    b = materialize(_attribute_baskets(spark, data_dir, brands))
    n = b.count()
    from basketry.operators.items import min_count_for

    found = frequent_itemsets(b, max(min_count_for(FLAGSHIP_SUPPORT, n), 1), 3, id_col="tid")
    return found.select(F.col("items").alias("brands"), "size", "support")


def department_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of departments bought together in at least 5% of orders, any size."""
    catalog, _ = _catalog(spark, data_dir)
    depts = materialize(
        catalog.select("item", F.col("department").alias("value")).where(F.col("value").isNotNull())
    )
    b = materialize(_attribute_baskets(spark, data_dir, depts))
    n = b.count()
    from basketry.operators.items import min_count_for

    found = frequent_itemsets(b, max(min_count_for(0.05, n), 1), None, id_col="tid")
    return found.select(F.col("items").alias("departments"), "size", "support")


def _grouped_mining(baskets: DataFrame, group: str, min_support: float, max_len: int) -> DataFrame:
    """Mine each value of ``group`` separately with its own basket count."""
    stored = materialize(baskets)
    sizes = materialize(
        stored.groupBy(group).agg(F.count("*").alias("_n")).withColumn(
            "_mc", F.greatest(min_count_column(min_support, "_n"), F.lit(1))
        )
    )
    with_mc = stored.join(broadcast_if_small(sizes.select(group, "_mc"), sizes.count()), group)
    return frequent_itemsets(
        with_mc, "_mc", max_len, id_col="tid", group_cols=[group]
    )


def store_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of up to two items in at least 1% of each store's orders."""
    b = orders(spark, data_dir, ("tid", "items", "store"))
    return _grouped_mining(b, "store", 0.01, 2).select("store", "items", "size", "support")


def rule_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of up to three items in at least 1% of a store's orders, with
    confidence and lift within that store, to compare stores."""
    b = materialize(orders(spark, data_dir, ("tid", "items", "store")))
    found = materialize(_grouped_mining(b, "store", 0.01, 3).select("store", "items", "size", "support"))
    rules = found.where("size >= 2").select("store", "items", F.explode("items").alias("consequent"), "support").select(
        "store", F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support"
    )
    left = found.select("store", F.col("items").alias("antecedent"), F.col("support").alias("_left"))
    right = found.where("size = 1").select(
        "store", F.col("items")[0].alias("consequent"), F.col("support").alias("_right")
    )
    sizes = b.groupBy("store").agg(F.count("*").alias("_n"))
    confidence = F.col("support") / F.col("_left")
    return (
        rules.join(left, ["store", "antecedent"]).join(right, ["store", "consequent"]).join(sizes, "store")
        .select(
            "store", "antecedent", "consequent", "support", confidence.alias("confidence"),
            (confidence * F.col("_n") / F.col("_right")).alias("lift"),
        )
    )


def weekly_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of up to two items in at least 0.5% of each ISO week's orders;
    a basket belongs to the week of its earliest scan."""
    b = orders(spark, data_dir, ("tid", "items", "basket_ts")).select(
        "tid", "items", week_start("basket_ts").alias("week_start")
    )
    return _grouped_mining(b, "week_start", 0.005, 2).select("week_start", "items", "size", "support")


EMERGING_SPLIT = dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc)


def emerging_itemsets(spark: SparkSession, data_dir: str, split: dt.datetime = EMERGING_SPLIT) -> DataFrame:
    """Itemsets (one or two items) frequent at 0.2% among late orders, with
    their share of early and late orders and the growth between them."""
    from basketry.operators.items import min_count_for

    b = materialize(orders(spark, data_dir, ("tid", "items", "basket_ts")))
    late_flag = F.col("basket_ts") >= F.lit(split)
    late = b.where(late_flag)
    early = b.where(~late_flag | F.col("basket_ts").isNull())
    n_late, n_early = late.count(), early.count()
    found = materialize(
        frequent_itemsets(late, max(min_count_for(FLAGSHIP_SUPPORT, n_late), 1), 2, id_col="tid")
    )
    n_found = found.count()
    wanted = broadcast_if_small(found.select("items"), n_found)
    early_counts = subset_counts(early, 2).join(wanted, "items", "left_semi")
    joined = found.join(
        early_counts.select("items", F.col("support").alias("early_support")), "items", "left"
    )
    early_support = F.coalesce(F.col("early_support"), F.lit(0)).cast("bigint")
    late_share = F.col("support") / F.lit(float(n_late)) if n_late else F.lit(None).cast("double")
    early_share = early_support / F.lit(float(n_early)) if n_early else F.lit(None).cast("double")
    return joined.select(
        "items",
        F.col("support").alias("late_support"),
        early_support.alias("early_support"),
        late_share.alias("late_share"),
        early_share.alias("early_share"),
        (late_share - early_share).alias("growth"),
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules ``X -> y`` of confidence at least 0.3 from the flagship itemsets."""
    b, found = _flagship(spark, data_dir)
    return rules_from(found, b.num_baskets, RULE_CONFIDENCE)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, the consequents of applying rules it lacks, best first."""
    b, found = _flagship(spark, data_dir)
    rules = rules_from(found, b.num_baskets, RULE_CONFIDENCE)
    return recommend(b.frame, rules, "tid")


def pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs (0.2%) with lift = support(ab) N / (support(a) support(b))."""
    b = resolved_orders(spark, data_dir, FLAGSHIP_SUPPORT)
    found = frequent_itemsets(b.frame, max(b.min_count, 1), 2, id_col="tid")
    return lift_of(found, b.num_baskets)


def _uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(frequent_itemsets_uncapped(spark, data_dir))


def maximal_itemsets_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (1%) contained in no larger frequent itemset."""
    return maximal_itemsets(_uncapped(spark, data_dir))


def closed_itemsets_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (1%) whose every proper superset has smaller support."""
    return closed_itemsets(_uncapped(spark, data_dir))


def item_groups_by_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph of frequent (0.2%) pairs."""
    found = _flagship(spark, data_dir)[1]
    edges = found.where(F.col("size") == 2).select(
        F.col("items")[0].alias("src"), F.col("items")[1].alias("dst")
    )
    return connected_components(edges).select(
        F.col("node").alias("item"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def itemsets_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship itemsets with catalog names (null for unknown codes) and
    the sorted distinct departments of their known items."""
    found = _flagship(spark, data_dir)[1]
    catalog, n = _catalog(spark, data_dir)
    names = broadcast_if_small(
        catalog.select(
            "item",
            F.regexp_replace(_trim_ws(F.col("name")), r"\s+", " ").alias("name"),
            "department",
        ),
        n,
    )
    exploded = found.select("items", "support", F.posexplode("items").alias("pos", "item"))
    labelled = exploded.join(names, "item", "left")
    return labelled.groupBy("items", "support").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_names"),
        F.array_sort(F.collect_set("department")).alias("departments"),
    ).select("items", "support", F.col("_names.name").alias("names"), "departments")


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per store and UTC day of purchase: baskets, late baskets (arrival more
    than an hour after the first scan) and the largest delay in seconds."""
    b = orders(spark, data_dir, ("tid", "store", "basket_ts", "arrival"))
    delay = F.unix_micros("arrival") - F.unix_micros("basket_ts")
    per = b.select("store", day_of("basket_ts").alias("day"), delay.alias("_delay"))
    return per.groupBy("store", "day").agg(
        F.count("*").alias("baskets"),
        F.count(F.when(F.col("_delay") > late_after_seconds * 1_000_000, 1)).alias("late_baskets"),
        whole_seconds(F.max("_delay")).alias("max_delay_seconds"),
    )


def top_items_per_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items in the most orders of each store, ties by item."""
    b = orders(spark, data_dir, ("tid", "items", "store"))
    counts = b.select("store", F.explode("items").alias("item")).groupBy("store", "item").agg(
        F.count("*").alias("baskets")
    )
    w = Window.partitionBy("store").orderBy(F.col("baskets").desc(), F.col("item").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("store", "rank", "item", "baskets")
    )


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order size per store
    (rank error at most 1/10000 of the store's baskets)."""
    b = orders(spark, data_dir, ("tid", "items", "store"))
    q = F.percentile_approx(F.size("items"), [0.5, 0.9, 0.99], 10000)
    return b.groupBy("store").agg(q.alias("q")).select(
        "store",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
