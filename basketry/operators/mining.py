"""Exact frequent-itemset mining on DataFrames.

Question answered: given baskets, an absolute threshold ``min_count`` and a
size cap ``max_len``, return every itemset ``X`` with ``1 <= |X| <= max_len``
whose support (number of baskets, or summed weights, containing all of ``X``)
is at least ``min_count``.

Level-wise strategy (the default).  Baskets are pruned to frequent items,
sorted and stored once.  A row ``(items, prefix, pos)`` stands for one basket
that contains the frequent itemset ``prefix``, whose last item is the
basket's item number ``pos``.  Extending a row by each later item yields every
candidate of the next size exactly once per basket, so a ``groupBy`` on the
new prefix counts supports exactly.  Each level is built anew from the stored
baskets in one pass: extend, keep frequent prefixes by a broadcast semi-join,
extend again.  Rows exist only in flight, and only partially aggregated counts
are shuffled.  Where a level has too many frequent prefixes to broadcast, its
rows are stored without their baskets' items and joined back to them.  The
size cap stops the search early instead of filtering afterwards.

Groups.  Optional ``group_cols`` mine every group (a store, a week, a
request) separately in the same jobs.  The threshold and the cap may be
columns that are constant within a group, so every group can have its own.

The ``basket_sets`` strategy suits baskets of hundreds of items, whose
candidates are too many to pass through Spark one by one; see
``basketry.operators.basket_sets``.

The ``fpgrowth`` strategy hands ungrouped, unweighted baskets to MLlib's
parallel FP-growth and applies the size cap afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import empty_strings
from basketry.operators.basket_sets import itemsets_by_basket_sets
from basketry.operators.items import validate_max_len
from basketry.runtime import broadcast_if_small, broadcast_row_limit, materialize

ITEMSET_COLUMNS = ["items", "size", "support"]

# Subsets of baskets that one task of ``subset_counts`` adds up.
SUBSETS_PER_TASK = 1_000_000


def _param(value, name: str) -> Column:
    if isinstance(value, str):
        return F.col(value).cast("bigint")
    if value is None:
        return F.lit(None).cast("bigint")
    return F.lit(int(value)).cast("bigint")


def _clean_items(items_col: str) -> Column:
    """Distinct non-null items sorted by UTF-8 bytes; null arrays are empty."""
    return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(F.col(items_col), empty_strings()))))


def _within_cap(size: int) -> Column:
    """True when a group's cap allows itemsets of ``size`` items."""
    return F.col("_ml").isNull() | (F.lit(size) <= F.col("_ml"))


def _extend(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every one-item extension of every row: the next level's candidates.

    Used where rows carry their own ``tail`` (subset counting); the miner
    keeps positions instead, see ``_extend_in_basket``.
    """
    return rows.select(
        *keys,
        "_mc",
        "_ml",
        "_w",
        "_w2",
        "prefix",
        "tail",
        F.posexplode("tail").alias("_pos", "_item"),
    ).select(
        *keys,
        "_mc",
        "_ml",
        "_w",
        "_w2",
        F.array_append("prefix", F.col("_item")).alias("prefix"),
        F.slice("tail", F.col("_pos") + 2, F.size("tail") - F.col("_pos") - 1).alias("tail"),
    )


def _extend_in_basket(rows: DataFrame) -> DataFrame:
    """Extend each ``prefix`` by every item of its basket after position ``pos``."""
    rest = F.slice("items", F.col("pos") + 1, F.size("items") - F.col("pos"))
    others = [c for c in rows.columns if c not in ("prefix", "pos")]
    return rows.select(*others, "prefix", "pos", F.posexplode(rest).alias("_p", "_item")).select(
        *others, F.array_append("prefix", F.col("_item")).alias("prefix"), (F.col("pos") + F.col("_p") + 1).alias("pos")
    )


def _count_level(cand: DataFrame, keys: list[str]) -> DataFrame:
    return (
        cand.groupBy(*keys, "_mc", "_ml", "prefix")
        .agg(F.sum("_w").alias("support"), F.sum("_w2").alias("flagged_support"))
        .where(F.col("support") >= F.col("_mc"))
    )


def _levelwise(
    prepared: DataFrame,
    keys: list[str],
    id_cols: list[str],
    max_levels: int | None,
) -> DataFrame:
    """Run the level-wise search on prepared rows.

    ``prepared`` has ``keys``, ``id_cols`` (unique per basket within a group),
    ``_mc``, ``_ml``, ``_w``, ``_w2`` and ``items`` (distinct, sorted).
    """
    occ = prepared.select(
        *keys, *id_cols, "_mc", "_ml", "_w", "_w2", F.explode("items").alias("item")
    )
    singles = materialize(
        occ.groupBy(*keys, "_mc", "_ml", "item")
        .agg(F.sum("_w").alias("support"), F.sum("_w2").alias("flagged_support"))
        .where((F.col("support") >= F.col("_mc")) & _within_cap(1))
    )
    n_singles = singles.count()
    results = [
        singles.select(
            *keys, F.array("item").alias("items"), F.lit(1).alias("size"), "support", "flagged_support"
        )
    ]
    if n_singles == 0 or max_levels == 1:
        return _union(results)

    frequent = broadcast_if_small(singles.select(*keys, "item"), n_singles)
    parts = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pruned = materialize(
        occ.join(frequent, [*keys, "item"], "left_semi")
        .repartition(parts, *keys, *id_cols)
        .groupBy(*keys, *id_cols, "_mc", "_ml", "_w", "_w2")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where((F.size("items") >= 2) & _within_cap(2))
    )
    rows = pruned.select("*", F.posexplode("items").alias("pos", "_item")).select(
        *pruned.columns, F.array("_item").alias("prefix"), (F.col("pos") + 1).alias("pos")
    )
    level = 2
    while True:
        cand = _extend_in_basket(rows).where(_within_cap(level))
        found = materialize(_count_level(cand, keys))
        n_found = found.count()
        if n_found == 0:
            break
        results.append(
            found.select(
                *keys,
                F.col("prefix").alias("items"),
                F.lit(level).alias("size"),
                "support",
                "flagged_support",
            )
        )
        if max_levels is not None and level >= max_levels:
            break
        keep = found.select(*keys, "prefix")
        open_ended = cand.where(F.col("pos") < F.size("items"))
        if n_found <= broadcast_row_limit(prepared.sparkSession):
            rows = open_ended.join(F.broadcast(keep), [*keys, "prefix"], "left_semi")
        else:
            # this join shuffles its rows, so they leave their basket's items behind and fetch them afterwards
            narrow = open_ended.select(*keys, *id_cols, "prefix", "pos")
            rows = materialize(narrow.join(keep, [*keys, "prefix"], "left_semi")).join(pruned, [*keys, *id_cols])
        level += 1
    return _union(results)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("size", F.col("size").cast("int")).withColumn(
        "support", F.col("support").cast("bigint")
    )
    if "flagged_support" in out.columns:
        out = out.withColumn("flagged_support", F.col("flagged_support").cast("bigint"))
    return out


def prepare_baskets(
    baskets: DataFrame,
    min_count,
    max_len=None,
    items_col: str = "items",
    id_col: str | None = None,
    weight_col: str | None = None,
    group_cols=(),
    flag_col: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Normalise baskets for the miners.

    Returns the prepared rows and the columns identifying a basket within its
    group.  Without an id column identical baskets are collapsed first; the
    item array then identifies the row.
    """
    keys = list(group_cols)
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    base = baskets.select(
        *keys,
        *([id_col] if id_col else []),
        _param(min_count, "min_count").alias("_mc"),
        _param(max_len, "max_len").alias("_ml"),
        w.alias("_w"),
        (F.when(F.col(flag_col), w).otherwise(F.lit(0)) if flag_col else F.lit(0))
        .cast("bigint")
        .alias("_w2"),
        _clean_items(items_col).alias("items"),
    ).where(F.col("_w") >= 1)
    if id_col:
        return base, [id_col]
    collapsed = base.groupBy(*keys, "_mc", "_ml", "items").agg(
        F.sum("_w").alias("_w"), F.sum("_w2").alias("_w2")
    )
    return collapsed.withColumn("_bid", F.col("items")), ["_bid"]


def frequent_itemsets(
    baskets: DataFrame,
    min_count,
    max_len=None,
    items_col: str = "items",
    id_col: str | None = None,
    weight_col: str | None = None,
    group_cols=(),
    strategy: str = "auto",
    flag_col: str | None = None,
) -> DataFrame:
    """All itemsets with support >= ``min_count`` and at most ``max_len`` items.

    ``min_count`` and ``max_len`` are numbers, or names of columns constant
    within each group.  ``weight_col`` makes support a sum of weights; rows
    with a weight below 1 are left out.  Output columns: ``group_cols``,
    items (sorted by UTF-8 bytes), size, support.  With ``flag_col`` (a
    boolean basket column) ``flagged_support`` adds the share of the support
    coming from flagged baskets.
    """
    keys = list(group_cols)
    if not isinstance(max_len, str):
        max_len = validate_max_len(max_len)
    if not isinstance(min_count, str) and int(min_count) < 1:
        raise ValueError(f"min_count must be at least 1, got {min_count!r}")
    use_fp = strategy == "fpgrowth"
    if strategy not in ("auto", "levelwise", "basket_sets", "fpgrowth"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if use_fp:
        if keys or weight_col or isinstance(min_count, str) or isinstance(max_len, str):
            raise ValueError("the fpgrowth strategy takes ungrouped, unweighted baskets")
        return _fpgrowth(baskets, int(min_count), max_len, items_col)

    prepared, id_cols = prepare_baskets(
        baskets, min_count, max_len, items_col, id_col, weight_col, keys, flag_col
    )
    if strategy == "basket_sets":
        if flag_col:
            raise ValueError("the basket_sets strategy doesn't count flagged baskets")
        longest = prepared.agg(F.max(F.size("items"))).first()[0] or 0
        sizes = F.greatest(F.least(F.coalesce("_ml", F.lit(longest)), F.lit(longest)), F.lit(0)).cast("int")
        limited = prepared.withColumn("_t", F.array_repeat(F.greatest("_mc", F.lit(1)), sizes))
        return itemsets_by_basket_sets(limited, keys, id_cols)
    if isinstance(max_len, str):
        top = prepared.agg(F.max("_ml")).first()[0]
        max_levels = int(top) if top is not None else 0
        if max_levels < 1:
            return _empty_like(prepared, keys)
    else:
        max_levels = max_len
    found = _levelwise(prepared, keys, id_cols, max_levels)
    return found if flag_col else found.drop("flagged_support")


def _empty_like(prepared: DataFrame, keys: list[str]) -> DataFrame:
    return prepared.where(F.lit(False)).select(
        *keys,
        F.col("items"),
        F.lit(0).cast("int").alias("size"),
        F.lit(0).cast("bigint").alias("support"),
    )


def _fpgrowth(baskets: DataFrame, min_count: int, max_len: int | None, items_col: str) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    data = materialize(baskets.select(_clean_items(items_col).alias("items")))
    n = data.count()
    if n == 0 or min_count > n:
        return _empty_like(data, [])
    # FP-growth takes a relative support and applies ceil(s * n); the half
    # offset lands strictly between min_count - 1 and min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n).fit(data)
    found = model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    ).where(F.col("support") >= min_count)
    if max_len is not None:
        found = found.where(F.col("size") <= max_len)
    return found


def itemsets_containing(
    baskets: DataFrame,
    item: str,
    min_count: int,
    max_len: int | None = None,
    items_col: str = "items",
    id_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Frequent itemsets that contain ``item``.

    The threshold must be resolved on all baskets beforehand.  Only baskets
    holding the item are mined, without it and with the cap reduced by one;
    the item is then added back to every result.
    """
    max_len = validate_max_len(max_len)
    clean = _clean_items(items_col)
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    holding = baskets.select(
        *([id_col] if id_col else []), clean.alias("_items"), w.alias("_w")
    ).where(F.array_contains("_items", item) & (F.col("_w") >= 1))
    single = holding.agg(F.sum("_w").alias("support")).select(
        F.array(F.lit(item)).alias("items"),
        F.lit(1).cast("int").alias("size"),
        F.col("support").cast("bigint"),
    ).where(F.col("support") >= min_count)
    if max_len == 1:
        return single
    rest = holding.withColumn("_items", F.array_remove("_items", item))
    found = frequent_itemsets(
        rest,
        min_count,
        None if max_len is None else max_len - 1,
        items_col="_items",
        id_col=id_col,
        weight_col="_w",
    )
    extended = found.select(
        F.array_sort(F.array_append("items", F.lit(item))).alias("items"),
        (F.col("size") + 1).cast("int").alias("size"),
        "support",
    )
    return single.unionByName(extended)


def subset_counts(
    baskets: DataFrame,
    max_len: int,
    items_col: str = "items",
    weight_col: str | None = None,
    min_size: int = 1,
    group_cols=(),
) -> DataFrame:
    """Support of every non-empty subset of at most ``max_len`` items that
    occurs in any basket, with no threshold.

    The number of tasks follows the number of subsets, so a task's memory
    doesn't grow with the data.  Each task adds up the subsets of its baskets
    before the counts are shuffled.  The work per basket grows as
    ``C(n, max_len)``, so this suits small caps.
    """
    max_len = validate_max_len(max_len)
    keys = list(group_cols)
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    distinct = materialize(
        baskets.select(*keys, w.alias("_w"), _clean_items(items_col).alias("tail"))
        .where((F.col("_w") >= 1) & (F.size("tail") > 0))
        .groupBy(*keys, "tail")
        .agg(F.sum("_w").alias("_w"))
    )
    subsets = distinct.agg(F.sum(_subsets(F.size("tail"), max_len))).first()[0] or 0
    tasks = max(1, math.ceil(subsets / SUBSETS_PER_TASK))
    rows = distinct.select(
        *keys,
        F.pmod(F.xxhash64("tail"), F.lit(tasks)).cast("int").alias("_task"),
        F.lit(None).cast("bigint").alias("_mc"),
        F.lit(None).cast("bigint").alias("_ml"),
        "_w",
        F.lit(0).cast("bigint").alias("_w2"),
        empty_strings().alias("prefix"),
        "tail",
    ).repartitionById(tasks, "_task")
    parts = []
    for size in range(1, max_len + 1):
        cand = _extend(rows, [*keys, "_task"])
        if size >= min_size:
            parts.append(
                cand.groupBy(*keys, "_task", "prefix")
                .agg(F.sum("_w").alias("_w"))
                .repartition(tasks, *keys, "prefix")
                .groupBy(*keys, "prefix")
                .agg(F.sum("_w").alias("support"))
                .select(*keys, F.col("prefix").alias("items"), F.lit(size).alias("size"), "support")
            )
        rows = cand.where(F.size("tail") > 0)
    return _union(parts)


def _subsets(n: Column, max_len: int) -> Column:
    """How many non-empty subsets of at most ``max_len`` items a basket of ``n`` items has."""
    of_size = total = n.cast("double")
    for size in range(2, max_len + 1):
        of_size = of_size * (n - size + 1) / size
        total = total + F.greatest(of_size, F.lit(0.0))
    return total


def _kth_support(itemsets: DataFrame, k: int) -> int | None:
    """The k-th largest support among the rows, or None with fewer rows."""
    top = itemsets.select("support").orderBy(F.col("support").desc()).limit(k)
    stats = top.agg(F.count("*").alias("n"), F.min("support").alias("m")).first()
    return int(stats["m"]) if stats["n"] >= k else None


def top_k_itemsets(
    baskets: DataFrame,
    k: int,
    min_size: int = 2,
    max_size: int = 3,
    items_col: str = "items",
    id_col: str | None = None,
) -> DataFrame:
    """The ``k`` itemsets of ``min_size`` to ``max_size`` items with the highest
    support, ties broken by the item arrays; no threshold is chosen upfront.

    All itemsets of ``min_size`` items are counted first.  The k-th best of
    them bounds the answer's lowest support from below, because larger
    itemsets never have more support than their subsets; larger itemsets
    are then mined exactly at that bound.
    """
    small = materialize(
        subset_counts(baskets, min_size, items_col, min_size=min_size)
    )
    bound = _kth_support(small, k) or 1
    parts = [small]
    if max_size > min_size:
        larger = frequent_itemsets(baskets, bound, max_size, items_col=items_col, id_col=id_col)
        parts.append(larger.where(F.col("size") > min_size))
    ranked = _union(parts).orderBy(F.col("support").desc(), F.col("items").asc()).limit(k)
    return ranked


def support_for_budget(
    baskets: DataFrame,
    budget: int,
    max_len: int = 3,
    items_col: str = "items",
    id_col: str | None = None,
) -> tuple[int, int]:
    """The largest ``m >= 1`` with at least ``budget`` itemsets of up to
    ``max_len`` items at support ``>= m`` (1 when even ``m = 1`` gives fewer),
    and the number of itemsets at that support.

    Itemsets of up to two items are counted exactly; their ``budget``-th best
    support bounds the answer from below, so longer itemsets only need to be
    mined at that bound.
    """
    counted = min(2, max_len)
    small = materialize(subset_counts(baskets, counted, items_col))
    bound = _kth_support(small, budget) or 1
    parts = [small]
    if max_len > counted:
        larger = frequent_itemsets(baskets, bound, max_len, items_col=items_col, id_col=id_col)
        parts.append(larger.where(F.col("size") > counted))
    every = materialize(_union(parts))
    best = _kth_support(every, budget)
    m = best if best is not None else 1
    n = every.where(F.col("support") >= m).count()
    return m, n
