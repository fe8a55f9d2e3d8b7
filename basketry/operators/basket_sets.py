"""Frequent itemsets of long baskets, mined from sets of basket ids.

The level-wise miner carries every candidate of every basket through Spark.
That suits short baskets; one of 600 items has 36 million triples.  Here the
search space is split into classes instead.  A class is an itemset (its
prefix) with the baskets holding it, each reduced to the items that may still
be added.  One task mines a class to the end: it keeps the ids of the baskets
that hold each itemset, and intersects them with those of every later item.

Items are ordered from rare to common, so a common item's class has many but
short baskets and a rare item's has few.  A class with more candidates than
one task should handle is split by its next item.  Splitting counts supports
by a partially aggregated ``groupBy``, so an item in a third of all baskets
never meets in one task.

Thresholds may rise with the size of an itemset: ``_t[k - 1]`` is the least
support of itemsets of ``k`` items and the array's length their largest size.
This answers several questions about the same baskets in one search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.text import empty_strings
from basketry.runtime import materialize

# Candidates (itemset and basket) that one class may have before it is split.
CLASS_CANDIDATES = 4_000_000
# Candidates that a task holds in memory at a time.
CANDIDATES_AT_ONCE = 500_000


def itemsets_by_basket_sets(
    prepared: DataFrame, keys: list[str], id_cols: list[str], class_candidates: int = CLASS_CANDIDATES
) -> DataFrame:
    """Every itemset that reaches its threshold, per group.

    ``prepared`` has ``keys``, ``id_cols`` (unique per basket within a group),
    ``_t`` (thresholds by size, constant within a group and never falling),
    ``_w`` (the basket's weight) and ``items`` (distinct).  Returns ``keys``,
    items (sorted by UTF-8 bytes), size and support.
    """
    group = [*keys, "_t"]
    occurrences = prepared.select(*group, *id_cols, "_w", F.explode("items").alias("item"))
    singles = materialize(
        occurrences.groupBy(*group, "item").agg(F.sum("_w").alias("support")).where(F.col("support") >= _threshold(1))
    )
    found = [_by_group(singles.select(*keys, F.array("item").alias("items"), F.lit(1).alias("size"), "support"), keys)]
    growing = singles.where(F.col("support") >= _threshold(2)).select(*keys, "item", "support")
    pruned = materialize(
        occurrences.join(growing, [*keys, "item"])
        .groupBy(*group, *id_cols, "_w")
        .agg(F.array_sort(F.collect_list(F.struct("support", "item")))["item"].alias("rest"))
        .where(F.size("rest") >= 2)
    )
    rows = pruned.select(*group, "_w", empty_strings().alias("prefix"), "rest")
    size = 0
    while True:
        classes = materialize(
            rows.groupBy(*group, "prefix")
            .agg(F.sum("_w").alias("support"), F.sum(_candidates(size)).alias("candidates"))
            .where((F.col("support") >= _threshold(size)) if size else F.lit(True))
        )
        if size > 1:
            supports = classes.select(*keys, F.array_sort("prefix").alias("items"), F.lit(size).alias("size"), "support")
            found.append(_by_group(supports, keys))
        open_classes = classes.where((F.col("support") >= _threshold(size + 1)) & (F.col("candidates") > 0))
        whole = F.col("candidates") <= class_candidates
        work = open_classes.agg(
            F.sum(F.when(whole, F.col("candidates"))).alias("whole"), F.count(F.when(~whole, 1)).alias("to_split")
        ).first()
        by_class = [*keys, "prefix"]
        rows = rows.where(F.size("rest") > 0)
        if work["whole"]:
            tasks = max(_shuffle_partitions(rows), math.ceil(4 * work["whole"] / class_candidates))
            mined = (
                rows.join(open_classes.where(whole).select(*by_class), by_class, "left_semi")
                .repartition(tasks, *by_class)
                .groupBy(*by_class)
                .applyInArrow(_class_miner(keys), _result_schema(prepared, keys))
                .where(F.col("size") > 1)
            )
            found.append(mined)
        if not work["to_split"]:
            break
        rows = (
            rows.join(open_classes.where(~whole).select(*by_class), by_class, "left_semi")
            .select(*group, "_w", "prefix", "rest", F.posexplode("rest").alias("_pos", "_item"))
            .select(
                *group,
                "_w",
                F.array_append("prefix", F.col("_item")).alias("prefix"),
                F.slice("rest", F.col("_pos") + 2, F.size("rest")).alias("rest"),
            )
        )
        size += 1
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(*keys, "items", F.col("size").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))


def _by_group(itemsets: DataFrame, keys: list[str]) -> DataFrame:
    """Counted itemsets with each group in few tasks, so that writing a folder per group makes few files."""
    return itemsets.repartitionByRange(*keys, "items") if keys else itemsets


def _threshold(size: int) -> Column:
    """The least support of itemsets of ``size`` items; null, which no support reaches, beyond the largest size."""
    return F.get("_t", F.lit(size - 1))


def _candidates(size: int) -> Column:
    """Itemsets of up to three more items that a basket adds to its class."""
    n = F.size("rest").cast("double")
    more = F.size("_t") - size
    return (
        F.when(more >= 1, n).otherwise(0.0)
        + F.when(more >= 2, n * (n - 1) / 2).otherwise(0.0)
        + F.when(more >= 3, n * (n - 1) * (n - 2) / 6).otherwise(0.0)
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _result_schema(prepared: DataFrame, keys: list[str]) -> T.StructType:
    return T.StructType(
        [prepared.schema[k] for k in keys]
        + [
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("size", T.IntegerType()),
            T.StructField("support", T.LongType()),
        ]
    )


def _class_miner(keys: list[str]) -> Callable:
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        group = {k: table.column(k)[0] for k in keys}
        thresholds = table.column("_t")[0].as_py()
        prefix = table.column("prefix")[0].as_py()
        rest = table.column("rest")
        lengths = pc.list_value_length(rest).to_numpy()
        words = pa.concat_arrays([pc.list_flatten(rest).combine_chunks(), pa.array(prefix, pa.string())])
        ids, names = _number_by_name(words)
        split = len(ids) - len(prefix)
        for sets, support in larger_itemsets(
            ids[:split], lengths, table.column("_w").to_numpy(), ids[split:], thresholds, len(names)
        ):
            count, size = sets.shape
            items = pa.ListArray.from_arrays(
                pa.array(np.arange(0, count * size + 1, size, dtype=np.int32)),
                names.take(pa.array(np.sort(sets, axis=1).ravel())),
            )
            columns = [pa.repeat(value, count) for value in group.values()]
            columns += [items, pa.array(np.full(count, size, np.int32)), pa.array(support)]
            yield pa.RecordBatch.from_arrays(columns, names=[*group, "items", "size", "support"])

    return mine


def _number_by_name(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct words in the order of their bytes."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary)
    number = np.empty(len(order), np.int64)
    number[order.to_numpy()] = np.arange(len(order))
    return number[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def larger_itemsets(
    items: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    prefix: np.ndarray,
    thresholds: list[int],
    num_items: int,
    at_once: int = CANDIDATES_AT_ONCE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Itemsets that extend ``prefix`` and reach their threshold, in batches.

    ``items`` holds the baskets' items end to end, ``lengths`` their sizes.
    Yields the item numbers (one row per itemset) and the supports.  Itemsets
    are extended depth first, about ``at_once`` candidates at a time, so memory
    doesn't grow with the number of itemsets.
    """
    ends = np.cumsum(lengths)
    # Each entry: itemsets, and for every basket holding one, in the itemsets' order: which itemset, which basket
    # and where in ``items`` the basket's later items begin.
    pending = [(prefix.reshape(1, -1), np.zeros(len(lengths), np.int64), np.arange(len(lengths)), ends - lengths)]
    while pending:
        sets, owner, basket, start = pending.pop()
        later = ends[basket] - start
        total = np.cumsum(later)
        if total[-1] > at_once and owner[0] != owner[-1]:
            middle = owner[min(np.searchsorted(total, total[-1] // 2), len(owner) - 1)]
            cut = np.searchsorted(owner, max(middle, owner[0] + 1))
            pending += [(sets, owner[part], basket[part], start[part]) for part in (slice(cut, None), slice(cut))]
            continue
        source = np.repeat(np.arange(len(basket)), later)
        place = np.arange(len(source)) - np.repeat(total - later, later) + start[source]
        candidate = owner[source] * num_items + items[place]
        order = np.argsort(candidate, kind="stable")
        candidate = candidate[order]
        if not len(candidate):
            continue
        first = np.flatnonzero(np.r_[True, candidate[1:] != candidate[:-1]])
        support = np.add.reduceat(weights[basket[source[order]]], first)
        size = sets.shape[1] + 1
        extended = np.column_stack([sets[candidate[first] // num_items], candidate[first] % num_items])
        frequent = support >= thresholds[size - 1]
        if frequent.any():
            yield extended[frequent], support[frequent]
        if size < len(thresholds):
            grows = support >= thresholds[size]
            holders = np.repeat(grows, np.diff(np.r_[first, len(candidate)]))
            if grows.any():
                member = order[holders]
                renumbered = np.repeat(np.cumsum(grows) - 1, np.diff(np.r_[first, len(candidate)]))[holders]
                pending.append((extended[grows], renumbered, basket[source[member]], place[member] + 1))
