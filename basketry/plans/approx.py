"""Approximate answers over the order baskets, for data too large to count
exactly in the time available; each states its error bound."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.approx import counters_for_error, heavy_hitters, sample_fraction
from basketry.operators.mining import frequent_itemsets
from basketry.plans.common import resolved_orders


def approx_top_items(
    spark: SparkSession, data_dir: str, share: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Items in at least ``share`` of orders from one pass of bounded
    memory; estimates undercount by less than ``epsilon * N``.  Items whose
    estimate reaches ``(share - epsilon) * N`` are reported, which keeps every
    item at ``share`` and none below ``share - 2 * epsilon``."""
    b = resolved_orders(spark, data_dir, share)
    n = b.num_baskets
    # the summary misses a share of all item occurrences, of which a basket has several
    occurrences = b.frame.agg(F.sum(F.size("items"))).first()[0] or 0
    found = heavy_hitters(
        b.frame.select(F.explode("items").alias("item")), counters_for_error(epsilon * n, occurrences)
    )
    return found.where(F.col("est") >= F.lit((share - epsilon) * n)).select(
        "item", F.col("est").cast("bigint").alias("est_baskets")
    )


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    max_len: int = 2,
    epsilon: float = 0.002,
    delta: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Frequent itemsets estimated from a Bernoulli sample of baskets sized
    so that, with probability at least ``1 - delta``, every estimate is within
    ``epsilon * N``.  Itemsets estimated at ``min_support * N`` or above are
    reported.  Small data is mined in full."""
    b = resolved_orders(spark, data_dir, min_support)
    n = b.num_baskets
    distinct = b.frame.select(F.explode("items").alias("i")).agg(F.approx_count_distinct("i", 0.01)).first()[0] or 0
    d = int(distinct * 1.05) + 1
    candidates = sum(math.comb(d, k) for k in range(1, max_len + 1))
    p = sample_fraction(n, epsilon, delta, candidates)
    sample = b.frame.sample(withReplacement=False, fraction=p, seed=seed)
    m = max(int(math.ceil(min_support * n * p - 1e-9)), 1)
    found = frequent_itemsets(sample, m, max_len, id_col="tid")
    est = F.round(F.col("support") / F.lit(p)).cast("bigint")
    return found.select("items", est.alias("est_support")).where(F.col("est_support") >= F.lit(min_support * n))
