"""Approximate counting with stated error bounds.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
task, merging Arrow batches into it as they stream past, so memory per task
is bounded whatever the data size.  Summaries of all tasks are added up in a
partially aggregated ``groupBy``.  Every estimate undercounts by at most
``N / (k + 1)`` (Agarwal et al., "Mergeable Summaries", PODS 2012).

``sample_fraction`` sizes a Bernoulli sample of baskets so that, by
Bernstein's inequality and a union bound over all candidate itemsets, every
scaled-up support is within ``e * N`` of the truth with the given
probability.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int):
    def summarize(batches):
        counters: dict = {}
        for pdf in batches:
            for item, n in pdf["item"].value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        yield pd.DataFrame({"item": list(counters.keys()), "n": list(counters.values())}, dtype=object).astype(
            {"n": "int64"}
        )

    return summarize


def heavy_hitters(items: DataFrame, k: int, item_col: str = "item") -> DataFrame:
    """Lower-bound counts ``(item, est)`` of the items of a one-column
    stream; each estimate is below the true count by at most N / (k + 1)."""
    summaries = items.select(F.col(item_col).alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        _misra_gries(k), "item string, n long"
    )
    return summaries.groupBy("item").agg(F.sum("n").alias("est"))


def counters_for_error(most_missed: float, occurrences: int) -> int:
    """Counters per summary for an undercount of at most ``most_missed`` among
    ``occurrences`` counted items."""
    return max(1, int(math.ceil(occurrences / max(most_missed, 1e-9))))


def sample_fraction(num_baskets: int, epsilon: float, delta: float, num_candidates: int) -> float:
    """Bernoulli fraction p such that every one of ``num_candidates``
    itemset supports, estimated as sample count / p, is within
    ``epsilon * N`` of the truth with probability at least 1 - delta.

    Bernstein: P(|X - c| >= eN) <= 2 exp(-e^2 N p / (2 (1 - p) + 2e/3)).
    """
    if num_baskets <= 0:
        return 1.0
    log_term = math.log(2.0 * max(num_candidates, 1) / delta)
    p = log_term * (2.0 + 2.0 * epsilon / 3.0) / (epsilon * epsilon * num_baskets + 2.0 * log_term)
    return min(1.0, p)
