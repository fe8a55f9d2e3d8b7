"""Connected components of an item graph by minimum-label propagation.

Every node starts with itself as label; each round a node takes the smallest
label among itself and its neighbours.  Rounds stop when no label changes,
after at most the graph's diameter.  Each round is a join and a partially
aggregated ``min``, and the labels are materialised between rounds, so a hub
node linked to most items never gathers its edges in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import broadcast_if_small, materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, component_size)`` where component is the smallest
    node (by UTF-8 bytes) of the node's connected component."""
    both = materialize(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    labels = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")))
    while True:
        n = labels.count()
        hinted = broadcast_if_small(labels.withColumnRenamed("a", "b"), n)
        offered = both.join(hinted, "b").select("a", "label")
        updated = materialize(
            offered.unionByName(labels).groupBy("a").agg(F.min("label").alias("label"))
        )
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "a").where(
            F.col("label") != F.col("_old")
        ).count()
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("a").alias("node"), F.col("label").alias("component"), "component_size"
    )
