"""Association rules ``X -> y`` from frequent itemsets, pair lift and rule
based suggestions for baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.itemsets import attach_supports, materialized_count
from basketry.runtime import broadcast_if_small


def association_rules(
    itemsets: DataFrame, num_baskets: int, min_confidence: float
) -> DataFrame:
    """Rules from a subset-closed itemset table.

    For every itemset ``Z`` of two or more items and every ``y`` in ``Z``,
    ``X = Z - {y}``: confidence = support(Z) / support(X), lift = confidence
    / (support(y) / N).  Supports of ``X`` and ``{y}`` are looked up in the
    same table, broadcast when its counted size allows.
    """
    stored, n = materialized_count(itemsets.select("items", "support"))
    candidates = stored.where(F.size("items") >= 2).select(
        F.col("support"),
        F.explode("items").alias("consequent"),
        "items",
    ).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        "support",
    )
    with_x = attach_supports(candidates, stored, "antecedent", "_sx", n)
    with_y = attach_supports(
        with_x.withColumn("_single", F.array("consequent")), stored, "_single", "_sy", n
    )
    confidence = F.col("support") / F.col("_sx")
    return (
        with_y.withColumn("confidence", confidence.cast("double"))
        .where(F.col("confidence") >= F.lit(min_confidence))
        .withColumn("lift", F.col("confidence") / (F.col("_sy") / F.lit(float(num_baskets))))
        .select("antecedent", "consequent", "support", "confidence", "lift")
    )


def pair_lift(itemsets: DataFrame, num_baskets: int) -> DataFrame:
    """Frequent pairs with lift = support(ab) * N / (support(a) * support(b))."""
    stored, n = materialized_count(itemsets.select("items", "support"))
    singles = broadcast_if_small(
        stored.where(F.size("items") == 1).select(
            F.col("items")[0].alias("item"), F.col("support").alias("_s")
        ),
        n,
    )
    pairs = stored.where(F.size("items") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "support"
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("_s").alias("_sa"))
    b = singles.select(F.col("item").alias("item_b"), F.col("_s").alias("_sb"))
    lift = F.col("support").cast("double") * F.lit(float(num_baskets)) / (
        F.col("_sa").cast("double") * F.col("_sb").cast("double")
    )
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "support", lift.alias("lift")
    )


def basket_subsets(baskets: DataFrame, max_size: int, id_col: str = "tid") -> DataFrame:
    """``(id, items, subset)`` for each non-empty subset of up to ``max_size``
    items of every basket (items sorted); used to match rule antecedents."""
    rows = baskets.select(
        id_col,
        "items",
        F.array().cast("array<string>").alias("subset"),
        F.array_sort("items").alias("_tail"),
    )
    parts = []
    for _ in range(max_size):
        rows = rows.select(
            id_col, "items", "subset", "_tail", F.posexplode("_tail").alias("_pos", "_item")
        ).select(
            id_col,
            "items",
            F.array_append("subset", F.col("_item")).alias("subset"),
            F.slice("_tail", F.col("_pos") + 2, F.size("_tail") - F.col("_pos") - 1).alias("_tail"),
        )
        parts.append(rows.select(id_col, "items", "subset"))
        rows = rows.where(F.size("_tail") > 0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recommend(baskets: DataFrame, rules: DataFrame, id_col: str = "tid") -> DataFrame:
    """For each basket, the consequents of rules whose antecedent it holds and
    whose consequent it lacks, best confidence first, then by item.

    Baskets are matched to rules by their subsets of antecedent size; the
    rule table is broadcast when its counted size allows, so a popular
    antecedent never concentrates baskets in one task.
    """
    stored, n = materialized_count(rules.select("antecedent", "consequent", "confidence"))
    max_size = stored.agg(F.max(F.size("antecedent"))).first()[0]
    if not max_size:
        return baskets.select(id_col, F.array().cast("array<string>").alias("suggestions")).where(F.lit(False))
    lookup = broadcast_if_small(stored.withColumnRenamed("antecedent", "subset"), n)
    matched = (
        basket_subsets(baskets, int(max_size), id_col)
        .join(lookup, "subset")
        .where(~F.array_contains("items", F.col("consequent")))
        .groupBy(id_col, "consequent")
        .agg(F.max("confidence").alias("confidence"))
    )
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("confidence")).alias("k"), F.col("consequent").alias("item"))))
    return matched.groupBy(id_col).agg(ordered.alias("_s")).select(
        id_col, F.col("_s.item").alias("suggestions")
    )
