"""Mixing the sources of a corpus to target weights.

Every source gets a share of the corpus by its weight.  A source that is too
small for its share is repeated, up to ``max_repeats`` times; what it cannot
fill goes to the others by weight.  A source that is too large is thinned.

Which documents stay is decided by a hash of their id against one threshold
per source, so nothing is sorted and reruns agree.  The thresholds come from
histograms: words are summed by source and coarse hash bucket, the bucket in
which a source's budget ends is found, and only that bucket is summed again in
fine steps.  A hot source costs no more than any other, because sums are
formed before the shuffle.

Defined cases: a null text has size 0; null is a source of its own, ordered
last; an empty table gives no rows; repeated rows share their id's decision;
other columns of the input are ignored or, in ``apply_mix``, carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import count_words, free_name, read_table, stored

# A document's place on the hash line has 40 bits: 12 choose the coarse bucket,
# the next 16 the fine bucket inside it.
PLACE_BITS, COARSE_BITS, FINE_BITS = 40, 12, 16
COARSE_WIDTH = 1 << (PLACE_BITS - COARSE_BITS)
FINE_WIDTH = COARSE_WIDTH >> FINE_BITS


def hash_place(id_col: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - PLACE_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], max_repeats: int
) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size).

    Sources take the weights in code point order, null last, starting over
    when the weights run out.  A target is ``min(max_repeats * size, level *
    weight)``, where the common level is the one at which the targets add up
    to the size of the corpus.  With sources ordered by the level that fills
    them, it is the largest level obtained by treating each source in turn as
    the first that is not filled.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
        ).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    levels = weighted.withColumn("level", (total - filled) / open_weight)
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("most"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix_thresholds(
    sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3
) -> DataFrame:
    """One row per source of ``sized`` (source, place, size).

    Columns: ``source``, ``source_size``, ``target``, ``whole`` (how often all
    its documents are taken) and ``cut`` (documents placed below it are taken
    once more).  The rows are stored, so that joins know how few they are and
    do not gather a source's documents in one task.
    """
    coarse = (
        sized.groupBy("source", F.floor(F.col("place") / COARSE_WIDTH).alias("bucket"))
        .agg(F.sum("size").alias("words"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    targets = source_targets(
        coarse.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")
    )

    along = Window.partitionBy("source").orderBy("bucket")
    reached = coarse.withColumn("upto", F.sum("words").over(along))
    boundary = (
        same_source(reached, budgets.where("budget > 0"))
        .where("upto >= budget")
        .groupBy("source", "budget")
        .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("edge"))
        .select("source", "budget", "edge.bucket", "edge.before")
    )

    inside = (
        same_source(sized, boundary)
        .where(F.floor(F.col("place") / COARSE_WIDTH) == F.col("bucket"))
        .groupBy(
            "source", "budget", "bucket", "before",
            F.floor((F.col("place") % COARSE_WIDTH) / FINE_WIDTH).alias("step"),
        )
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("step")))
    )
    # the end of the fine step that comes nearest to the budget, or the start of the bucket
    miss = lambda words, steps: F.struct(F.abs(words - F.col("budget")).alias("miss"), steps.cast("long").alias("steps"))
    cuts = (
        inside.groupBy("source", "budget", "bucket", "before")
        .agg(F.min(miss(F.col("upto"), F.col("step") + 1)).alias("best"))
        .withColumn("best", F.least("best", miss(F.col("before"), F.lit(0))))
        .select("source", (F.col("bucket") * COARSE_WIDTH + F.col("best.steps") * FINE_WIDTH).alias("cut"))
    )
    thresholds = same_source(budgets, cuts, "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")
    )
    return stored(thresholds, "mix-thresholds")


def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null."""
    other = right.withColumnRenamed("source", "_other")
    return left.join(other, F.col("source").eqNullSafe(F.col("_other")), how).drop("_other")


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, place and size of every document, computed once."""
    return docs.select(
        "doc_id", "source", hash_place(F.col("doc_id")).alias("place"), count_words(F.col("text")).alias("size")
    ).persist(StorageLevel.MEMORY_AND_DISK)


def copies() -> Column:
    """How often a document at ``place`` is taken."""
    return F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target and taken for every row of
    ``docs`` (doc_id, source, text).
    """
    sized = sized_documents(docs)
    plan = mix_thresholds(sized, weights, max_repeats)
    return same_source(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).cast("long").alias("taken")
    )


def apply_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``docs`` with every row as often as the mix takes it."""
    plan = mix_thresholds(sized_documents(docs), weights, max_repeats)
    times = free_name(docs, "times")
    chosen = plan.select(F.col("source").alias("_source"), F.struct("whole", "cut").alias(times))
    joined = docs.join(chosen, docs["source"].eqNullSafe(chosen["_source"]))
    extra = F.when(hash_place(docs["doc_id"]) < chosen[times]["cut"], 1).otherwise(0)
    taken = (chosen[times]["whole"] + extra).cast("int")
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), taken)).alias(times)).drop(times)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with weights 1, 2, 3 in turn, no source over three times its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
