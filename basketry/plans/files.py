"""The file-to-file mining job: baskets in, ranked item list and itemsets
out, the way a batch mining command is run from a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import distinct_tokens, line_tokens
from basketry.operators.items import (
    item_counts,
    min_count_for,
    rank_items,
    validate_max_len,
    validate_support,
)
from basketry.operators.mining import frequent_itemsets
from basketry.operators.itemsets import item_index
from basketry.runtime import materialize
from basketry.sources.text import (
    read_text_lines,
    write_item_counts,
    write_item_index,
    write_itemsets,
)


def _refuse_existing(spark: SparkSession, path: str, mode: str) -> None:
    if mode == "overwrite":
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        raise FileExistsError(f"output folder exists: {path}; pass mode='overwrite' to replace it")


def ranked_occurrences(lines: DataFrame, min_support: float, num_baskets: int | None = None) -> DataFrame:
    """Items of ``lines`` (tokens) that occur at least ``ceil(s * N)`` times,
    every repeat counted, with their rank: ``item, occurrences, rank``.  ``N``
    is the number of lines unless ``num_baskets`` declares another."""
    n = lines.count() if num_baskets is None else int(num_baskets)
    least = max(min_count_for(min_support, n), 1)
    counts = item_counts(lines, "tokens", occurrences=True).withColumnRenamed("support", "occurrences")
    return rank_items(counts.where(F.col("occurrences") >= least), "occurrences").select("item", "occurrences", "rank")


def mine_to_files(
    baskets: DataFrame,
    output_path: str,
    min_support: float,
    max_len: int | None = None,
    num_baskets: int | None = None,
    id_col: str | None = None,
    index: bool = False,
    mode: str = "error",
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Mine ``baskets`` and write ``<out>/items`` (ranked ``item count``
    lines), ``<out>/itemsets`` (``[a, b] : <TAB>N`` lines) and, with
    ``index=True``, ``<out>/index``.  Returns the itemsets as read back from
    the written text.

    ``ranked`` (item, occurrences, rank) is the item list to write; without it
    the frequent items are listed with the number of baskets that hold them."""
    spark = baskets.sparkSession
    validate_support(min_support)
    max_len = validate_max_len(max_len)
    _refuse_existing(spark, output_path, mode)
    stored = materialize(baskets)
    n = stored.count() if num_baskets is None else int(num_baskets)
    m = max(min_count_for(min_support, n), 1)
    found = materialize(frequent_itemsets(stored, m, max_len, id_col=id_col))
    singles = found.where(F.col("size") == 1).select(F.col("items")[0].alias("item"), "support")
    if ranked is None:
        ranked = rank_items(singles).withColumnRenamed("support", "occurrences")
    write_item_counts(ranked, f"{output_path}/items", "rank", "occurrences", mode=mode)
    write_itemsets(found, f"{output_path}/itemsets", "text", mode=mode)
    if index:
        write_item_index(item_index(found), f"{output_path}/index", mode=mode)
    return found


def mine_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_support: float,
    max_len: int | None = None,
    num_baskets: int | None = None,
    index: bool = False,
    mode: str = "error",
) -> DataFrame:
    """Read basket text (file, folder or glob), mine it and write the results.

    The item list counts a token as often as it occurs, the itemsets count
    each line once."""
    lines = materialize(
        read_text_lines(spark, input_path).select(
            F.concat_ws(":", "file", F.col("line_no").cast("string")).alias("bid"),
            line_tokens("line").alias("tokens"),
            distinct_tokens("line").alias("items"),
        )
    )
    ranked = materialize(ranked_occurrences(lines, min_support, num_baskets))
    return mine_to_files(
        lines.select("bid", "items"), output_path, min_support, max_len, num_baskets, "bid", index, mode, ranked
    )
