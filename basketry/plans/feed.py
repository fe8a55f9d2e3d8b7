"""Jobs over the basket text feed (``basket_lines``).

A feed basket is one line of a delivered file.  Files delivered twice come
back with new line ids, so a basket is each distinct ``(source_file,
line_no)`` taken from its first load (smallest ``line_id``).  Items are the
tokens between space, tab, LF, CR and form feed; vertical tab and no-break
space stay inside tokens.  A null or blank line is an empty basket.  The
business day of a basket is the ``YYYY-MM-DD`` folder of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import distinct_tokens, line_tokens
from basketry.operators.baskets import feed_day, first_loads
from basketry.operators.items import item_counts, min_count_for, rank_items
from basketry.operators.mining import frequent_itemsets
from basketry.plans.common import feed, orders, resolved_feed
from basketry.plans.files import mine_files, mine_to_files, ranked_occurrences
from basketry.runtime import materialize, scratch_path
from basketry.sources.tables import read_table
from basketry.sources.text import write_item_counts

FEED_SUPPORT = 0.005


def tokenize_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded line's tokens, repeats kept, and its distinct tokens in
    first-appearance order: ``line_id, tokens, items``."""
    lines = read_table(spark, data_dir, "basket_lines")
    return lines.select("line_id", line_tokens("line").alias("tokens"), distinct_tokens("line").alias("items"))


def item_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token occurrences per item over every loaded row (re-loads
    included, as a file reader sees them) beside the number of rows holding
    it.  Occurrences are counted inside each row first, so one shuffle of
    partial sums does the rest."""
    lines = read_table(spark, data_dir, "basket_lines").select(line_tokens("line").alias("t"))
    per_row = F.transform(
        F.array_distinct("t"),
        lambda x: F.struct(x.alias("item"), F.size(F.filter("t", lambda y: y == x)).alias("n")),
    )
    return (
        lines.select(F.explode(per_row).alias("e"))
        .groupBy(F.col("e.item").alias("item"))
        .agg(F.sum("e.n").cast("bigint").alias("occurrences"), F.count("*").alias("baskets"))
    )


def _occurrence_list(spark: SparkSession, data_dir: str, min_support: float):
    """Token occurrences over first-load baskets, thresholded and ranked."""
    lines = first_loads(read_table(spark, data_dir, "basket_lines"))
    return ranked_occurrences(materialize(lines.select(line_tokens("line").alias("tokens"))), min_support)


def frequent_item_list(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The first counting job: token occurrences (repeats in a line count
    each time) over first-load baskets, kept at 0.5% of baskets and ranked.
    Writes the ranked ``item count`` list and ``item<TAB>count`` lines in
    item order."""
    out = output_dir or scratch_path(spark, "item_list")
    ranked = materialize(_occurrence_list(spark, data_dir, FEED_SUPPORT))
    write_item_counts(ranked, f"{out}/fList", "rank", "occurrences")
    write_item_counts(ranked, f"{out}/counts", "item", "occurrences")
    return ranked


def rank_items_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in at least 0.5% of feed baskets, ranked by basket count
    descending then item: ``item, support, rank``."""
    b = resolved_feed(spark, data_dir, FEED_SUPPORT)
    counts = item_counts(b.frame).where(F.col("support") >= max(b.min_count, 1))
    return rank_items(counts).select("item", "support", "rank")


def daily_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day, the baskets containing each item and their share of
    the day's baskets (blank lines included in the denominator)."""
    b = materialize(feed(spark, data_dir).select("day", "items"))
    per_day = b.groupBy("day").agg(F.count("*").alias("_n"))
    counts = b.select("day", F.explode("items").alias("item")).groupBy("day", "item").agg(
        F.count("*").alias("baskets")
    )
    return counts.join(per_day, "day").select(
        "day", "item", "baskets", (F.col("baskets") / F.col("_n")).alias("share")
    )


def approx_distinct_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per business day with HyperLogLog++ at 1%
    relative standard deviation; re-loaded copies cannot change the count."""
    lines = read_table(spark, data_dir, "basket_lines").select(
        feed_day("source_file").alias("day"), line_tokens("line").alias("t")
    )
    return (
        lines.select("day", F.explode("t").alias("item"))
        .groupBy("day")
        .agg(F.approx_count_distinct("item", 0.01).alias("distinct_items"))
        .unionByName(
            lines.groupBy("day").agg(F.lit(0).cast("bigint").alias("distinct_items"))
        )
        .groupBy("day")
        .agg(F.max("distinct_items").alias("distinct_items"))
    )


def combined_source_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of one or two items in at least 0.3% of the union of order
    baskets and feed baskets, with the share of each source."""
    o = orders(spark, data_dir).select(
        F.concat(F.lit("o"), F.col("tid").cast("string")).alias("bid"), "items", F.lit(True).alias("is_order")
    )
    f = feed(spark, data_dir).select(
        F.concat(F.lit("f"), F.col("basket_id").cast("string")).alias("bid"), "items", F.lit(False).alias("is_order")
    )
    both = materialize(o.unionByName(f))
    n = both.count()
    m = max(min_count_for(0.003, n), 1)
    found = frequent_itemsets(both, m, 2, id_col="bid", flag_col="is_order")
    return found.select(
        "items",
        "size",
        "support",
        F.col("flagged_support").alias("orders_support"),
        (F.col("support") - F.col("flagged_support")).alias("lines_support"),
    )


def mine_basket_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = FEED_SUPPORT,
    max_len: int = 3,
    num_baskets: int | None = None,
    mode: str = "error",
) -> DataFrame:
    """The whole file-to-file job over the feed: resolve ``ceil(s * N)`` on
    all baskets before pruning, mine itemsets up to ``max_len``, and write
    the ranked item list and the itemsets as text."""
    out = output_dir or scratch_path(spark, "mined")
    lines = materialize(
        first_loads(read_table(spark, data_dir, "basket_lines")).select(
            F.col("line_id").alias("basket_id"), line_tokens("line").alias("tokens")
        )
    )
    # the list counts a token as often as it occurs, the itemsets once per basket
    ranked = materialize(ranked_occurrences(lines, min_support, num_baskets))
    return mine_to_files(
        lines.select("basket_id", F.array_distinct("tokens").alias("items")), out, min_support, max_len, num_baskets, id_col="basket_id", mode=mode, ranked=ranked
    )


def mine_text_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_support: float = 0.002, max_len: int = 3
) -> DataFrame:
    """Lay the feed down as plain text, one basket per line, and mine those
    files into a ranked item list and itemsets of up to ``max_len`` items."""
    out = output_dir or scratch_path(spark, "text_feed")
    line = F.translate(F.coalesce("line", F.lit("")), "\r\n", "  ")
    first_loads(read_table(spark, data_dir, "basket_lines")).select(line.alias("value")).write.text(f"{out}/feed")
    return mine_files(spark, f"{out}/feed", f"{out}/mined", min_support, max_len)
