"""Jobs that write order results in the text formats of the mining command
and read them back, so the files can be checked line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.items import item_counts
from basketry.plans.common import resolved_orders
from basketry.plans.orders import FLAGSHIP_SUPPORT, frequent_itemsets_orders
from basketry.runtime import materialize, scratch_path
from basketry.sources.text import read_lines_in_order, write_item_counts, write_itemsets


def write_item_counts_text(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the basket counts of the frequent (0.2%) order items as a ranked
    ``item count`` file and an item-ordered ``item<TAB>count`` file, then
    return the lines read back: ``layout, line_no, line``."""
    out = output_dir or scratch_path(spark, "item_counts")
    b = resolved_orders(spark, data_dir, FLAGSHIP_SUPPORT)
    frequent = materialize(item_counts(b.frame).where(F.col("support") >= max(b.min_count, 1)))
    write_item_counts(frequent, f"{out}/rank", "rank")
    write_item_counts(frequent, f"{out}/item", "item")
    parts = [
        read_lines_in_order(spark, f"{out}/{layout}").select(F.lit(layout).alias("layout"), "line_no", "line")
        for layout in ("rank", "item")
    ]
    return parts[0].unionByName(parts[1])


def write_itemsets_text(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the flagship itemsets as ``[a, b] : <TAB>N`` lines ordered by
    their text, plus a Parquet copy, and return the text lines read back."""
    out = output_dir or scratch_path(spark, "itemsets")
    found = materialize(frequent_itemsets_orders(spark, data_dir))
    write_itemsets(found, f"{out}/text", "text")
    write_itemsets(found, f"{out}/parquet", "parquet")
    return read_lines_in_order(spark, f"{out}/text")
