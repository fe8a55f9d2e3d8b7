"""What several corpus operators share: tables, words, folds and free names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.runtime import scratch_path

# A word is a run of anything but space, tab, line feed, vertical tab, form
# feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hashed_sample(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, the same ones on every run."""
    if total <= 0:
        return df
    share = min(1.0, rows / total)
    return df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read from there.

    This cuts the plan short, survives lost executors and tells Spark the
    table's size, so that it broadcasts only small ones.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
