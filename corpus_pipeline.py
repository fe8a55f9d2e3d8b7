"""From raw documents to packed training sequences, stage by stage.

``run(spark, data_dir)`` takes the ``documents`` of a folder through all
stages.  Each stage writes its result as Parquet to the session's shared
folder, and the next one reads it from there, so a lost executor never repeats
more than one stage.  All stages but the last return the columns of
``documents``; extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.common import read_table
from basketry.llm.near_duplicates import drop_near_duplicates
from basketry.llm.packing import packed_pieces
from basketry.llm.quality_network import drop_poor_texts
from basketry.llm.repeat_removal import drop_repeats
from basketry.llm.source_mix import apply_mix
from basketry.runtime import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from all labels."""
    return drop_poor_texts(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that repeat anywhere."""
    return drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its weight."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeats", cut_repeats),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
