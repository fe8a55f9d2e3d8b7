"""Session-level helpers: materialising intermediate results, shared scratch
folders and size-checked broadcasts.

Iterative jobs (the level-wise miner, connected components) reuse each level
twice: once to report it and once to build the next level.  ``materialize``
computes such a DataFrame exactly once.  When the session names a reliable
checkpoint folder (``spark.checkpoint.dir``, a shared file system on a
cluster) the result is checkpointed there, which cuts the lineage and
survives the loss of executors.  Without one it is persisted to memory and
disk; lost blocks are then recomputed from lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be broadcast to every task.
# Overridable per session with ``spark.basketry.broadcastRowLimit``.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster must configure ``spark.checkpoint.dir`` on shared storage.  Only
    a ``local`` master, where every task runs on this machine, gets a fresh
    private folder when nothing is configured.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; basketry keeps "
            "intermediate levels and outputs there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for a job's outputs.

    It lies under ``spark.basketry.outputDir`` when set, otherwise under the
    session's checkpoint folder, so every executor can reach it.
    """
    base = spark.conf.get("spark.basketry.outputDir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    Before a reliable checkpoint the rows are persisted, so writing the
    checkpoint reads them back instead of computing the plan a second time.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        checkpointed = stored.checkpoint(eager=True)
        stored.unpersist()
        return checkpointed
    stored.count()
    return stored


def broadcast_row_limit(spark: SparkSession) -> int:
    value = spark.conf.get("spark.basketry.broadcastRowLimit", None)
    return int(value) if value else DEFAULT_BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Hint a broadcast only when the counted size is under the limit.

    Larger sides are left to a shuffle join, where adaptive execution can
    still split skewed partitions.
    """
    if num_rows <= broadcast_row_limit(df.sparkSession):
        return F.broadcast(df)
    return df
