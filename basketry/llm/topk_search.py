"""Exact top-k search by inner product, block at a time.

Vectors are laid out in blocks of similar vectors.  A block is one row: its
ids, its integer components (the forward index) and, for every component, the
largest and smallest value in it.  For a query these extremes bound the score
of every vector in the block.  Blocks are visited from the highest bound down
and scored in full until the next bound is below the k-th best score found, so
the result is exact and most far blocks are never scored.

All queries meet all vectors, so both are dealt into groups of bounded size
and every pair of groups is one small task; the best ``k`` of each are merged
at the end.

Defined cases: vectors that are null, or hold a null or non-finite component,
take no part, nor do rows without an id; shorter vectors count as padded with
zeros; equal scores go to the smaller id; a query row is never matched with
rows of its own id; an id that occurs on several query rows is searched once,
with its smallest vector; fewer than ``k`` other vectors give fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import read_table

BLOCK_ROWS = 512
QUERY_GROUP_ROWS = 2048
VECTOR_GROUP_ROWS = 16384
BLOCK_SCHEMA = "ids binary, vectors binary, width int, high binary, low binary"


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and the components as ``floor(scale * x)``, for usable vectors only."""
    usable = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return table.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut incoming vectors into blocks, similar vectors together.

    Rows are split at the median of their most varying component until a
    block's worth is left.
    """
    for frame in frames:
        ids, values = frame["id"].to_numpy(np.int64), matrix(frame["vector"])
        parts, rows = [np.arange(len(ids))], []
        while parts:
            part = parts.pop()
            if len(part) <= BLOCK_ROWS or not values.shape[1]:
                parts_done = [part[i : i + BLOCK_ROWS] for i in range(0, len(part), BLOCK_ROWS)]
                for p in parts_done:
                    v = values[p]
                    rows.append((
                        ids[p].tobytes(), v.tobytes(), v.shape[1], v.max(axis=0).tobytes(), v.min(axis=0).tobytes()
                    ))
                continue
            widest = int(np.argmax(values[part].std(axis=0)))
            order = part[np.argsort(values[part, widest], kind="stable")]
            parts += [order[: len(order) // 2], order[len(order) // 2 :]]
        yield pd.DataFrame(rows, columns=["ids", "vectors", "width", "high", "low"])


def search_group(queries: pd.DataFrame, blocks: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of ``blocks`` for every query."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if not len(queries) or not len(blocks):
        return empty
    asked, q = queries["id"].to_numpy(np.int64), matrix(queries["vector"])
    width = max(q.shape[1], int(blocks["width"].max()))
    pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    read = lambda column: np.concatenate([
        pad(np.frombuffer(b).reshape(1, -1)) for b in blocks[column]
    ])
    q, high, low = pad(q), read("high"), read("low")
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    forward = {}
    best_score = np.full((len(q), k), -np.inf)
    best_id = np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for step in range(len(blocks)):
        # queries whose next block cannot reach their k-th score are finished
        nexts = order[active, step]
        going = bounds[active, nexts] >= best_score[active, -1]
        active, nexts = active[going], nexts[going]
        if not len(active):
            break
        for b in np.unique(nexts):
            if b not in forward:
                row = blocks.iloc[b]
                ids = np.frombuffer(row["ids"], np.int64)
                forward[b] = ids, pad(np.frombuffer(row["vectors"]).reshape(len(ids), -1))
            ids, vectors = forward[b]
            mine = active[nexts == b]
            scores = q[mine] @ vectors.T
            scores[asked[mine][:, None] == ids[None, :]] = -np.inf
            scores = np.concatenate([best_score[mine], scores], axis=1)
            names = np.concatenate([best_id[mine], np.broadcast_to(ids, (len(mine), len(ids)))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best_score[mine] = np.take_along_axis(scores, top, axis=1)
            best_id[mine] = np.take_along_axis(names, top, axis=1)
    found = np.isfinite(best_score)
    return pd.DataFrame({
        "query_id": np.repeat(asked, k)[found.ravel()],
        "vec_id": best_id[found],
        "score": best_score[found].astype(np.int64),
    })


def exact_top_k(
    table: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best matches of every query row."""
    vectors = scaled_vectors(table, id_col, vector_col, scale)
    queries = scaled_vectors(table.where(is_query), id_col, vector_col, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    query_groups = max(1, math.ceil(queries.count() / QUERY_GROUP_ROWS))
    vector_groups = max(1, math.ceil(vectors.count() / VECTOR_GROUP_ROWS))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = (
        vectors.mapInPandas(to_blocks, BLOCK_SCHEMA)
        .withColumn("vector_group", F.pmod(F.xxhash64("ids"), F.lit(vector_groups)).cast("int"))
        .withColumn("query_group", every(query_groups))
    )
    asked = queries.withColumn("query_group", F.pmod(F.xxhash64("id"), F.lit(query_groups)).cast("int")).withColumn(
        "vector_group", every(vector_groups)
    )
    found = (
        asked.groupBy("query_group", "vector_group")
        .cogroup(blocks.groupBy("query_group", "vector_group"))
        .applyInPandas(lambda q, b: search_group(q, b, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
