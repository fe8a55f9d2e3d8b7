"""Token ids on disk as wavelet matrices.

Documents are encoded in ascending id order and cut into shards.  A shard is
one Parquet file with one row: the ids of its documents, where each ends, and
the wavelet matrix of its tokens.  The matrix holds one bit-plane per bit of a
token id, highest first, each ordered by the bits above it, plus counts of set
bits at regular steps.  From that alone ``WaveletMatrix`` gives any token, how
often a token occurs before a position, and where it occurs.

Defined cases: null counts as an empty text, which is just the end id; rows
without an id come first; repeated rows are written as often as they occur;
an empty table gives no shards; other columns are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import read_table
from basketry.llm.tokenizing import read_tokenizer, word_ids
from basketry.runtime import scratch_path

SHARD_TOKENS = 4_000_000
STEP = 512  # bits between counts


class WaveletMatrix:
    """A sequence of token ids with access, counting and lookup by token."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int], counts: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros, counts = [], [], []
        for level in range(bits - 1, -1, -1):
            ones = (tokens >> level) & 1 == 1
            packed = np.packbits(ones)
            steps = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), STEP // 8), dtype=np.uint32) if len(packed) else []
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(steps)]).astype(np.uint32).tobytes())
            below = tokens.compress(~ones)
            zeros.append(len(below))
            tokens = np.concatenate([below, tokens.compress(ones)])
        return cls(len(tokens), planes, zeros, counts)

    def ones_before(self, level: int, i: int) -> int:
        """Set bits among the first ``i`` of a plane."""
        step, plane = i // STEP, self.planes[level]
        part = plane[step * STEP // 8 : (i + 7) // 8]
        set_bits = int(np.bitwise_count(part).sum())
        if i % 8:
            set_bits -= (int(plane[i // 8]) & (0xFF >> i % 8)).bit_count()
        return int(self.counts[level][step]) + set_bits

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self.ones_before(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self.ones_before(level, start), self.ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, before: int | None = None) -> int:
        """How often ``token`` occurs before a position, by default in all."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.n if before is None else before)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        if token >> len(self.planes):
            return np.zeros(0, dtype=np.int64)
        at = np.arange(*self._range(token, self.n))
        for level in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.n)
            if token >> (len(self.planes) - 1 - level) & 1:
                at = np.flatnonzero(bits)[at - self.zeros[level]]
            else:
                at = np.flatnonzero(bits == 0)[at]
        return np.sort(at)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            order = np.empty_like(values)
            order[np.flatnonzero(~ones)] = values[:zeros]
            order[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << bit)
            values = order
        return values


def write_shards(tokenizer_json: str, end_id: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_json)
        bits = max(end_id, words.tokenizer.get_vocab_size() - 1).bit_length()
        part, shard, end = TaskContext.get().partitionId(), 0, np.array([end_id], dtype=words.dtype)
        ids, tokens, ends = [], [], [0]

        def finished() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(tokens), bits)
            return pd.DataFrame({
                "part": [part], "shard": [shard], "n_tokens": [matrix.n], "doc_ids": [ids], "ends": [ends[1:]],
                "zeros": [matrix.zeros], "planes": [[p.tobytes() for p in matrix.planes]],
                "counts": [[c.tobytes() for c in matrix.counts]],
            })

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None), frame["text"]):
                found = words.encode(text)
                ids.append(doc_id)
                tokens += [found, end]
                ends.append(ends[-1] + len(found) + 1)
                if ends[-1] >= SHARD_TOKENS:
                    yield finished()
                    ids, tokens, ends, shard = [], [], [0], shard + 1
        if ids:
            yield finished()
    return run


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write one file per shard to the new folder ``path``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(
            write_shards(tokenizer_json, end_id),
            f"part int, shard int, n_tokens long, doc_ids array<{id_type}>, ends array<long>, "
            "zeros array<long>, planes array<binary>, counts array<binary>",
        )
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    )


def matrix_of(row) -> WaveletMatrix:
    """The matrix of one shard row, as read from its file."""
    return WaveletMatrix(row.n_tokens, list(row.planes), list(row.zeros), list(row.counts))


def read_documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            tokens, ends = matrix_of(row).tokens().astype("<u4"), np.asarray(row.ends, dtype=np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            yield pd.DataFrame({
                "doc_id": pd.Series(list(row.doc_ids), dtype=object), "start": starts + row.before, "n_tokens": ends - starts,
                "ids": [tokens[a:b].tobytes() for a, b in zip(starts, ends)],
            })


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and ``ids`` (little-endian 32-bit) of every document."""
    shards = spark.read.parquet(path)
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # one short row per shard, whose number follows from the shard size
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(offsets), ["part", "shard"]).mapInPandas(
        read_documents, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, from its matrix alone."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["part", "shard"]].assign(n=[matrix_of(r).count(token) for r in frame.itertuples()])

    return spark.read.parquet(path).drop("doc_ids", "ends").mapInPandas(run, "part int, shard int, n long")


def corpus_token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back and return each one's place and checksum."""
    path = scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"), path, read_tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
