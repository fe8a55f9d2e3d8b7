"""Quality of a text as judged by a small convolutional network over its bytes.

Filters over ``TAPS`` neighbouring bytes slide over the whole text.  Their
responses are max-pooled in overlapping chunks that cover every byte, and the
mean over all chunks gives one probability.  A filter is a table of one weight
per tap and byte value, so scoring is a few table lookups per byte.

The network learns from a bounded sample of labelled documents, ``most_rows``
at most on average, of which each training pass reads up to ``PASS_CHUNKS``
chunks; scoring always reads whole texts.

Defined cases: null and empty texts get the score of a text without content;
labels other than 0 and 1 are ignored; without labels of both kinds every
score is the share of label 1 (one half without labels); repeated rows get
equal scores; other columns are ignored or, in ``drop_poor_texts``, carried
along.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import fold, free_name, hashed_sample, read_table

TAPS, FILTERS = 6, 16
HALF = 256  # a chunk is two halves; neighbouring chunks share one
PASS_CHUNKS = 8
SPAN = 1_000  # chunks of a text that are scored at a time


@dataclass
class Network:
    tables: np.ndarray  # tap, byte, filter
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for every text, whatever its neighbours are."""
        sums, chunks = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        for part in groups(spans(texts), 50_000):
            owners = np.array([owner for owner, _, _ in part])
            sizes = np.array([size for _, _, size in part])
            data = np.frombuffer(b"".join(text for _, text, _ in part), np.uint8)
            n = len(data) - TAPS + 1
            response = self.tables[0][data[:n]]
            for k in range(1, TAPS):
                response += self.tables[k][data[k : n + k]]
            ends = np.cumsum(sizes + TAPS)
            begins = ends - sizes - TAPS
            # windows that start behind a span belong to no text
            behind = (ends[:, None] - 1 - np.arange(TAPS)).ravel()
            response[behind[behind < n]] = -np.inf
            halves = -(-sizes // HALF)
            first = np.cumsum(halves) - halves
            starts = np.repeat(begins, halves) + HALF * (np.arange(halves.sum()) - np.repeat(first, halves))
            pooled = np.maximum.reduceat(response, starts, axis=0)
            # join each half with the next one of its span
            last = np.zeros(len(pooled), dtype=bool)
            last[first + halves - 1] = True
            joined = np.maximum(pooled, np.where(last[:, None], pooled, np.roll(pooled, -1, axis=0)))
            counted = ~last
            counted[first[halves == 1]] = True
            active = np.maximum(joined, 0) * counted[:, None]
            np.add.at(sums, owners, np.add.reduceat(active, first, axis=0))
            np.add.at(chunks, owners, np.maximum(1, halves - 1))
        mean = sums / np.maximum(1, chunks)[:, None]
        return 1 / (1 + np.exp(-np.clip((mean * self.weights).sum(axis=1) + self.bias, -30, 30)))


def spans(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes, int]]:
    """Each text as spans of up to ``SPAN`` chunks: its number, the bytes with ``TAPS`` more behind them, their count.

    Neighbouring spans of a text share half a chunk, so that together they
    hold every chunk once and a long text needs no more memory than many
    short ones.
    """
    for number, text in enumerate(texts):
        raw = (text or "").encode("utf-8") or b"\0"
        for start in range(0, max(1, len(raw) - HALF), SPAN * HALF):
            size = min(len(raw) - start, (SPAN + 1) * HALF)
            yield number, raw[start : start + size + TAPS].ljust(size + TAPS, b"\0"), size


def groups(parts: Iterable[tuple[int, bytes, int]], most: int) -> Iterator[list[tuple[int, bytes, int]]]:
    """Consecutive spans in lists of about ``most`` bytes."""
    group, size = [], 0
    for part in parts:
        if group and size + part[2] > most:
            yield group
            group, size = [], 0
        group.append(part)
        size += part[2]
    if group:
        yield group


def chunk_bytes(text: bytes, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``PASS_CHUNKS`` chunks of a text, drawn anew for every pass, and how many windows start in each."""
    starts = np.arange(max(1, -(-len(text) // HALF) - 1)) * HALF
    if len(starts) > PASS_CHUNKS:
        starts = rng.choice(starts, PASS_CHUNKS, replace=False)
    size = 2 * HALF + TAPS - 1
    chunks = np.stack([np.frombuffer(text[s : s + size].ljust(size, b"\0"), np.uint8) for s in starts])
    return chunks, np.minimum(2 * HALF, len(text) - starts)


def train(texts: list[str], labels: list[int], passes: int = 6, batch: int = 32, rate: float = 0.02) -> Network:
    """Fit a network by gradient descent; the same texts give the same network."""
    rng = np.random.default_rng(11)
    share = float(np.mean(labels)) if labels else 0.5
    net = Network(rng.normal(0, 0.1, (TAPS, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.3, FILTERS), 0.0)
    if share in (0.0, 1.0) or not labels:
        return Network(net.tables, np.zeros(FILTERS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    raw, wanted = [t.encode("utf-8") or b"\0" for t in texts], np.array(labels, dtype=float)
    moments = [[np.zeros_like(x, dtype=float), np.zeros_like(x, dtype=float)] for x in (net.tables, net.weights, np.zeros(1))]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(raw))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            parts, windows = zip(*(chunk_bytes(raw[i], rng) for i in chosen))
            x, own = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            pool = (own == np.arange(len(parts))[:, None]) / np.array([len(p) for p in parts])[:, None]
            response = sum(net.tables[k][x[:, k : k + 2 * HALF]] for k in range(TAPS))
            response[np.arange(2 * HALF) >= np.concatenate(windows)[:, None]] = -np.inf
            at = response.argmax(axis=1)
            top = np.take_along_axis(response, at[:, None], axis=1)[:, 0]
            mean = pool @ np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(mean @ net.weights + net.bias))) - wanted[chosen]) / len(chosen)
            back = (pool.T @ (error[:, None] * net.weights)) * (top > 0)
            slope = np.zeros_like(net.tables, dtype=float)
            rows, filters = np.arange(len(x))[:, None], np.arange(FILTERS)
            for k in range(TAPS):
                np.add.at(slope[k], (x[rows, at + k], filters), back)
            step += 1
            moves = []
            for (m, v), g in zip(moments, (slope, mean.T @ error, np.array([error.sum()]))):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                moves.append(rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6))
            net.tables -= moves[0].astype(np.float32)
            net.weights -= moves[1]
            net.bias -= float(moves[2][0])
    return net


def fit_quality_network(docs: DataFrame, labels: DataFrame, most_rows: int = 2_000, most_chars: int = 100_000) -> Network:
    """Train on about ``most_rows`` of ``labels`` (doc_id, quality).

    Of a text longer than ``most_chars``, that many characters from a place
    chosen by its hash are used.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = hashed_sample(usable, F.col("doc_id"), most_rows, usable.count())
    # the sample is bounded, so it can go to every task
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - most_chars + 1))
    rows = (
        docs.where("text is not null")
        .select("doc_id", F.substr("text", start, F.lit(most_chars)).alias("text")).join(F.broadcast(chosen), "doc_id")
        .toPandas().sort_values(["doc_id", "text", "quality"])
    )
    return train(rows["text"].tolist(), rows["quality"].astype(int).tolist())


def score_column(net: Network) -> Column:
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(net.scores(part.tolist()), dtype="float64")

    return score("text")


def drop_poor_texts(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose score is under ``least``."""
    score = free_name(docs, "score")
    return docs.withColumn(score, score_column(fit_quality_network(docs, labels))).where(F.col(score) >= least).drop(score)


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; every fifth, by a checksum of its id, is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = fit_quality_network(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = docs.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), score_column(net).alias("score")
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
