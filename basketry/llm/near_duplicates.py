"""Near-duplicate documents by MinHash bands and odd sketches.

Every document becomes the set of its five-word shingles, a MinHash sample of
that set, band hashes over parts of the sample, and an odd sketch: a bitmap in
which each sampled value flips one bit.  The bits in which two sketches differ
estimate how much two samples differ, most precisely when they are much alike.

Equal sets are merged first, so exact copies never meet each other.  Documents
that share a band are candidates, which ``set_links`` turns into groups without
listing all pairs of a band.  Sketches decide which pairs are worth a look; a
link needs the exact similarity of the full shingle sets.

Defined cases: a text without words, or null, is linked with nothing and kept;
a text of fewer than five words is one shingle; repeated rows are copies of
each other and share a component; rows without an id are kept and unlinked;
other columns are ignored or, in ``drop_near_duplicates``, carried along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import read_table, stored
from basketry.llm.set_links import SKETCH_BITS, differing_bits, full_sets, linked_groups, parity_bitmap, set_key, with_components
from basketry.llm.text_hashing import mix, shingle_sets

SAMPLES = 512
# 20 bands of 3 samples: two texts of similarity 0.75 miss each other twice in 100,000 times
BANDS, BAND_SAMPLES = 20, 3
# Pairs whose estimated similarity is this far below the wanted one are not compared exactly.
# At similarity 0.75 that loses 1.5 pairs in 100,000, fewer than the bands do.
MARGIN = 0.11

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_SALTS = mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(1_000))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sample's hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(values), 512):
        part = (values[k : k + 512, None] ^ _OFFSETS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """Fold a sample into a bitmap by flipping one bit for each value."""
    return parity_bitmap(mix(sample.astype(np.uint64) + _SALTS))


def band_hashes(sample: np.ndarray) -> np.ndarray:
    parts = sample[: BANDS * BAND_SAMPLES].astype(np.uint64).reshape(BANDS, BAND_SAMPLES)
    out = _SALTS[:BANDS].copy()
    for column in parts.T:
        out = mix(out + column)
    return out.view(np.int64)


def largest_difference(similarity: float) -> int:
    """Sketch bits in which two samples of this similarity differ on average."""
    changed = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** changed))


def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for shingles in shingle_sets(frame["text"]):
            if len(shingles):
                sample = min_hashes(shingles)
                rows.append((len(shingles), set_key(shingles), band_hashes(sample), odd_sketch(sample)))
            else:
                rows.append((0, None, None, None))
        out = pd.DataFrame(rows, columns=["n_shingles", "node", "bands", "sketch"])
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield out


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets are at least ``percent``
    percent alike; ``component_id`` is the smallest id that links reach.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.mapInPandas(sign, f"doc_id {id_type}, n_shingles long, node binary, bands array<long>, sketch array<long>"),
        "signed-texts",
    )
    nodes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]),
        "distinct-sets",
    )
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    members = entries.join(crowded, "bucket", "left_semi")
    about = nodes.select("node", "first_id", F.col("n_shingles").alias("n"), F.col("sketch").alias("hint"))
    buckets = stored(members.join(about, "node"), "bands")
    sets = stored(full_sets(texts, buckets.select(F.col("first_id").alias("doc_id")), 5), "full-sets")
    groups = linked_groups(
        buckets.drop("first_id"), sets, percent,
        lambda a, b, n, m, least: differing_bits(a, b) <= largest_difference(least / 100 - MARGIN),
    )
    return with_components(signed, nodes, groups)


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row left of every group of near duplicates."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 75% alike."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
