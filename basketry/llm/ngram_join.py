"""Exact similarity join of documents on their word n-grams, by partitioning the universe of n-grams.

A set of size n may differ from a set at least ``percent`` percent alike in
``h`` n-grams at most.  Every n-gram therefore belongs, by its hash, to one of
``h + 1`` segments: two alike sets must agree on a whole segment.  Sizes are
cut into bands that fix ``h``; a set is filed under its own band and the next
larger one, so every pair meets in the band of its larger set.

Some segments are costly, because many sets agree on them, such as those of a
common line.  A costly segment is left out, and for each one left out a cheap
segment of the same band also finds sets that differ there by one n-gram.
Whole bands decide alike: with one segment dropped and one allowed a
difference, ``h`` differences still can't spoil all segments.  What remains are
candidates, which ``set_links`` compares exactly.

Defined cases: a text without words, or null, has an empty set and is linked
with nothing; a text of fewer words than an n-gram is one n-gram; repeated rows
are copies of each other; rows without an id have no component; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import read_table, stored
from basketry.llm.set_links import differing_bits, full_sets, linked_groups, parity_bitmap, set_key, with_components
from basketry.llm.text_hashing import mix, shingle_sets

SLOTS = 1 << 32  # a slot is band * SLOTS + segment


def band_edges(largest: int, percent: int) -> np.ndarray:
    """First size of every band up to ``largest`` and two more: partners of a set lie in its band or the next."""
    edges = [1]
    while len(edges) < 3 or edges[-3] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def segments(last_size: int, percent: int) -> int:
    """One more than the n-grams in which alike sets of up to ``last_size`` may differ."""
    return 2 * last_size * (100 - percent) // (100 + percent) + 1


def slot_keys(slots: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """One number for a slot and the sum of the n-grams there."""
    return mix(sums + mix(slots.astype(np.uint64))).view(np.int64)


def filed(shingles: np.ndarray, edges: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The slots of a set in both its bands, the sum in each slot, and each n-gram's slot."""
    own = int(np.searchsorted(edges, len(shingles), side="right")) - 1
    for band in (own, own + 1):
        count = segments(int(edges[band + 1]) - 1, percent)
        place = ((shingles >> np.uint64(8)) % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, dtype=np.uint64)
        np.add.at(sums, place, shingles)
        yield band * SLOTS + np.arange(count), sums, band * SLOTS + place


def similar_groups(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``width``-word n-grams are at least
    ``percent`` percent alike; ``component_id`` is the smallest id that links
    reach.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = band_edges(1, percent)
        for frame in frames:
            rows = []
            for shingles in shingle_sets(frame["text"], width):
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                if edges[-3] <= len(shingles):
                    edges = band_edges(2 * len(shingles), percent)
                slots, sums, _ = (np.concatenate(x) for x in zip(*filed(shingles, edges, percent)))
                rows.append((len(shingles), set_key(shingles), slots, slot_keys(slots, sums), parity_bitmap(shingles)))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "slots", "buckets", "hint"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    signed = stored(
        texts.mapInPandas(
            sign, f"doc_id {id_type}, n_shingles long, node binary, slots array<long>, buckets array<long>, hint array<long>"
        ),
        "filed-texts",
    )
    nodes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("hint").alias("hint")),
        "distinct-sets",
    )
    # one row of every distinct set; rows that repeat an id and its text repeat their entries, which does no harm
    firsts = signed.join(nodes.select("node", F.col("first_id").alias("doc_id")), ["node", "doc_id"], "left_semi")
    entries = firsts.select("node", F.explode(F.arrays_zip("slots", "buckets")).alias("e")).select("node", "e.slots", "e.buckets")
    crowded = stored(
        entries.groupBy(F.col("buckets").alias("bucket")).agg(F.first("slots").alias("slot"), F.count("*").alias("members"))
        .where("members > 1"),
        "crowded-buckets",
    )
    plan = stored(segment_plan(crowded), "segment-plan")
    dropped, widened = plan.where("not widened").select("slot"), plan.where("widened").select("slot")
    found = entries.join(crowded.join(dropped, "slot", "left_anti").select(F.col("bucket").alias("buckets")), "buckets", "left_semi")
    members = found.select(F.col("buckets").alias("bucket"), "node")
    if not plan.isEmpty():
        wide = entries.join(widened.withColumnRenamed("slot", "slots"), "slots").groupBy("node").agg(F.collect_set("slots").alias("slots"))
        near = one_apart(texts, wide.join(nodes, "node"), percent, width)
        several = near.groupBy("bucket").count().where("count > 1").select("bucket")
        members = members.unionByName(near.join(several, "bucket", "left_semi")).distinct()
    buckets = stored(members.join(nodes, "node"), "buckets")
    sets = stored(full_sets(texts, buckets.select(F.col("first_id").alias("doc_id")), width), "full-sets")
    # sets differ at least as much as their bitmaps
    possible = lambda a, b, n, m, least: (100 + least) * differing_bits(a, b) <= (100 - least) * (F.col(n) + F.col(m))
    groups = linked_groups(buckets.drop("first_id"), sets, percent, possible)
    return with_components(signed, nodes, groups).drop("kept")


def segment_plan(crowded: DataFrame) -> DataFrame:
    """``slot, widened``: the segments to leave out and, one for each, those that allow a difference.

    ``crowded`` has the buckets with several members (``bucket, slot,
    members``).  The costliest segment of a band is exchanged for its cheapest,
    the next costliest for the next cheapest, as long as the candidates saved
    outweigh the entries that one-off neighbours add.
    """
    cost = crowded.groupBy("slot").agg(
        F.sum(F.col("members") * (F.col("members") - 1) / 2).alias("pairs"), F.sum("members").alias("entries")
    ).withColumn("band", F.floor(F.col("slot") / SLOTS))
    band = Window.partitionBy("band")
    ranked = cost.select(
        "*", F.row_number().over(band.orderBy(F.desc("pairs"), "slot")).alias("from_top"),
        F.row_number().over(band.orderBy("pairs", F.desc("slot"))).alias("from_bottom"),
        F.max("entries").over(band).alias("most_entries"),
    )
    top = ranked.select("band", F.col("slot").alias("costly"), F.col("pairs").alias("saved"), F.col("from_top").alias("k"))
    bottom = ranked.select("band", F.col("slot").alias("cheap"), "pairs", "most_entries", F.col("from_bottom").alias("k"), "from_top")
    # a set has about ten n-grams in a segment, each of which adds an entry
    trades = top.join(bottom, ["band", "k"]).where("k < from_top and saved > 4 * pairs + 20 * most_entries")
    return trades.select(F.explode(F.array(
        F.struct(F.col("costly").alias("slot"), F.lit(False).alias("widened")),
        F.struct(F.col("cheap").alias("slot"), F.lit(True).alias("widened")),
    )).alias("s")).select("s.*")


def one_apart(texts: DataFrame, wanted: DataFrame, percent: int, width: int) -> DataFrame:
    """``bucket, node``: the content of wanted slots, and that content without each of its n-grams.

    Two sets that differ by one n-gram in a slot share a bucket.  ``wanted``
    names the slots of each set (``node, first_id, slots``).
    """

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for wide, node, shingles in zip(frame["slots"], frame["node"], shingle_sets(frame["text"], width)):
                if set_key(shingles) != node:
                    continue  # another text with the same id
                keys = []
                for slots, sums, places in filed(shingles, band_edges(2 * len(shingles), percent), percent):
                    kept = np.isin(slots, wide)
                    keys.append(slot_keys(slots[kept], sums[kept]))
                    of = np.isin(places, wide)
                    keys.append(slot_keys(places[of], sums[places[of] % SLOTS] - shingles[of]))
                bucket = np.unique(np.concatenate(keys))
                # one-off buckets are kept apart from those of equal segments
                yield pd.DataFrame({"bucket": ~bucket, "node": [node] * len(bucket)})

    named = wanted.select(F.col("first_id").alias("doc_id"), "node", "slots")
    return texts.join(named, "doc_id").select("text", "node", "slots").mapInPandas(neighbours, "bucket long, node binary")


def corpus_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word n-grams are at least 90% alike."""
    return similar_groups(read_table(spark, data_dir, "documents"))
