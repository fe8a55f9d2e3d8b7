"""Groups of documents whose shingle sets are alike, found from buckets of candidates.

Several operators name buckets such that two documents alike enough share at
least one.  Here those buckets become groups without listing all pairs of a
bucket:

1. Every member is compared with the bucket's centre, its best-connected member.
   That joins most of a group of near copies.
2. What is near a centre, but not near enough to be linked, is described by how
   it differs from the centre.  It can only be linked with another member that
   shares enough of these differences, so members meet by their differences.
3. What is far from the centre can't be linked with anything linked to the
   centre, as distances obey the triangle inequality.  Only such members are
   compared with each other directly.

A link always needs the exact similarity of the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import stored
from basketry.llm.text_hashing import mix, shingle_sets

LINKS_AT_ONCE = 1_000_000
SKETCH_BITS = 1024
RARITY_SLOTS, RARITY_BLOCK = 1 << 20, 1 << 14


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which each hash flips one bit.  Two sets differ at least as much as their bitmaps do."""
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_bits(a: str, b: str) -> Column:
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_BITS // 64))


def smallest_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) and the smallest node that it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def local_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Roots within each task's share of the links, a bounded number at a time."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= LINKS_AT_ONCE:
            links = pd.concat(held)
            yield pd.DataFrame(dict(zip(("node", "root"), smallest_roots(links["a"].to_numpy(), links["b"].to_numpy()))))
            held, size = [], 0
    if size:
        links = pd.concat(held)
        yield pd.DataFrame(dict(zip(("node", "root"), smallest_roots(links["a"].to_numpy(), links["b"].to_numpy()))))


def reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node that links reach.

    Each task contracts its share of the links.  Nodes that got several roots
    link these roots in the next, much smaller round.  Nodes are hashes, so of
    any chain a round drops about a third even where tasks hold single links.
    """
    rounds = []
    while True:
        roots = (
            links.mapInPandas(local_roots, "node binary, root binary")
            # a node has at most one root for each part of the links
            .groupBy("node").agg(F.array_sort(F.collect_set("root")).alias("roots"))
        )
        rounds.append(stored(roots, "link-roots"))
        links = (
            rounds[-1].where(F.size("roots") > 1)
            .select(F.explode(F.slice("roots", 2, F.size("roots") - 1)).alias("a"), F.col("roots")[0].alias("b")).distinct()
        )
        if links.isEmpty():
            break
    found = rounds.pop().select("node", F.col("roots")[0].alias("component"))
    for earlier in reversed(rounds):
        further = found.select(F.col("node").alias("root"), "component")
        found = (
            earlier.select("node", F.col("roots")[0].alias("root")).join(further, "root", "left")
            .select("node", F.coalesce("component", "root").alias("component"))
        )
    return stored(found, "components")


def set_key(shingles: np.ndarray) -> bytes:
    """The same 16 bytes for equal sets."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def full_sets(texts: DataFrame, first_ids: DataFrame, width: int) -> DataFrame:
    """``node, shingles``: the sets of the documents that ``first_ids`` (doc_id) names; repeated rows repeat."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [s for s in shingle_sets(frame["text"], width) if len(s)]
            yield pd.DataFrame({"node": [set_key(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    # stored first, so that Spark knows whether the ids are few enough to be sent to the texts
    wanted = texts.join(stored(first_ids.distinct(), "wanted-ids"), "doc_id", "left_semi").select("text")
    return wanted.mapInPandas(sets, "node binary, shingles array<long>")


def with_components(signed: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``signed`` (doc_id, n_shingles, node).

    ``nodes`` gives the smallest id of each set (``node, first_id``), ``groups``
    the component of each linked node.
    """
    roots = groups.join(nodes.select("node", "first_id"), "node")
    smallest = roots.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = roots.join(smallest, "component").select("node", "linked_id")
    named = stored(
        nodes.join(linked, "node", "left").select("node", F.coalesce("linked_id", "first_id").alias("component_id")), "components"
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def enough(common: Column, one: Column, other: Column, percent: int) -> Column:
    """Whether sets of two sizes with ``common`` shared elements are ``percent`` percent alike."""
    return (100 + percent) * common >= percent * (one + other)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their full sets and of what these share (``a_size, b_size, common``)."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select(
        *pairs.columns, F.size("a_set").alias("a_size"), F.size("b_set").alias("b_size"),
        F.size(F.array_intersect("a_set", "b_set")).alias("common"),
    ).distinct()


def rarity(meets: DataFrame) -> np.ndarray:
    """How often each slot of ``RARITY_SLOTS`` occurs among hashes (``meet``).

    The table has a fixed size.  Where hashes share a slot, their order by it is
    less telling but the same for everyone.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, own in frame.groupby("block"):
                counts = blocks.setdefault(block, np.zeros(RARITY_BLOCK, dtype=np.int32))
                counts[own["slot"] % RARITY_BLOCK] = np.minimum(own["count"], 1 << 30)
        yield pd.DataFrame({"block": list(blocks), "counts": [c.tobytes() for c in blocks.values()]})

    slot = F.pmod("meet", F.lit(RARITY_SLOTS)).cast("int").alias("slot")
    counted = meets.groupBy(slot).count().where("count > 1").withColumn("block", F.expr(f"slot div {RARITY_BLOCK}").cast("int"))
    table = np.zeros(RARITY_SLOTS, dtype=np.int32)
    for row in counted.repartition("block").mapInPandas(pack, "block int, counts binary").collect():  # no more than the table
        table[row["block"] * RARITY_BLOCK :][:RARITY_BLOCK] = np.frombuffer(row["counts"], dtype=np.int32)
    return table


def differences(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The differences from a centre by which members can find their links.

    ``near`` has the members near a centre (``node, centre, component,
    outside``), where ``outside`` marks those of other groups than the
    centre's.  Two members a and b with ``d`` differences each share at least
    ``(d_a + d_b - t) / 2`` of them, where ``t`` is the most in which linked
    sets of their sizes may differ.  In one order of all differences, rare ones
    first, the first shared one therefore comes early.  Columns: ``meet``,
    equal for the same difference from the same centre; ``seeks``, true for
    rows of outside members that look for others; ``d``; ``rest``, the
    differences from this one on; and the member's ``node, component, n``.
    """
    share = (100 - percent) / (100 + percent)

    def differ(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                mix(np.setxor1d(own, centre).view(np.uint64) ^ np.frombuffer(name[:8], dtype=np.uint64)).view(np.int64)
                for name, own, centre in zip(frame["centre"], frame["own"], frame["of_centre"])
            ]
            sizes = {"n": frame["own"].map(len), "centre_n": frame["of_centre"].map(len), "meets": found}
            yield frame[["node", "component", "outside"]].assign(**sizes)

    side = lambda name, content: sets.select(F.col("node").alias(name), F.col("shingles").alias(content))
    rows = near.join(side("node", "own"), "node").join(side("centre", "of_centre"), "centre")
    about = "node binary, component binary, outside boolean, n int, centre_n int"
    listed = stored(rows.mapInPandas(differ, f"{about}, meets array<long>"), "differences")

    common = rarity(listed.select(F.explode("meets").alias("meet")))

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for node, component, outside, n, centre_n, meets in frame.itertuples(index=False):
                d = len(meets)
                meets = meets[np.lexsort([meets, common[meets % RARITY_SLOTS]])]
                found = max(1, math.floor((d + share * (centre_n - n)) / 2))
                sought = max(1, math.floor(d - share * n * (1 + 100 / percent)))
                for seeks, least in ((False, found), (True, sought)):
                    if seeks and not outside:
                        continue
                    early = max(0, d - least + 1)
                    out.append(pd.DataFrame({
                        "meet": meets[:early], "seeks": seeks, "d": d, "rest": d - np.arange(early), "n": n,
                        "node": [node] * early, "component": [component] * early,
                    }))
            if out:
                yield pd.concat(out)

    return listed.mapInPandas(begin, "meet long, seeks boolean, d int, rest int, n int, node binary, component binary")


def linked_groups(buckets: DataFrame, sets: DataFrame, percent: int, maybe_alike: Callable[..., Column]) -> DataFrame:
    """``node, component`` for the nodes linked with another one.

    ``buckets`` has one row per bucket and member (``bucket, node, n, hint``),
    with the size ``n`` of the member's set.  ``maybe_alike(hint, other hint, n,
    other n, percent)`` tells from columns whether a pair is worth an exact
    comparison.  ``sets`` has all members' full sets (``node, shingles``).
    """
    one = F.struct("node", "n", "hint")
    degrees = buckets.join(buckets.groupBy("bucket").count(), "bucket").groupBy("node").agg(F.sum("count").alias("degree"))
    centres = buckets.join(degrees, "node").groupBy("bucket").agg(F.max(F.struct("degree", one.alias("to")))["to"].alias("to"))
    placed = stored(buckets.join(centres, "bucket").withColumn("centre", F.col("to.node")), "centres")

    # a set linked with one that is linked to the centre is at least so much like the centre
    within = max(1, 2 * percent - 100)
    to_centre = placed.where("node != centre").where(
        enough(F.least("n", "to.n"), F.col("n"), F.col("to.n"), within) & maybe_alike("hint", "to.hint", "n", "to.n", within)
    ).select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    near = stored(
        compared(to_centre, sets).where(enough(F.col("common"), F.col("a_size"), F.col("b_size"), within))
        .withColumn("linked", enough(F.col("common"), F.col("a_size"), F.col("b_size"), percent)),
        "near-centres",
    )
    groups = reachable(near.where("linked").select("a", "b"))

    # members near a centre, found by shared differences from it
    of = lambda name, component: groups.select(F.col("node").alias(name), F.col("component").alias(component))
    known = stored(
        near.select(F.col("a").alias("node"), F.col("b").alias("centre"), "linked")
        .join(of("node", "own"), "node", "left").join(of("centre", "whole"), "centre", "left")
        .select("node", "centre", "linked", F.coalesce("own", "node").alias("component"), F.coalesce("whole", "centre").alias("whole"))
        .withColumn("outside", F.col("component") != F.col("whole")),
        "near-members",
    )
    unsettled = known.where("outside").select("centre").distinct()
    meeting = stored(differences(known.join(unsettled, "centre", "left_semi"), sets, percent), "early-differences")
    seeking = meeting.where("seeks").select("meet", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "d", "rest")])
    needed = (100 + percent) * (F.col("d") + F.col("other_d")) - (100 - percent) * (F.col("n") + F.col("other_n"))
    by_difference = seeking.join(meeting.where("not seeks"), "meet").where(
        (F.col("component") != F.col("other_component")) & (2 * (100 + percent) * F.least("rest", "other_rest") >= needed)
    )

    # members far from the centre
    far = (
        placed.where("node != centre").join(known.select("node", "centre", "linked"), ["node", "centre"], "left")
        .where("linked is null or not linked").join(groups, "node", "left")
        .select("bucket", "node", "n", "hint", F.coalesce("component", "node").alias("component"), F.col("linked").isNull().alias("far"))
    )
    several = far.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.max("far").alias("any"))
    loose = stored(far.join(several.where("one != other and any").select("bucket"), "bucket", "left_semi"), "far-members")
    others = loose.where("far").select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "hint", "far")])
    direct = others.join(loose, "bucket").where(
        (F.col("component") != F.col("other_component"))
        & enough(F.least("n", "other_n"), F.col("n"), F.col("other_n"), percent)
        & maybe_alike("hint", "other_hint", "n", "other_n", percent)
    )
    pair = [F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")]
    late = compared(by_difference.select(*pair).unionByName(direct.select(*pair)).distinct(), sets)
    links = stored(late.where(enough(F.col("common"), F.col("a_size"), F.col("b_size"), percent)).select("a", "b"), "late-links")
    if links.isEmpty():
        return groups
    # links between groups join whole groups
    whole = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return reachable(links.unionByName(whole))
