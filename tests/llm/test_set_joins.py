"""Similarity joins against comparing all pairs, on small rows made up here."""

import random
import re

import numpy as np
import pytest

from basketry.llm import near_duplicates, ngram_join, set_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, bucket int"


def shingles(text, width):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent, width):
    sets = [shingles(text, width) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if both and 100 * both >= percent * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_texts(seed):
    """Groups of variants with 0 to 6 edits, texts that share a line, short, empty and missing ones."""
    rng = random.Random(seed)
    line = [f"line{k}" for k in range(9)]
    texts = [None, "", " \n", "one", "one", "ONE two", "one two", "a b c", "A b c", "a b c d"]
    for size in (12, 20, 33, 60, 61, 150, 400):
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        texts += [edited(rng, base, edits) for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6)]
        texts += [" ".join(base[:-2]), " ".join(base) + " more words", "  ".join(base).upper()]
    texts += [" ".join(line + [f"own{rng.randrange(10**6)}" for _ in range(rng.randint(0, 6))]) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_groups_match_all_pairs(spark, seed):
    rows = made_texts(seed)
    rows += rows[:3]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == brute_force(rows, 90, 3)


def test_similar_groups_with_exchanged_segments(spark, monkeypatch):
    rows = made_texts(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    planned = []

    def exchange_everything(crowded):
        """Drop each band's first segment and widen its second, whatever they cost."""
        bands = {r.slot // ngram_join.SLOTS for r in crowded.select("slot").distinct().collect()}
        sizes = ngram_join.band_edges(1_000, 90)
        plan = [
            (b * ngram_join.SLOTS + k, bool(k)) for b in bands for k in (0, 1) if ngram_join.segments(int(sizes[b + 1]) - 1, 90) > 1
        ]
        planned.extend(plan)
        return spark.createDataFrame(plan, "slot long, widened boolean")

    monkeypatch.setattr(ngram_join, "segment_plan", exchange_everything)
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == brute_force(rows, 90, 3)
    assert planned


def test_plan_exchanges_costly_segments_for_cheap_ones(spark):
    slots = [(1, 0, 2), (2, 0, 900), (3, 1, 2), (4, 2, 3), (5, ngram_join.SLOTS, 900)]
    plan = ngram_join.segment_plan(spark.createDataFrame(slots, "bucket long, slot long, members long"))
    assert sorted(map(tuple, plan.collect())) == [(0, False), (1, True)]


def test_no_documents_and_no_ids(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (3, "a b c d")]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (4, 3), (3, 3)}


def test_components_of_long_chains(spark):
    rng = random.Random(3)
    names = [bytes([k // 256, k % 256]) for k in range(300)]
    order = names[:]
    rng.shuffle(order)
    links = [*zip(names[:150], names[1:150]), *zip(order, order[1:])][:149] + [(names[200], names[299])]
    frame = spark.createDataFrame(links, "a binary, b binary").repartition(64)
    found = {bytes(r.node): bytes(r.component) for r in set_links.reachable(frame).collect()}
    assert found == {**{n: names[0] for n in names[:150]}, names[200]: names[200], names[299]: names[200]}


def test_alike_sets_agree_on_a_segment():
    rng = np.random.default_rng(5)
    for size in (9, 10, 19, 40, 200, 1_000):
        a = np.unique(rng.integers(1, 1 << 62, size, dtype=np.uint64))
        for lost in range(size // 9 + 1):
            b = a[lost:]
            if 100 * len(b) < 90 * len(a):
                break
            edges = ngram_join.band_edges(4 * size, 90)
            keys = [
                set(np.concatenate([ngram_join.slot_keys(s, v) for s, v, _ in ngram_join.filed(x, edges, 90)]).tolist())
                for x in (a, b)
            ]
            assert keys[0] & keys[1]


def test_large_groups_of_loose_variants(spark):
    """Variants of one text, many of them too far from it, that are linked by edits they share."""
    rng = random.Random(11)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(260):
        words = list(base)
        for _ in range(rng.randint(0, 14)):
            at = rng.randrange(len(words))
            if rng.random() < 0.5:
                del words[at]
            else:
                words[at] = f"new{at}{rng.randrange(2)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force(rows, 75, 5)
    assert 5 < len({c for _, _, c in want}) < 200
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()) == want
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == brute_force(rows, 90, 3)


def test_rarity_counts_every_hash(spark):
    values = [5, 5, 5, set_links.RARITY_SLOTS + 7, 7, -1, -1, 9]
    table = set_links.rarity(spark.createDataFrame([(v,) for v in values], "meet long"))
    assert (table[5], table[7], table[set_links.RARITY_SLOTS - 1], table[9], table.sum()) == (3, 2, 2, 0, 7)
