"""Phrase counts and scores against plain Python, on small rows made up here."""

import collections
import random
import re

import numpy as np

from basketry.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase int, score string"


def phrases_of(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
        words = re.findall(r"[^\x20\x09]+", piece)
        for n in (1, 2, 3):
            yield from (tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def plain_counts(rows):
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        counts[lang or "und"].update(phrases_of(text))
    return counts


def plain_collocations(rows, least, most):
    out = []
    for lang, f in plain_counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(p in (q[:-1], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -s))
    return sorted(out)


def made_rows(seed=1):
    rng = random.Random(seed)
    words = ["New", "york", "é", "city", "of", "the", "a\x00b", "日本", "to\xa0day", "x"]
    mark = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", "\r\n"])
    text = lambda n: "".join(rng.choice(words[: rng.randint(2, 10)]) + mark() for _ in range(n))
    rows = [(i, text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None]), 1, "s") for i in range(200)]
    return [*rows, rows[0], (None, None, "en", 1, "s"), (500, "", "fr", 1, "s"), (501, "?!", None, 1, "s"), (502, "solo", "it", 1, "s")]


def test_collocations_match_plain_version(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_collocations(rows, 10, 40)
    assert len(want) > 60
    assert sorted(map(tuple, collocations.collocations(docs, 10, 40).collect())) == want
    assert collocations.collocations(docs.where("false")).count() == 0


def test_counts_survive_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 12)
    monkeypatch.setattr(collocations, "HELD", 200)
    rows, counter, found, runs = made_rows(2), collocations.PhraseCounter(np.full(1 << 24, 255, dtype=np.uint8)), collections.defaultdict(collections.Counter), 0
    frames = []
    for _, text, lang, *_ in rows:
        counter.read(lang or "und", [(text or "").encode()])
        frames += counter.spill()
    assert max(len(t.tables) for t in counter.tries.values()) > 3
    early = len(frames)
    for lang in counter.tries:
        frames += counter.run(lang, 1.0)
    assert early > 3
    for frame in frames:
        split = [[*prefix.split(b" "), *([last] if last else [])] for prefix, last in zip(frame["prefix"], frame["last"])]
        assert split == sorted(split)
        for lang, phrase, count in zip(frame["lang"], split, frame["count"]):
            found[lang][tuple(w.decode() for w in phrase)] += count
    assert {k: v for k, v in found.items() if v} == {k: v for k, v in plain_counts(rows).items() if v}


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_001, 3_000_000_007, 3_000_000_019
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.selectExpr(collocations.SCORE).first()[0] == 10**6 * a * a // (l * r)


def test_rare_phrases_of_frequent_pairs_are_not_counted(spark):
    # "a b" and "b c" are frequent, "a b c" is not
    texts = [(["a b", "b c", "x y z"][k % 3], "en") for k in range(60)] + [("a b c", "en")] * 3
    found = {r["phrase"]: r["count"] for r in collocations.phrase_counts(spark.createDataFrame(texts, "text string, lang string"), 10).collect()}
    assert found == {"a": 23, "b": 43, "c": 23, "x": 20, "y": 20, "z": 20, "a b": 23, "b c": 23, "x y": 20, "y z": 20, "x y z": 20}
