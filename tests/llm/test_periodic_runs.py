"""Periodic runs against trying every period at every place, on small rows made up here."""

import hashlib
import random

import numpy as np
import pytest

from basketry.llm import periodic_runs
from basketry.llm.periodic_runs import Grammar


def plain_runs(words, exponent=4, least=6):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i - q if start is None else start
            elif start is not None:
                if i - start >= max(least, exponent * q):
                    found.setdefault((start, i - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def made_texts(seed, count=150):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        while len(words) < rng.choice([5, 40, 200]):
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
            words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_plain_search(seed):
    texts = made_texts(seed) + [[], ["a"] * 6, ["a"] * 5, ["a", "b"] * 3, list("ab" * 4), ["a"] * 3000]
    found = periodic_runs.find_runs([[w.encode() for w in t] for t in texts], 4, 6)
    for number, words in enumerate(texts):
        own = found[found["text"] == number][["start", "length", "period"]]
        assert list(own.itertuples(index=False, name=None)) == plain_runs(words), words


def test_places_can_be_tried_in_parts(monkeypatch):
    texts = [[w.encode() for w in t] for t in made_texts(9)]
    whole = periodic_runs.find_runs(texts, 4, 6)
    monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", 50)
    assert periodic_runs.find_runs(texts, 4, 6).equals(whole)


def test_agreement_of_any_two_places():
    rng = np.random.default_rng(3)
    text = np.concatenate([np.tile(rng.integers(0, 3, 7), 40), rng.integers(0, 2, 200), np.zeros(60, int), rng.integers(0, 2, 50)])
    text = np.concatenate([[90], text, text[:150], [91]])
    grammar = Grammar(text)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(1, len(text)), np.arange(1, len(text))))
    a, b = a[a < b], b[a < b]
    ahead, behind = grammar.agreement(a, b), grammar.agreement(a, b, forward=False)
    for i in range(0, len(a), 97):
        x, y, n, m = a[i], b[i], 0, 0
        while text[x + n] == text[y + n]:
            n += 1
        while text[x - m - 1] == text[y - m - 1]:
            m += 1
        assert (n, m) == (ahead[i], behind[i])


def test_report_and_collapsed_text(spark):
    rows = [(1, "go on and on and on and on and  on\nthen x"), (2, None), (3, ""), (4, "é é é é é é"), (5, "a b"), (5, "a b"), (None, "a")]
    docs = spark.createDataFrame([(*r, 0, "s") for r in rows], "doc_id long, text string, runs int, collapsed string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 9, 2)]
    assert [found[i].collapsed for i in (1, 2, 3, 4, 5)] == ["go on and then x", "", "", "é", "a b"]
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(report[1]) == (1, 1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("go on and then x"))
    assert tuple(report[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.run_report(docs.where("false")).count() == 0
