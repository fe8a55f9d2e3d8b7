"""Finds passages that repeat themselves over and over, and collapses them.

A run is a stretch of words with a period: each word equals the one ``period``
words before.  Texts stuck in a loop, padded tables and repeated chat answers
are full of them.

All texts of a batch, set apart by unique marks, are compressed together into
a run-length grammar by recompression: blocks of one symbol become one symbol,
then pairs of neighbours whose first symbol falls in one half of the alphabet
and whose second falls in the other.  Equal passages are parsed equally except
near their ends, so the grammar tells how far two places agree by comparing a
few symbols on each level (``Grammar.agreement``).  For every period ``q`` such
comparisons start only from places ``(exponent - 1) * q`` words apart, one of
which lies in any run of that period.

Defined cases: null and empty texts have no runs and collapse to an empty text;
repeated rows are treated alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_hashing import mix, slices

ROUNDS = 20
PLACES_AT_ONCE = 2_000_000


class Grammar:
    """Levels of ever fewer symbols over one sequence whose first and last symbols occur once."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray | None]] = []
        # the highest level on which a symbol starts at each place
        self.top = np.zeros(n + 1, dtype=np.int8)
        starts, symbols, unused = np.arange(n + 1), symbols.astype(np.int64), int(symbols.max()) + 1
        for number in range(ROUNDS):
            heads = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            if len(heads) < len(symbols):
                bounds = np.append(heads, len(symbols))
                lengths = np.diff(bounds)
                self.levels.append((starts, symbols, bounds))
                symbols, starts = symbols[heads], starts[bounds]
                long = lengths > 1
                _, names = np.unique(symbols[long] * (n + 1) + lengths[long], return_inverse=True)
                symbols[long] = names + unused
                unused += len(names)
                self.top[starts] += 1
            half = (mix(symbols.astype(np.uint64) + np.uint64(number << 48)) & np.uint64(1)).astype(bool)
            firsts = np.flatnonzero(~half[:-1] & half[1:])
            if not len(firsts):
                continue
            self.levels.append((starts, symbols, None))
            _, names = np.unique(symbols[firsts] * unused + symbols[firsts + 1], return_inverse=True)
            symbols = symbols.copy()
            symbols[firsts] = names + unused
            unused += len(names)
            kept = np.ones(len(symbols) + 1, dtype=bool)
            kept[firsts + 1] = False
            symbols, starts = symbols[kept[:-1]], starts[kept]
            self.top[starts] += 1
            if len(symbols) < 64:
                break
        self.levels.append((starts, symbols, None))

    def step(self, level: int, a: np.ndarray, b: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Move two places over the next symbol, or block of one symbol, that they share.

        Returns the new places and whether the following symbols may still agree.
        """
        starts, symbols, bounds = self.levels[level]
        i, j = np.searchsorted(starts, a), np.searchsorted(starts, b)
        if not forward:
            i, j = i - 1, j - 1
        same = symbols[i] == symbols[j]
        if bounds is None:
            count, going = same.astype(np.int64), same
        else:
            block = lambda at: np.searchsorted(bounds, at, side="right")
            left, right = (bounds[block(i)] - i, bounds[block(j)] - j) if forward else (
                i - bounds[block(i) - 1] + 1, j - bounds[block(j) - 1] + 1
            )
            count, going = np.where(same, np.minimum(left, right), 0), same & (left == right)
        if forward:
            return starts[i + count], starts[j + count], going
        return starts[i + 1 - count], starts[j + 1 - count], going

    def agreement(self, a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on, or before them; ``a`` and ``b`` must differ."""
        here, there = a.copy(), b.copy()
        reached = np.full(len(a), len(self.levels) - 1)
        going = np.arange(len(a))
        for level in range(len(self.levels) - 1):
            # places inside a symbol of the next level first move to its end
            inside = going[np.minimum(self.top[here[going]], self.top[there[going]]) <= level]
            here[inside], there[inside], still = self.step(level, here[inside], there[inside], forward)
            reached[inside[~still]] = level
            going = going[reached[going] > level]
            if not len(going):
                break
        while len(going):
            here[going], there[going], still = self.step(len(self.levels) - 1, here[going], there[going], forward)
            going = going[still]
        for level in range(int(reached.max(initial=0)) - 1, -1, -1):
            # the symbols above differ, yet may begin alike
            below = np.flatnonzero(reached > level)
            here[below], there[below], _ = self.step(level, here[below], there[below], forward)
        return np.abs(here - a)


def places(sizes: np.ndarray, begins: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run of ``exponent`` periods holds a place and the word one period on."""
    periods = sizes // exponent
    owner = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    count = -(-(sizes[owner] - period) // ((exponent - 1) * period))
    done = np.cumsum(count)
    cuts = np.searchsorted(done, np.arange(PLACES_AT_ONCE, done[-1] if len(done) else 0, PLACES_AT_ONCE))
    for part in np.split(np.arange(len(owner)), np.unique(cuts)):
        many = count[part]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        q = np.repeat(period[part], many)
        yield np.repeat(begins[owner[part]], many) + (exponent - 1) * q * step, q


def find_runs(texts: list[list[bytes]], exponent: int, least: int) -> pd.DataFrame:
    """All runs of a batch of texts (``text, start, length, period``), ordered by these columns."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ids, names = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
    begins = np.cumsum(sizes + 1) - sizes  # behind one mark each
    symbols = len(names) + np.arange(len(ids) + len(texts) + 1)
    inside = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))
    symbols[inside] = ids
    grammar, found = Grammar(symbols), []
    for place, period in places(sizes, begins, exponent):
        equal = symbols[place] == symbols[place + period]
        place, period = place[equal], period[equal]
        start = place - grammar.agreement(place, place + period, forward=False)
        end = place + period + grammar.agreement(place, place + period)
        long = end - start >= np.maximum(least, exponent * period)
        found.append(np.stack([start[long], end[long], period[long]]))
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    text = np.searchsorted(begins, start, side="right") - 1
    runs = pd.DataFrame({"text": text, "start": start - begins[text], "length": end - start, "period": period})
    # multiples of a run's smallest period give the same stretch
    return runs.groupby(["text", "start", "length"], as_index=False)["period"].min().sort_values(["text", "start", "period"])


def collapse(words: list[bytes], runs: pd.DataFrame) -> bytes:
    """The words joined by spaces, without what follows the first period of any run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, (runs["start"] + runs["period"]).to_numpy(), 1)
    np.add.at(change, (runs["start"] + runs["length"]).to_numpy(), -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists the stretches of at least ``least`` words and ``exponent``
    periods that can't be extended, as (start, length, period) by start and
    period.  ``collapsed`` is the text with only the first period of each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for part in slices(((t or "").encode("utf-8") for t in frame["text"])):
                words = [t.split() for t in part]
                runs = find_runs(words, exponent, least)
                listed, collapsed = [[] for _ in part], [b" ".join(w) for w in words]
                for text, own in runs.groupby("text"):
                    listed[text] = own[["start", "length", "period"]].to_dict("records")
                    collapsed[text] = collapse(words[text], own)
                ids = frame["doc_id"].iloc[done : done + len(part)].to_numpy()
                done += len(part)
                yield pd.DataFrame({"doc_id": ids, "runs": listed, "collapsed": [c.decode("utf-8") for c in collapsed]})

    return docs.select("doc_id", "text").mapInPandas(
        work, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))))
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    return found.withColumn("best", F.array_min(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
