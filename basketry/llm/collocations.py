"""Mines phrases whose words occur together far more often than chance.

Phrases are counted in a burst trie (``PhraseTrie``): hash tables under a
shallow trie of word numbers.  A table that grows too large bursts into one
table for each next word.  When a task's trie holds too many phrases, whole
subtrees leave it as sorted runs.  Spark deals the runs by their first two
words and adds them up there, so that even the most common first word spreads
over many tasks.

Earlier passes mark the phrases that may be frequent, first pairs and then
triples of marked pairs, in a bitmap of fixed size.  Only marked phrases enter
the tries.  Phrases that share a bit are marked together, so the bitmap saves
work but decides nothing.

A phrase of two or three words scores by its weakest cut: how often it occurs
compared with the two parts on either side of the cut.

Defined cases: null and empty texts hold no words; documents without a language
count as ``und``; repeated rows count each time; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import read_table, stored
from basketry.llm.text_hashing import Substrings, mix, slices

BITS = 21  # of a word's number; three words make one key
LONGEST = 3
BURST = 50_000  # phrases in a table before it bursts
MARK_BITS = 27  # the bitmap of phrases has two to this power bits, 16 MB
BLOCK = 32_768  # bits that are counted together
HELD = 1_000_000  # phrases in a task's tries before subtrees leave
# a million times a * a / (l * r), rounded down; products of counts may need more than 64 bits
SCORE = "cast(1000000 * cast(a as decimal(13)) * cast(a as decimal(13)) div (cast(l as decimal(13)) * cast(r as decimal(13))) as long)"
CUT = b"\xff"  # never part of UTF-8 text, so it can mark the end of a piece
_FOLD = bytes(
    255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in folded text, and the number of piece ends before it."""
    codes = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    cut = codes == CUT[0]
    inside = ~(cut | (codes == 32) | (codes == 9))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return Substrings(codes).hashes(starts, ends), np.cumsum(cut)[starts]


def phrase_bits(words: np.ndarray, size: int, lang: str) -> np.ndarray:
    """The bit of each phrase of ``size`` neighbouring hashed words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(3) + words[k : k + n]
    salt = np.uint64(zlib.crc32(lang.encode("utf-8")))
    return (mix(total + salt) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def is_marked(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def frequent_phrases(texts: DataFrame, least: int, size: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of all phrases of ``size`` words found ``least`` times or more in ``texts`` (text, lang).

    With ``shorter``, a bitmap that has all such phrases with one word less, only phrases made of those are counted.
    """

    every = -(-least // 65_535)  # so many phrases count as one where ``least`` is beyond 16 bits
    highest = -(-least // every)

    def counted(bits: list[np.ndarray]) -> pd.DataFrame:
        found, counts = np.unique(np.concatenate(bits), return_counts=True)
        block, first = np.unique(found // BLOCK, return_index=True)
        cuts = np.append(first, len(found))
        places, counts = (found % BLOCK).astype(np.uint16), np.minimum(-(-counts // every), highest).astype(np.uint16)
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame({"block": block, "places": [places[p].tobytes() for p in parts], "counts": [counts[p].tobytes() for p in parts]})

    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                for part in slices(t.encode("utf-8") for t in own["text"]):
                    words, piece = word_hashes(CUT.join(part).translate(_FOLD))
                    bits = phrase_bits(words, size, lang)
                    may = piece[size - 1 :] == piece[: len(bits)]
                    if shorter is not None:
                        parts = is_marked(shorter, phrase_bits(words, size - 1, lang))
                        may &= parts[:-1] & parts[1:]
                    held.append(bits[may])
                    if sum(map(len, held)) > 4_000_000:
                        yield counted(held)
                        held = []
        if held:
            yield counted(held)

    def marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, places, counts in zip(frame["block"], frame["places"], frame["counts"]):
                total = totals.setdefault(block, np.zeros(BLOCK, dtype=np.int32))
                at = np.frombuffer(places, dtype=np.uint16)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, dtype=np.uint16), highest)
        bits = [np.packbits(total >= highest, bitorder="little").tobytes() for total in totals.values()]
        yield pd.DataFrame({"block": list(totals), "bits": bits})

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.mapInPandas(phrases, "block int, places binary, counts binary").repartition(parts, "block")
    bitmap = np.zeros((1 << MARK_BITS) // 8, dtype=np.uint8)
    for row in dealt.mapInPandas(marks, "block int, bits binary").collect():  # no more than the bitmap
        bitmap[row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


class PhraseTrie:
    """Counts of phrases, each a key of ``LONGEST`` word numbers; 0 stands for no word."""

    def __init__(self) -> None:
        # tables by the smallest key of their subtree, which ends in zeros below the table's depth
        self.firsts, self.depths, self.tables = np.zeros(1, dtype=np.int64), [0], [{}]
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for distinct keys in ascending order."""
        bounds = np.append(np.searchsorted(keys, self.firsts), len(keys))
        crowded = []
        for k in np.flatnonzero(np.diff(bounds)):
            table, part = self.tables[k], slice(bounds[k], bounds[k + 1])
            before = len(table)
            for key, count in zip(keys[part].tolist(), counts[part].tolist()):
                table[key] = table.get(key, 0) + count
            self.size += len(table) - before
            if len(table) > BURST and self.depths[k] < LONGEST - 1:
                crowded.append(k)
        for k in reversed(crowded):
            self.burst(k)

    def burst(self, k: int) -> None:
        """Replace a table by one for each word that follows its prefix."""
        shift = BITS * (LONGEST - 1 - self.depths[k])
        children: dict[int, dict[int, int]] = {}
        for key, count in self.tables[k].items():
            children.setdefault(key >> shift, {})[key] = count
        # words without a table of their own share the one before them until it bursts in turn
        heads, merged = [], []
        for head in sorted(children):
            if merged and len(merged[-1]) + len(children[head]) <= BURST // 8:
                merged[-1].update(children[head])
            else:
                heads.append(head << shift)
                merged.append(children[head])
        heads[0] = int(self.firsts[k])
        alone = [len({key >> shift for key in (min(t), max(t))}) == 1 for t in merged]
        self.firsts = np.concatenate([self.firsts[:k], np.array(heads, dtype=np.int64), self.firsts[k + 1 :]])
        self.depths[k : k + 1] = [self.depths[k] + one for one in alone]
        self.tables[k : k + 1] = merged

    def take(self, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees, at least ``share`` of all phrases, and return their keys and counts."""
        keys, counts, wanted = [], [], share * self.size
        for k in sorted(range(len(self.tables)), key=lambda k: -len(self.tables[k])):
            table, self.tables[k] = self.tables[k], {}
            keys.append(np.fromiter(table.keys(), np.int64, len(table)))
            counts.append(np.fromiter(table.values(), np.int64, len(table)))
            self.size -= len(table)
            wanted -= len(table)
            if wanted <= 0:
                break
        return np.concatenate(keys), np.concatenate(counts)


class PhraseCounter:
    """The tries of one task, one for each language, over one numbering of words.

    ``marked`` is the bitmap of phrases of two words and more that are counted.
    """

    def __init__(self, marked: np.ndarray) -> None:
        self.marked = marked
        self.numbers: dict[bytes, int] = {}
        self.tries: dict[str, PhraseTrie] = {}

    def read(self, lang: str, texts: list[bytes]) -> None:
        joined = CUT.join(t.translate(_FOLD) for t in texts)
        tokens, words = pd.factorize(np.array([CUT, *joined.replace(CUT, b" " + CUT + b" ").split(), CUT], dtype=object))
        numbers = self.numbers
        known = np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in words[1:].tolist())], dtype=np.int64)
        ids = known[tokens]
        hashes = np.concatenate([np.zeros(1, dtype=np.uint64), word_hashes(b" ".join(words[1:]))[0]])[tokens]
        keys = []
        for length in range(1, LONGEST + 1):
            n = len(ids) - length + 1
            key, whole = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
            for k in range(length):
                key |= ids[k : k + n] << (BITS * (LONGEST - 1 - k))
                whole &= ids[k : k + n] > 0
            if length > 1:
                whole &= is_marked(self.marked, phrase_bits(hashes, length, lang))
            keys.append(key[whole])
        self.tries.setdefault(lang, PhraseTrie()).add(*np.unique(np.concatenate(keys), return_counts=True))

    def run(self, lang: str, share: float) -> Iterator[pd.DataFrame]:
        """Take subtrees out of a trie as a run of phrases, sorted by their words."""
        keys, counts = self.tries[lang].take(share)
        parts = [(keys >> (BITS * k)) & ((1 << BITS) - 1) for k in reversed(range(LONGEST))]
        used = np.unique(np.concatenate([np.zeros(1, dtype=np.int64), *parts]))
        words = np.array([b"", *self.numbers], dtype=object)[used]
        order = np.argsort(words, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        words, spaced = words[order], np.array([b" " + w if w else w for w in words[order]], dtype=object)
        parts = [rank[np.searchsorted(used, p)] for p in parts]
        in_order = np.lexsort(parts[::-1])
        for chosen in np.array_split(in_order, len(in_order) // 200_000 + 1):
            first, second, third = (p[chosen] for p in parts)
            yield pd.DataFrame({
                "lang": lang, "prefix": words[first] + spaced[second], "last": words[third], "count": counts[chosen].astype(np.int64)
            })

    def spill(self) -> Iterator[pd.DataFrame]:
        """Make room where the tries, or the numbering, have grown too large."""
        full = len(self.numbers) > (1 << BITS) - 2_000_000 // 2
        if full or sum(t.size for t in self.tries.values()) > HELD:
            for lang in list(self.tries):
                yield from self.run(lang, 1.0 if full else 0.5)
        if full:
            self.numbers, self.tries = {}, {}


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, count`` for all words, and all phrases of two or three words found ``least`` times, in ``docs`` (text, lang).

    Some rarer phrases may be among them.  Phrases never cross punctuation or
    line ends; their words are joined by spaces.
    """
    texts = docs.where("text is not null").select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    marked = frequent_phrases(texts, least, 2)
    for size in range(3, LONGEST + 1):
        marked |= frequent_phrases(texts, least, size, marked)

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PhraseCounter(marked)
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                for part in slices(t.encode("utf-8") for t in own["text"]):
                    counter.read(lang, part)
                    yield from counter.spill()
        for lang in list(counter.tries):
            yield from counter.run(lang, 1.0)

    runs = texts.mapInPandas(work, "lang string, prefix binary, last binary, count long")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = runs.repartition(parts, "lang", "prefix").groupBy("lang", "prefix", "last").agg(F.sum("count").alias("count"))
    third = F.when(F.length("last") > 0, F.col("last").cast("string"))
    return merged.select("lang", F.concat_ws(" ", F.col("prefix").cast("string"), third).alias("phrase"), "count")


def collocations(docs: DataFrame, least: int = 10, most: int = 2_000) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language of ``docs`` (text, lang).

    Columns: ``lang, rank, phrase``; ``a``, ``l`` and ``r``, the occurrences of
    the phrase and of the parts before and after its weakest cut; ``n``, all
    words of the language; ``score``, a million times ``a * a / (l * r)``.
    Phrases need ``least`` occurrences.  One that mostly occurs inside a longer
    phrase is left out.
    """
    counts = phrase_counts(docs, least).withColumn("size", F.size(F.split("phrase", " ")))
    # rare words only matter for the number of words
    words = F.when((F.col("size") == 1) & (F.col("count") < least), F.lit(None)).otherwise(F.col("phrase"))
    kept = stored(
        counts.where(f"size = 1 or count >= {least}").groupBy("lang", words.alias("phrase"), "size").agg(F.sum("count").alias("count")),
        "phrase-counts",
    )
    totals = kept.where("size = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = kept.where("phrase is not null")
    candidates = frequent.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    part = lambda name: frequent.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("l_part"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("r_part"),
    )
    weakest = (
        cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
        .withColumn("score", F.expr(SCORE))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = lambda start: F.array_join(F.slice("words", start, F.col("size") - 1), " ")
    covered = (
        candidates.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(inner(1), inner(2))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    left = weakest.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    scored = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each share first, so that no task sorts a whole language
    shares = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = shares.withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(f"place <= {most}")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(f"rank <= {most}")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
