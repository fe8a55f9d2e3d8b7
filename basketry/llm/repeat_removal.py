"""Removing passages that repeat anywhere in a corpus, by a distributed suffix sort.

A byte goes when it lies in a string of ``length`` bytes that also starts at
another place, in the same document or in any other.

Sorting every suffix would multiply the corpus, so only suffixes at anchors
are sorted.  The anchor of a window of ``length`` bytes is the position in it
whose next ``SEED`` bytes have the smallest hash.  Equal windows have the same
anchor, so every repeat is seen at one.  Anchors whose seed occurs only once
are dropped.  Then

1. every task sorts the suffixes at its anchors, merges equal ones and writes
   the sorted run front-coded: shared prefix length and the bytes after it.
   A suffix carries a key and the number of its places; the places themselves
   stay rows of a table;
2. runs are exchanged by seed, so that equal beginnings meet;
3. a loser tree merges the runs.  It knows how much each candidate shares with
   the last winner and only ever compares bytes behind that;
4. suffixes that share a seed are neighbours now; the windows around their
   anchors are compared, and repeated ones become spans to remove, which the
   key brings back to all their places.

A seed with very many different surroundings does not gather in one task: its
windows are handed on as fingerprints, which Spark counts across tasks.

Defined cases: null counts as an empty text; texts shorter than ``length``
keep everything; repeated rows remove each other; other columns are ignored
or, in ``drop_repeats``, carried along; cut texts that would end or begin
inside a character lose the rest of that character.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import free_name, read_table
from basketry.llm.text_hashing import Substrings, slices

SEED = 64
RUN_SUFFIXES = 100_000
WINDOWS_AT_ONCE = 2_000_000  # at most; a quarter of them is enough to begin
# Spans (around, start, end), undecided ones with the window's hash and its count, and places (around, start, row_key).
JUDGED = ["around", "start", "end", "window", "n", "row_key"]

Suffix = tuple[bytes, bytes, list[tuple[int, int]]]  # bytes from the anchor on, bytes before it, key and number of places


def first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its first minimum."""
    least, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        have += step
    return at


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: text number, first window, windows, anchor behind it, seed hash."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=np.uint64),)
    seeds = Substrings(data).windows(SEED)
    at = first_minima(seeds, length - SEED + 1)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(at)]
    start = np.flatnonzero(np.arange(len(at)) + length <= ends[owner])
    at, owner = at[start], owner[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    own = owner[first]
    return own, start[first] - (ends - sizes)[own], windows, at[first] - start[first], seeds[at[first]]


def anchor_rows(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, done = frame["row_key"].to_numpy(), 0
            for part in slices((t or "").encode("utf-8") for t in frame["text"]):
                own, start, windows, behind, seed = anchors(part, length)
                span = (start << 24) | (windows << 12) | behind
                yield pd.DataFrame({"seed": seed.view(np.int64), "row_key": keys[own + done], "span": span})
                done += len(part)
    return run


def compress_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for frame in frames:
        yield frame.assign(text=[pack((t or "").encode("utf-8")) for t in frame["text"]])


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    n = min(len(a), len(b))
    if known >= n or a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def write_run(suffixes: list[Suffix]) -> bytes:
    """Front-code sorted suffixes: for each, the length shared with the one before and the rest."""
    shared, rest, before, owners, previous = [], [], [], [], b""
    for suffix, left, own in suffixes:
        n = shared_prefix(previous, suffix, 0)
        shared.append(n)
        rest.append(suffix[n:])
        before.append(left)
        owners.append(own)
        previous = suffix
    numbers = [shared, [len(x) for x in rest], [len(x) for x in before], [len(x) for x in owners]]
    head = np.array(numbers, dtype=np.int32).tobytes() + np.array([o for own in owners for o in own], dtype=np.int64).tobytes()
    return len(suffixes).to_bytes(4, "little") + zstandard.compress(head + b"".join(rest) + b"".join(before), 1)


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a run, each with the length it shares with the one before."""
    n, data = int.from_bytes(run[:4], "little"), zstandard.decompress(run[4:])
    shared, rest, before, owned = np.frombuffer(data, np.int32, 4 * n).reshape(4, n).tolist()
    owners = np.frombuffer(data, np.int64, 2 * sum(owned), 16 * n).reshape(-1, 2)
    at = 16 * n + owners.nbytes
    left_at, owner_at, suffix = at + sum(rest), 0, b""
    owners = list(map(tuple, owners.tolist()))
    for k in range(n):
        suffix = suffix[: shared[k]] + data[at : at + rest[k]]
        yield shared[k], (suffix, data[left_at : left_at + before[k]], owners[owner_at : owner_at + owned[k]])
        at, left_at, owner_at = at + rest[k], left_at + before[k], owner_at + owned[k]


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs; yields each suffix with the length it shares with the one before.

    Inner nodes hold the losers of their matches.  Every candidate carries the
    length it shares with the last winner: the longer one comes first, and
    only on a tie are bytes compared, from that length on.
    """
    done = (-1, None)
    size = 1
    while size < len(runs):
        size *= 2
    step = lambda k: next(runs[k], done) if k < len(runs) else done

    def match(a, b):
        (known_a, x, _), (known_b, y, _) = a, b
        if known_a != known_b or x is None:
            return (a, b) if known_a >= known_b else (b, a)
        n = shared_prefix(x[0], y[0], known_a)
        if x[0][n : n + 1] <= y[0][n : n + 1]:
            return a, (n, y, b[2])
        return b, (n, x, a[2])

    losers = [None] * size
    round_ = [(*step(k), k) for k in range(size)]
    while len(round_) > 1:
        winners = []
        for i in range(0, len(round_), 2):
            winner, losers[(len(round_) + i) // 2] = match(round_[i], round_[i + 1])
            winners.append(winner)
        round_ = winners
    winner = round_[0]
    while winner[1] is not None:
        yield winner[0], winner[1]
        k = winner[2]
        winner, node = (*step(k), k), (size + k) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def around_key(suffix: bytes, left: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(left + suffix, digest_size=8).digest(), "little", signed=True)


def sorted_runs(length: int, parts: int):
    """Cut the suffixes at each text's anchors and write them as sorted runs, dealt by seed, and their places."""

    def flush(found: dict[tuple[bytes, bytes], list]) -> pd.DataFrame:
        dealt: dict[int, list[Suffix]] = {}
        places = []
        for suffix, left in sorted(found):
            key, own = around_key(suffix, left), found[suffix, left]
            dealt.setdefault(zlib.crc32(suffix[:SEED]) % parts, []).append((suffix, left, [(key, len(own))]))
            places += [(key, start, row_key) for row_key, start in own]
        table = np.array(places, dtype=np.int64).T.tobytes()
        return pd.DataFrame({
            "part": [*dealt, zlib.crc32(table) % parts], "run": [*map(write_run, dealt.values()), None],
            "places": [None] * len(dealt) + [table],
        })

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        found: dict[tuple[bytes, bytes], list] = {}
        n = 0
        for frame in frames:
            for key, packed, spans in zip(frame["row_key"], frame["text"], frame["spans"]):
                text = unpack(packed)
                for span in spans.tolist():
                    start, windows, behind = span >> 24, (span >> 12) & 4095, span & 4095
                    anchor = start + behind
                    around = text[anchor : start + windows - 1 + length], text[start:anchor]
                    found.setdefault(around, []).append((key, start))
                n += len(spans)
                if n >= RUN_SUFFIXES:
                    yield flush(found)
                    found, n = {}, 0
        if found:
            yield flush(found)
    return run


def repeated_windows(group: list[Suffix], length: int) -> pd.DataFrame:
    """Spans covered by windows that occur at least twice in complete seed groups."""
    hashes, which, at = window_hashes(group, length)
    owners = np.array([n for _, _, [(_, n)] in group])
    _, inverse = np.unique(hashes, return_inverse=True)
    repeated = np.flatnonzero(np.bincount(inverse, weights=owners[which])[inverse] > 1)
    # neighbouring repeated windows of one text make one span
    apart = (np.diff(repeated) != 1) | (np.diff(which[repeated]) != 0)
    first = repeated[np.concatenate([[True], apart])] if len(repeated) else repeated
    last = repeated[np.concatenate([apart, [True]])] if len(repeated) else repeated
    rows = [
        (group[k][2][0][0], i, j + length, None, None, None)
        for k, i, j in zip(which[first].tolist(), at[first].tolist(), at[last].tolist())
    ]
    return pd.DataFrame(rows, columns=JUDGED).astype("Int64")


def window_hashes(group: list[Suffix], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the windows around each anchor, the suffix's number and the window's place."""
    texts = [left + suffix for suffix, left, _ in group]
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    which = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    every = Substrings(np.frombuffer(b"".join(texts), np.uint8)).windows(length)
    return every[(np.cumsum(sizes) - sizes)[which] + at], which, at


def open_windows(group: list[Suffix], length: int) -> pd.DataFrame:
    """One row with a fingerprint for every window of a seed too common to judge in one task."""
    hashes, which, at = window_hashes(group, length)
    rows = [
        (group[k][2][0][0], i, i + length, h, group[k][2][0][1], None)
        for h, k, i in zip(hashes.view(np.int64).tolist(), which.tolist(), at.tolist())
    ]
    return pd.DataFrame(rows, columns=JUDGED).astype("Int64")


def place_rows(table: bytes) -> pd.DataFrame:
    around, start, row_key = np.frombuffer(table, np.int64).reshape(3, -1)
    return pd.DataFrame({"around": around, "start": start, "row_key": row_key}).reindex(columns=JUDGED).astype("Int64")


def merge_and_compare(length: int):
    """Merge the runs of a partition and judge the windows of each seed; places pass through."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = []
        for frame in frames:
            runs += map(read_run, frame["run"].dropna())
            yield from map(place_rows, frame["places"].dropna())
        ready: list[Suffix] = []  # complete groups of suffixes that share a seed
        group: list[Suffix] = []  # the current one
        waiting, own, common = 0, 0, False
        for shared, suffix in merge_runs(runs):
            if shared < SEED:
                if common and group:
                    yield open_windows(group, length)
                elif not common:
                    ready, waiting = ready + group if len(group) > 1 or group and group[0][2][0][1] > 1 else ready, waiting + own
                    if waiting >= WINDOWS_AT_ONCE // 4:
                        yield repeated_windows(ready, length)
                        ready, waiting = [], 0
                group, own, common = [], 0, False
            group.append(suffix)
            own += len(suffix[0]) + len(suffix[1]) - length + 1
            if own >= WINDOWS_AT_ONCE // 4:
                yield open_windows(group, length)
                group, own, common = [], 0, True
        if common and group:
            yield open_windows(group, length)
        elif ready or group:
            ready += group
        if ready:
            yield repeated_windows(ready, length)
    return run


def row_key(docs: DataFrame) -> Column:
    """One number for a row's id and text; repeated rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def joined_spans(spans: DataFrame, key: str) -> DataFrame:
    """``spans`` (key, start, end) with those of one key that touch or overlap made one."""
    along = Window.partitionBy(key).orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn(
        "island", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0))
    )
    return islands.groupBy(key, "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """row_key and ``removed``, the sorted disjoint (start, end) in bytes, of rows with repeats."""
    if not SEED < length < 4000:
        raise ValueError(f"length must be over {SEED} and under 4000")
    texts = docs.select(row_key(docs).alias("row_key"), docs["text"])
    found = texts.mapInPandas(anchor_rows(length), "seed long, row_key long, span long")
    common = found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    wanted = found.join(common, "seed").groupBy("row_key").agg(F.collect_set("span").alias("spans"))

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = (
        texts.mapInPandas(compress_texts, "row_key long, text binary")
        .join(wanted, "row_key")
        .mapInPandas(sorted_runs(length, parts), "part int, run binary, places binary")
        .repartition("part")
        .mapInPandas(merge_and_compare(length), ", ".join(f"{c} long" for c in JUDGED))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    span = ["around", "start", "end"]
    unsettled = judged.where("window is not null")
    twice = unsettled.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    settled = judged.where("end is not null and window is null").select(*span)
    repeated = joined_spans(settled.unionByName(unsettled.join(twice, "window").select(*span)).distinct(), "around")

    places = judged.where("row_key is not null").select("around", "row_key", F.col("start").alias("origin"))
    spans = places.join(repeated, "around").select(
        "row_key", (F.col("origin") + F.col("start")).alias("start"), (F.col("origin") + F.col("end")).alias("end")
    )
    return joined_spans(spans, "row_key").groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def kept_pieces(content: Column, removed: Column) -> Column:
    """The bytes of ``content`` before, between and after the removed spans."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda s: s["end"]))
    ends = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.octet_length(content).cast("long")))
    return F.zip_with(starts, ends, lambda a, b: F.substring(content, (a + 1).cast("int"), (b - a).cast("int")))


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, ``content`` (the text's bytes), ``removed`` (start, end) and ``kept`` bytes of every row."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    joined = (
        docs.select("doc_id", row_key(docs).alias("row_key"), content.alias("content"))
        .join(repeated_spans(docs, length), "row_key", "left")
    )
    cut = F.aggregate(kept_pieces(F.col("content"), F.col("removed")), F.lit(b""), lambda a, b: F.concat(a, b))
    return joined.select(
        "doc_id", "content",
        F.coalesce("removed", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("content")).otherwise(cut).alias("kept"),
    )


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``."""
    key, removed = free_name(docs, "row_key"), free_name(docs, "removed")
    spans = repeated_spans(docs, length).select(F.col("row_key").alias(key), F.col("removed").alias(removed))
    joined = docs.withColumn(key, row_key(docs)).join(spans, key, "left")
    # a character cut in two shows as replacement characters at the edge of a piece
    whole = lambda piece: F.regexp_replace(F.make_valid_utf8(piece.cast("string")), "^\ufffd+|\ufffd+$", "")
    cut = F.array_join(F.transform(kept_pieces(F.col("text").cast("binary"), F.col(removed)), whole), "")
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(cut)
    return joined.select(*[text.alias("text") if c == "text" else joined[c] for c in docs.columns])


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents each byte under a 200-byte string that starts twice; sizes and a digest of the rest."""
    found = find_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        (F.octet_length("content") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
