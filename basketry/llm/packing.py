"""Packing documents into training sequences next to lexically similar ones.

Documents are encoded, put in an order that brings related ones together, and
cut along it into shards of bounded size.  Each shard has a BM25 inverted index
over token ids.  A sequence starts with a seed document;
the index ranks the documents not used yet, and the best ones follow until the
sequence is full.  What is cut off the last one seeds the next sequence, so
only a shard's last sequence needs padding.

The order comes from pairs of telling terms.  All terms have one fixed random
order in which rare ones tend to be first, and a document offers the pairs of
its first few.  It joins the pair that most exceeds the number of documents
expected to offer it by chance, so documents on one subject agree on a pair
however large the corpus is.  Groups larger than a shard are cut into several.

Defined cases: null counts as an empty text, which is just the end id; texts
longer than a sequence run on through several; repeated rows are packed as
often as they occur; equal scores go to the smaller id; an empty table gives
no pieces; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import read_table
from basketry.llm.tokenizing import read_tokenizer, word_ids

SHARD_BYTES = 8_000_000  # of text at most, unless it is one document
FILLED = 0.75  # average share of a shard, so that uneven partitions seldom need a second one
TELLING_TERMS = 6  # of a document, whose pairs it offers
# BM25 constants: how fast repeated terms stop counting, and how much length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


class LexicalIndex:
    """BM25 postings of token ids over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        sizes = np.array([len(d) for d in docs])
        terms = np.concatenate(docs).astype(np.int64)
        pairs, tf = np.unique(terms * n + np.repeat(np.arange(n), sizes), return_counts=True)
        term, self.doc = pairs // n, pairs % n
        self.terms, first, df = np.unique(term, return_index=True, return_counts=True)
        # terms in half of the documents or more tell nothing apart and get weight 0
        idf = np.maximum(0, np.log((n - df + 0.5) / (df + 0.5)))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean())
        self.weight = np.repeat(idf, df) * tf * (SATURATION + 1) / (tf + norm[self.doc])
        # frequent terms are kept as rows over all documents, which add up faster than postings
        frequent = (idf > 0) & (df * 8 > n)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((frequent.sum(), n), dtype=np.float32)
        own = np.repeat(self.row, df)
        self.rows[own[own >= 0], self.doc[own >= 0]] = self.weight[own >= 0]
        listed = (idf > 0) & ~frequent
        self.slices = [slice(a, a + k) if keep else None for a, k, keep in zip(first.tolist(), df.tolist(), listed.tolist())]
        self.n = n

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Scores of all documents for the terms of ``query``."""
        places = np.searchsorted(self.terms, np.flatnonzero(np.bincount(query) > 0))
        rows = self.row[places]
        total = self.rows[rows[rows >= 0]].sum(axis=0)
        found = [s for s in map(self.slices.__getitem__, places.tolist()) if s]
        if not found:
            return total
        return total + np.bincount(
            np.concatenate([self.doc[s] for s in found]), np.concatenate([self.weight[s] for s in found]), self.n
        )


def fill_sequences(docs: list[np.ndarray], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, size, sequence, offset) of every piece of a shard."""
    index = LexicalIndex(docs)
    unused = np.ones(len(docs), dtype=bool)
    sequence, offset, next_seed = 0, 0, 0
    seed, start = None, 0
    while True:
        if seed is None:
            while next_seed < len(docs) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(docs):
                return
            seed, start = next_seed, 0
            unused[seed] = False
        # the seed, then its neighbours, until the sequence is full
        ranked, doc = None, seed
        seed = None
        while doc is not None:
            size = min(len(docs[doc]) - start, length - offset)
            yield doc, start, size, sequence, offset
            offset += size
            if offset == length:
                if start + size < len(docs[doc]):
                    seed, start = doc, start + size
                sequence, offset = sequence + 1, 0
                break
            if ranked is None:
                ranked = np.where(unused, index.scores(docs[doc]), -1.0)
            best = int(np.argmax(ranked))
            if ranked[best] < 0:
                return
            doc, start = best, 0
            ranked[best], unused[best] = -1.0, False


def encode_documents(tokenizer_json: str, end_id: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_json)
        end = np.array([end_id], dtype=words.dtype).tobytes()
        for frame in frames:
            yield frame.drop(columns="text").assign(ids=[words.encode(t).tobytes() + end for t in frame["text"]])
    return run


def count_terms(width: int, n_terms: int):
    """The number of documents with each term."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_terms, dtype=np.int64)
        for frame in frames:
            for ids in frame["ids"]:
                counts[np.frombuffer(ids, f"<u{width}")] += 1  # once, however often a term is repeated
        term = np.flatnonzero(counts)
        yield pd.DataFrame({"term": term, "n": counts[term]})
    return run


def term_pairs(width: int, rank: np.ndarray, share: np.ndarray):
    """The pairs of each document's first terms by ``rank``, and the share of documents expected to have both."""
    left, right = np.triu_indices(TELLING_TERMS, 1)
    by_rank = share[np.argsort(rank)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            first = np.full((len(frame), TELLING_TERMS), -1, dtype=np.int64)
            for own, ids in zip(first, frame["ids"]):
                found = np.unique(rank[np.frombuffer(ids, f"<u{width}")])[:TELLING_TERMS]
                own[: len(found)] = found
            a, b = first[:, left].ravel(), first[:, right].ravel()
            there = b >= 0
            a, b = a[there], b[there]
            keys = np.repeat(frame["row_key"].to_numpy(), len(left))[there]
            yield pd.DataFrame({"row_key": keys, "pair": (a << 32) | b, "chance": by_rank[a] * by_rank[b]})
    return run


def lexical_groups(encoded: DataFrame, width: int, n_terms: int, shards: int) -> DataFrame:
    """row_key and ``lexical_group`` of the documents of ``encoded`` (row_key, ids) that share a pair of telling terms."""
    n_docs = encoded.count()
    counts = (
        encoded.select("ids").mapInPandas(count_terms(width, n_terms), "term long, n long")
        .groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    )
    share = np.full(n_terms, 1.0)
    share[counts["term"]] = counts["n"] / n_docs
    order = np.argsort(np.random.default_rng(11).exponential(size=n_terms) / (np.log(share) ** 4 + 1e-12))
    rank = np.empty(n_terms, dtype=f"<u{width}")
    rank[order] = np.arange(n_terms)

    pairs = encoded.select("row_key", "ids").mapInPandas(term_pairs(width, rank, share), "row_key long, pair long, chance double")
    offered = pairs.withColumn("n", F.count("*").over(Window.partitionBy("pair"))).where("n > 1")
    # pairs of more documents than a shard holds say less than any that fits
    choice = F.struct(F.col("n") <= n_docs / shards, F.col("n") / (1 + n_docs * F.col("chance")), F.col("pair"))
    return offered.groupBy("row_key").agg(F.max(choice)["pair"].alias("lexical_group"))


def pack_shard(frame: pd.DataFrame, width: int, length: int, first_sequence: int) -> pd.DataFrame:
    frame = frame.sort_values(["doc_id", "ids"], ignore_index=True)
    docs = [np.frombuffer(x, f"<u{width}") for x in frame["ids"]]
    pieces = pd.DataFrame(fill_sequences(docs, length), columns=["doc", "start", "length", "sequence_id", "offset"])
    wide = [docs[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(pieces["doc"], pieces["start"], pieces["length"])]
    own = pieces["doc"].to_numpy()
    return pieces.assign(
        doc_id=frame["doc_id"].to_numpy()[own], ids=wide, doc_tokens=np.array([len(d) for d in docs])[own],
        sequence_id=pieces["sequence_id"] + first_sequence,
    ).drop(columns="doc")


def pack_in_order(width: int, length: int, most_bytes: int):
    """Cut a partition's documents into shards as they come and pack each."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids.cache_clear()  # the texts are encoded by now, and packing needs the memory
        sequence = TaskContext.get().partitionId() << 32
        waiting, size = [], 0
        for frame in frames:
            shard = (size + frame["n_bytes"].cumsum()) // most_bytes
            for _, part in frame.groupby(shard):
                more = int(part["n_bytes"].sum())
                if waiting and size + more > most_bytes:
                    packed = pack_shard(pd.concat(waiting), width, length, sequence)
                    yield packed
                    sequence, waiting, size = int(packed["sequence_id"].max()) + 1, [], 0
                waiting.append(part)
                size += more
        if waiting:
            yield pack_shard(pd.concat(waiting), width, length, sequence)
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Columns: doc_id, ``start`` and ``length`` of the piece in its document's
    ids, ``ids`` (little-endian 32-bit), ``doc_tokens``, sequence_id, and
    ``offset`` in the sequence.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / (FILLED * SHARD_BYTES)))
    words = word_ids(tokenizer_json)
    width, n_terms = words.dtype.itemsize, max(words.tokenizer.get_vocab_size(), end_id + 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    encoded = (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), size.alias("n_bytes"), "text")
        .mapInPandas(encode_documents(tokenizer_json, end_id), f"doc_id {id_type}, row_key long, n_bytes long, ids binary")
    )
    order = ["row_key"]
    if shards > 1:
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        encoded = encoded.join(lexical_groups(encoded, width, n_terms, shards), "row_key", "left")
        order = ["lexical_group", "row_key"]
    return (
        encoded.repartitionByRange(shards, *order).sortWithinPartitions(*order)
        .select("doc_id", "n_bytes", "ids")
        .mapInPandas(
            pack_in_order(width, length, SHARD_BYTES),
            f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``docs`` in sequences of 2048 tokens, each with a checksum of its ids."""
    pieces = pack_documents(docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def corpus_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
