"""Language of a text by how well each language's dictionary compresses it.

For every language a bounded sample of its texts becomes a raw-content
zstandard dictionary.  A text is compressed piece by piece with each of them,
and the language with the smallest total wins.  When the runner-up is almost
as small the answer is marked as rejected, so callers can treat it as unknown.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
rows without a language or text teach nothing; with no language learned every
text is ``und``; equal sizes go to the first language by code point; repeated
rows get equal answers; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import fold, read_table

PIECE = 2_000  # characters compressed at a time, so that the dictionary keeps its weight
SHORT = 400  # texts up to this many characters are also measured word by word
UNKNOWN = "und"
# The fast strategy leaves letters without a match uncompressed.  Coding them by
# their frequency would favour every dictionary alike and hide what a match saves.
SETTINGS = {
    "strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 4,
    "window_log": 20, "hash_log": 17, "chain_log": 16, "search_log": 1,
}
_LETTERS = re.compile(r"[^\W\d_]+")


def letters_only(text: str) -> str:
    """The text's words in lower case, without digits and marks, which say nothing about language."""
    return " ".join(_LETTERS.findall(text.lower()))


def learn_dictionaries(examples: DataFrame, texts_per_language: int = 80, chars_per_text: int = 2_500) -> dict[str, bytes]:
    """One dictionary per ``lang`` from about ``texts_per_language`` different texts of ``examples`` (lang, text).

    Of a longer text, ``chars_per_text`` characters in a row are read, from a
    place that its hash chooses, so that no common opening prevails.
    """
    known = examples.where("lang is not null and text is not null").select("lang", "text")
    # copies of a text count once, as they teach once
    counts = known.select("lang", F.xxhash64("text").alias("copy")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - chars_per_text, F.lit(0)) + 1) + 1
    sample = (
        # one short row per language, fewer bytes than the dictionaries that every task gets
        known.join(F.broadcast(counts), "lang").where(place <= texts_per_language / F.col("n"))
        .select("lang", F.substring("text", start, F.lit(chars_per_text)).alias("text")).distinct()
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in sorted(sample):
        found.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {lang: "\n".join(texts).encode("utf-8") for lang, texts in found.items()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes], least_margin: float):
        self.languages, self.least_margin = sorted(dictionaries), least_margin
        self.pack = []
        settings = zstandard.ZstdCompressionParameters(
            write_content_size=False, write_checksum=False, write_dict_id=False, **SETTINGS
        )
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self.pack.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)

    def sizes(self, text: str) -> np.ndarray:
        """Compressed size of the whole text with each dictionary."""
        text = letters_only(text)
        pieces = [text[i : i + PIECE].encode("utf-8") for i in range(0, len(text), PIECE)]
        if len(text) <= SHORT:
            pieces += [f" {word} ".encode("utf-8") for word in text.split()]
        return np.array([sum(len(pack(p)) for p in pieces) for pack in self.pack], dtype=float)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether the margin is too narrow to trust."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        score = float(1 / np.exp(-(sizes - sizes[best]) / 4).sum())
        others = np.delete(sizes, best)
        narrow = bool(len(others)) and others.min() < sizes[best] * (1 + self.least_margin)
        return self.languages[best], score, narrow


def language_column(dictionaries: dict[str, bytes], least_margin: float = 0.01) -> Column:
    """lang, score and rejected of ``text``."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries, least_margin)
        for part in texts:
            yield pd.DataFrame([classifier.classify(t) for t in part], columns=["lang", "score", "rejected"])

    return classify("text")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents; every fourth, by a checksum of its id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language_column(learn_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
