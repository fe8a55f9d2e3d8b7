"""Token ids of whole texts, with each distinct word encoded once per worker.

Both supported tokenizer kinds start a new piece before a space that is
followed by anything but white space, so a text can be cut there and the ids
of its words put together.  Natural text repeats its words, and most of them
are then a dictionary lookup.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import string

import numpy as np
import regex
from tokenizers import Tokenizer

# The split rule of byte-level BPE.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words remembered at most, and how many of them stay when there are more.  Where case
# and white space count, a text has about twice as many different words.
MOST_WORDS, MOST_CASED_WORDS, COMMON_WORDS = 600_000, 1_300_000, 350_000
_PLAIN = re.compile(r"[\n\x20-\x7e\xa1-\xac\xae-\u012f\u0131-\u024f]*")
_AT_SPACE = re.compile(r"(?= \S)")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_BYTE_LETTERS = byte_letters()


class Letters(dict):
    """The printable letters for the bytes of a character, filled on demand."""

    def __missing__(self, char: str) -> str:
        letters = self[char] = char.encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS)
        return letters


class WordIds(dict):
    """Ids of words (with the space before them) as little-endian bytes, filled on demand."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(tokenizer_json)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        pattern = steps[0]["pattern"]["Regex"] if steps[0]["type"] == "Split" else BYTE_LEVEL_PATTERN
        self.pieces = regex.compile(pattern)
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.letters = Letters()
        self.model = self.tokenizer.model
        self.packed = [n.to_bytes(self.dtype.itemsize, "little") for n in range(self.tokenizer.get_vocab_size())]
        self.wide = False

    def __missing__(self, word: str) -> bytes:
        if word[:1] == " " and (word == " " or word[1].isspace()):
            # a space before white space is no place to cut; not remembered, so that every such text is noticed
            self.wide = True
            return self.word_ids(word)
        if len(self) >= (MOST_WORDS if self.lower else MOST_CASED_WORDS):
            # the words met first are mostly the common ones
            common = list(itertools.islice(self.items(), COMMON_WORDS))
            self.clear()
            self.update(common)
        ids = self[word] = self.word_ids(word)
        return ids

    def word_ids(self, word: str) -> bytes:
        """Ids of one word.  Plain Latin text needs no normalising, so its pieces go to the model directly."""
        if not (word.isascii() or _PLAIN.fullmatch(word)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        if "\n" in word and " " not in word[1:]:
            # a line feed between two words is a piece of its own
            lines = word.split("\n")
            if all(lines) and lines[0] != " ":
                return self["\n"].join(map(self.__getitem__, lines))
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():
            return self.piece_ids(bare.lower() if self.lower else word)
        # most other words end in marks
        stem = word.rstrip(string.punctuation)
        if stem != word and (stem[1:] if stem[:1] == " " else stem).isalpha():
            return self[stem] + self[word[len(stem) :]]
        pieces = self.pieces.findall(word.lower() if self.lower else word)
        return b"".join(map(self.piece_ids, pieces))

    def piece_ids(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():
            shown = piece.replace(" ", self.letters[" "])
        else:
            shown = "".join(map(self.letters.__getitem__, piece))
        packed = self.packed
        return b"".join([packed[t.id] for t in self.model.tokenize(shown)])

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=self.dtype)
        if self.lower and (text.isascii() or _PLAIN.fullmatch(text)):
            # the tokenizer that lower-cases also drops white space, so " The", "the" and "\nthe" are one word
            return self.joined(text.lower().replace("\n", " ").split(" "))
        if "\0" not in text:
            # cut before each space, which is right unless white space follows one
            self.wide = False
            ids = self.joined(text.replace(" ", "\0 ").split("\0"))
            if not self.wide:
                return ids
        return self.joined(_AT_SPACE.split(text))

    def joined(self, words: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=self.dtype)


@functools.lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's memory of a tokenizer, kept from task to task."""
    return WordIds(tokenizer_json)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, by default of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
