"""Hashes of words, shingles and byte windows for whole batches of texts.

A polynomial over all bytes is summed up once; the hash of any substring is
then the difference of two sums, shifted to the start.  Everything is computed
modulo 2**64 with numpy, a batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... with at least ``n`` entries, kept for the next batch."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 18), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Substrings:
    """Hashes of substrings of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position on."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * _power_table(_INVERSE, n))


def slices(texts: Iterable[bytes], most: int = 250_000) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``most`` bytes, so that work arrays stay small."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A-Z count as a-z.  A text with fewer words is one shingle; one without
    words, or null, has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    lowered = ((t or "").encode("utf-8").translate(_LOWER) for t in texts)
    for part in slices(lowered):
        data = np.frombuffer(b" " + b" ".join(part) + b" ", dtype=np.uint8)
        inside = ~_IS_SPACE[data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        words = Substrings(data).hashes(starts, ends)
        n = max(0, len(words) - width + 1)
        shingles = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            shingles += words[k : k + n] * factors[k]
        shingles = mix(shingles)
        offsets = np.cumsum([1] + [len(t) + 1 for t in part])
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            elif b > a:
                whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
