"""Words, word hashes and shingles of whole texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from ledgerlens.session import ship_by_value

# Odd multipliers that give each place of a shingle its own weight.
_PLACES = np.random.default_rng(5).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text``: runs without ASCII white space, A-Z lower-cased."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each input bit moves all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` values, in order; none if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for place in range(length):
        total += hashes[place:place + n] * _PLACES[place]
    return mixed(total)


def shingle_set(text: str, length: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, a text without words none."""
    hashes = word_hashes(text)
    return np.unique(runs_of(hashes, min(length, len(hashes)))) if len(hashes) else hashes


ship_by_value(__name__)
