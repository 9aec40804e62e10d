"""Hashes of words and word sequences, computed per text in a task.

A word is a run of characters other than blanks and the ASCII controls from tab to carriage return.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    count = max(0, len(hashes) - length + 1)
    return mix(reduce(lambda sum, k: sum * _STEP + hashes[k : k + count], range(length), np.zeros(count, np.uint64)))
