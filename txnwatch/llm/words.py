"""Words of a text as the operators of this package count them.

A word is a run of characters other than space and the controls tab to
carriage return, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, alike on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash per run of ``length`` words; none when the text is shorter."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed
