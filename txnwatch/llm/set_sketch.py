"""Set sketches: registers of exponentially spaced, truncated minima.

A register holds ``floor(1 - log_b(m / a))``, cut off to 16 bits, where ``m`` is the
smallest of the exponentially distributed hash values of a set's elements. The register
of a union is the larger of two registers, and two sets agree in a register about as
often as their Jaccard similarity says.
"""

from __future__ import annotations

import numpy as np

BASE, SCALE = 1.001, 20.0
#: A pair of similarity 0.8 shares none of 42 bands of six registers once in 300,000 times.
BAND_SIZE, BANDS = 6, 42
REGISTERS = BAND_SIZE * BANDS
_random = np.random.default_rng(20_240)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def registers(elements: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes, which must not be empty."""
    short = (elements ^ (elements >> np.uint64(32))).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at : at + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential / SCALE) / np.log(BASE)), 0, 2**16 - 1).astype("<u2")


def joint_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sets, given registers and sizes.

    Counts how often the left register is larger, smaller or equal and takes the
    similarity in steps of 0.01 under which these counts are most likely.
    """
    larger, smaller = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    steps = np.linspace(0, 1, 101)[None, :]

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - (1 - u) * steps), chance((1 - u) - u * steps)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [
            np.where(count > 0, count * np.log(p), 0)
            for count, p in ((larger, up), (smaller, down), (left.shape[1] - larger - smaller, 1 - up - down))
        ]
    likelihood = np.where(np.minimum(u, 1 - u) >= np.maximum(u, 1 - u) * steps - 1e-9, sum(parts), -np.inf)
    return steps[0, likelihood.argmax(axis=1)]
