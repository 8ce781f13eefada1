"""Character n-grams of a text as bucket numbers, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_STEP, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_buckets(codes: np.ndarray, sizes: range, bits: int) -> list[np.ndarray]:
    """For each size, the bucket (below 2 ** bits) of the n-gram that starts at each place."""
    found, h = [], np.zeros(len(codes), np.uint32)
    for n in range(1, sizes.stop):
        if len(codes) < n:
            break
        h = (h[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * _STEP
        h ^= h >> np.uint32(15)
        if n >= sizes.start:
            found.append(h * _MIX >> np.uint32(32 - bits))
    return found
