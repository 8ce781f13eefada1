"""Word shingles of texts as sorted hashes, and Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are worked on at a time, about.
PIECE_BYTES = 8 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64)
    run = min(words, len(hashes))
    mixed = np.full(len(hashes) - run + 1, run, np.uint64)
    for i in range(run):
        mixed = (mixed ^ hashes[i:len(hashes) - run + 1 + i]) * _FACTOR
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def pieces(batches: Iterable[pa.RecordBatch], column: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts hold about ``size`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        if not len(batch):
            continue
        filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(filled // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(filled)], strict=True):
            yield batch.slice(start, end - start)
