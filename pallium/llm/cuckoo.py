"""A cuckoo filter over 16-byte keys: approximate membership that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """Buckets of four 16-bit fingerprints.

    A key may sit in one of two buckets, each computable from the other and the
    fingerprint, so entries can move without their keys. A key that finds no
    place goes to ``stash``, which is searched too: an added key is always found.
    Only keys that were added may be deleted.
    """

    def __init__(self, buckets: int, slots: bytes | None = None, stash: bytes | None = None):
        self.mask = np.uint64(buckets - 1)
        self.slots = (np.zeros((buckets, SLOTS), np.uint16) if slots is None
                      else np.frombuffer(slots, np.uint16).reshape(buckets, SLOTS).copy())
        self.stash = [] if stash is None else list(np.frombuffer(stash, np.uint64))

    @classmethod
    def sized_for(cls, keys: int) -> "CuckooFilter":
        return cls(1 << max(4, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8))))))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = keys.reshape(-1, 2)
        prints = (words[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (words[:, 0] >> np.uint64(16)) & self.mask
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        return (np.asarray(prints, np.uint64) * np.uint64(0x5BD1E995) >> np.uint64(8)) & self.mask

    def add(self, keys: np.ndarray) -> None:
        for fp, a, b in zip(*self._places(keys), strict=True):
            self._put(fp, int(a), int(b))

    def _put(self, fp, a: int, b: int) -> None:
        for kick in range(MAX_KICKS):
            for at in (a, b):
                free = np.flatnonzero(self.slots[at] == 0)
                if free.size:
                    self.slots[at, free[0]] = fp
                    return
            fp, self.slots[b, kick % SLOTS] = self.slots[b, kick % SLOTS], fp
            a, b = b, b ^ int(self._jump(fp))
        self.stash.append(np.uint64(min(a, b) << 16 | int(fp)))

    def delete(self, keys: np.ndarray) -> None:
        for fp, a, b in zip(*self._places(keys), strict=True):
            held = np.uint64(min(int(a), int(b)) << 16 | int(fp))
            if held in self.stash:
                self.stash.remove(held)
                continue
            for at in (int(a), int(b)):
                found = np.flatnonzero(self.slots[at] == fp)
                if found.size:
                    self.slots[at, found[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, a, b = self._places(keys)
        found = ((self.slots[a] == prints[:, None]) | (self.slots[b] == prints[:, None])).any(1)
        if self.stash:
            found |= np.isin(np.minimum(a, b) << np.uint64(16) | prints, np.array(self.stash, np.uint64))
        return found

    def state(self) -> tuple[int, bytes, bytes]:
        return len(self.slots), self.slots.tobytes(), np.array(self.stash, np.uint64).tobytes()


def key_words(keys) -> np.ndarray:
    """16-byte keys as an array of two 64-bit words each."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
