"""A cuckoo filter: approximate membership that also supports removal."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_MAX_MOVES = 500
_SPREAD = 0x5BD1E995


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit keys.

    A key that was added is always found; another key is found by mistake in about one of
    8,000 lookups.  Only keys that were added may be removed.
    """

    def __init__(self, buckets: np.ndarray) -> None:
        self.buckets = buckets

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room to grow that holds ``keys``."""
        n = 1 << max(4, int(len(keys) / (_SLOTS * 0.6)).bit_length())
        while True:
            made = cls(np.zeros((n, _SLOTS), dtype=np.uint16))
            if all(made.add(int(k)) for k in keys):
                return made
            n *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, keys):
        """Fingerprints (never 0) and both possible buckets of the keys."""
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        mask = np.uint64(len(self.buckets) - 1)
        marks = (keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = keys & mask
        return marks.astype(np.uint16), first, first ^ (marks * np.uint64(_SPREAD) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.buckets[first] == marks[:, None]) | (self.buckets[second] == marks[:, None])).any(axis=1)

    def add(self, key: int) -> bool:
        """Insert a key; False if the filter is too full, which leaves it unusable."""
        marks, first, second = self._places([key])
        mark, at, other = int(marks[0]), int(first[0]), int(second[0])
        for bucket in (at, other):
            free = np.flatnonzero(self.buckets[bucket] == 0)
            if len(free):
                self.buckets[bucket, free[0]] = mark
                return True
        for move in range(_MAX_MOVES):                 # push another fingerprint to its other bucket
            slot = move % _SLOTS
            mark, self.buckets[at, slot] = int(self.buckets[at, slot]), mark
            at ^= (mark * _SPREAD) & (len(self.buckets) - 1)
            free = np.flatnonzero(self.buckets[at] == 0)
            if len(free):
                self.buckets[at, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        marks, first, second = self._places([key])
        for bucket in (int(first[0]), int(second[0])):
            found = np.flatnonzero(self.buckets[bucket] == marks[0])
            if len(found):
                self.buckets[bucket, found[0]] = 0
                return
