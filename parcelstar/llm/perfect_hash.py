"""A minimal perfect hash over 128-bit keys, with a fingerprint and a count for each.

Keys that fall alone on a bit of the first level own that bit; the others try the next level, and so on. A
key's place is the number of set bits before its own, so that places run from 0 without gaps. The index needs
about four bits a key, besides the fingerprint, which tells keys of the index from others, and the count.
"""

from __future__ import annotations

import numpy as np

from .shingles import mixed

ONE = np.uint64(1)


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys (rows of two 64-bit numbers) fall on a level of ``size`` bits. Both halves take part, so that
    keys that agree in one still part ways."""
    return (mixed(keys[:, 0] ^ mixed(keys[:, 1], level), level) % np.uint64(size)).astype(np.int64)


class CountIndex:
    """Counts by key, for keys (rows of two 64-bit numbers) that are all different."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.starts, bits, left = [0], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = slots(left, len(bits), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            self.starts.append(self.starts[-1] + size)
            left = left[~alone[at]]
        packed = np.packbits(np.concatenate(bits), bitorder="little") if bits else np.zeros(0, np.uint8)
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.fingerprints, self.counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
        at = self.places(keys)
        self.fingerprints[at], self.counts[at] = keys[:, 1], counts

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key of the index; any place, or -1, for others."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            at = start + slots(keys[open_], level, end - start)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & ONE == ONE
            lower = np.bitwise_count(word & ((ONE << bit) - ONE))
            found[open_[own]] = self.before[at[own] >> 6] + lower[own]
            open_ = open_[~own]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for those not in the index."""
        if not len(self.counts) or not len(keys):
            return np.zeros(len(keys), np.int64)
        at = self.places(keys)
        return np.where((at >= 0) & (self.fingerprints[at] == keys[:, 1]), self.counts[at], 0)
