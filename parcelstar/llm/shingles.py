"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

STEP = 0x9E3779B97F4A7C15
FIRST_MIX, SECOND_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray, turn: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers; each ``turn`` gives independent ones."""
    x = x + np.uint64(STEP * (turn + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * FIRST_MIX
    x = (x ^ (x >> np.uint64(27))) * SECOND_MIX
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle has
    one shingle, of all its words; a text without words has none."""

    def __init__(self, size: int, keep: int = 500_000):
        self.size, self.keep, self.known = size, keep, {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = [*map(self.known.get, words)]
        if None in hashes:
            if len(self.known) > self.keep:
                self.known = {}
            self.known.update((w, int.from_bytes(blake2b(w, digest_size=8).digest(), "little")) for w in set(words))
            hashes = [*map(self.known.__getitem__, words)]
        h = np.array(hashes, np.uint64)
        size = min(self.size, len(h))
        n = len(h) - size + 1
        total = np.full(n, size, np.uint64)
        for i in range(size):
            total = total * FIRST_MIX + h[i:i + n]
        return np.unique(mixed(total))
