"""Sets of word shingles as 64-bit hashes, computed with numpy on whole texts."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (a 64-bit finaliser)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Hashes the shingles of one text after another; keeps the powers of the
    hash's base, which grow with the longest text."""

    def __init__(self, width: int = 5):
        self.width = width
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def hashes(self, text: str) -> np.ndarray:
        """The sorted distinct shingle hashes.  A-Z count as a-z, words are
        parted by ASCII white space; a text of fewer words than a shingle is
        one shingle, one without words has none."""
        raw = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
        edges = np.flatnonzero(np.diff(_IN_WORD[raw], prepend=0, append=0))
        begin, end = edges[::2], edges[1::2]
        if not len(begin):
            return np.zeros(0, np.uint64)
        self._powers(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * self.up[: len(raw)], out=sums[1:])
        words = mixed((sums[end] - sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))
        width = min(self.width, len(words))
        found = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            found = found * np.uint64(_STEP) + words[i : len(words) - width + 1 + i]
        found = np.sort(mixed(found))
        return found[np.diff(found, prepend=~found[:1]) != 0]
