"""Hashes of the words of many texts at once, computed on their bytes."""

from __future__ import annotations

import numpy as np

#: White space between words: the space, and tab to carriage return.
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    value = (value ^ (value >> np.uint64(33))) * _MIX
    return (value ^ (value >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)


class WordHasher:
    """64-bit hashes of words; equal words hash alike anywhere, different ones practically never do."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            def run(base: int) -> np.ndarray:
                steps = np.full(n, base % 2**64, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            self.up, self.down = run(_BASE), run(pow(_BASE, -1, 2**64))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text where its words end among them."""
        raw = b"\n".join(texts) + b"\n"
        data = np.frombuffer(raw, np.uint8)
        self._powers(len(data))
        space = IS_SPACE[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.searchsorted(starts, text_ends)
