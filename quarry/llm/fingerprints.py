"""Document fingerprints by winnowing.

Every run of ``gram`` bytes of a text is hashed with a rolling hash. Of each ``window`` consecutive
hashes the smallest is kept, the rightmost one where several are equal. Two texts that share a
passage of at least ``gram + window - 1`` bytes therefore share a kept hash, and its position says
where the passage lies.

Short texts take a smaller window, an eighth of their bytes, so that they match by short passages too.
What a wide window keeps, a smaller one keeps as well; between two texts the wider window decides.

An empty or null text has no hashes. A text shorter than ``gram`` is hashed as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quarry.llm.batches import add_column

GRAM = 16
WINDOW = 32
#: The window is at most this part of a text's bytes.
WINDOW_PART = 8

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xFF51AFD7ED558CCD)

FINGERPRINT = StructType([
    StructField("hashes", ArrayType(IntegerType())), StructField("positions", ArrayType(IntegerType())),
])


class Winnower:
    """Selects the hashes of texts; powers of the hash base are kept between texts."""

    def __init__(self, gram: int = GRAM, window: int = WINDOW):
        self.gram, self.window = gram, window
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            def run(base: int) -> np.ndarray:
                steps = np.full(2 * n, base % 2**64, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            self.up, self.down = run(_BASE), run(pow(_BASE, -1, 2**64))

    def gram_hashes(self, raw: bytes) -> np.ndarray:
        """A 32-bit hash of each run of ``gram`` bytes, equal for equal runs at any position."""
        data = np.frombuffer(raw, np.uint8)
        gram = min(self.gram, len(data))
        self._powers(len(data))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)])
        value = (sums[gram:] - sums[:-gram]) * self.down[: len(data) - gram + 1]
        value ^= value >> np.uint64(33)
        value *= _MIX
        return (value >> np.uint64(32)).astype(np.uint32)

    def select_by_length(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """As ``select``, with a smaller window for short texts."""
        return self.select(raw, max(1, min(self.window, len(raw) // WINDOW_PART)))

    def select(self, raw: bytes, window: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The kept hashes and their byte positions, in text order."""
        if not raw:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        hashes = self.gram_hashes(raw)
        width = min(window or self.window, len(hashes))
        # the low half of a key grows leftwards, so the smallest key is the rightmost smallest hash
        back = np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
        keys = (hashes.astype(np.uint64) << np.uint64(32)) | back
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        chosen = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        positions = len(hashes) - 1 - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return hashes[positions], positions


def add_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint",
                     gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the struct column ``output``: the kept hashes and their byte positions.

    A column already named ``output`` is replaced; all others pass through, repeated rows included.
    """
    def make():
        winnower = Winnower(gram, window)

        def run(texts: list[bytes]) -> list[dict]:
            found = map(winnower.select_by_length, texts)
            return [{"hashes": h.view(np.int32).tolist(), "positions": p.tolist()} for h, p in found]

        return run

    return add_column(docs, text, StructField(output, FINGERPRINT), make)


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two arrays of hashes, 0 to 1; two empty fingerprints are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(hashes: Column) -> Column:
    """Hashes as one string of hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.substring(F.hex(h.cast("bigint") + 2**32), -8, 8)), "")
