"""A set of hashes as a bit array of bounded size, for leaving out early what cannot count.

A hash that is in the set always has its mark. One that is not may share the
mark of another, so whoever asks must still settle what the marks let through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEWEST_BITS, MOST_BITS = 12, 27  # at most 16 MB of marks
SPARE_BITS = 4  # 16 places for each hash


class Marks:
    """The marks of one set; they travel to the tasks as a broadcast."""

    def __init__(self, bits: int, words: np.ndarray):
        self.bits, self.words = bits, words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned 64-bit ``hashes`` have a mark."""
        place = hashes >> np.uint64(64 - self.bits)
        return self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def marks_of(hashes: DataFrame, column: str) -> Marks:
    """Mark the long ``column`` of a written table; the array grows with the table until it has ``MOST_BITS`` bits."""
    bits = min(MOST_BITS, max(FEWEST_BITS, hashes.count().bit_length() + SPARE_BITS))
    place = F.shiftrightunsigned(column, 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.where(F.col(column).isNotNull()).groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("marks")).toArrow()
    words = np.zeros(1 << bits - 6, np.uint64)
    words[found["word"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)
    return Marks(bits, words)
