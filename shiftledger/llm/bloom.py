"""A size-bounded Bloom filter, built with Spark and broadcast for lookups inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# 32 MB cap. More keys only add false positives, which the downstream join removes.
MAX_BITS = 1 << 28

_BITS_PER_KEY = 128
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    bitmap: Broadcast

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes in the filter, possibly including false positives."""
        bitmap = self.bitmap.value
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            slots = ((hashes >> shift) & (64 * len(bitmap) - 1)).view(np.int64)
            hit_indices = np.flatnonzero((bitmap[slots >> 6] >> (slots & 63)) & 1)
            indices = indices[hit_indices]
            hashes = hashes[hit_indices]
        return indices


def build_bloom_filter(hashes: DataFrame, expected_rows: int) -> BloomFilter:
    """Build a filter sized for ``expected_rows`` from a one-column DataFrame of 64-bit hashes."""
    num_bits = min(MAX_BITS, 1 << (_BITS_PER_KEY * (expected_rows + 1)).bit_length())
    slots = [
        shiftrightunsigned(hashes[0], shift).bitwiseAND(num_bits - 1)
        for shift in _SHIFTS
    ]
    nonzero_words = (
        hashes.select(explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(bitmap))
