"""A fixed-size bitmap of hashes: lets tasks skip rows that a later exact join would drop.

The bitmap has the same size however many hashes it holds, so it can always be sent to every
task. When it fills up, more rows pass and the join does more of the work; none are lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_BUCKET_BYTES = 4096


class HashFilter:
    def __init__(self, hashes: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(BITS)) + 1
        buckets = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        self.bitmap = np.zeros(BITS // 8, dtype=np.uint8)
        for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
            at = (row["bucket"] - 1) * _BUCKET_BYTES
            self.bitmap[at : at + _BUCKET_BYTES] = np.frombuffer(row["bits"], dtype=np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        bit = hashes.view(np.uint64) & np.uint64(BITS - 1)
        return (self.bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
