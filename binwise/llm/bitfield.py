"""Large sets of hashes as bit fields of one fixed size, small enough for every worker.

Two hashes may share a bit, so a field can hold more than was put in, never less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a field, as a power of two (8 MB).
FIELD_BITS = 26


def bit_field(df: DataFrame, column: str) -> np.ndarray:
    """The bit field of the hashes (long) in ``column``; its size does not depend on how many there are."""
    slot = F.shiftrightunsigned(column, 64 - FIELD_BITS) + 1
    parts = df.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    field = np.zeros(1 << (FIELD_BITS - 3), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        start = (part - 1) * len(bits)
        field[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return field


def in_field(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (unsigned) is set."""
    slots = hashes >> np.uint64(64 - FIELD_BITS)
    return (field[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
