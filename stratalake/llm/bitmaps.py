"""Bitmaps of fixed size that tell which hashes a table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import U

BITS = 26
# Spark builds a bitmap in blocks of so many bytes.
BLOCK_BYTES = 4096


def hash_bitmap(values: DataFrame, column: str) -> np.ndarray:
    """8 MB of bits, of which every 64-bit hash in a column sets two, however many there are.

    Both places come from the upper half of the hash.
    """
    places = F.array(F.shiftrightunsigned(column, 64 - BITS), F.shiftrightunsigned(column, 32).bitwiseAND(F.lit((1 << BITS) - 1)))
    place = F.col("place") + 1
    blocks = (values.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number(place))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))))
    bitmap = np.zeros(1 << (BITS - 3), dtype=np.uint8)
    for block, bits in blocks.collect():
        bitmap[(block - 1) * BLOCK_BYTES:block * BLOCK_BYTES] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that were surely not in the column; true for the others, and by chance for a few more."""
    found = np.ones(len(hashes), dtype=bool)
    for place in (hashes >> U(64 - BITS), (hashes >> U(32)) & U((1 << BITS) - 1)):
        found &= (bitmap[place >> U(3)] >> (place & U(7)).astype(np.uint8)) & np.uint8(1) > 0
    return found
