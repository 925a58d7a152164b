"""A set of hashes as a bitmap of fixed size, to pass over most rows before a join.

It never misses a member. Values beyond what it can tell apart pass as well, so
a join must follow; a very large set costs time, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_GROUP = 1 << 15


def value_bitmap(values: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes, made by a grouped aggregation."""
    at = values.select(F.pmod(column, F.lit(BITS)).alias("at"))
    groups = at.groupBy(F.floor(F.col("at") / _GROUP).alias("g")).agg(
        F.bitmap_construct_agg(F.col("at") % _GROUP).alias("bits")
    )
    bitmap = np.zeros(BITS // 8, np.uint8)
    for r in groups.collect():
        bitmap[r.g * _GROUP // 8 :][: len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bitmap


def may_be_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for unsigned 64-bit hashes that are certainly not in the set."""
    place = hashes % np.uint64(BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
