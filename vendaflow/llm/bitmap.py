"""A bitmap of hashes with a fixed size, to drop rows before a join.

The bitmap is built by Spark and holds at most ``bits`` bits whatever the
number of hashes, so it may be sent to every task.  It lets through every
listed hash and, the fuller it is, more of the others; an exact join follows
wherever it is used."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 23


def build_bitmap(hashes: DataFrame, column: str, bits: int = DEFAULT_BITS) -> np.ndarray:
    """Bits (as uint64 words) of the 64-bit values in ``column``; nulls are skipped."""
    place = F.pmod(F.col(column), F.lit(bits))
    rows = (hashes.filter(F.col(column).isNotNull())
            .select(F.floor(place / 64).cast("int").alias("word"),
                    F.expr(f"shiftleft(1L, cast(pmod(`{column}`, 64) as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("value")).toArrow())
    words = np.zeros(bits // 64, np.int64)
    words[rows["word"].to_numpy()] = rows["value"].to_numpy()
    return words.view(np.uint64)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (int64 or uint64) may be listed."""
    place = hashes.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
