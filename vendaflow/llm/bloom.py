"""A blocked Bloom filter made of built-in functions.

The filter is a table of 256-bit blocks.  It has at most ``MAX_BLOCKS`` of them (2 MB),
whatever the number of keys, so it may be sent to every task.  It lets through every
listed key and, the fuller it is, more of the others; an exact join follows wherever it
is used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 4
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 16


def filter_size(keys: int) -> int:
    """Number of blocks for that many keys."""
    return min(MAX_BLOCKS, max(1, keys // KEYS_PER_BLOCK))


def _bits(key: str, blocks: int) -> list[Column]:
    """The block of a key and its bit in each lane."""
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
            *(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{key}`, {lane + 1}), 64) as int))").alias(f"bit{lane}")
              for lane in range(LANES))]


def bloom_blocks(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter as a table: one row per block that has bits."""
    return (keys.select(*_bits(key, blocks)).groupBy("block")
            .agg(*(F.bit_or(f"bit{lane}").alias(f"lane{lane}") for lane in range(LANES))))


def mark_possible(rows: DataFrame, key: str, listed: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``, whether the filter ``listed`` may hold the key, to every row."""
    hit = reduce(Column.__and__, (F.col(f"lane{i}").bitwiseAND(F.col(f"bit{i}")) != 0 for i in range(LANES)))
    return (rows.select("*", *_bits(key, blocks)).join(F.broadcast(listed), "block", "left")
            .select(*rows.columns, F.coalesce(hit, F.lit(False)).alias("possible")))
