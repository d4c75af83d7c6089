"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_counted(rows: DataFrame, found: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per key of ``found``.

    ``count`` is how many of the ``total`` rows have the key.  Keys with more than a
    thousandth of them are sent to every task, so their rows stay where they are;
    there are fewer than a thousand such keys, whatever the tables hold.  All others
    meet on their key."""
    hot = F.col(count) * SHARE > total
    often = F.broadcast(found.filter(hot))
    return (rows.join(often, key)
            .unionByName(rows.join(F.broadcast(often.select(key)), key, "left_anti").join(found.filter(~hot), key)))
