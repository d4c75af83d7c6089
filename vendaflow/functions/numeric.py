"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(col: str | Column) -> Column:
    """Exact sum of a DECIMAL(18,2) column, nulls counting 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def mean_half_up(total: Column, count: Column) -> Column:
    """total / count rounded half-up (away from zero) to 2 places, exactly.

    Works in integer cents: round(C / n) = floor((2|C| + n) / 2n) with the
    sign of C, so no intermediate decimal scale can cause a double rounding.
    Null when count is 0 or null.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(cents) * 2 + n, n * 2)
    rounded = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (rounded.cast("decimal(38,0)") / F.lit(100)).cast(MONEY))
