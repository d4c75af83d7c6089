"""Literals of wall-clock times without zone.

A Python datetime literal would pass through the Python process's zone and
then the session's; writing it as text and casting to TIMESTAMP_NTZ (or DATE)
involves no zone at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
