"""Schemas of tables that gain columns in Arrow code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, written as in SQL."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)
