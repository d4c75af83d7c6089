"""Exact positions of values in sorted order within groups, without sorting a
whole group inside one task.

A window ``row_number() over (partition by group order by value)`` puts every
row of a group into one task, which fails when one group is huge.  Instead the
rows are range-partitioned on (group, value) — the sampler splits a hot group
across many tasks — and sorted inside each task.  Each (group, task) block is
then summarised by its row count and first row id; a running sum over that
small table gives each block's offset, and a row's position is its block offset
plus its distance from the block's first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaflow.session import materialize


def with_sorted_position(df: DataFrame, group_cols: list[str], value_col: str,
                         position_col: str = "position") -> DataFrame:
    """Add the zero-based position of each row in its group's order by value.

    Rows must be unique in (group_cols, value_col), which makes the order total
    and the positions deterministic even when a task is recomputed.
    """
    keys = [*group_cols, value_col]
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_block", F.spark_partition_id())
                          .withColumn("_row", F.monotonically_increasing_id()))
    blocks = (ordered.groupBy(*group_cols, "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (ordered.join(blocks.drop("_n"), [*group_cols, "_block"])
            .withColumn(position_col, F.col("_offset") + F.col("_row") - F.col("_first"))
            .drop("_block", "_row", "_first", "_offset"))
