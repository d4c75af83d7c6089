"""Audit jobs over the upload queue and the stored sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendaflow.operators import audit as A
from vendaflow.operators import repeated_loads as R
from vendaflow.schemas import TENANT
from vendaflow.session import materialize, work_dir
from vendaflow.sources.tables import read_table

DEFAULT_TENANT = 1007


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_uploads(read_table(spark, tables_dir, "uploads"))


def upload_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.upload_state_summary(read_table(spark, tables_dir, "uploads"))


def sales_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_duplicate_lines(read_table(spark, tables_dir, "sales_history"))


def tenant_history_scan(spark: SparkSession, tables_dir: str,
                        tenant: int = DEFAULT_TENANT) -> DataFrame:
    return A.tenant_history(read_table(spark, tables_dir, "sales_history"), tenant)


def remove_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads that repeat an earlier one; sales without the repeated lines are written beside it."""
    sales = read_table(spark, tables_dir, "sales_history")
    repeated = materialize(R.repeated_items(R.load_items(sales)))
    (R.without_repeated(sales, repeated).hint("rebalance", TENANT)
     .write.partitionBy(TENANT).parquet(work_dir(spark, "clean-sales")))
    return R.repeated_loads(repeated)
