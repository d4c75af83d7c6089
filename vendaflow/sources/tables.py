"""Reading the project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; timestamps without zone arrive as TIMESTAMP_NTZ."""
    return spark.read.parquet(table_path(folder, name))


ERP_TABLES = ["erp_items", "erp_orders", "erp_receipts", "erp_returns", "erp_products",
              "erp_groups", "erp_entities", "erp_cities", "erp_employees"]


def read_erp(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All nine ERP tables, keyed by their short role name (items, orders, ...)."""
    return {name[len("erp_"):]: read_table(spark, folder, name) for name in ERP_TABLES}
