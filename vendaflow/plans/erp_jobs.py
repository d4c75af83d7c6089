"""Jobs over the ERP source tables: the joins of the monthly extract, the
extract itself, its audit of dropped lines and metrics computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaflow.operators import erp as E
from vendaflow.operators import metrics as M
from vendaflow.sources.tables import read_erp

DEFAULT_TENANT = 1001


def accounting_period(spark: SparkSession, tables_dir: str, year: int = 2020,
                      month: int = 1) -> DataFrame:
    return E.accounting_period(read_erp(spark, tables_dir)["orders"], year, month)


def active_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.active_outbound(t["items"], t["orders"])


def join_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.join_order_headers(t["items"], t["orders"])


def join_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.join_receipts(t["items"], t["orders"], t["receipts"])


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.join_products(t["items"], t["products"], t["groups"])


def join_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.join_clients(t["orders"], t["entities"], t["cities"])


def join_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.join_employees(t["items"], t["employees"])


def exclude_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_erp(spark, tables_dir)
    return E.exclude_returns(t["orders"], t["returns"])


def erp_extract(spark: SparkSession, tables_dir: str, year: int = 2020,
                month: int = 1) -> DataFrame:
    return E.erp_extract(read_erp(spark, tables_dir), year, month)


def erp_dropped_lines(spark: SparkSession, tables_dir: str, year: int = 2020,
                      month: int = 1) -> DataFrame:
    return E.erp_dropped_lines(read_erp(spark, tables_dir), year, month)


def erp_monthly_metrics(spark: SparkSession, tables_dir: str,
                        tenant: int = DEFAULT_TENANT) -> DataFrame:
    """Every accounting month extracted, then metrics by sale month (DATA)."""
    extract = E.erp_extract(read_erp(spark, tables_dir), year=None, month=None)
    return M.monthly_metrics(E.extract_as_sales(extract, tenant))


def erp_roundtrip_ingest(spark: SparkSession, tables_dir: str,
                         tenant: int = DEFAULT_TENANT) -> DataFrame:
    """The January 2020 extract written as upload files per branch, landed as
    pending uploads of ``tenant`` and loaded: the sales lines the loader keeps
    (Item Order Number is not a sales column and is ignored)."""
    import datetime as dt

    from vendaflow.operators import conform as C
    from vendaflow.operators import validation as V
    from vendaflow.schemas import SALES_COLUMNS
    from vendaflow.session import work_dir
    from vendaflow.sinks.csv_export import uploads_from_files, write_sales_csv
    from vendaflow.sources import uploads as U

    folder = work_dir(spark, "erp-export")
    write_sales_csv(E.erp_extract(read_erp(spark, tables_dir)), folder, partition_by="Company Code")
    uploads = uploads_from_files(spark, folder, tenant, dt.datetime.now())
    judged = V.judge_files(U.read_upload_files(uploads))
    return C.loaded_lines(C.accepted_lines(judged)).select(*SALES_COLUMNS)


def erp_extract_csv(spark: SparkSession, tables_dir: str, year: int = 2020, month: int = 1) -> DataFrame:
    """The extract of one accounting month as CSV records, written to files per branch."""
    from vendaflow.session import materialize, work_dir
    from vendaflow.sinks.csv_export import csv_record, upload_text_columns, write_records

    extract = E.erp_extract(read_erp(spark, tables_dir), year, month).withColumn("ID_FILIAL", F.col("Company Code"))
    names = extract.columns[:-1]
    records = materialize(upload_text_columns(extract).select(
        F.col("ID_FILIAL").cast("int"), csv_record([F.col(f"`{n}`") for n in names]).alias("record")))
    write_records(records, ";".join(names), work_dir(spark, "erp-csv"), "ID_FILIAL")
    return records
