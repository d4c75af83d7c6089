"""Audit reports over the upload queue and the stored sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.schemas import SALES_COLUMNS, TENANT
from vendaflow.session import materialize


# Files sent twice at the same time with unlike payloads; more than these (16
# bytes each) are joined by a shuffle instead of being sent to every task.
BROADCAST_MAX_TIES = 500_000


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Files whose payload repeats another file's byte for byte.

    Each payload is reduced to its SHA-256 digest where it is read, so every
    shuffle carries 32-byte keys instead of whole files; equal digests stand
    for equal bytes.  Repeated rows of one file_id are one file, described by
    its earliest upload with a payload (as the pending queue does).  Only where
    a file has unlike payloads of the same time are the payloads themselves
    compared.
    """
    rows = uploads.where(F.col("payload").isNotNull()).select(
        "file_id", "uploaded_at", TENANT, "file_name", "payload", F.sha2("payload", 256).alias("_digest"))
    ties = materialize(rows.groupBy("file_id", "uploaded_at")
                       .agg(F.min("_digest").alias("_low"), F.max("_digest").alias("_high"))
                       .where("_low < _high").select("file_id", "uploaded_at", F.lit(True).alias("_tied")))
    if ties.count() <= BROADCAST_MAX_TIES:
        ties = F.broadcast(ties)
    first = F.min(F.struct("uploaded_at", F.when(F.col("_tied"), F.col("payload")).alias("_payload"), TENANT,
                           F.col("file_name").isNull(), "file_name", "_digest")).alias("_f")
    files = (rows.join(ties, ["file_id", "uploaded_at"], "left").groupBy("file_id").agg(first)
             .select("file_id", F.col(f"_f.{TENANT}").alias(TENANT), "_f._digest"))
    groups = (files.groupBy("_digest")
              .agg(F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return files.join(groups, "_digest").select("file_id", TENANT, "first_file_id", "n_copies")


def upload_state_summary(uploads: DataFrame) -> DataFrame:
    """Files per tenant and queue state; a file repeated in rows counts once."""
    per_file = (uploads.groupBy(TENANT, "state", "file_id")
                .agg(F.max(F.col("payload").isNull().cast("int")).alias("_null")))
    return per_file.groupBy(TENANT, "state").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_null").cast("bigint").alias("n_null_payload"))


def sales_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Sale lines stored more than once (all 14 columns equal, nulls equal),
    with how many copies and how many loads carry them.  Grouping keys treat
    nulls as equal, which is what a null-safe comparison needs."""
    return (sales.groupBy(*SALES_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct("file_id").alias("n_files"))
            .where(F.col("n_copies") > 1))


def tenant_history(sales: DataFrame, tenant: int) -> DataFrame:
    """Every stored line of one tenant, all columns; the filter reaches the
    Parquet scan (and prunes tenant partitions of a partitioned table)."""
    return sales.where(F.col(TENANT) == F.lit(tenant))


DUPLICATE_UPLOADS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY file_id
                                        ORDER BY uploaded_at, payload, ExCompanyId,
                                                 file_name NULLS LAST) AS rn
           FROM uploads WHERE payload IS NOT NULL),
f AS (SELECT file_id, ExCompanyId, payload FROM r WHERE rn = 1),
g AS (SELECT payload, min(file_id) AS first_file_id, count(*) AS n_copies
      FROM f WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) > 1)
SELECT file_id, ExCompanyId, first_file_id, n_copies FROM f JOIN g USING (payload)"""

UPLOAD_STATE_SUMMARY_SQL = """
WITH f AS (SELECT ExCompanyId, state, file_id, max(CAST(payload IS NULL AS INT)) AS n
           FROM uploads GROUP BY ALL)
SELECT ExCompanyId, state, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_null_payload
FROM f GROUP BY ALL"""

SALES_DUPLICATE_LINES_SQL = """
SELECT ExCompanyId, CompanyCode, OrderNumber, Employee, Product, ProductCategory, Client,
       ClientCity, SaleDateTime, ProductCost, DiscountAmount, Amount, Total, FormPayment,
       count(*) AS n_copies, count(DISTINCT file_id) AS n_files
FROM sales_history GROUP BY ALL HAVING count(*) > 1"""

TENANT_HISTORY_SCAN_SQL = "SELECT * FROM sales_history WHERE ExCompanyId = 1007"
