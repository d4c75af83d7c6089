"""Recency, frequency and revenue (RFM) features per client.

A client is the exact (tenant, Client) value: no trimming or case folding, and
a null name is one client.  All three features come from one aggregation keyed
by (tenant, client); recency needs the tenant's last sale, which is a small
per-tenant aggregate joined back (never a window over a whole tenant, so a
tenant holding a third of the lines is not one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.functions.numeric import MONEY
from vendaflow.schemas import TENANT
from vendaflow.session import materialize

CLIENT_KEY = [TENANT, "Client"]


def distinct_clients(sales: DataFrame) -> DataFrame:
    """Each tenant's distinct client names, undated lines included."""
    return sales.select(TENANT, "Client").distinct()


def client_sums(sales: DataFrame) -> DataFrame:
    """Last sale, number of dated lines and revenue per client."""
    return sales.groupBy(*CLIENT_KEY).agg(F.max("SaleDateTime").alias("_last"), F.count("SaleDateTime").alias("_dated"),
                                          F.sum("Total").alias("_total"))


def combined_clients(sums: DataFrame) -> DataFrame:
    """One row per client of ``client_sums`` that were taken over parts of the lines."""
    return sums.groupBy(*CLIENT_KEY).agg(F.max("_last").alias("_last"), F.sum("_dated").alias("_dated"),
                                         F.sum("_total").alias("_total"))


def dated_clients(per_client: DataFrame) -> DataFrame:
    """MaxPurchaseDate, Frequency and Total of every client with a dated line."""
    return (per_client.where(F.col("_last").isNotNull())
            .select(*CLIENT_KEY, F.col("_last").alias("MaxPurchaseDate"), F.col("_dated").cast("int").alias("Frequency"),
                    F.coalesce("_total", F.lit(0)).cast(MONEY).alias("Total")))


def client_aggregates(sales: DataFrame) -> DataFrame:
    """Last sale, dated-line count and total revenue per client with a dated line.

    Revenue sums every line of the client, dated or not; nulls count 0.
    """
    return dated_clients(client_sums(sales))


def last_purchase(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("SaleDateTime").isNotNull()).groupBy(*CLIENT_KEY)
            .agg(F.max("SaleDateTime").alias("MaxPurchaseDate")))


def client_frequency(sales: DataFrame) -> DataFrame:
    """Dated sale lines per client: lines, not orders; repeats each count."""
    return (sales.where(F.col("SaleDateTime").isNotNull()).groupBy(*CLIENT_KEY)
            .agg(F.count(F.lit(1)).cast("int").alias("Frequency")))


def client_revenue(sales: DataFrame) -> DataFrame:
    return client_aggregates(sales).select(*CLIENT_KEY, "Total")


def whole_days(start, end):
    """Complete 24-hour periods from start to end (23:00 to 01:00 is 0)."""
    # The difference of two wall-clock times is an interval; no time zone takes part.
    return F.extract(F.lit("DAY"), end - start).cast("int")


def with_recency(per_client: DataFrame, min_clients: int = 1) -> DataFrame:
    """Add Recency: whole days from the client's last sale to the tenant's.

    Tenants with fewer than ``min_clients`` clients are left out.  The clients
    are computed once and used for both sides of the join."""
    per_client = materialize(per_client)
    tenants = per_client.groupBy(TENANT).agg(F.max("MaxPurchaseDate").alias("_anchor"),
                                             F.count(F.lit(1)).alias("_clients"))
    return (per_client.join(tenants.where(F.col("_clients") >= min_clients), TENANT)
            .withColumn("Recency", whole_days(F.col("MaxPurchaseDate"), F.col("_anchor")))
            .drop("_anchor", "_clients"))


def client_recency(sales: DataFrame) -> DataFrame:
    return with_recency(last_purchase(sales)).select(*CLIENT_KEY, "Recency")


def rfm_features(sales: DataFrame, min_clients: int = 1) -> DataFrame:
    """One row per client: Recency (days), Frequency (lines), Total (revenue)."""
    return features_of_clients(client_aggregates(sales), min_clients)


def features_of_clients(per_client: DataFrame, min_clients: int = 1) -> DataFrame:
    """The features, given what ``client_aggregates`` returns."""
    return with_recency(per_client, min_clients).select(*CLIENT_KEY, "Recency", "Frequency", "Total")


def segmentable_tenants(features: DataFrame, min_clients: int = 4) -> DataFrame:
    """Tenants with at least ``min_clients`` clients, enough for four clusters."""
    return (features.groupBy(TENANT).agg(F.count(F.lit(1)).alias("n_clients"))
            .where(F.col("n_clients") >= min_clients))


# Reference SQL (DuckDB dialect) for the feature queries over sales_history.
# A client is compared exactly and a null name is one client, hence the
# grouping on the raw column; recency counts complete 24-hour periods.
_CLIENTS_SQL = """
WITH c AS (
  SELECT ExCompanyId, Client, max(SaleDateTime) AS last, count(SaleDateTime) AS f,
         coalesce(sum(Total), 0) AS total
  FROM sales_history GROUP BY ALL HAVING max(SaleDateTime) IS NOT NULL),
a AS (SELECT ExCompanyId, max(last) AS anchor FROM c GROUP BY ALL)"""

RFM_FEATURES_SQL = _CLIENTS_SQL + """
SELECT c.ExCompanyId, Client,
       CAST(floor(epoch_us(anchor - last) / 86400000000) AS INT) AS Recency,
       CAST(f AS INT) AS Frequency, CAST(total AS DECIMAL(18,2)) AS Total
FROM c JOIN a USING (ExCompanyId)"""

CLIENT_RECENCY_SQL = ("SELECT ExCompanyId, Client, Recency FROM (" + RFM_FEATURES_SQL + ")")
CLIENT_FREQUENCY_SQL = ("SELECT ExCompanyId, Client, Frequency FROM (" + RFM_FEATURES_SQL + ")")
CLIENT_REVENUE_SQL = ("SELECT ExCompanyId, Client, Total FROM (" + RFM_FEATURES_SQL + ")")

LAST_PURCHASE_SQL = """
SELECT ExCompanyId, Client, max(SaleDateTime) AS MaxPurchaseDate
FROM sales_history WHERE SaleDateTime IS NOT NULL GROUP BY ALL"""

DISTINCT_CLIENTS_SQL = "SELECT DISTINCT ExCompanyId, Client FROM sales_history"

SEGMENTABLE_TENANTS_SQL = _CLIENTS_SQL + """
SELECT ExCompanyId, count(*) AS n_clients FROM c GROUP BY ALL HAVING count(*) >= 4"""
