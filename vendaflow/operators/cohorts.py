"""How long clients stay, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaflow.functions.numeric import money_sum
from vendaflow.operators.rfm import CLIENT_KEY
from vendaflow.schemas import TENANT


def client_cohorts(sales: DataFrame) -> DataFrame:
    """Per tenant, month of first purchase and months since: clients that buy, and revenue.

    Lines are first reduced to clients and months, so a client with most of a tenant's
    lines is combined before any rows are moved."""
    month = (F.year("SaleDateTime") * 12 + F.month("SaleDateTime") - 1).alias("month")
    bought = (sales.where(F.col("SaleDateTime").isNotNull()).groupBy(*CLIENT_KEY, month)
              .agg(F.sum("Total").alias("total")))
    first = F.min("month").over(Window.partitionBy(*CLIENT_KEY))
    cohorts = (bought.withColumn("first", first).groupBy(TENANT, "first", (F.col("month") - F.col("first")).alias("since"))
               .agg(F.count(F.lit(1)).alias("n_clients"), money_sum("total").alias("revenue")))
    # Every client of a cohort buys in its first month.
    size = F.max(F.when(F.col("since") == 0, F.col("n_clients"))).over(Window.partitionBy(TENANT, "first"))
    return cohorts.select(
        TENANT, F.floor(F.col("first") / 12).cast("int").alias("CohortYear"),
        (F.col("first") % 12 + 1).cast("int").alias("CohortMonth"), F.col("since").cast("int").alias("months_since"),
        size.alias("cohort_size"), "n_clients", "revenue")


# Reference SQL (DuckDB dialect).
CLIENT_COHORTS_SQL = """
WITH l AS (SELECT ExCompanyId, Client, Total, date_trunc('month', SaleDateTime) AS m
           FROM sales_history WHERE SaleDateTime IS NOT NULL),
f AS (SELECT ExCompanyId, Client, min(m) AS c FROM l GROUP BY ALL),
s AS (SELECT ExCompanyId, c, count(*) AS n FROM f GROUP BY ALL)
SELECT l.ExCompanyId, CAST(year(f.c) AS INT) AS CohortYear, CAST(month(f.c) AS INT) AS CohortMonth,
       CAST(date_diff('month', f.c, l.m) AS INT) AS months_since, s.n AS cohort_size,
       count(DISTINCT coalesce('=' || l.Client, '')) AS n_clients,
       CAST(coalesce(sum(l.Total), 0) AS DECIMAL(18,2)) AS revenue
FROM l JOIN f ON f.ExCompanyId = l.ExCompanyId AND f.Client IS NOT DISTINCT FROM l.Client
JOIN s ON s.ExCompanyId = f.ExCompanyId AND s.c = f.c
GROUP BY l.ExCompanyId, f.c, l.m, s.n"""
