"""How the metrics of a month changed while its sales were still being loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaflow.functions.numeric import MONEY, mean_half_up
from vendaflow.schemas import MONTH_KEY


def metrics_revisions(sales: DataFrame) -> DataFrame:
    """The metrics of every tenant and month as they stood after each month of loading.

    An order counts from its first loaded line on.  So each month of loading adds its
    sums and its new orders, and a running sum over these few rows gives every state;
    no line is counted twice."""
    dated = sales.where(F.col("SaleDateTime").isNotNull()).select(
        "ExCompanyId", F.year("SaleDateTime").alias("Year"), F.month("SaleDateTime").alias("Month"), "OrderNumber",
        (F.year("loaded_at") * 12 + F.month("loaded_at") - 1).alias("load"), "Total", "Amount")
    parts = dated.groupBy(*MONTH_KEY, "OrderNumber", "load").agg(F.sum("Total").alias("total"),
                                                                F.sum("Amount").alias("items"))
    first = F.min("load").over(Window.partitionBy(*MONTH_KEY, "OrderNumber"))
    loads = (parts.withColumn("new", (F.col("load") == first).cast("long")).groupBy(*MONTH_KEY, "load")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "items", "new")]))
    so_far = Window.partitionBy(*MONTH_KEY).orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    total, items, orders = (F.sum(c).over(so_far) for c in ("total", "items", "new"))
    return loads.select(
        *MONTH_KEY, F.floor(F.col("load") / 12).cast("int").alias("LoadYear"),
        (F.col("load") % 12 + 1).cast("int").alias("LoadMonth"), items.cast(MONEY).alias("ItemsSold"),
        total.cast(MONEY).alias("TotalSales"), mean_half_up(total, orders).alias("MediumTicket"),
        orders.cast("int").alias("OrderCount"), F.col("total").cast(MONEY).alias("SalesChange"))


# Reference SQL (DuckDB dialect): every state is computed from all lines loaded by then.
METRICS_REVISIONS_SQL = """
WITH l AS (
  SELECT ExCompanyId, CAST(year(SaleDateTime) AS INT) AS Year, CAST(month(SaleDateTime) AS INT) AS Month,
         OrderNumber, Total, Amount, date_trunc('month', loaded_at) AS d
  FROM sales_history WHERE SaleDateTime IS NOT NULL),
k AS (SELECT DISTINCT ExCompanyId, Year, Month, d FROM l),
s AS (
  SELECT k.ExCompanyId, k.Year, k.Month, k.d, coalesce(sum(l.Amount), 0) AS a, coalesce(sum(l.Total), 0) AS t,
         count(DISTINCT l.OrderNumber) AS n, CAST(coalesce(sum(l.Total), 0) * 100 AS HUGEINT) AS cents
  FROM k JOIN l ON l.ExCompanyId = k.ExCompanyId AND l.Year = k.Year AND l.Month = k.Month AND l.d <= k.d
  GROUP BY ALL)
SELECT ExCompanyId, Year, Month, CAST(year(d) AS INT) AS LoadYear, CAST(month(d) AS INT) AS LoadMonth,
       CAST(a AS DECIMAL(18,2)) AS ItemsSold, CAST(t AS DECIMAL(18,2)) AS TotalSales,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS MediumTicket,
       CAST(n AS INT) AS OrderCount,
       CAST(t - coalesce(lag(t) OVER (PARTITION BY ExCompanyId, Year, Month ORDER BY d), 0) AS DECIMAL(18,2))
         AS SalesChange
FROM s"""
