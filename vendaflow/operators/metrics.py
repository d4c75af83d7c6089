"""Monthly sales metrics per tenant: revenue, quantity, order count and ticket.

An order is (tenant, OrderNumber) inside one calendar month, whatever the
branch: equal numbers from two branches are one order, and an order whose lines
fall in two months counts in both.  Lines without a sale time are ignored.

The plan is two stacked aggregations: lines -> orders (keyed by tenant, month
and order number, so even a tenant holding a third of the lines spreads over
all tasks), then orders -> months with map-side partial aggregation.  Sums are
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.functions.numeric import MONEY, mean_half_up, money_sum
from vendaflow.schemas import MONTH_KEY, TENANT


def sale_period(sales: DataFrame) -> DataFrame:
    """Calendar year and month of every sale line (null when undated)."""
    return sales.select(
        TENANT, "OrderNumber", "SaleDateTime",
        F.year("SaleDateTime").alias("Year"),
        F.month("SaleDateTime").alias("Month"),
    )


def dated_lines(sales: DataFrame, *columns: str) -> DataFrame:
    """Dated lines with Year and Month, keeping only the named extra columns."""
    return (sales.where(F.col("SaleDateTime").isNotNull())
            .select(TENANT, F.year("SaleDateTime").alias("Year"),
                    F.month("SaleDateTime").alias("Month"), *columns))


def order_totals(sales: DataFrame) -> DataFrame:
    """Total and line count of each (tenant, month, order number)."""
    return (dated_lines(sales, "OrderNumber", "Total")
            .groupBy(*MONTH_KEY, "OrderNumber")
            .agg(money_sum("Total").alias("OrderTotal"),
                 F.count(F.lit(1)).alias("n_lines")))


def monthly_total_sales(sales: DataFrame) -> DataFrame:
    return (dated_lines(sales, "Total").groupBy(*MONTH_KEY)
            .agg(money_sum("Total").alias("TotalSales")))


def monthly_items_sold(sales: DataFrame, items_col: str = "Amount") -> DataFrame:
    """Quantity sold per month.  ``items_col='Total'`` sums revenue under this
    name instead, matching metrics tables kept in that layout."""
    return (dated_lines(sales, items_col).groupBy(*MONTH_KEY)
            .agg(money_sum(items_col).alias("ItemsSold")))


def order_sums(sales: DataFrame, items_col: str = "Amount") -> DataFrame:
    """First aggregation level: one row per order and month."""
    return (dated_lines(sales, "OrderNumber", "Total", F.col(items_col).alias("_items"))
            .groupBy(*MONTH_KEY, "OrderNumber")
            .agg(F.sum("Total").alias("_total"), F.sum("_items").alias("_items")))


def monthly_order_count(sales: DataFrame) -> DataFrame:
    return (dated_lines(sales, "OrderNumber").select(*MONTH_KEY, "OrderNumber").distinct()
            .groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).cast("int").alias("OrderCount")))


def monthly_average_ticket(sales: DataFrame) -> DataFrame:
    """Mean order total per month (not the median), rounded half-up."""
    return monthly_metrics(sales).select(*MONTH_KEY, "MediumTicket")


def monthly_metrics(sales: DataFrame, items_col: str = "Amount") -> DataFrame:
    """ItemsSold, TotalSales, MediumTicket and OrderCount per tenant and month."""
    return metrics_of_orders(order_sums(sales, items_col))


def combined_orders(sums: DataFrame) -> DataFrame:
    """One row per order and month of ``order_sums`` that were taken over parts of the lines."""
    return sums.groupBy(*MONTH_KEY, "OrderNumber").agg(F.sum("_total").alias("_total"), F.sum("_items").alias("_items"))


def metrics_of_orders(per_order: DataFrame) -> DataFrame:
    """Second aggregation level: orders to months."""
    per_month = per_order.groupBy(*MONTH_KEY).agg(
        F.coalesce(F.sum("_items"), F.lit(0)).alias("_items"),
        F.coalesce(F.sum("_total"), F.lit(0)).alias("_total"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return per_month.select(
        *MONTH_KEY,
        F.col("_items").cast(MONEY).alias("ItemsSold"),
        F.col("_total").cast(MONEY).alias("TotalSales"),
        mean_half_up(F.col("_total"), F.col("_orders")).alias("MediumTicket"),
        F.col("_orders").cast("int").alias("OrderCount"),
    )


def approx_monthly_order_count(sales: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct orders per month estimated with a theta sketch.

    The sketch keeps exact hashes until it holds 2**lg_nom_entries of them, so
    small months are counted exactly; larger months carry a relative standard
    error near 1/sqrt(2**lg_nom_entries) (0.8% by default).  Every line is fed
    to the sketch and no (month, order) shuffle happens: each task ships one
    compact sketch per month it saw.
    """
    return (dated_lines(sales, "OrderNumber").groupBy(*MONTH_KEY)
            .agg(F.theta_sketch_agg(F.col("OrderNumber"), lg_nom_entries).alias("_sk"))
            .select(*MONTH_KEY, F.theta_sketch_estimate("_sk").cast("double")
                    .alias("ApproxOrderCount")))


def metrics_changes(new: DataFrame, prior: DataFrame) -> DataFrame:
    """Months added, changed or stale between stored and fresh metrics.

    'changed' means the key is in both but not exactly one stored row equals
    the fresh row; unchanged keys give no row.
    """
    measures = ["ItemsSold", "TotalSales", "MediumTicket", "OrderCount"]
    stored = prior.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_prior_rows"),
        *[F.min(m).alias(f"_p_{m}") for m in measures],
    )
    fresh = new.select(*MONTH_KEY, *[F.col(m).alias(f"_new_{m}") for m in measures],
                       F.lit(True).alias("_is_new"))
    both = fresh.join(stored, MONTH_KEY, "full_outer")
    # With exactly one stored row, min and max are that row's values.
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"_new_{m}").eqNullSafe(F.col(f"_p_{m}"))
    change = (F.when(F.col("n_prior_rows").isNull(), F.lit("added"))
              .when(F.col("_is_new").isNull(), F.lit("stale"))
              .when((F.col("n_prior_rows") != 1) | ~same, F.lit("changed")))
    return (both.select(*MONTH_KEY, change.alias("change"),
                        F.coalesce(F.col("n_prior_rows"), F.lit(0)).alias("n_prior_rows"),
                        F.col("_new_TotalSales").alias("new_TotalSales"),
                        F.col("_new_OrderCount").alias("new_OrderCount"))
            .where(F.col("change").isNotNull()))


def upsert_months(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose (tenant, year, month) has no fresh row, plus all fresh
    rows.  Every stored duplicate of a refreshed key is dropped."""
    kept = stored.join(fresh.select(*MONTH_KEY).distinct(), MONTH_KEY, "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True)


# Reference SQL (DuckDB dialect) stating what the metrics queries return, over
# a view named sales_history (and metrics_prior).  Used by the tests.
_ORDERS_SQL = """
WITH o AS (
  SELECT ExCompanyId, CAST(year(SaleDateTime) AS INT) AS Year,
         CAST(month(SaleDateTime) AS INT) AS Month, OrderNumber,
         sum(Total) AS t, sum(Amount) AS a, count(*) AS n
  FROM sales_history WHERE SaleDateTime IS NOT NULL
  GROUP BY ALL)"""

MONTHLY_METRICS_SQL = _ORDERS_SQL + """,
m AS (
  SELECT ExCompanyId, Year, Month, coalesce(sum(a), 0) AS a, coalesce(sum(t), 0) AS t,
         count(*) AS n, CAST(coalesce(sum(t), 0) * 100 AS HUGEINT) AS cents
  FROM o GROUP BY ALL)
SELECT ExCompanyId, Year, Month, CAST(a AS DECIMAL(18,2)) AS ItemsSold,
       CAST(t AS DECIMAL(18,2)) AS TotalSales,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS MediumTicket,
       CAST(n AS INT) AS OrderCount
FROM m"""

MONTHLY_TOTAL_SALES_SQL = """
SELECT ExCompanyId, CAST(year(SaleDateTime) AS INT) AS Year, CAST(month(SaleDateTime) AS INT) AS Month,
       CAST(coalesce(sum(Total), 0) AS DECIMAL(18,2)) AS TotalSales
FROM sales_history WHERE SaleDateTime IS NOT NULL GROUP BY ALL"""

MONTHLY_ITEMS_SOLD_SQL = """
SELECT ExCompanyId, CAST(year(SaleDateTime) AS INT) AS Year, CAST(month(SaleDateTime) AS INT) AS Month,
       CAST(coalesce(sum(Amount), 0) AS DECIMAL(18,2)) AS ItemsSold
FROM sales_history WHERE SaleDateTime IS NOT NULL GROUP BY ALL"""

ORDER_TOTALS_SQL = _ORDERS_SQL + """
SELECT ExCompanyId, Year, Month, OrderNumber, CAST(coalesce(t, 0) AS DECIMAL(18,2)) AS OrderTotal,
       CAST(n AS BIGINT) AS n_lines
FROM o"""

MONTHLY_ORDER_COUNT_SQL = """
SELECT ExCompanyId, CAST(year(SaleDateTime) AS INT) AS Year, CAST(month(SaleDateTime) AS INT) AS Month,
       CAST(count(DISTINCT OrderNumber) AS INT) AS OrderCount
FROM sales_history WHERE SaleDateTime IS NOT NULL GROUP BY ALL"""

MONTHLY_AVERAGE_TICKET_SQL = ("SELECT ExCompanyId, Year, Month, MediumTicket FROM ("
                              + MONTHLY_METRICS_SQL + ")")

SALE_PERIOD_SQL = """
SELECT ExCompanyId, OrderNumber, SaleDateTime, CAST(year(SaleDateTime) AS INT) AS Year,
       CAST(month(SaleDateTime) AS INT) AS Month
FROM sales_history"""

METRICS_CHANGES_SQL = """
WITH new AS (""" + MONTHLY_METRICS_SQL + """),
p AS (
  SELECT ExCompanyId, Year, Month, count(*) AS n_prior_rows,
         min(ItemsSold) AS i, min(TotalSales) AS s, min(MediumTicket) AS m, min(OrderCount) AS c
  FROM metrics_prior GROUP BY ALL)
SELECT * FROM (
  SELECT coalesce(new.ExCompanyId, p.ExCompanyId) AS ExCompanyId,
         coalesce(new.Year, p.Year) AS Year, coalesce(new.Month, p.Month) AS Month,
         CASE WHEN p.n_prior_rows IS NULL THEN 'added'
              WHEN new.ExCompanyId IS NULL THEN 'stale'
              WHEN p.n_prior_rows <> 1
                   OR new.ItemsSold IS DISTINCT FROM p.i OR new.TotalSales IS DISTINCT FROM p.s
                   OR new.MediumTicket IS DISTINCT FROM p.m OR new.OrderCount IS DISTINCT FROM p.c
              THEN 'changed' END AS change,
         CAST(coalesce(p.n_prior_rows, 0) AS INT) AS n_prior_rows,
         new.TotalSales AS new_TotalSales, new.OrderCount AS new_OrderCount
  FROM new FULL OUTER JOIN p
    ON new.ExCompanyId = p.ExCompanyId AND new.Year = p.Year AND new.Month = p.Month)
WHERE change IS NOT NULL"""

# Fresh months replace every stored row of the same key; other rows stay.
# (updated_at of fresh rows is the run time and is left out here.)
UPSERT_MONTHLY_METRICS_SQL = """
WITH new AS (""" + MONTHLY_METRICS_SQL + """)
SELECT * FROM new
UNION ALL
SELECT p.ExCompanyId, p.Year, p.Month, p.ItemsSold, p.TotalSales, p.MediumTicket, p.OrderCount
FROM metrics_prior p
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.ExCompanyId = p.ExCompanyId
                  AND n.Year = p.Year AND n.Month = p.Month)"""
