"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.schemas import TENANT
from vendaflow.session import materialize


def product_affinities(sales: DataFrame) -> DataFrame:
    """Per tenant and pair of products: the orders with both, with each, and the lift.

    Branches number their own orders.  An order's products are joined with one another
    on the order, so none has to fit in one row or task, and pairs are counted before
    they are moved."""
    branch = F.coalesce(F.concat(F.lit("="), F.col("CompanyCode")), F.lit(""))
    order = [TENANT, "branch", "OrderNumber"]
    baskets = materialize(sales.where(F.col("Product").isNotNull())
                          .select(TENANT, branch.alias("branch"), "OrderNumber", "Product").distinct())
    pairs = (baskets.withColumnRenamed("Product", "product_a")
             .join(baskets.withColumnRenamed("Product", "product_b"), order).where("product_a < product_b")
             .groupBy(TENANT, "product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both")))
    sold = baskets.groupBy(TENANT, "Product").agg(F.count(F.lit(1)).alias("n"))
    tenants = baskets.select(*order).distinct().groupBy(TENANT).agg(F.count(F.lit(1)).alias("n_baskets"))
    n_a, n_b = (sold.select(TENANT, F.col("Product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("n_both").cast("double") * F.col("n_baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(n_a, [TENANT, "product_a"]).join(n_b, [TENANT, "product_b"]).join(tenants, TENANT)
            .select(TENANT, "product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift")))


# Reference SQL (DuckDB dialect).
PRODUCT_AFFINITIES_SQL = """
WITH b AS (SELECT DISTINCT ExCompanyId AS t, CompanyCode AS c, OrderNumber AS o, Product AS p
           FROM sales_history WHERE Product IS NOT NULL),
n AS (SELECT t, p, count(*) AS n FROM b GROUP BY ALL),
s AS (SELECT t, count(*) AS n FROM (SELECT DISTINCT t, c, o FROM b) GROUP BY ALL),
j AS (SELECT x.t, x.p AS a, y.p AS b, count(*) AS n
      FROM b x JOIN b y ON x.t = y.t AND x.o = y.o AND x.c IS NOT DISTINCT FROM y.c AND x.p < y.p GROUP BY ALL)
SELECT j.t AS ExCompanyId, j.a AS product_a, j.b AS product_b, j.n AS n_both, na.n AS n_a, nb.n AS n_b,
       CAST(j.n AS DOUBLE) * s.n / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM j JOIN n na ON na.t = j.t AND na.p = j.a JOIN n nb ON nb.t = j.t AND nb.p = j.b JOIN s ON s.t = j.t"""
