"""How much of each product a tenant will sell in the next 90 days."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.operators.forecast import HORIZON_DAYS
from vendaflow.schemas import TENANT
from vendaflow.session import materialize

PRODUCT_KEY = [TENANT, "Product"]
LOGS = ["pace", "own_pace", "recent", "year", "season", "lines", "quiet", "age", "history", "trend", "year_trend", "activity"]
SQUARES = ["pace", "trend", "year_trend"]


def product_demand(sales: DataFrame, horizons: int) -> DataFrame:
    """What is known of each product ``horizons`` times 90 days before the tenant's
    last sale, and ``sold``, its quantity in the 90 days after that.

    ``rate`` is the quantity per 90 days since the tenant's first line.  The features
    are logarithms of quantities and days: the product's own, and the product's share
    of what the tenant sold lately."""
    ends = sales.groupBy(TENANT).agg(F.max("SaleDateTime").alias("_last"), F.min("SaleDateTime").alias("_first"))
    days = lambda start, end: (F.unix_timestamp(end) - F.unix_timestamp(start)) / 86400
    time, cut = F.col("SaleDateTime"), F.col("_last") - F.make_dt_interval(F.lit(HORIZON_DAYS * horizons))
    until = F.col("_last") - F.make_dt_interval(F.lit(HORIZON_DAYS * (horizons - 1)))
    dated = (sales.join(ends, TENANT).withColumn("_cut", cut).withColumn("_until", until)
             .withColumn("_ago", F.when(time <= F.col("_cut"), days(time, F.col("_cut")))))
    amount = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("Amount"))), F.lit(0))
    ago = F.col("_ago")
    products = materialize(
        dated.groupBy(*PRODUCT_KEY).agg(
            F.count("_ago").alias("n"), F.min("_ago").alias("quiet_days"), F.max("_ago").alias("age_days"),
            F.greatest(F.max(days(F.col("_first"), F.col("_cut"))), F.lit(HORIZON_DAYS)).alias("days"),
            *(F.greatest(amount(wanted).cast("double"), F.lit(0.0)).alias(name) for name, wanted in {
                "known": ago >= 0, "last_90": ago <= 90, "last_year": ago <= 365, "year_ago": ago.between(275, 365)}.items()),
            amount((time > F.col("_cut")) & (time <= F.col("_until"))).cast("decimal(18,2)").alias("sold"))
        .where("n > 0"))
    tenants = products.groupBy(TENANT).agg(
        F.count(F.lit(1)).alias("_products"), *(F.sum(c).alias(f"_{c}") for c in ("known", "last_90", "last_year")))
    share = F.col("known") / F.greatest("_known", F.lit(1.0))
    rate = F.col("known") * HORIZON_DAYS / F.col("days")
    own = F.col("known") * HORIZON_DAYS / F.greatest("age_days", F.lit(HORIZON_DAYS))
    values = [rate, own, F.col("last_90"), F.col("last_year"), F.col("year_ago"), F.col("n"), F.col("quiet_days"),
              F.col("age_days"), F.col("days"), share * F.col("_last_90"), share * F.col("_last_year") / 4,
              F.col("_last_90") / F.col("_products")]
    return (products.join(tenants, TENANT)
            .select(*PRODUCT_KEY, "sold", rate.alias("rate"), *(F.log1p(v).alias(c) for c, v in zip(LOGS, values, strict=True)))
            .withColumns({f"{c}_squared": F.col(c) ** 2 for c in SQUARES}))


def demand_forecast(sales: DataFrame) -> DataFrame:
    """``ExCompanyId, Product, forecast, sold`` for products known 90 days before the
    tenant's last sale.

    The model is fitted one period earlier: on what was known 180 days before the last
    sale and what was sold in the 90 days after.  So no later line takes part in a
    forecast.  It aims at the logarithm of the quantity, so that a few best sellers do
    not outweigh all other products.  Without any product that old, the forecast is the
    quantity per 90 days so far."""
    sales = sales.where(F.col("SaleDateTime").isNotNull()).select(*PRODUCT_KEY, "SaleDateTime", "Amount")
    past, now = product_demand(sales, 2), product_demand(sales, 1)
    if past.isEmpty():
        return now.select(*PRODUCT_KEY, F.col("rate").alias("forecast"), "sold")
    assembler = VectorAssembler(inputCols=[*LOGS, *(f"{c}_squared" for c in SQUARES)], outputCol="features")
    labelled = assembler.transform(past).withColumn("label", F.log1p(F.greatest(F.col("sold").cast("double"), F.lit(0.0))))
    model = LinearRegression(regParam=1e-4, solver="normal").fit(labelled)
    # Rounded, so that the order in which the fit adds up its rows does not show.
    estimate = F.round(F.expm1(F.greatest("prediction", F.lit(0.0))), 4)
    return model.transform(assembler.transform(now)).select(*PRODUCT_KEY, estimate.alias("forecast"), "sold")
