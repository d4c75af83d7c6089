"""How likely each client is to buy again within 90 days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.operators.rfm import CLIENT_KEY
from vendaflow.schemas import TENANT
from vendaflow.session import materialize

HORIZON_DAYS = 90
FEATURES = ["lines", "days", "recent", "quiet", "age", "rhythm"]


def client_activity(sales: DataFrame, horizons: int) -> DataFrame:
    """What is known of each client ``horizons`` times 90 days before the
    tenant's last sale, and whether it bought in the 90 days after that.

    One aggregation by client; a line counts by its distance to the cut-off."""
    last = sales.groupBy(TENANT).agg(F.max("SaleDateTime").alias("_last"))
    seconds = lambda start, end: F.unix_timestamp(end) - F.unix_timestamp(start)
    # Whole seconds decide nothing at the border: fractions are kept by comparing times.
    cut = F.col("_last") - F.make_dt_interval(F.lit(HORIZON_DAYS * horizons))
    until = F.col("_last") - F.make_dt_interval(F.lit(HORIZON_DAYS * (horizons - 1)))
    dated = sales.join(last, TENANT).withColumn("_cut", cut).withColumn("_until", until)
    known = F.col("SaleDateTime") <= F.col("_cut")
    ago = F.when(known, seconds(F.col("SaleDateTime"), F.col("_cut")) / 86400)
    per_client = dated.groupBy(*CLIENT_KEY).agg(
        F.count(F.when(known, 1)).alias("n"), F.min(ago).alias("quiet_days"), F.max(ago).alias("age_days"),
        F.count_distinct(F.when(known, F.to_date("SaleDateTime"))).alias("n_days"),
        F.count(F.when(ago <= HORIZON_DAYS, 1)).alias("n_recent"),
        F.coalesce(F.bool_or((F.col("SaleDateTime") > F.col("_cut")) & (F.col("SaleDateTime") <= F.col("_until"))),
                   F.lit(False)).alias("bought")).where("n > 0")
    gap = (F.col("age_days") - F.col("quiet_days")) / F.greatest(F.col("n_days") - 1, F.lit(1))
    return per_client.select(
        *CLIENT_KEY, "bought", F.log1p("n").alias("lines"), F.log1p("n_days").alias("days"),
        F.log1p("n_recent").alias("recent"), F.log1p("quiet_days").alias("quiet"), F.log1p("age_days").alias("age"),
        (F.log1p("quiet_days") - F.log1p(gap)).alias("rhythm"))


def repurchase_forecast(sales: DataFrame) -> DataFrame:
    """``ExCompanyId, Client, score, bought`` for clients known 90 days before
    the tenant's last sale.

    The model is fitted one period earlier: on what was known 180 days before
    the last sale and who bought in the 90 days after.  So no later line takes
    part in a score.  Without any client that old, every score is one half."""
    sales = sales.where(F.col("SaleDateTime").isNotNull()).select(*CLIENT_KEY, "SaleDateTime")
    past = materialize(client_activity(sales, 2))
    now = client_activity(sales, 1)
    if past.isEmpty():
        return now.select(*CLIENT_KEY, F.lit(0.5).alias("score"), "bought")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    labelled = assembler.transform(past).withColumn("label", F.col("bought").cast("double"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(labelled)
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(scaler.transform(labelled))
    scored = model.transform(scaler.transform(assembler.transform(now)))
    return scored.select(*CLIENT_KEY, vector_to_array("probability")[1].alias("score"), "bought")
