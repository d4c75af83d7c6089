"""How clients move between value segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaflow.functions.numeric import money_sum
from vendaflow.operators.rfm import CLIENT_KEY, with_recency
from vendaflow.operators.segments import fit_rfm_clusters, label_segments, with_cluster_ranks
from vendaflow.schemas import TENANT
from vendaflow.session import materialize


def quarter_end_segments(sales: DataFrame) -> DataFrame:
    """Segments of all clients so far at the end of each quarter with sales:
    ``ExCompanyId, quarter, place, Client, Segment, Total``.

    ``quarter`` counts quarters since year 0, ``place`` the tenant's quarters
    with sales.  Lines are reduced to clients and quarters first; each quarter's
    state is a sum over these, and all quarters are clustered in one fit, with
    tenant and quarter together in the place of the tenant."""
    quarter = (F.year("SaleDateTime") * 4 + F.quarter("SaleDateTime") - 1).alias("bought_in")
    bought = materialize(
        sales.where(F.col("SaleDateTime").isNotNull()).groupBy(*CLIENT_KEY, quarter)
        .agg(F.max("SaleDateTime").alias("last"), F.count(F.lit(1)).alias("lines"), money_sum("Total").alias("total")))
    order = Window.partitionBy(TENANT).orderBy("quarter")
    quarters = (bought.select(TENANT, F.col("bought_in").alias("quarter")).distinct()
                .withColumn("place", F.row_number().over(order)))
    state = F.concat_ws("/", TENANT, "quarter", "place")
    clients = (bought.join(quarters, TENANT).where("bought_in <= quarter")
               .groupBy(state.alias(TENANT), "Client")
               .agg(F.max("last").alias("MaxPurchaseDate"), F.sum("lines").cast("int").alias("Frequency"),
                    money_sum("total").alias("Total")))
    features = materialize(with_recency(clients, min_clients=4).select(*CLIENT_KEY, "Recency", "Frequency", "Total"))
    labelled = label_segments(with_cluster_ranks(features, fit_rfm_clusters(features)))
    part = lambda i: F.split(TENANT, "/")[i].cast("int")
    return labelled.select(part(0).alias(TENANT), part(1).alias("quarter"), part(2).alias("place"),
                           "Client", "Segment", "Total")


def segment_migration(sales: DataFrame) -> DataFrame:
    """Clients and revenue per tenant, quarter and pair of segments.  The former
    segment is null for clients that had none at the end of the quarter before."""
    now = materialize(quarter_end_segments(sales))
    before = now.select(F.col(TENANT).alias("_t"), (F.col("place") + 1).alias("_p"), F.col("Client").alias("_c"),
                        F.col("Segment").alias("from_segment"))
    same = ((F.col(TENANT) == F.col("_t")) & (F.col("place") == F.col("_p"))
            & F.col("Client").eqNullSafe(F.col("_c")))
    return (now.join(before, same, "left")
            .groupBy(TENANT, F.floor(F.col("quarter") / 4).cast("int").alias("Year"),
                     (F.col("quarter") % 4 + 1).cast("int").alias("Quarter"), "from_segment",
                     F.col("Segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("n_clients"), money_sum("Total").alias("revenue")))
