"""Jobs over the stored sales history: monthly metrics and client segments.

Every job takes (spark, tables_dir) and reads the tables it needs from that
folder, so its work grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vendaflow.operators import affinities, cohorts, demand, forecast, migration, revisions, spellings
from vendaflow.operators import metrics as M
from vendaflow.operators import rfm as R
from vendaflow.operators import segments as S
from vendaflow.schemas import TENANT
from vendaflow.session import materialize, work_dir
from vendaflow.sinks.store import Store
from vendaflow.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_history")


def sale_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sale_period(_sales(spark, tables_dir))


def monthly_total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_total_sales(_sales(spark, tables_dir))


def monthly_items_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_items_sold(_sales(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.order_totals(_sales(spark, tables_dir))


def monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_order_count(_sales(spark, tables_dir))


def monthly_average_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_average_ticket(_sales(spark, tables_dir))


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh metrics over the whole history, upserted into the metrics table
    (seeded from the stored metrics) by (tenant, year, month)."""
    fresh = materialize(M.monthly_metrics(_sales(spark, tables_dir)))
    store = Store(spark, work_dir(spark, "monthly-metrics"))
    store.create_metrics(read_table(spark, tables_dir, "metrics_prior"), fresh,
                         dt.datetime.now().replace(microsecond=0))
    return fresh


def approx_monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_monthly_order_count(_sales(spark, tables_dir))


def metrics_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metrics_changes(M.monthly_metrics(_sales(spark, tables_dir)),
                             read_table(spark, tables_dir, "metrics_prior"))


def distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_clients(_sales(spark, tables_dir))


def last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.last_purchase(_sales(spark, tables_dir))


def client_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.client_frequency(_sales(spark, tables_dir))


def client_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.client_revenue(_sales(spark, tables_dir))


def client_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.client_recency(_sales(spark, tables_dir))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rfm_features(_sales(spark, tables_dir))


def segmentable_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.segmentable_tenants(R.rfm_features(_sales(spark, tables_dir)))


def cluster_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = materialize(S.segmentable_features(_sales(spark, tables_dir)))
    return S.fit_rfm_clusters(features).centres


def recency_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.feature_clusters(_sales(spark, tables_dir), "recency")


def frequency_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.feature_clusters(_sales(spark, tables_dir), "frequency")


def revenue_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.feature_clusters(_sales(spark, tables_dir), "revenue")


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client segments of every tenant, written to the segment table (each
    tenant's rows replaced) and returned as stored."""
    store = Store(spark, work_dir(spark, "segments"))
    store.replace_segments(S.rfm_segments(_sales(spark, tables_dir)))
    return store.segments()


def score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.score_profile(S.rfm_segments(_sales(spark, tables_dir)))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_summary(S.rfm_segments(_sales(spark, tables_dir)))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients that moved between value segments, per tenant and quarter."""
    return migration.segment_migration(_sales(spark, tables_dir))


def repurchase_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's chance to buy again within 90 days, and whether it did."""
    return forecast.repurchase_forecast(_sales(spark, tables_dir))


def client_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients of each month's newcomers still buy in later months."""
    return cohorts.client_cohorts(_sales(spark, tables_dir))


def metrics_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics as they stood after each month of loading."""
    return revisions.metrics_revisions(_sales(spark, tables_dir))


def product_affinities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are bought together more often than by chance."""
    return affinities.product_affinities(_sales(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each product will be sold within 90 days, and how much was."""
    return demand.demand_forecast(_sales(spark, tables_dir))


def client_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of clients with several spellings; sales under one name each are written beside it."""
    sales = _sales(spark, tables_dir)
    names = materialize(spellings.client_names(sales))
    (spellings.with_main_names(sales, names).hint("rebalance", TENANT)
     .write.partitionBy(TENANT).parquet(work_dir(spark, "sales-by-client")))
    return names.where("n_names > 1").select(TENANT, "Client", "main_name", "n_lines")
