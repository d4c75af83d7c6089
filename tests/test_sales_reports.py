"""Cohorts, revisions and affinities against SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from vendaflow.operators.affinities import PRODUCT_AFFINITIES_SQL
from vendaflow.operators.cohorts import CLIENT_COHORTS_SQL
from vendaflow.operators.metrics import monthly_metrics
from vendaflow.operators.revisions import METRICS_REVISIONS_SQL, metrics_revisions
from vendaflow.plans import analytics
from vendaflow.sources.tables import read_table

REPORTS = {
    "cohorts": (analytics.client_cohorts, CLIENT_COHORTS_SQL),
    "revisions": (analytics.metrics_revisions, METRICS_REVISIONS_SQL),
    "affinities": (analytics.product_affinities, PRODUCT_AFFINITIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("report", list(REPORTS))
def test_reports_match_sql(spark, request, report, folder):
    job, sql = REPORTS[report]
    path = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, path), path, sql) > 0


def test_the_latest_revision_is_the_monthly_metrics(spark, sf001):
    sales = read_table(spark, sf001, "sales_history")
    key = ["ExCompanyId", "Year", "Month"]
    latest = F.max_by(F.struct("ItemsSold", "TotalSales", "MediumTicket", "OrderCount"), F.col("LoadYear") * 12 + F.col("LoadMonth"))
    got = metrics_revisions(sales).groupBy(*key).agg(latest.alias("m"), F.sum("SalesChange").alias("changes"))
    assert got.where("changes <> m.TotalSales").count() == 0
    assert sorted(map(tuple, got.select(*key, "m.*").collect())) == sorted(map(tuple, monthly_metrics(sales).collect()))
