"""RFM features against DuckDB reference SQL, and k-means against a
brute-force single-machine version of the same algorithm."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.brute import lloyd_1d
from tests.oracle import assert_same_rows
from vendaflow.operators import rfm as R
from vendaflow.plans import analytics as A

CASES = [
    (A.rfm_features, R.RFM_FEATURES_SQL),
    (A.client_recency, R.CLIENT_RECENCY_SQL),
    (A.client_frequency, R.CLIENT_FREQUENCY_SQL),
    (A.client_revenue, R.CLIENT_REVENUE_SQL),
    (A.last_purchase, R.LAST_PURCHASE_SQL),
    (A.distinct_clients, R.DISTINCT_CLIENTS_SQL),
    (A.segmentable_tenants, R.SEGMENTABLE_TENANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_against_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, path), path, sql) > 0


def test_recency_counts_whole_days(spark):
    import datetime as dt
    from decimal import Decimal
    rows = [
        (1, "a", dt.datetime(2020, 1, 1, 23, 0), Decimal("1.00")),
        (1, "b", dt.datetime(2020, 1, 2, 1, 0), Decimal("1.00")),
        (1, "c", dt.datetime(2019, 12, 31, 1, 0), Decimal("1.00")),
        (1, None, None, Decimal("5.00")),
        (1, None, dt.datetime(2019, 12, 30, 1, 0), None),
    ]
    sales = spark.createDataFrame(rows, "ExCompanyId int, Client string, "
                                        "SaleDateTime timestamp_ntz, Total decimal(18,2)")
    got = {r.Client: (r.Recency, r.Frequency, str(r.Total))
           for r in R.rfm_features(sales).collect()}
    assert got == {"a": (0, 1, "1.00"), "b": (0, 1, "1.00"), "c": (2, 1, "1.00"),
                   None: (3, 1, "5.00")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cluster_centres_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    features = A.rfm_features(spark, path).collect()
    by_tenant = defaultdict(list)
    for r in features:
        by_tenant[r.ExCompanyId].append(r)
    expected = {}
    for tenant, rows in by_tenant.items():
        if len(rows) < 4:
            continue
        for feature, values, desc in [
            ("recency", [r.Recency for r in rows], True),
            ("frequency", [r.Frequency for r in rows], False),
            ("revenue", [int(r.Total * 100) for r in rows], False),
        ]:
            clusters = lloyd_1d(values)
            if desc:
                clusters = clusters[::-1]
            for rank, (centre, n, lo, hi) in enumerate(clusters):
                expected[(tenant, feature, rank)] = (centre, n, float(lo), float(hi))
    got = {(r.ExCompanyId, r.feature, r.rank): (r.centre, r.n_clients, r.min_value, r.max_value)
           for r in A.cluster_centres(spark, path).collect()}
    assert got.keys() == expected.keys()
    for key, (centre, n, lo, hi) in expected.items():
        g = got[key]
        assert g[1:] == (n, lo, hi), key
        assert abs(g[0] - centre) <= 1e-9 * max(1.0, abs(centre)), key


def spark_col_is_recency():
    from pyspark.sql import functions as F
    return F.col("feature") == F.lit("recency")
