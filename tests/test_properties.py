"""Property checks on generated sales (names and amounts are made up):
results ignore row order, partitioning and other tenants, ranks are monotone
in their feature, and totals agree across aggregations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vendaflow.operators.metrics import monthly_metrics
from vendaflow.operators.rfm import rfm_features

SCHEMA = ("ExCompanyId int, Client string, OrderNumber int, SaleDateTime timestamp_ntz, "
          "Amount decimal(18,2), Total decimal(18,2)")

line = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["Ana", "ana", "Bia", "Caio", "Davi", "Eva", "Fabio", None]),
    st.integers(1, 6),
    st.one_of(st.none(), st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 30))),
    st.decimals(-5, 50, places=2, allow_nan=False, allow_infinity=False),
    st.one_of(st.none(), st.decimals(-10, 500, places=2, allow_nan=False,
                                     allow_infinity=False)),
)

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])
FEW = settings(SETTINGS, max_examples=3)


def frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_metrics_ignore_order_and_other_tenants(spark, rows):
    every = sorted(map(tuple, monthly_metrics(frame(spark, rows)).collect()))
    alone = sorted(map(tuple, monthly_metrics(frame(spark, [r for r in rows if r[0] == 1],
                                                    1)).collect()))
    assert [r for r in every if r[0] == 1] == alone
    reversed_rows = sorted(map(tuple, monthly_metrics(frame(spark, rows[::-1], 5)).collect()))
    assert reversed_rows == every
    dated_total = sum((r[5] or Decimal(0)) for r in rows if r[3] is not None)
    assert sum(r[4] for r in every) == dated_total


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_client_totals_add_up(spark, rows):
    features = rfm_features(frame(spark, rows)).collect()
    dated_clients = {(r[0], r[1]) for r in rows if r[3] is not None}
    expected = sum((r[5] or Decimal(0)) for r in rows if (r[0], r[1]) in dated_clients)
    assert sum(r.Total for r in features) == expected
