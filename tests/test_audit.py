"""Audit reports against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from vendaflow.operators import audit as A
from vendaflow.plans import audit_jobs as J
from vendaflow.schemas import UPLOADS_DDL
from vendaflow.sources.uploads import pending_uploads

CASES = [
    (J.duplicate_uploads, A.DUPLICATE_UPLOADS_SQL),
    (J.upload_state_summary, A.UPLOAD_STATE_SUMMARY_SQL),
    (J.sales_duplicate_lines, A.SALES_DUPLICATE_LINES_SQL),
    (J.tenant_history_scan, A.TENANT_HISTORY_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_against_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_tenant_filter_reaches_scan(spark, sf01):
    plan = J.tenant_history_scan(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ExCompanyId), EqualTo(ExCompanyId,1007)]" in plan


def test_the_row_that_stands_for_a_repeated_upload(spark):
    # Uploads made up for the test: one file sent three times, partly at the same time.
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 5, None, "a", early), (1, 6, "QUI=", "a", late), (1, 7, "QUE=", None, late), (1, 7, "QUE=", "z", late),
            (2, 8, "QUE=", None, early), (3, 9, None, None, late), (3, 9, None, "n", early), (4, 4, "QUI=", "q", early)]
    uploads = spark.createDataFrame([(*r, 0, None, None) for r in rows], UPLOADS_DDL)
    assert {tuple(r) for r in pending_uploads(uploads).collect()} == {
        (1, 7, "QUE=", "z", late), (2, 8, "QUE=", None, early), (3, 9, None, "n", early), (4, 4, "QUI=", "q", early)}
    assert {tuple(r) for r in A.duplicate_uploads(uploads).collect()} == {(1, 7, 1, 2), (2, 8, 1, 2)}
