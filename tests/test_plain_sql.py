"""Test that every job with a reference SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

import pytest

from skerry.catalog import discover_jobs
from skerry.plans.plain_sql import statement_files
from tests.support import assert_same_rows, run_sql

STATEMENT_NAMES = [name for name in statement_files() if not name.startswith("_")]


@pytest.mark.parametrize("name", STATEMENT_NAMES)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_reference_sql(request, results, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(name, request.getfixturevalue(tables))
    )


@pytest.mark.parametrize(
    "name", ["price_history_30m", "session_bars", "option_expiries", "download_panel"]
)
def test_result_is_independent_of_session_time_zone(spark, odd, name):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_same_rows(
        discover_jobs()[name](pacific_session, odd).toArrow(), run_sql(name, odd)
    )
