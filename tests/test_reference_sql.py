"""Each query with reference SQL equals it on the sf0.01 tables and on the odd tables."""

import pytest

import frames
from dwell.plans.reference_sql import REFERENCE_SQL


def _job(name):
    from dwell.plans import analytics_jobs, health_jobs, lifecycle_jobs, model_jobs, session_jobs
    for module in (session_jobs, analytics_jobs, health_jobs, lifecycle_jobs, model_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    cols, rows = frames.duckdb_rows(REFERENCE_SQL[name], path)
    got_df = _job(name)(spark, path)
    assert sorted(got_df.columns) == sorted(cols)
    got = frames.spark_rows(got_df, got_df.columns)
    want = frames.reference_rows(cols, rows, got_df.columns)
    assert frames.diff(got, want) == []
