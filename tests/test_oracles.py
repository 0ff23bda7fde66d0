"""Each job with reference SQL returns the same rows as that SQL over the same tables."""

import os

import pytest

from lendflow import jobs
from lendflow.oracles import ORACLE_SQL
from tests.compare import assert_same

LIBRARY_QUERIES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(getattr(jobs, name)(spark, odd), odd, ORACLE_SQL[name])


def test_incremental_refresh_equals_rebuild(spark, sf001):
    refreshed = jobs.incremental_mart_refresh(spark, sf001)
    rebuilt = jobs.feature_mart_as_of(spark, sf001).select(*refreshed.columns)
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_daily_load_reruns_and_ends_at_the_full_mart(spark, sf001):
    runs = {(r.run, r.feed): r for r in jobs.daily_load_restart(spark, sf001).collect()}
    for feed in {f for _, f in runs}:
        assert runs[(1, feed)].rows_applied == runs[(2, feed)].rows_applied
    assert runs[(3, "demographics")].mart_rows == jobs.feature_mart(spark, sf001).count()
