"""Physical plans: filters reach the Parquet scan, scans read only needed columns, no Python in SQL-only jobs."""

import pytest

from chargegrid.plans import geography, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.day_totals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(session_date), GreaterThanOrEqual(session_date" in plan


def test_summary_scans_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.network_summary(spark, small_dir))
    assert "ReadSchema: struct<session_id:bigint,energy_consumed_kwh:double,cost:double>" in plan
    assert "ReadSchema: struct<status:string>" in plan


@pytest.mark.parametrize("job", [
    jobs.network_summary, jobs.overview_kpis, jobs.city_network_summary, jobs.session_rating, jobs.session_clamp,
    jobs.nearest_stations, jobs.composite_score, jobs.nearby_alternatives, jobs.tariff_normalize,
    geography.point_in_boundary, geography.boundary_name_match,
])
def test_no_python_in_sql_only_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
