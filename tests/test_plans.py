"""Plan shape: filters reach the Parquet scan, rollups stay in the JVM, scans shuffle once per key."""

from __future__ import annotations

from plantmetrics import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_has_no_python_and_two_shuffles(spark, sf001):
    plan = _plan(jobs.machine_metrics_5min(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # One shuffle de-duplicates records, one groups windows; partial aggregation happens before it.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_" in plan


def test_view_time_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.current_machine_status(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "window_start" in scan.split("PushedFilters:")[1]


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.fleet_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "avg_speed" not in read_schema and "location" not in read_schema


def test_counters_shuffle_readings_by_machine_and_bucket(spark, sf001):
    plan = _plan(jobs.downtime_counters(spark, sf001))
    assert "Python" not in plan
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("machine_id" in s and "_bucket" in s for s in shuffles)
