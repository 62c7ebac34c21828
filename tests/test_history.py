"""Reports on a machine's past against hand-computed and brute-force results, on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from compare import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from plantmetrics import jobs
from plantmetrics.operators import anomalies, orders, scan, stored
from plantmetrics.schemas import READING_ORDER
from plantmetrics.session import run_dir
from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 2)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 12), st.sampled_from([0.1, 0.1, 0.3, 5.0, -2.0, 1.5e12])), min_size=1, max_size=40), st.integers(1, 9))
def test_trailing_moments_equal_each_span_on_its_own(rows, span):
    rows.sort(key=lambda r: r[0])
    count, mean, deviation = anomalies.trailing_moments(np.array([t for t, _ in rows]), np.array([v for _, v in rows]), span)
    for i, (t, _) in enumerate(rows):
        before = [v for u, v in rows if t - span <= u < t]
        assert count[i] == len(before)
        if before:
            assert math.isclose(mean[i], statistics.fmean(before), rel_tol=1e-12, abs_tol=1e-3 if 1.5e12 in before else 1e-12)
        if len(before) > 1:
            assert math.isclose(deviation[i], statistics.stdev(before), rel_tol=1e-9)
            assert (deviation[i] == 0) == (len(set(before)) == 1)


def test_infinite_and_missing_gauges(spark):
    rows = [(0, i, "M", START + dt.timedelta(seconds=i), None, 10.0 if i != 5 else math.inf, None, 0.5, None) for i in range(12)]
    table = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, machine_id string, timestamp timestamp, state string, "
                                        "temperature double, speed double, oee double, quality_score double")
    found = anomalies.gauge_anomalies(table, min_values=3).collect()
    assert [(r.kafka_offset, r.gauge, r.baseline_mean, r.baseline_stddev) for r in found] == [(5, "temperature", 10.0, 0.0)]
    assert anomalies.gauge_anomalies(table.where("false")).collect() == []


def test_orders_by_hand(spark):
    def reading(i, job, minute, good, target, scrap=None):
        return (0, i, "M", job, START + dt.timedelta(minutes=minute), None, target, good, scrap)

    rows = [reading(0, "done", 0, 6, 10), reading(1, "done", 10, 4, 9), reading(2, "done", 20, -5, None, 2), reading(3, "done", 30, None, 10),
            reading(4, "open", 0, 2, 8), reading(5, "open", 60, 2, 8), reading(6, "corrected", 0, 9, 10), reading(7, "corrected", 60, -9, 10),
            reading(8, "no target", 0, 5, None), reading(9, "no target", 5, 5, 0), reading(10, "one reading", 0, 5, 10), reading(11, None, 0, 5, 10)]
    table = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, machine_id string, job_id string, timestamp timestamp, "
                                        "order_start_time timestamp, target_units int, good_units int, scrap_units int")
    for cut in (table, scan.in_order(table, ["machine_id", "job_id", *READING_ORDER], run_dir(spark, "orders-test"))):
        got = {r.job_id: (r.target_units, r.good_units, r.scrap_units, r.attainment, r.completed_at, r.hours_left)
               for r in orders.production_order_report(cut).collect()}
        assert got == {"done": (10, 5, 2, 0.5, START + dt.timedelta(minutes=10), 0.0), "open": (8, 4, 0, 0.5, None, 1.0),
                       "corrected": (10, 0, 0, 0.0, None, None), "no target": (0, 10, 0, None, None, None), "one reading": (10, 5, 0, 0.5, None, None)}


def test_latest_reading_is_carried_across_buckets(spark):
    """One busy machine over many buckets, another silent for most of the time, and events before any reading."""
    readings = [(i % 3, i, m, START + dt.timedelta(minutes=at), i) for i, (m, at) in enumerate([("A", t // 2) for t in range(200)] + [("B", 3), ("B", 3), ("C", 90)])]
    events = [(i, m, START + dt.timedelta(minutes=at)) for i, (m, at) in enumerate(
        [(m, at) for m in ("A", "B", "C", "D") for at in (-1, 0, 3, 50, 99, 500)] + [("A", 50), ("B ", 50)])]
    rows = spark.createDataFrame(readings, "kafka_partition int, kafka_offset long, machine_id string, timestamp timestamp, n int")
    asked = spark.createDataFrame(events, "id long, machine_id string, timestamp timestamp")
    got = scan.latest_rows(asked, rows, ["machine_id"], ["timestamp", "id"], READING_ORDER, run_dir(spark, "latest-test")).collect()
    assert len(got) == len(events)
    for row in got:
        before = [r for r in readings if r[2] == row.machine_id and r[3] <= row.timestamp]
        assert (row.latest and row.latest.n) == (max(before, key=lambda r: (r[3], r[0], r[1]))[4] if before else None)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_nothing_to_reconcile_after_a_full_backfill(spark, folder_name):
    folder = data_dir(folder_name)
    fresh = jobs.machine_metrics_5min(spark, folder)
    repaired = stored.backfill_metrics(jobs.compacted_metrics(spark, folder), fresh, dt.datetime(1970, 1, 1), dt.datetime(9999, 1, 1))
    assert jobs.reconcile_metrics(spark, folder).count() > 0
    assert stored.reconcile_metrics(repaired, fresh).count() == 0
    moved = fresh.withColumn("avg_speed", F.col("avg_speed") * 1.0001)
    assert {tuple(r.differing_columns) for r in stored.reconcile_metrics(moved, fresh).collect()} <= {("avg_speed",)}
