"""Dashboard tables in a database that lives in this process's memory (no server)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from plantmetrics import jobs
from plantmetrics.session import run_dir
from pyspark.sql import functions as F
from test_streaming import _same, landed_in_parts  # noqa: F401

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:dashboard{uuid.uuid4().hex[:8]};create=true"


def expected(spark, folder):
    """What the database must hold, from the batch queries."""
    metrics = jobs.machine_metrics_5min(spark, folder)
    broken = jobs.conform_metrics_rows(spark, folder)
    parts = [(metrics.join(broken, ["machine_id", "window_start"], "left_anti"), "machine_metrics_5min", "window_start"),
             (jobs.scrap_events(spark, folder), "production_scrap", "timestamp")]
    rows = [df.select(F.lit(name).alias("table_name"), "machine_id", F.col(time).alias("t"), "good_units", "scrap_units") for df, name, time in parts]
    return rows[0].union(rows[1]).groupBy("table_name", "machine_id").agg(
        F.count("*").alias("stored_rows"), F.min("t").alias("first_time"), F.max("t").alias("last_time"),
        F.sum("good_units").alias("good_units"), F.sum("scrap_units").alias("scrap_units"))


def test_database_follows_the_stream_and_a_restart_adds_nothing(spark, landed_in_parts, url, monkeypatch):
    monkeypatch.setattr(jobs, "STREAM_FILES_AT_ONCE", 1)  # four batches, with late readings
    base = run_dir(spark, "database-test")
    for _ in range(2):
        got = jobs.load_dashboard_database(spark, landed_in_parts, url, DERBY, base)
        _same(got, expected(spark, landed_in_parts))
    # A lost checkpoint means loading everything again, into the same rows.
    _same(jobs.load_dashboard_database(spark, landed_in_parts, url, DERBY), expected(spark, landed_in_parts))


def test_odd_tables(spark, odd):
    _same(jobs.load_dashboard_database(spark, odd), expected(spark, odd))
