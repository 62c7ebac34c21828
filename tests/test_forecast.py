"""The failure forecast on made-up machines that overheat before they fail."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from plantmetrics import jobs
from plantmetrics.operators import forecast
from plantmetrics.schemas import METRICS_COLUMNS, TELEMETRY_RAW_SCHEMA
from plantmetrics.session import run_dir
from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 2)


def test_examples_by_hand(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    windows = spark.createDataFrame([(m, at(t), at(t + 5)) for m in ("A", "B") for t in range(0, 60, 5)], "machine_id string, window_start timestamp, window_end timestamp")
    metrics = windows.select("*", *[F.lit(None).cast("double").alias(c) for c in METRICS_COLUMNS if c not in windows.columns])
    starts = [15, 15.5, 30 - 1e-6 / 60]
    episodes = spark.createDataFrame([("A", at(t)) for t in starts], "machine_id string, start_time timestamp")
    seen = spark.createDataFrame([("A", at(50)), ("B", at(14))], "machine_id string, last_reading timestamp")
    for row in forecast.failure_examples(metrics, episodes, seen, horizon_seconds=600, memory_seconds=900).collect():
        end = (row.window_end - START).total_seconds() / 60
        own = starts if row.machine_id == "A" else []
        assert row.recent_failures == sum(s < end <= s + 15 for s in own)
        known = end + 10 <= (50 if row.machine_id == "A" else 14)
        assert row.failed == (any(end <= s < end + 10 for s in own) if known else None)


@pytest.fixture(scope="module")
def plant(spark):
    """Landed readings of 60 machines every minute for ten hours; half of the hot five minutes end in an error."""
    rng, rows = random.Random(4), []
    for machine in range(60):
        hot = failing = False
        for minute in range(600):
            if minute % 5 == 0:
                failing, hot = hot and rng.random() < 0.5, rng.random() < 0.2
            state = "ERROR" if failing and minute % 5 == 1 else "RUNNING"
            at = START + dt.timedelta(minutes=minute)
            text = f'{{"machine_id": "M{machine}", "timestamp": "{at.isoformat()}Z", "temperature": {90 if hot else 50 + rng.random()}, "state": "{state}"}}'
            rows.append((machine % 4, len(rows), at, "t", bytearray(text, "utf-8")))
    folder = run_dir(spark, "plant")
    spark.createDataFrame(rows, TELEMETRY_RAW_SCHEMA).write.parquet(f"{folder}/telemetry_raw.parquet")
    return folder


def test_forecast_learns_and_never_looks_ahead(spark, plant):
    base = run_dir(spark, "forecast")
    found = {(r.machine_id, r.window_start): r for r in jobs.failure_forecast(spark, plant, base=base).collect()}
    error = spark.read.json(f"{base}/error").first()
    assert error.windows > 1000 and error.forecast_error < 0.85 * error.constant_error

    # Without the readings after some window, its probability is the same and its outcome unknown.
    cutoff, end = min(start for _, start in found), START + dt.timedelta(hours=9)
    shorter = run_dir(spark, "plant")
    spark.read.parquet(f"{plant}/telemetry_raw.parquet").where(F.col("kafka_ts") < F.lit(end)).write.parquet(f"{shorter}/telemetry_raw.parquet")
    again = jobs.failure_forecast(spark, shorter, cutoff=cutoff).where(F.col("window_start") == F.lit(end - dt.timedelta(minutes=5))).collect()
    assert len(again) == 60
    for row in again:
        assert row.failed is None
        assert row.failure_probability == pytest.approx(found[row.machine_id, row.window_start].failure_probability, abs=1e-6)
