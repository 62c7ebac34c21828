"""Results do not depend on how the landed records are split or ordered, and totals add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import _close, _key, spark_rows
from plantmetrics.operators import ingest, rollup, sequences
from plantmetrics.sources import read_telemetry


def _same(a, b):
    cols, left = spark_rows(a)
    _, right = spark_rows(b.select(*cols))
    left.sort(key=_key)
    right.sort(key=_key)
    assert len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def _shuffled(spark, folder):
    """The same landed records, reversed and spread over a different number of splits."""
    raw = spark.read.parquet(f"{folder}/telemetry_raw.parquet")
    return raw.orderBy(F.col("kafka_ts").desc()).repartition(5)


def test_rollup_ignores_record_order_and_splits(spark, odd):
    base = rollup.machine_metrics(ingest.clean_readings(read_telemetry(spark, odd)))
    other = rollup.machine_metrics(ingest.clean_readings(_shuffled(spark, odd)))
    _same(base, other)


def test_sequences_ignore_record_order_and_splits(spark, odd):
    for op in (sequences.downtime_counters, sequences.smoothed_quality, sequences.error_episodes):
        _same(op(ingest.clean_readings(read_telemetry(spark, odd))),
              op(ingest.clean_readings(_shuffled(spark, odd)), bucket_seconds=600))


def test_total_readings_add_up(spark, sf001):
    readings = ingest.clean_readings(read_telemetry(spark, sf001))
    total = rollup.machine_metrics(readings).agg(F.sum("total_readings")).first()[0]
    kpis = rollup.factory_kpis(readings).agg(F.sum("total_production_estimate")).first()[0]
    assert total == readings.count()
    made = readings.agg(F.sum(F.coalesce("good_units", F.lit(0)) + F.coalesce("scrap_units", F.lit(0)))).first()[0]
    assert kpis == made


def test_landing_a_record_twice_changes_nothing(spark, sf001):
    raw = read_telemetry(spark, sf001)
    doubled = raw.unionByName(raw.limit(500))
    _same(rollup.machine_metrics(ingest.clean_readings(raw)), rollup.machine_metrics(ingest.clean_readings(doubled)))
