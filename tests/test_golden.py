"""Hand-computed results on small rows built here, covering the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantmetrics.operators import ingest, rollup, scan, sequences
from plantmetrics.plans import views
from plantmetrics.schemas import READING_FIELDS, READING_ORDER, RECORD_KEY, TELEMETRY_RAW_SCHEMA

_TYPES = {"timestamp": "timestamp", "string": "string", "double": "double", "int": "int", "boolean": "boolean"}
READING_DDL = ", ".join(["kafka_partition int", "kafka_offset bigint"]
                        + [f"`{n}` {_TYPES[k]}" for n, k in READING_FIELDS])


def _reading(seq, time, state, alarm, temperature, oee, produced, good, scrap_units, reason,
             total_good, total_scrap, errors, downtime, machine="MACHINE_00001"):
    row = {n: None for n, _ in READING_FIELDS}
    row.update(timestamp=time, machine_id=machine, state=state, alarm=alarm, temperature=temperature, oee=oee,
               produced_units=produced, good_units=good, scrap_units=scrap_units, scrap_reason=reason,
               total_good_units=total_good, total_scrap_units=total_scrap, error_count=errors,
               downtime_incidents=downtime, operator_name=f"op{seq}", target_units=500)
    return (0, seq, *[row[n] for n, _ in READING_FIELDS])


def t(h, m, s=0):
    return dt.datetime(2026, 3, 2, h, m, s)


@pytest.fixture()
def golden(spark):
    # One made-up machine; results below were worked out by hand.
    rows = [
        _reading(1, t(10, 0), "RUNNING", False, 40.0, 0.8, 100, 4, 1, "MATERIAL_DEFECT", 94, 6, 2, 1),
        _reading(2, t(10, 1), "RUNNING", False, 50.0, 0.9, 105, 5, 0, None, 99, 6, 2, 1),
        _reading(3, t(10, 2), "ERROR", True, 78.0, 0.7, 105, 0, 0, None, 99, 6, 3, 2),
        _reading(4, t(10, 4, 59), "IDLE", None, None, 0.6, 105, 0, 0, None, 99, 6, 3, 2),
        _reading(5, t(10, 5), "RUNNING", False, 60.0, 0.8, 0, 3, 2, None, 102, 8, 3, 2),
    ]
    return spark.createDataFrame(rows, READING_DDL)


def test_golden_rollup(golden):
    out = {r["window_start"]: r for r in rollup.machine_metrics(golden).collect()}
    first, second = out[t(10, 0)], out[t(10, 5)]
    assert first["total_readings"] == 4 and second["total_readings"] == 1
    assert first["avg_temperature"] == pytest.approx(56.0) and first["avg_oee"] == pytest.approx(0.75)
    assert (first["alarm_count"], first["running_seconds"], first["idle_seconds"], first["error_seconds"]) \
        == (1, 2, 1, 1)
    assert (first["good_units"], first["scrap_units"]) == (99, 6)
    assert first["scrap_rate"] == pytest.approx(0.06) and second["scrap_rate"] == 0.0
    assert (first["defect_count"], first["downtime_incidents"]) == (10, 6)
    assert first["operator_name"] == "op1" and first["window_end"] == t(10, 5)
    health = {r["window_start"]: r for r in views.machine_health_scores(rollup.machine_metrics(golden)).collect()}
    assert health[t(10, 0)]["availability_pct"] == 50.0 and health[t(10, 0)]["health_score"] == 0.529
    assert health[t(10, 5)]["availability_pct"] == 100.0 and health[t(10, 5)]["health_score"] == 0.8


def test_golden_counters_and_episodes(golden):
    counters = {r["kafka_offset"]: r for r in sequences.downtime_counters(golden, bucket_seconds=60).collect()}
    assert [counters[i]["error_readings"] for i in range(1, 6)] == [0, 0, 1, 1, 1]
    assert [counters[i]["error_entries"] for i in range(1, 6)] == [0, 0, 1, 1, 1]
    assert counters[5]["last_entry_time"] == t(10, 2)
    episodes = sequences.error_episodes(golden, bucket_seconds=60).collect()
    assert len(episodes) == 1
    e = episodes[0]
    assert (e["start_offset"], e["readings"], e["end_time"], e["duration_sec"]) == (3, 1, t(10, 4, 59), 179.0)


def test_cuts_do_not_change_scans(golden, spark, tmp_path):
    """Scans cut into minutes, days or by position give the same rows."""
    ordered = scan.in_order(golden.repartition(3), ["machine_id", *READING_ORDER], str(tmp_path / "rows"))
    for op in (sequences.downtime_counters, sequences.production_totals, sequences.smoothed_quality):
        fine = sorted(map(tuple, op(golden, bucket_seconds=60).collect()))
        coarse = sorted(map(tuple, op(golden, bucket_seconds=86400).collect()))
        assert fine == coarse == sorted(map(tuple, op(ordered).collect()))


def test_burst_at_one_moment_is_cut(spark, tmp_path):
    """A machine that sends everything at the same time is spread over buckets, in order."""
    burst = spark.range(4000).select(
        F.lit("A").alias("machine_id"), F.lit(dt.datetime(2026, 3, 2)).alias("timestamp"), F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"), F.lit(1).alias("good_units"), F.lit(0).alias("scrap_units"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if partitions were large
    try:
        ordered = scan.in_order(burst, ["machine_id", *READING_ORDER], str(tmp_path / "rows"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    sizes = [row["count"] for row in ordered.groupBy(scan.BUCKET).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 3 * 4000 / len(sizes)
    totals = {r["kafka_offset"]: r["total_good"] for r in sequences.production_totals(ordered).collect()}
    assert totals == {i: i + 1 for i in range(4000)}


def test_composed_steps_follow_the_fold():
    draw = np.random.default_rng(1)
    a, b = draw.choice([0.8, 0.95, 1.0], 5000), draw.random(5000) / 5
    q, expected = 0.7, []
    for factor, term in zip(a, b):
        q = factor * q + term
        expected.append(q)
    big_a, big_b = sequences.composed(a, b)
    assert np.allclose(big_a * 0.7 + big_b, expected, rtol=1e-12)


def _raw(spark, payloads, topic="factory/machines/M/telemetry"):
    rows = [(0, i, dt.datetime(2026, 3, 2, 0, 0, i), topic,
             None if p is None else bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TELEMETRY_RAW_SCHEMA)


def test_dirty_payloads(spark):
    # Made-up payloads, one per kind of damage the cleaning step must survive.
    good = '{"machine_id": "M", "timestamp": "2025-03-01T10:00:00+01:00"'
    payloads = [
        None, "", "   \n", "consumer: flushed batch", '{"timestamp": "2025-', '[{"machine_id": "M"}]', "null",
        '{"timestamp": "2025-03-01T10:00:00Z"}', '{"machine_id": "M", "timestamp": "not-a-time"}',
        good + ', "temperature": "hot", "good_units": "12.7", "alarm": "Y", "state": "running", "extra": 1}',
        good + ', "good_units": "1e3", "scrap_units": 3000000000, "alarm": "no", "oee": "87%"}',
        good + ', "alarm": "2", "speed": " 1100.0 ", "production_count": "-3.9"}',
    ]
    raw = _raw(spark, payloads)
    rejected = {r["kafka_offset"]: r["reason"] for r in ingest.rejected_messages(raw).collect()}
    assert rejected == {0: "empty", 1: "empty", 2: "empty", 3: "not_object", 4: "not_object", 5: "not_object",
                        6: "not_object", 7: "missing_key", 8: "missing_key"}
    clean = {r["kafka_offset"]: r for r in ingest.clean_readings(raw).collect()}
    assert set(clean) == {9, 10, 11}
    a, b, c = clean[9], clean[10], clean[11]
    assert a["timestamp"] == dt.datetime(2025, 3, 1, 9, 0) and a["temperature"] is None
    assert a["good_units"] == 12 and a["alarm"] is True and a["state"] == "running"
    assert b["good_units"] is None and b["scrap_units"] is None and b["alarm"] is False and b["oee"] is None
    assert c["alarm"] is None and c["speed"] == 1100.0 and c["production_count"] == -3
    audit = ingest.ingest_audit(raw).collect()[0]
    assert (audit["received"], audit["accepted"], audit["rejected"]) == (12, 3, 9)
    assert audit["success_rate"] == 25.0


def test_rejected_and_clean_partition_the_records(spark, odd):
    from plantmetrics.sources import read_telemetry

    raw = read_telemetry(spark, odd)
    keys = raw.select(*RECORD_KEY).distinct()
    clean = ingest.clean_readings(raw).select(*RECORD_KEY)
    rejected = ingest.rejected_messages(raw).select(*RECORD_KEY)
    assert clean.join(rejected, RECORD_KEY).count() == 0
    assert clean.unionByName(rejected).count() == keys.count()


def test_route_topics_levels(spark):
    # Made-up topics around the filter's edges.
    topics = ["factory/machines/M1/telemetry", "factory/machines//telemetry", "Factory/Machines/M1/telemetry",
              "factory/machines/M1/sub/telemetry", "factory/machines/M1/status", None, " factory/machines/M/telemetry"]
    rows = [(0, i, dt.datetime(2026, 3, 2), tp, bytearray(b"{}")) for i, tp in enumerate(topics)]
    raw = spark.createDataFrame(rows, TELEMETRY_RAW_SCHEMA)
    kept = sorted(r["kafka_offset"] for r in ingest.route_topics(raw).collect())
    assert kept == [0, 1]


def test_enrich_envelope_matches_python(spark, odd):
    from plantmetrics.sources import read_telemetry

    raw = read_telemetry(spark, odd)
    got = {(r["kafka_partition"], r["kafka_offset"]): json.loads(r["message"])
           for r in ingest.enrich_envelope(raw, "bridge-7").collect()}
    expected = {}
    for r in raw.collect():
        if r["value"] is None:
            continue
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        obj.update(mqtt_topic=r["mqtt_topic"], bridge_timestamp=r["kafka_ts"].strftime("%Y-%m-%dT%H:%M:%S.%f"),
                   bridge_id="bridge-7")
        expected[(r["kafka_partition"], r["kafka_offset"])] = obj
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k]]
    assert not bad, (got[bad[0]], expected[bad[0]])


def test_operator_names_merge(spark):
    # Made-up names: composed and decomposed accents, doubled and trailing spaces.
    names = ["Zoë Ann", "Zoë  Ann ", "  ", None]
    rows = [_reading(i, t(9, i), "RUNNING", False, 50.0, 0.8, 1, 1, 0, None, 1, 0, 0, 0) for i in range(4)]
    df = spark.createDataFrame(rows, READING_DDL).withColumn(
        "operator_name", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("kafka_offset").cast("int") + 1))
    from plantmetrics.operators import derive

    out = {r["operator"]: r["readings"] for r in derive.operator_performance(df).collect()}
    assert out == {"Zoë Ann": 2, None: 2}


def test_alert_summary_presentation_order(spark):
    from plantmetrics.plans import views

    # Made-up alerts of one machine at three levels, one in lower case.
    rows = [("M", "ALARM", lvl, dt.datetime(2026, 3, 2, 10, i)) for i, lvl in
            enumerate(["INFO", "WARNING", "CRITICAL", "critical"])]
    alerts = spark.createDataFrame(rows, "machine_id string, alert_type string, alert_level string, "
                                         "timestamp timestamp")
    out = views.recent_alerts_summary(alerts, dt.datetime(2026, 3, 2, 10, 30), ordered=True).collect()
    assert [r["alert_level"] for r in out][:2] == ["CRITICAL", "WARNING"]
    assert set(r["alert_level"] for r in out[2:]) == {"INFO", "critical"}


def test_envelope_with_repeated_key(spark):
    from plantmetrics import jobs

    # A made-up message that repeats a key; the last value wins.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    raw = _raw(spark, ['{"machine_id": "A", "machine_id": "B", "mqtt_topic": "old", "n": 1.50}'])
    msg = json.loads(ingest.enrich_envelope(raw, "b1").collect()[0]["message"])
    assert msg["machine_id"] == "B" and msg["mqtt_topic"] == "factory/machines/M/telemetry"
    assert msg["n"] == 1.5 and msg["bridge_id"] == "b1" and jobs is not None


def test_envelope_with_repeated_nested_key(spark):
    # A made-up message whose nested object repeats a key, and one without any field.
    raw = _raw(spark, ['{"a": {"k": 1, "k": 2}, "n": 1.50} ', " { } "])
    nested, empty = (json.loads(r["message"]) for r in ingest.enrich_envelope(raw, "b1").orderBy("kafka_offset").collect())
    assert nested["a"] == {"k": 2} and nested["n"] == 1.5
    assert nested["bridge_id"] == empty["bridge_id"] == "b1" and len(empty) == 3
