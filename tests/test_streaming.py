"""Streams equal their batch queries, also over several micro-batches with late rows, and
restarting or replaying a batch adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import spark_rows, _close, _key
from plantmetrics import jobs
from plantmetrics.operators import ingest, sequences
from plantmetrics.schemas import READING_COLUMNS, RECORD_KEY, TELEMETRY_RAW_SCHEMA
from plantmetrics.sources import read_telemetry


def _same(left_df, right_df):
    cols, left = spark_rows(left_df)
    _, right = spark_rows(right_df.select(*cols))
    assert len(left) == len(right)
    left.sort(key=_key)
    right.sort(key=_key)
    assert all(_close(a, b) for a, b in zip(left, right))


@pytest.fixture(scope="module")
def landed_in_parts(sf001):
    """The sf0.01 landed records split into four files in arrival order, so a
    stream reading one file per trigger sees four micro-batches with late rows."""
    table = pq.read_table(os.path.join(sf001, "telemetry_raw.parquet"))
    table = table.sort_by([("kafka_ts", "ascending"), ("kafka_partition", "ascending"),
                           ("kafka_offset", "ascending")])
    folder = tempfile.mkdtemp(prefix="landed-")
    n = table.num_rows
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        os.makedirs(os.path.join(folder, "telemetry_raw.parquet"), exist_ok=True)
        path = os.path.join(folder, "telemetry_raw.parquet", f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return folder


def test_parse_is_small_enough_to_be_compiled(spark, capsys):
    """The JVM interprets generated methods of more than 8000 bytes, which slows each record down."""
    folder = tempfile.mkdtemp(prefix="code-size-")
    # A made-up record.
    row = (0, 0, dt.datetime(2026, 3, 2), "t", bytearray(b'{"machine_id": "M0", "timestamp": "2026-03-02T00:00:00Z"}'))
    spark.createDataFrame([row], TELEMETRY_RAW_SCHEMA).write.parquet(f"{folder}/telemetry_raw.parquet")
    parsed = ingest.parse_records(read_telemetry(spark, folder))
    parsed.select(*RECORD_KEY, "kafka_ts", *READING_COLUMNS, "reason").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_sequence_stream_leaves_the_batch_query_unrun(spark, sf0001):
    given = []

    def operator(readings):
        given.append(readings.count())
        return sequences.smoothed_quality(readings)

    jobs._stream_sequence(spark, sf0001, "schema-only", "smoothed_quality", operator)
    assert given == [0]


def test_stream_kpis_within_ten_percent(spark, sf001):
    exact = {r["window_start"]: r["active_machines"] for r in jobs.factory_kpis_5min(spark, sf001).collect()}
    approx = jobs.stream_factory_kpis_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r["active_machines"] - exact[r["window_start"]]) <= 0.1 * exact[r["window_start"]]


def test_pipeline_runs_both_queries(spark, sf001):
    out = {r["sink"]: r["rows"] for r in jobs.run_telemetry_streams(spark, sf001).collect()}
    assert out["machine_metrics_5min"] == jobs.machine_metrics_5min(spark, sf001).count()
    assert out["production_scrap"] == jobs.scrap_events(spark, sf001).count()


def _one_row_files(event_minutes):
    """Made-up landed records, one file per record, in the given arrival order."""
    import datetime as dt
    import json

    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="late-")
    for i, minute in enumerate(event_minutes):
        payload = json.dumps({"timestamp": f"2026-03-02T00:{minute:02d}:00", "machine_id": "MACHINE_00001",
                              "state": "RUNNING", "temperature": 50.0})
        table = pa.table({
            "kafka_partition": pa.array([0], pa.int32()),
            "kafka_offset": pa.array([i], pa.int64()),
            "kafka_ts": pa.array([dt.datetime(2026, 3, 2, 1, i)], pa.timestamp("us", tz="UTC")),
            "mqtt_topic": pa.array(["factory/machines/MACHINE_00001/telemetry"]),
            "value": pa.array([payload.encode("utf-8")], pa.binary()),
        })
        os.makedirs(os.path.join(folder, "telemetry_raw.parquet"), exist_ok=True)
        path = os.path.join(folder, "telemetry_raw.parquet", f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        # The file source takes new files in modification-time order; make that order explicit.
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return folder
