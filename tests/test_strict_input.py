"""What counts as a message, a time and a known condition, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from plantmetrics.operators import derive, ingest
from plantmetrics.schemas import TELEMETRY_RAW_SCHEMA
from pyspark.sql import functions as F

KEYS = '"machine_id": "M1", "timestamp": "2026-03-02T10:00:00'


def parsed(spark, texts):
    rows = [(0, i, dt.datetime(2026, 3, 2), "t", bytearray(text, "utf-8")) for i, text in enumerate(texts)]
    return {row.kafka_offset: row for row in ingest.parse_records(spark.createDataFrame(rows, TELEMETRY_RAW_SCHEMA)).collect()}


def test_only_one_strict_object_is_a_message(spark):
    good = "{" + KEYS + 'Z"}'
    rows = parsed(spark, [good, f" {good}\n", good + " more", good + good, good + "}", good.replace('"', "'"), f"{good}, {good}",
                          "{" + KEYS + 'Z", "oee": NaN}', f"[{good}]", "{" + KEYS + 'Z", "oee": 1.50, "x": {"y": [1]}}',
                          good + "]", good + "] x", good + "],[1", good + '],"message":[', good + '],"end":[', good + '], "x": [1',
                          good + ', "x": 1', good + "]}", good + '],"end":[]}', "1", '"text"', "null", good[:-1] + ', "oee": 01}'])
    assert {i for i, row in rows.items() if row.reason is None} == {0, 1, 9}
    assert {row.reason for i, row in rows.items() if i not in (0, 1, 9)} == {"not_object"}


def test_fields_are_converted_as_written(spark):
    text = "{" + KEYS + """Z", "firmware_version": 2.10, "job_id": "a\\"1,2}", "good_units": 1e3, "scrap_units": -12.7,
        "target_units":5 , "oee": 1.5E-1, "location": 007, "speed": "1e3"}"""
    row = parsed(spark, [text.replace("007", "70")])[0]
    assert (row.firmware_version, row.job_id, row.good_units, row.scrap_units, row.target_units) == ("2.10", 'a"1,2}', None, -12, 5)
    assert (row.oee, row.location, row.speed) == (0.15, "70", 1000.0)
    assert parsed(spark, [text])[0].reason == "not_object"


def test_a_message_is_parsed_once(spark):
    raw = spark.createDataFrame([], TELEMETRY_RAW_SCHEMA)
    plan = ingest.clean_readings(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_every_iso_offset_is_honoured(spark):
    rows = parsed(spark, ["{" + KEYS + offset + '"}' for offset in ("", "Z", "+01", "+0100", "+01:00", "-02")])
    assert [rows[i].timestamp.hour for i in range(6)] == [10, 10, 9, 9, 9, 12]


def test_unknown_conditions_have_no_expected_quality(spark):
    rows = spark.createDataFrame([(60.0, 1100.0), (None, 1100.0), (60.0, None)], "temperature double, speed double")
    got = [row.q for row in rows.select(derive.base_quality(F.col("temperature"), F.col("speed")).alias("q")).collect()]
    assert got == [pytest.approx(0.81), None, None]
