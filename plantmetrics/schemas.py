"""Fixed schemas of the telemetry reading and the stored result tables.

Schemas are declared, never inferred: a JSON message is parsed against
``READING_FIELDS`` as text, then each field is converted to its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 fields of a machine reading, in message order, with their types.
READING_FIELDS: list[tuple[str, str]] = [
    ("timestamp", "timestamp"),
    ("machine_id", "string"),
    ("temperature", "double"),
    ("speed", "double"),
    ("state", "string"),
    ("alarm", "boolean"),
    ("oee", "double"),
    ("last_maintenance", "timestamp"),
    ("operator_name", "string"),
    ("shift", "string"),
    ("production_count", "int"),
    ("location", "string"),
    ("firmware_version", "string"),
    ("job_id", "string"),
    ("job_progress", "double"),
    ("target_units", "int"),
    ("produced_units", "int"),
    ("order_start_time", "timestamp"),
    ("elapsed_time_sec", "int"),
    ("good_units", "int"),
    ("scrap_units", "int"),
    ("quality_score", "double"),
    ("error_count", "int"),
    ("downtime_incidents", "int"),
    ("last_error_time", "string"),
    ("scrap_reason", "string"),
    ("scrap_category", "string"),
    ("total_good_units", "int"),
    ("total_scrap_units", "int"),
]

READING_COLUMNS = [name for name, _ in READING_FIELDS]

# Every landed record is identified by its topic partition and offset.
RECORD_KEY = ["kafka_partition", "kafka_offset"]

# Order of readings within a machine: event time, then the record position.
READING_ORDER = ["timestamp", "kafka_partition", "kafka_offset"]

# Schema by which the JSON parser reads a message: every field as text.
RAW_JSON_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name, _ in READING_FIELDS])

TELEMETRY_RAW_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("mqtt_topic", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Column order of the five-minute rollup (33 columns).
METRICS_COLUMNS = [
    "machine_id", "window_start", "window_end",
    "avg_temperature", "max_temperature", "min_temperature",
    "avg_speed", "max_speed", "avg_oee", "min_oee",
    "production_delta", "alarm_count",
    "running_seconds", "maintenance_seconds", "idle_seconds", "error_seconds",
    "total_readings",
    "operator_name", "shift", "location", "firmware_version", "job_id",
    "job_progress", "target_units", "produced_units", "order_start_time",
    "elapsed_time_sec", "good_units", "scrap_units", "scrap_rate",
    "avg_quality_score", "defect_count", "downtime_incidents",
]

# Stored metrics table: surrogate id, the 33 rollup columns, insert time.
STORED_METRICS_COLUMNS = ["id"] + METRICS_COLUMNS + ["created_at"]

# Scrap table columns written by the scrap extract (ten columns).
SCRAP_COLUMNS = [
    "machine_id", "timestamp", "job_id", "scrap_units", "good_units",
    "total_produced_units", "scrap_reason", "scrap_category", "scrap_rate",
    "quality_score",
]

# Length limits, in characters, of the stored tables' text columns.
METRICS_LENGTH_LIMITS = {
    "machine_id": 50,
    "operator_name": 100,
    "shift": 20,
    "location": 200,
    "firmware_version": 20,
    "job_id": 50,
}
SCRAP_LENGTH_LIMITS = {
    "machine_id": 50,
    "job_id": 50,
    "scrap_reason": 100,
    "scrap_category": 50,
}

# The four machine states, as reported.
STATES = ["RUNNING", "IDLE", "MAINTENANCE", "ERROR"]
