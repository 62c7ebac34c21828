"""Sources: the landed telemetry topic (batch, file stream, Kafka) and stored tables."""

from plantmetrics.sources.tables import (
    TABLES,
    read_jdbc_table,
    read_kafka_stream,
    read_table,
    read_telemetry,
    read_telemetry_stream,
    table_path,
)

__all__ = [
    "TABLES",
    "read_jdbc_table",
    "read_kafka_stream",
    "read_table",
    "read_telemetry",
    "read_telemetry_stream",
    "table_path",
]
