"""Readers for the landed telemetry topic and the stored result tables.

A table lives at ``<folder>/<name>.parquet``; Parquet gives column pruning and
filter push-down, so callers should select and filter before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.schemas import TELEMETRY_RAW_SCHEMA

TABLES = ("telemetry_raw", "metrics_5min", "production_scrap", "machine_alerts", "factory_kpis")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Landed telemetry records with the fixed landing schema (never inferred).

    Records are parsed where they lie; only parsed, pruned columns are shuffled later.
    """
    return spark.read.schema(TELEMETRY_RAW_SCHEMA).parquet(table_path(folder, "telemetry_raw"))


def read_telemetry_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          name: str = "telemetry_raw") -> DataFrame:
    """Landed telemetry as a stream from the table ``<folder>/<name>.parquet``, one file or a folder of them.

    New files are picked up in arrival order; a checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(TELEMETRY_RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file source takes a single file only by a pattern; this one matches nothing but the table itself.
    return reader.load(table_path(folder, f"{name[:-1]}[{name[-1]}]"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "telemetry",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the telemetry topic from the earliest offset, tolerating lost offsets.

    Needs the Spark Kafka connector on the classpath. The result has the landed
    table's columns, so the cleaning step is the same for both sources.
    """
    from pyspark.sql import functions as F

    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.lit(None).cast("string").alias("mqtt_topic"),
        F.col("value"),
    )


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Scan a stored table over JDBC, split on a numeric column when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
