"""Rebuild the stored tables from landed telemetry in one batch run.

The landed records are parsed once into an event-date partitioned readings
table; every stored table is then derived from that table, passed through the
table's constraints (rows breaking them go to a ``<table>_rejects`` table), and
written as a new snapshot that readers switch to only once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.operators import derive, ingest, rollup, scrap, tables
from plantmetrics.streaming import sinks


def refresh_tables(spark: SparkSession, raw: DataFrame, out_root: str) -> dict[str, str]:
    """Writes readings, rejected messages and the four stored tables below ``out_root``.

    Returns each table's name with the snapshot folder written for it.
    """
    root = out_root.rstrip("/")
    written = {}
    snapshot = f"{root}/readings/{_new_version()}"
    tables.write_readings(ingest.clean_readings(raw), snapshot, mode="errorifexists")
    written["readings"] = snapshot
    readings = spark.read.parquet(snapshot).drop("event_date")

    written["rejected_messages"] = _snap(ingest.rejected_messages(raw), f"{root}/rejected_messages")
    derived = {
        "machine_metrics_5min": rollup.machine_metrics(readings),
        "production_scrap": scrap.scrap_only(readings).select(*scrap.scrap_event_columns()),
        "machine_alerts": derive.machine_alerts(readings),
        "factory_kpis": rollup.factory_kpis(readings),
    }
    for name, frame in derived.items():
        # Both outputs come from one evaluation of the derived rows.
        checked = tables.conform_checked(frame, name).persist()
        try:
            written[name] = _snap(checked.where(F.size("violations") == 0).drop("violations"), f"{root}/{name}")
            written[f"{name}_rejects"] = _snap(checked.where(F.size("violations") > 0), f"{root}/{name}_rejects")
        finally:
            checked.unpersist()
    return written


def _new_version() -> str:
    import time
    import uuid

    return f"{sinks.SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _snap(df: DataFrame, table_root: str) -> str:
    version = sinks.write_snapshot(df, table_root)
    return f"{table_root.rstrip('/')}/{version}"
