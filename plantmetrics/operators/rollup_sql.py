"""Cross-check SQL (DuckDB) for the rollups over cleaned readings and compacted metrics."""

from __future__ import annotations

from plantmetrics.operators.ingest_sql import CLEAN_READINGS_SQL
from plantmetrics.operators.stored_sql import COMPACT_METRICS_5MIN_SQL
from plantmetrics.schemas import METRICS_COLUMNS


def _round(expr: str, places: int) -> str:
    """Half away from zero, after taking the value to 12 decimal places."""
    return f"CAST(round(TRY_CAST({expr} AS DECIMAL(28,12)), {places}) AS DOUBLE)"


_ORDER = '"timestamp", kafka_partition, kafka_offset'

def _window_start(seconds: int) -> str:
    us = seconds * 1_000_000
    return f'make_timestamp((epoch_us("timestamp") // {us}) * {us})'


_WINDOW_START = _window_start(300)


def _machine_metrics(deltas: bool, seconds: int = 300) -> str:
    if deltas:
        delta = "CAST(coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0) AS INTEGER)"
        rate = ("CASE WHEN coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0) > 0 THEN "
                "CAST(coalesce(sum(scrap_units), 0) AS DOUBLE) / "
                "(coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0)) ELSE 0.0 END")
    else:
        delta = "CAST(0 AS INTEGER)"
        rate = (f"CASE WHEN first(produced_units ORDER BY {_ORDER}) > 0 THEN "
                f"CAST(last(total_scrap_units ORDER BY {_ORDER}) AS DOUBLE) / "
                f"first(produced_units ORDER BY {_ORDER}) ELSE 0.0 END")
    firsts = ", ".join(f"first({c} ORDER BY {_ORDER}) AS {c}" for c in [
        "operator_name", "shift", "location", "firmware_version", "job_id", "job_progress", "target_units",
        "produced_units", "order_start_time", "elapsed_time_sec"])
    start = _window_start(seconds)
    return f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT machine_id, {start} AS window_start,
       {start} + INTERVAL {seconds} SECONDS AS window_end,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, avg(speed) AS avg_speed, max(speed) AS max_speed,
       avg(oee) AS avg_oee, min(oee) AS min_oee, {delta} AS production_delta,
       count(*) FILTER (WHERE alarm) AS alarm_count,
       count(*) FILTER (WHERE state = 'RUNNING') AS running_seconds,
       count(*) FILTER (WHERE state = 'MAINTENANCE') AS maintenance_seconds,
       count(*) FILTER (WHERE state = 'IDLE') AS idle_seconds,
       count(*) FILTER (WHERE state = 'ERROR') AS error_seconds,
       count(*) AS total_readings,
       {firsts},
       last(total_good_units ORDER BY {_ORDER}) AS good_units,
       last(total_scrap_units ORDER BY {_ORDER}) AS scrap_units,
       {rate} AS scrap_rate,
       avg(quality_score) AS avg_quality_score,
       CAST(sum(error_count) AS BIGINT) AS defect_count,
       CAST(sum(downtime_incidents) AS BIGINT) AS downtime_incidents
FROM r
GROUP BY machine_id, {start}
"""


MACHINE_METRICS_5MIN_SQL = _machine_metrics(False)
MACHINE_METRICS_1H_SQL = _machine_metrics(False, 3600)
MACHINE_METRICS_5MIN_DELTAS_SQL = _machine_metrics(True)

_AVAIL = ("count(*) FILTER (WHERE state = 'RUNNING') * 100.0 / greatest(count(*) FILTER "
          "(WHERE state IN ('RUNNING','IDLE','MAINTENANCE','ERROR')), 1)")

FACTORY_KPIS_5MIN_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT 'factory_overall' AS scope, {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 5 MINUTES AS window_end,
       count(DISTINCT machine_id) AS active_machines,
       avg(temperature) AS avg_temperature_all, avg(speed) AS avg_speed_all, avg(oee) AS avg_oee_all,
       count(*) FILTER (WHERE alarm) AS total_alarms,
       {_round(_AVAIL, 2)} AS availability_percentage,
       CAST(coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0) AS BIGINT) AS total_production_estimate
FROM r GROUP BY {_WINDOW_START}
"""

_SCRAP_RATE = ("CASE WHEN coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0) <> 0 THEN "
               + _round("CAST(coalesce(sum(scrap_units), 0) AS DOUBLE) / "
                        "(coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0))", 4)
               + " ELSE 0.0 END")

DAILY_MACHINE_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
e AS (
  SELECT *, (state = 'ERROR' AND lag(state) OVER w IS DISTINCT FROM 'ERROR') AS entered
  FROM r WINDOW w AS (PARTITION BY machine_id ORDER BY {_ORDER})
)
SELECT machine_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       {_round(_AVAIL, 2)} AS availability_pct, avg(oee) AS avg_oee,
       CAST(coalesce(sum(good_units), 0) AS BIGINT) AS good_units,
       CAST(coalesce(sum(scrap_units), 0) AS BIGINT) AS scrap_units,
       {_SCRAP_RATE} AS scrap_rate,
       count(*) FILTER (WHERE alarm) AS alarm_count,
       count(*) FILTER (WHERE entered) AS error_entries
FROM e GROUP BY machine_id, CAST("timestamp" AS DATE)
"""

SHIFT_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT CAST("timestamp" AS DATE) AS day, shift, count(*) AS readings,
       count(DISTINCT machine_id) AS machines,
       CAST(coalesce(sum(good_units), 0) AS BIGINT) AS good_units,
       CAST(coalesce(sum(scrap_units), 0) AS BIGINT) AS scrap_units,
       {_SCRAP_RATE} AS scrap_rate, avg(oee) AS avg_oee,
       count(*) FILTER (WHERE alarm) AS alarm_count
FROM r GROUP BY CAST("timestamp" AS DATE), shift
"""

HOURLY_MACHINE_ROLLUP_SQL = f"""
WITH m AS ({COMPACT_METRICS_5MIN_SQL})
SELECT machine_id, date_trunc('hour', window_start) AS hour, count(*) AS windows,
       avg(avg_temperature) AS avg_temperature, avg(avg_speed) AS avg_speed, avg(avg_oee) AS avg_oee,
       avg(avg_quality_score) AS avg_quality_score, max(max_temperature) AS max_temperature,
       min(min_oee) AS min_oee,
       CAST(sum(alarm_count) AS BIGINT) AS alarm_count, CAST(sum(total_readings) AS BIGINT) AS total_readings,
       CAST(sum(running_seconds) AS BIGINT) AS running_seconds, CAST(sum(idle_seconds) AS BIGINT) AS idle_seconds,
       CAST(sum(maintenance_seconds) AS BIGINT) AS maintenance_seconds,
       CAST(sum(error_seconds) AS BIGINT) AS error_seconds
FROM m GROUP BY machine_id, date_trunc('hour', window_start)
"""

LOCATION_HOURLY_OEE_SQL = f"""
WITH m AS ({COMPACT_METRICS_5MIN_SQL})
SELECT location, date_trunc('hour', window_start) AS hour, count(DISTINCT machine_id) AS machines,
       count(*) AS windows, avg(avg_oee) AS avg_oee, CAST(sum(alarm_count) AS BIGINT) AS alarm_count
FROM m GROUP BY location, date_trunc('hour', window_start)
"""

CONFORM_METRICS_ROWS_SQL = f"""
WITH m AS ({MACHINE_METRICS_5MIN_SQL}),
v AS (
  SELECT machine_id, window_start,
         list_sort(list_filter([
           CASE WHEN machine_id IS NULL THEN 'machine_id' END,
           CASE WHEN window_start IS NULL THEN 'window_start' END,
           CASE WHEN window_end IS NULL THEN 'window_end' END,
           CASE WHEN length(machine_id) > 50 THEN 'machine_id' END,
           CASE WHEN length(operator_name) > 100 THEN 'operator_name' END,
           CASE WHEN length(shift) > 20 THEN 'shift' END,
           CASE WHEN length(location) > 200 THEN 'location' END,
           CASE WHEN length(firmware_version) > 20 THEN 'firmware_version' END,
           CASE WHEN length(job_id) > 50 THEN 'job_id' END], lambda x: x IS NOT NULL)) AS violations
  FROM m
)
SELECT machine_id, window_start, list_sort(list_distinct(violations)) AS violations FROM v WHERE len(violations) > 0
"""

# Stored windows outside the backfill range plus recomputed windows inside it. The default range is the
# six hours before the stored table's latest window_start, as in the backfill job.
BACKFILL_METRICS_RANGE_SQL = f"""
WITH b AS (
  SELECT timezone('UTC', max(window_start)) - INTERVAL 6 HOURS AS start_ts, timezone('UTC', max(window_start)) AS end_ts
  FROM metrics_5min
)
SELECT c.* EXCLUDE (id, created_at), 'stored' AS source
FROM ({COMPACT_METRICS_5MIN_SQL}) c, b
WHERE NOT (c.window_start >= b.start_ts AND c.window_start < b.end_ts)
UNION ALL
SELECT m.*, 'recomputed' AS source
FROM ({MACHINE_METRICS_5MIN_SQL}) m, b
WHERE m.window_start >= b.start_ts AND m.window_start < b.end_ts
"""

_COMPARED = sorted(c for c in METRICS_COLUMNS if c not in ("machine_id", "window_start"))
_NOT_NUMBERS = {"window_end", "order_start_time", "operator_name", "shift", "location", "firmware_version", "job_id"}
_DIFFERS = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM m.{c}"
    + ("" if c in _NOT_NUMBERS else f" AND NOT coalesce(abs(s.{c} - m.{c}) <= 1e-6 * greatest(abs(s.{c}), abs(m.{c})), false)")
    + f" THEN '{c}' END" for c in _COMPARED)

RECONCILE_METRICS_SQL = f"""
WITH j AS (
  SELECT machine_id, window_start,
         CASE WHEN s.window_end IS NULL THEN 'missing' WHEN m.window_end IS NULL THEN 'orphan' ELSE 'differs' END AS status,
         list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS names
  FROM ({COMPACT_METRICS_5MIN_SQL}) s FULL JOIN ({MACHINE_METRICS_5MIN_SQL}) m USING (machine_id, window_start)
)
SELECT machine_id, window_start, status, CASE WHEN status = 'differs' THEN names END AS differing_columns
FROM j WHERE status <> 'differs' OR len(names) > 0
"""
