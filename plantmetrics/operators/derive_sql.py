"""Cross-check SQL (DuckDB) for the row rules and fleet reports over cleaned readings."""

from __future__ import annotations

from plantmetrics.operators.ingest_sql import CLEAN_READINGS_SQL

_CATEGORY = """CASE WHEN scrap_reason IS NULL THEN NULL
     WHEN scrap_reason IN ('TEMPERATURE_HIGH', 'SPEED_DEVIATION', 'MACHINE_VIBRATION') THEN 'MACHINE_ERROR'
     WHEN scrap_reason = 'MATERIAL_DEFECT' THEN 'MATERIAL'
     WHEN scrap_reason = 'OPERATOR_ERROR' THEN 'OPERATOR'
     WHEN scrap_reason = 'QUALITY_CHECK' THEN 'QUALITY'
     ELSE 'UNKNOWN' END"""

CLASSIFY_SCRAP_SQL = f"""
SELECT kafka_partition, kafka_offset, machine_id, "timestamp", scrap_reason, {_CATEGORY} AS category
FROM ({CLEAN_READINGS_SQL}) r
"""

SCRAP_CATEGORY_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp", scrap_reason,
         scrap_category AS reported_category, {_CATEGORY} AS expected_category
  FROM ({CLEAN_READINGS_SQL}) r WHERE scrap_reason IS NOT NULL
) x WHERE reported_category IS NULL OR reported_category <> expected_category
"""

_BASE = ("(CASE WHEN temperature IS NOT NULL AND speed IS NOT NULL "
         "THEN (1 - least(greatest((temperature - 50) / 100.0, 0), 0.3)) "
         "* (1 - least(abs(speed - 1000.0) / 1000, 0.2)) END)")

CONDITION_QUALITY_SQL = f"""
SELECT kafka_partition, kafka_offset, machine_id, "timestamp", {_BASE} AS base_quality,
       0.2 * (1 - {_BASE}) AS expected_scrap_rate
FROM ({CLEAN_READINGS_SQL}) r
"""

JOB_PROGRESS_SQL = f"""
SELECT kafka_partition, kafka_offset, machine_id, "timestamp",
       CASE WHEN target_units > 0 AND production_count IS NOT NULL
            THEN CAST(production_count % target_units AS INTEGER) END AS produced,
       CASE WHEN target_units > 0 AND production_count IS NOT NULL
            THEN CAST(production_count % target_units AS DOUBLE) / target_units ELSE 0.0 END AS progress
FROM ({CLEAN_READINGS_SQL}) r
"""

_PRODUCTIVE = ("coalesce(state = 'RUNNING' AND alarm = false "
               "AND CAST(good_units AS BIGINT) + scrap_units > 0, false)")

SCRAP_CONDITION_GAP_SQL = f"""
WITH p AS (SELECT *, 0.2 * (1 - {_BASE}) AS e FROM ({CLEAN_READINGS_SQL}) r WHERE {_PRODUCTIVE}),
a AS (
  SELECT machine_id, count(*) AS productive_readings,
         CAST(sum(scrap_units) AS DOUBLE) / sum(CAST(good_units AS BIGINT) + scrap_units) AS observed_rate,
         avg(e) AS expected_rate
  FROM p GROUP BY machine_id
)
SELECT *, observed_rate - expected_rate AS gap FROM a
"""

_RATE = ("CASE WHEN coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0) <> 0 THEN "
         "CAST(round(TRY_CAST(CAST(coalesce(sum(scrap_units), 0) AS DOUBLE) / "
         "(coalesce(sum(good_units), 0) + coalesce(sum(scrap_units), 0)) AS DECIMAL(28,12)), 4) AS DOUBLE) "
         "ELSE 0.0 END")

OPERATOR_PERFORMANCE_SQL = f"""
WITH r AS (
  SELECT *, nullif(trim(regexp_replace(nfc_normalize(operator_name), '\\s+', ' ', 'g')), '') AS operator
  FROM ({CLEAN_READINGS_SQL}) x
)
SELECT operator, count(*) AS readings, count(DISTINCT machine_id) AS machines,
       CAST(coalesce(sum(good_units), 0) AS BIGINT) AS good_units,
       CAST(coalesce(sum(scrap_units), 0) AS BIGINT) AS scrap_units,
       {_RATE} AS scrap_rate, avg(oee) AS avg_oee, count(*) FILTER (WHERE alarm) AS alarm_count
FROM r GROUP BY operator
"""

FIRMWARE_COMPARISON_SQL = f"""
SELECT firmware_version, count(DISTINCT machine_id) AS machines, count(*) AS readings,
       avg(oee) AS avg_oee, avg(temperature) AS avg_temperature,
       CAST(count(*) FILTER (WHERE alarm) AS DOUBLE) / count(*) AS alarm_rate,
       CAST(count(*) FILTER (WHERE state = 'ERROR') AS DOUBLE) / count(*) AS error_share
FROM ({CLEAN_READINGS_SQL}) r GROUP BY firmware_version
"""

_RULES = [
    ("OVERHEAT", "CRITICAL", "temperature > 75"),
    ("MACHINE_ERROR", "CRITICAL", "state = 'ERROR'"),
    ("HIGH_TEMPERATURE", "WARNING", "temperature >= 60 AND temperature <= 75"),
    ("LOW_OEE", "WARNING", "oee < 0.7"),
    ("ALARM", "WARNING", "alarm = true"),
    ("MAINTENANCE", "INFO", "state = 'MAINTENANCE'"),
]

MACHINE_ALERTS_FROM_READINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT kafka_partition, kafka_offset, machine_id, "timestamp", '{t}' AS alert_type, '{lvl}' AS alert_level,
       temperature, speed, oee, state AS machine_state
FROM ({CLEAN_READINGS_SQL}) r WHERE coalesce({cond}, false)"""
    for t, lvl, cond in _RULES
)

ALARM_RATE_BY_TEMPERATURE_BAND_SQL = f"""
SELECT machine_id,
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature >= 80 THEN 'red'
            WHEN temperature >= 60 THEN 'yellow' ELSE 'green' END AS temperature_band,
       count(*) AS readings, count(*) FILTER (WHERE alarm) AS alarms,
       CAST(count(*) FILTER (WHERE alarm) AS DOUBLE) / count(*) AS alarm_rate
FROM ({CLEAN_READINGS_SQL}) r
GROUP BY 1, 2
"""

OEE_LOSS_BREAKDOWN_SQL = """
WITH once AS (SELECT DISTINCT machine_id, "timestamp", availability, performance, quality FROM oee_factors),
f AS (
  SELECT machine_id, CAST("timestamp" AS DATE) AS day,
         coalesce(NOT (isnan(availability) OR isnan(performance) OR isnan(quality)), false)
           AND availability IS NOT NULL AND performance IS NOT NULL AND quality IS NOT NULL AS complete,
         greatest(0, least(1, availability)) AS a, greatest(0, least(1, performance)) AS p,
         greatest(0, least(1, quality)) AS q
  FROM once
)
SELECT machine_id, day, count(*) FILTER (WHERE complete) AS readings,
       count(*) FILTER (WHERE NOT complete) AS incomplete_readings,
       avg(a * p * q) FILTER (WHERE complete) AS oee, avg(1 - a) FILTER (WHERE complete) AS availability_loss,
       avg(a * (1 - p)) FILTER (WHERE complete) AS performance_loss,
       avg(a * p * (1 - q)) FILTER (WHERE complete) AS quality_loss
FROM f GROUP BY machine_id, day
"""
