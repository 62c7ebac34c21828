"""Cross-check SQL (DuckDB) for the dashboard views and panels.

``as_of`` is the latest time recorded in the table a view reads, matching the
jobs' default; a dashboard range is the two hours before it, inclusive.
"""

from __future__ import annotations

from plantmetrics.operators.stored_sql import (
    ALERTS_UTC_SQL,
    COMPACT_METRICS_5MIN_SQL,
    DEDUPE_SCRAP_EVENTS_SQL,
    KPIS_UTC_SQL,
    LATEST_WINDOW_PER_MACHINE_SQL,
)


def _round(expr: str, places: int) -> str:
    return f"CAST(round(TRY_CAST({expr} AS DECIMAL(28,12)), {places}) AS DOUBLE)"


M_AS_OF = "(SELECT timezone('UTC', max(window_end)) FROM metrics_5min)"
S_AS_OF = "(SELECT timezone('UTC', max(\"timestamp\")) FROM production_scrap)"
A_AS_OF = "(SELECT timezone('UTC', max(\"timestamp\")) FROM machine_alerts)"
K_AS_OF = "(SELECT timezone('UTC', max(window_end)) FROM factory_kpis)"

_T = "greatest(running_seconds + idle_seconds + maintenance_seconds + error_seconds, 1)"


def _pct(c: str) -> str:
    return _round(f"CAST({c} AS DOUBLE) / {_T} * 100", 2)


_HEALTH = _round(f"avg_oee * (1 - coalesce(scrap_rate, 0)) * (1 - CAST(error_seconds AS DOUBLE) / {_T})", 3)

CURRENT_MACHINE_STATUS_SQL = f"""
SELECT machine_id, avg_temperature, max_temperature, avg_speed, avg_oee, alarm_count,
       {_pct('running_seconds')} AS availability_pct, {_pct('error_seconds')} AS error_pct,
       scrap_rate, good_units, scrap_units, produced_units, avg_quality_score, defect_count,
       downtime_incidents, operator_name, shift, location, window_start, window_end, {_HEALTH} AS health_score
FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start >= {M_AS_OF} - INTERVAL 5 MINUTES
"""

MACHINE_HEALTH_SCORES_SQL = f"""
SELECT machine_id, window_start, {_pct('running_seconds')} AS availability_pct,
       {_pct('error_seconds')} AS error_pct, {_HEALTH} AS health_score
FROM ({COMPACT_METRICS_5MIN_SQL}) m
"""

MACHINE_STATE_ANALYSIS_SQL = f"""
SELECT machine_id, window_start, running_seconds, idle_seconds, maintenance_seconds, error_seconds,
       {_pct('running_seconds')} AS running_pct, {_pct('idle_seconds')} AS idle_pct,
       {_pct('maintenance_seconds')} AS maintenance_pct, {_pct('error_seconds')} AS error_pct,
       downtime_incidents, defect_count
FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start >= {M_AS_OF} - INTERVAL 24 HOURS
"""

RECENT_ALERTS_SUMMARY_SQL = f"""
SELECT machine_id, alert_level, count(*) AS alert_count, max("timestamp") AS last_alert,
       list_sort(list_distinct(list(alert_type))) AS alert_types
FROM ({ALERTS_UTC_SQL}) a
WHERE "timestamp" >= {A_AS_OF} - INTERVAL 1 HOUR
GROUP BY machine_id, alert_level
"""

FACTORY_PERFORMANCE_TRENDS_SQL = f"""
SELECT date_trunc('hour', window_start) AS hour, avg(avg_temperature_all) AS avg_temp,
       avg(avg_speed_all) AS avg_speed, avg(avg_oee_all) AS avg_oee,
       avg(availability_percentage) AS avg_availability, CAST(sum(total_alarms) AS BIGINT) AS total_alarms
FROM ({KPIS_UTC_SQL}) k
WHERE window_start >= {K_AS_OF} - INTERVAL 24 HOURS
GROUP BY 1
"""


def _distinct_with_null(c: str) -> str:
    """Distinct values sorted by code point, NULL kept once and last."""
    return (f"list_concat(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL))), "
            f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN [NULL::VARCHAR] "
            f"ELSE []::VARCHAR[] END)")


QUALITY_METRICS_SUMMARY_SQL = f"""
SELECT machine_id, date_trunc('hour', "timestamp") AS hour,
       CAST(sum(scrap_units) AS BIGINT) AS total_scrap, CAST(sum(good_units) AS BIGINT) AS total_good,
       CAST(sum(total_produced_units) AS BIGINT) AS total_produced,
       {_round('avg(scrap_rate)', 4)} AS avg_scrap_rate, {_round('avg(quality_score)', 3)} AS avg_quality_score,
       count(*) AS scrap_incidents,
       {_distinct_with_null('scrap_category')} AS scrap_categories,
       {_distinct_with_null('scrap_reason')} AS scrap_reasons
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s
WHERE "timestamp" >= {S_AS_OF} - INTERVAL 24 HOURS
GROUP BY machine_id, date_trunc('hour', "timestamp")
"""

REAL_TIME_SCRAP_TRACKING_SQL = f"""
SELECT s.id, s.machine_id, s.job_id, s.scrap_units, s.scrap_reason, s.scrap_category, s.scrap_rate,
       s.quality_score, s."timestamp", l.operator_name, l.shift
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s
LEFT JOIN ({LATEST_WINDOW_PER_MACHINE_SQL}) l ON s.machine_id = l.machine_id
WHERE s."timestamp" >= {S_AS_OF} - INTERVAL 1 HOUR
"""


def _series(measure: str, drop_nulls: bool = False) -> str:
    extra = f" AND {measure} IS NOT NULL" if drop_nulls else ""
    return f"""
SELECT window_start AS time, {measure} AS value, machine_id AS metric
FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start BETWEEN {M_AS_OF} - INTERVAL 2 HOURS AND {M_AS_OF}{extra}
"""


TEMPERATURE_SERIES_SQL = _series("avg_temperature")
SPEED_SERIES_SQL = _series("avg_speed")
OEE_SERIES_SQL = _series("avg_oee", drop_nulls=True)
ALARM_SERIES_SQL = _series("alarm_count")

_IN_RANGE_METRICS = f"""
SELECT * FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start BETWEEN {M_AS_OF} - INTERVAL 2 HOURS AND {M_AS_OF}
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY window_start DESC) = 1
"""

MACHINE_STATUS_OVERVIEW_SQL = f"""
SELECT machine_id, window_start AS last_update, {_round('avg_temperature', 1)} AS avg_temperature,
       {_round('avg_speed', 1)} AS avg_speed, {_round('avg_oee', 3)} AS avg_oee, alarm_count,
       operator_name, shift, location
FROM ({_IN_RANGE_METRICS}) m
"""

LIVE_PRODUCTION_STATUS_SQL = f"""
WITH m AS ({_IN_RANGE_METRICS}),
s AS (
  SELECT machine_id, sum(scrap_units) AS scrap_units, sum(good_units) AS good_units
  FROM ({DEDUPE_SCRAP_EVENTS_SQL}) x
  WHERE "timestamp" BETWEEN {M_AS_OF} - INTERVAL 2 HOURS AND {M_AS_OF}
  GROUP BY machine_id
)
SELECT m.machine_id, m.target_units, m.produced_units,
       CAST(coalesce(s.scrap_units, 0) AS BIGINT) AS scrap_units,
       CAST(coalesce(s.good_units, 0) AS BIGINT) AS good_units,
       CASE WHEN m.target_units > 0
            THEN {_round('CAST(coalesce(s.good_units, 0) AS DOUBLE) / m.target_units * 100', 1)}
            ELSE 0.0 END AS progress_percent,
       m.window_start AS last_update
FROM m LEFT JOIN s ON m.machine_id = s.machine_id
"""

SCRAP_RATE_TREND_SQL = f"""
SELECT date_trunc('minute', "timestamp") AS time, avg(scrap_rate) AS value, machine_id AS metric
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s
WHERE "timestamp" BETWEEN {S_AS_OF} - INTERVAL 2 HOURS AND {S_AS_OF}
GROUP BY 1, machine_id
"""

GOOD_VS_SCRAP_SQL = f"""
SELECT date_trunc('minute', "timestamp") AS time, CAST(sum(good_units) AS BIGINT) AS good_units,
       CAST(sum(scrap_units) AS BIGINT) AS scrap_units
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s
WHERE "timestamp" BETWEEN {S_AS_OF} - INTERVAL 2 HOURS AND {S_AS_OF}
GROUP BY 1
"""

MACHINE_SELECTOR_SQL = """
SELECT machine_id FROM metrics_5min UNION SELECT 'All'
"""

_BANDS = """
SELECT machine_id, window_start,
  CASE WHEN avg_temperature IS NULL THEN NULL WHEN avg_temperature >= 80 THEN 'red'
       WHEN avg_temperature >= 60 THEN 'yellow' ELSE 'green' END AS temperature_band,
  CASE WHEN avg_speed IS NULL THEN NULL WHEN avg_speed >= 2000 THEN 'red'
       WHEN avg_speed >= 1500 THEN 'yellow' ELSE 'green' END AS speed_band,
  CASE WHEN scrap_rate IS NULL THEN NULL WHEN scrap_rate >= 0.1 THEN 'red'
       WHEN scrap_rate >= 0.05 THEN 'yellow' ELSE 'green' END AS scrap_band,
  CASE WHEN avg_oee IS NULL THEN NULL WHEN avg_oee >= 0.85 THEN 'green'
       WHEN avg_oee >= 0.7 THEN 'yellow' ELSE 'red' END AS oee_band
FROM ({m}) m
"""

THRESHOLD_BANDS_SQL = _BANDS.format(m=COMPACT_METRICS_5MIN_SQL)

THRESHOLD_BREACH_SUMMARY_SQL = f"""
SELECT machine_id, count(*) AS windows,
       count(*) FILTER (WHERE temperature_band = 'red') AS red_temperature,
       count(*) FILTER (WHERE speed_band = 'red') AS red_speed,
       count(*) FILTER (WHERE scrap_band = 'red') AS red_scrap,
       count(*) FILTER (WHERE oee_band = 'red') AS red_oee,
       count(*) FILTER (WHERE temperature_band = 'red' OR speed_band = 'red' OR scrap_band = 'red'
                        OR oee_band = 'red') AS any_red
FROM ({THRESHOLD_BANDS_SQL}) b
GROUP BY machine_id
"""

FLEET_SUMMARY_SQL = f"""
WITH m AS (SELECT * FROM ({COMPACT_METRICS_5MIN_SQL}) x WHERE window_start >= {M_AS_OF} - INTERVAL 1 HOUR)
SELECT CAST(count(DISTINCT machine_id) AS BIGINT) AS active_machines,
       coalesce({_round('avg(avg_temperature)', 1)}, 0.0) AS avg_temperature,
       coalesce({_round('avg(avg_oee)', 3)}, 0.0) AS avg_oee,
       CAST(coalesce(sum(alarm_count), 0) AS BIGINT) AS total_alarms,
       coalesce({_round('avg(scrap_rate)', 4)}, 0.0) AS avg_scrap_rate,
       CAST(coalesce(sum(error_seconds), 0) AS BIGINT) AS total_error_seconds
FROM m
"""

SCRAP_BREAKDOWN_SQL = f"""
SELECT scrap_category AS category, count(*) AS incidents, CAST(sum(scrap_units) AS BIGINT) AS total_scrap
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s
WHERE "timestamp" >= {S_AS_OF} - INTERVAL 24 HOURS
GROUP BY scrap_category
"""

RECENT_METRICS_SQL = f"""
SELECT machine_id, window_start AS "timestamp", avg_temperature AS temperature, avg_oee AS oee,
       scrap_rate, error_seconds
FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start >= {M_AS_OF} - INTERVAL 2 HOURS
ORDER BY window_start DESC, machine_id ASC
LIMIT 50
"""

OVERVIEW_CHART_SQL = f"""
SELECT * FROM (
  SELECT machine_id, "timestamp" AS time, temperature, oee * 100 AS oee_pct
  FROM ({RECENT_METRICS_SQL}) r
  ORDER BY "timestamp" DESC, machine_id ASC
  LIMIT 10
) t ORDER BY time ASC, machine_id DESC
"""

DATA_FRESHNESS_SQL = f"""
SELECT count(*) AS recent_windows, count(*) > 0 AS flowing
FROM ({COMPACT_METRICS_5MIN_SQL}) m
WHERE window_start >= {M_AS_OF} - INTERVAL 10 MINUTES
"""

MACHINE_AVAILABILITY_HOURLY_SQL = f"""
WITH h AS (
  SELECT machine_id, date_trunc('hour', window_start) AS hour, count(*) AS windows,
         CAST(sum(total_readings) AS BIGINT) AS readings, sum(running_seconds) AS r, sum(idle_seconds) AS i,
         sum(maintenance_seconds) AS m, sum(error_seconds) AS e
  FROM ({COMPACT_METRICS_5MIN_SQL}) x GROUP BY 1, 2
)
SELECT machine_id, hour, windows, readings,
       {_round("CAST(r AS DOUBLE) / greatest(r + i + m + e, 1) * 100", 2)} AS availability_pct,
       {_round("CAST(e AS DOUBLE) / greatest(r + i + m + e, 1) * 100", 2)} AS error_pct
FROM h
"""

SCRAP_BY_MACHINE_REASON_SQL = f"""
WITH p AS (
  SELECT machine_id, scrap_reason AS reason, count(*) AS incidents, CAST(sum(scrap_units) AS BIGINT) AS scrap_units
  FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s GROUP BY 1, 2
)
SELECT machine_id, reason, incidents, scrap_units,
       CASE WHEN sum(scrap_units) OVER (PARTITION BY machine_id) <> 0
            THEN CAST(scrap_units AS DOUBLE) / sum(scrap_units) OVER (PARTITION BY machine_id) ELSE 0.0 END
         AS share_of_machine
FROM p
"""
