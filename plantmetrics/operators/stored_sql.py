"""Cross-check SQL (DuckDB) for the repairs of the stored tables.

Stored timestamps are read as instants and returned as UTC wall-clock times.
"""

from __future__ import annotations

from plantmetrics.schemas import SCRAP_COLUMNS, STORED_METRICS_COLUMNS

_METRICS_TS = ["window_start", "window_end", "order_start_time", "created_at"]

# The stored metrics table with UTC wall-clock timestamps.
METRICS_UTC_SQL = "SELECT " + ", ".join(
    f"timezone('UTC', {c}) AS {c}" if c in _METRICS_TS else c for c in STORED_METRICS_COLUMNS
) + " FROM metrics_5min"

SCRAP_UTC_SQL = """
SELECT id, machine_id, timezone('UTC', "timestamp") AS "timestamp", job_id, scrap_units, good_units,
       total_produced_units, scrap_reason, scrap_category, scrap_rate, quality_score,
       timezone('UTC', created_at) AS created_at
FROM production_scrap
"""

ALERTS_UTC_SQL = """
SELECT id, machine_id, alert_type, alert_level, alert_message, temperature, speed, oee, machine_state,
       timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at
FROM machine_alerts
"""

KPIS_UTC_SQL = """
SELECT id, scope, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       active_machines, avg_temperature_all, avg_speed_all, avg_oee_all, total_alarms,
       availability_percentage, total_production_estimate, timezone('UTC', created_at) AS created_at
FROM factory_kpis
"""

COMPACT_METRICS_5MIN_SQL = f"""
SELECT * FROM ({METRICS_UTC_SQL}) m
QUALIFY row_number() OVER (PARTITION BY machine_id, window_start
                           ORDER BY created_at DESC NULLS LAST, id DESC) = 1
"""

COMPACT_FACTORY_KPIS_SQL = f"""
SELECT * FROM ({KPIS_UTC_SQL}) k
QUALIFY row_number() OVER (PARTITION BY scope, window_start ORDER BY created_at DESC NULLS LAST, id DESC) = 1
"""

_SCRAP_VALUES = ", ".join(f'"{c}"' for c in SCRAP_COLUMNS)

DEDUPE_SCRAP_EVENTS_SQL = f"""
SELECT * FROM ({SCRAP_UTC_SQL}) s
QUALIFY row_number() OVER (PARTITION BY {_SCRAP_VALUES} ORDER BY id) = 1
"""

DEDUPE_MACHINE_ALERTS_SQL = f"""
SELECT * FROM ({ALERTS_UTC_SQL}) a
QUALIFY row_number() OVER (PARTITION BY machine_id, alert_type, alert_level, alert_message, temperature, speed,
                                        oee, machine_state, "timestamp" ORDER BY id) = 1
"""

LATEST_WINDOW_PER_MACHINE_SQL = f"""
SELECT * FROM ({COMPACT_METRICS_5MIN_SQL}) m
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY window_start DESC) = 1
"""

ALERT_FREQUENCY_SQL = f"""
SELECT machine_id, CAST("timestamp" AS DATE) AS day, alert_type, alert_level, count(*) AS alerts,
       min("timestamp") AS first_alert, max("timestamp") AS last_alert
FROM ({DEDUPE_MACHINE_ALERTS_SQL}) a
GROUP BY machine_id, CAST("timestamp" AS DATE), alert_type, alert_level
"""
