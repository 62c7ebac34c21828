"""Cross-check SQL (DuckDB) for the per-machine sequence queries.

Each statement scans a machine's whole history with one window, the direct
definition that the bucketed Spark plan must reproduce.
"""

from __future__ import annotations

from plantmetrics.operators.ingest_sql import CLEAN_READINGS_SQL, DEDUPE_READINGS_SQL
from plantmetrics.operators.stored_sql import DEDUPE_MACHINE_ALERTS_SQL, DEDUPE_SCRAP_EVENTS_SQL

_W = 'PARTITION BY machine_id ORDER BY "timestamp", kafka_partition, kafka_offset'
_RUN = f"{_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_ENTRIES = f"""
SELECT *, coalesce(state = 'ERROR', false) AS is_error,
       coalesce(state = 'ERROR', false) AND lag(state) OVER (w) IS DISTINCT FROM 'ERROR' AS entered,
       row_number() OVER (w) AS rn,
       lag(state) OVER (w) AS prev_state, lag("timestamp") OVER (w) AS prev_ts,
       lag(alarm) OVER (w) AS prev_alarm
FROM ({CLEAN_READINGS_SQL}) r
WINDOW w AS ({_W})
"""

DOWNTIME_COUNTERS_SQL = f"""
SELECT kafka_partition, kafka_offset, machine_id, "timestamp",
       CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) OVER ({_RUN}) AS BIGINT) AS error_readings,
       CAST(sum(CASE WHEN entered THEN 1 ELSE 0 END) OVER ({_RUN}) AS BIGINT) AS error_entries,
       max(CASE WHEN entered THEN "timestamp" END) OVER ({_RUN}) AS last_entry_time
FROM ({_ENTRIES}) e
"""

PRODUCTION_TOTALS_SQL = f"""
WITH t AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp",
         CAST(sum(coalesce(good_units, 0)) OVER ({_RUN}) AS BIGINT) AS total_good,
         CAST(sum(coalesce(scrap_units, 0)) OVER ({_RUN}) AS BIGINT) AS total_scrap
  FROM ({CLEAN_READINGS_SQL}) r
)
SELECT *, CASE WHEN total_good + total_scrap <> 0
               THEN CAST(round(TRY_CAST(CAST(total_scrap AS DOUBLE) / (total_good + total_scrap)
                                        AS DECIMAL(28,12)), 4) AS DOUBLE)
               ELSE 0.0 END AS scrap_rate
FROM t
"""

STATE_TRANSITIONS_SQL = f"""
WITH p AS (SELECT machine_id, prev_state AS from_state, state AS to_state FROM ({_ENTRIES}) e WHERE rn > 1),
c AS (SELECT machine_id, from_state, to_state, count(*) AS transitions FROM p GROUP BY ALL)
SELECT machine_id, from_state, to_state, transitions,
       CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY machine_id, from_state) AS probability
FROM c
"""

# Power iteration of the fleet's four-state chain as a recursive query.
STATE_CHAIN_STEADY_STATE_SQL = f"""
WITH RECURSIVE
s(name, i) AS (VALUES ('RUNNING', 0), ('IDLE', 1), ('MAINTENANCE', 2), ('ERROR', 3)),
c AS (
  SELECT prev_state AS f, state AS t, count(*) AS n FROM ({_ENTRIES}) e
  WHERE rn > 1 AND prev_state IN ('RUNNING','IDLE','MAINTENANCE','ERROR')
    AND state IN ('RUNNING','IDLE','MAINTENANCE','ERROR')
  GROUP BY ALL
),
pm AS (
  SELECT a.i AS fi, b.i AS ti,
         CASE WHEN (SELECT sum(n) FROM c WHERE c.f = a.name) > 0
              THEN coalesce((SELECT sum(n) FROM c WHERE c.f = a.name AND c.t = b.name), 0) * 1.0
                   / (SELECT sum(n) FROM c WHERE c.f = a.name)
              ELSE CASE WHEN a.i = b.i THEN 1.0 ELSE 0.0 END END AS pr
  FROM s a, s b
),
m AS (SELECT list(pr ORDER BY fi, ti) AS v FROM pm),
it(step, p, done) AS (
  SELECT 0, [0.25, 0.25, 0.25, 0.25]::DOUBLE[], false
  UNION ALL
  SELECT step + 1,
         [p[1]*v[1] + p[2]*v[5] + p[3]*v[9] + p[4]*v[13],
          p[1]*v[2] + p[2]*v[6] + p[3]*v[10] + p[4]*v[14],
          p[1]*v[3] + p[2]*v[7] + p[3]*v[11] + p[4]*v[15],
          p[1]*v[4] + p[2]*v[8] + p[3]*v[12] + p[4]*v[16]],
         greatest(abs(p[1] - (p[1]*v[1] + p[2]*v[5] + p[3]*v[9] + p[4]*v[13])),
                  abs(p[2] - (p[1]*v[2] + p[2]*v[6] + p[3]*v[10] + p[4]*v[14])),
                  abs(p[3] - (p[1]*v[3] + p[2]*v[7] + p[3]*v[11] + p[4]*v[15])),
                  abs(p[4] - (p[1]*v[4] + p[2]*v[8] + p[3]*v[12] + p[4]*v[16]))) <= 1e-12
  FROM it, m WHERE NOT done AND step < 100000
)
SELECT s.name AS state, p[s.i + 1] AS probability
FROM (SELECT p FROM it ORDER BY step DESC LIMIT 1) last, s
"""

_EPISODES = f"""
SELECT *, sum(CASE WHEN entered THEN 1 ELSE 0 END) OVER ({_RUN}) AS episode_no,
       (NOT is_error AND coalesce(prev_state = 'ERROR', false)) AS is_exit
FROM ({_ENTRIES}) e
"""

ERROR_EPISODES_SQL = f"""
SELECT machine_id,
       first(kafka_partition ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE is_error)
         AS start_partition,
       first(kafka_offset ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE is_error)
         AS start_offset,
       min("timestamp") FILTER (WHERE is_error) AS start_time,
       max("timestamp") FILTER (WHERE is_error) AS last_error_time,
       max("timestamp") FILTER (WHERE is_exit) AS end_time,
       count(*) FILTER (WHERE is_error) AS readings,
       (epoch_us(max("timestamp") FILTER (WHERE is_exit)) - epoch_us(min("timestamp") FILTER (WHERE is_error)))
         / 1e6 AS duration_sec
FROM ({_EPISODES}) x
WHERE is_error OR is_exit
GROUP BY machine_id, episode_no
"""

REPAIR_AND_FAILURE_TIMES_SQL = f"""
WITH e AS (SELECT * FROM ({ERROR_EPISODES_SQL}) x),
o AS (
  SELECT *, lead(start_time) OVER (PARTITION BY machine_id ORDER BY start_time, start_partition, start_offset)
              AS next_start
  FROM e
)
SELECT machine_id, count(*) AS failures, avg(duration_sec) AS mttr_sec,
       avg(CASE WHEN end_time IS NOT NULL AND next_start IS NOT NULL
                THEN (epoch_us(next_start) - epoch_us(end_time)) / 1e6 END) AS mtbf_sec
FROM o GROUP BY machine_id
"""

ALARM_EPISODES_SQL = f"""
WITH a AS (
  SELECT *, coalesce(alarm, false) AS on_,
         coalesce(alarm, false) AND (rn = 1 OR NOT coalesce(prev_alarm, false)) AS started,
         (NOT coalesce(alarm, false) AND coalesce(prev_alarm, false)) AS is_exit
  FROM ({_ENTRIES}) e
),
n AS (SELECT *, sum(CASE WHEN started THEN 1 ELSE 0 END) OVER ({_RUN}) AS episode_no FROM a)
SELECT machine_id,
       first(kafka_partition ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE on_)
         AS start_partition,
       first(kafka_offset ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE on_) AS start_offset,
       min("timestamp") FILTER (WHERE on_) AS start_time,
       max("timestamp") FILTER (WHERE is_exit) AS end_time,
       count(*) FILTER (WHERE on_) AS readings,
       max(temperature) FILTER (WHERE on_) AS max_temperature
FROM n WHERE on_ OR is_exit
GROUP BY machine_id, episode_no
"""

COUNTER_RESETS_SQL = f"""
WITH p AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp",
         list_sort(list_filter([
           CASE WHEN production_count < lag(production_count) OVER (w) THEN 'production_count' END,
           CASE WHEN total_good_units < lag(total_good_units) OVER (w) THEN 'total_good_units' END,
           CASE WHEN total_scrap_units < lag(total_scrap_units) OVER (w) THEN 'total_scrap_units' END,
           CASE WHEN error_count < lag(error_count) OVER (w) THEN 'error_count' END,
           CASE WHEN downtime_incidents < lag(downtime_incidents) OVER (w) THEN 'downtime_incidents' END
         ], lambda x: x IS NOT NULL)) AS counters
  FROM ({CLEAN_READINGS_SQL}) r
  WINDOW w AS ({_W})
)
SELECT * FROM p WHERE len(counters) > 0
"""

REPORTING_GAPS_SQL = f"""
SELECT machine_id, prev_ts AS gap_start, "timestamp" AS gap_end,
       (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS gap_sec
FROM ({_ENTRIES}) e
WHERE rn > 1 AND (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 > 60
"""

MACHINE_LAST_SEEN_SQL = f"""
WITH a AS (SELECT (SELECT timezone('UTC', max(kafka_ts)) FROM telemetry_raw) AS as_of)
SELECT machine_id, count(*) AS readings, max("timestamp") AS last_seen,
       last(state ORDER BY "timestamp", kafka_partition, kafka_offset) AS last_state,
       (epoch_us(any_value(a.as_of)) - epoch_us(max("timestamp"))) / 60e6 AS minutes_since,
       max("timestamp") < any_value(a.as_of) - INTERVAL 10 MINUTES AS stale
FROM ({CLEAN_READINGS_SQL}) r, a
GROUP BY machine_id
"""

MAINTENANCE_AGE_SQL = f"""
WITH a AS (SELECT (SELECT timezone('UTC', max(kafka_ts)) FROM telemetry_raw) AS as_of)
SELECT machine_id, max(last_maintenance) AS last_maintenance,
       (epoch_us(any_value(a.as_of)) - epoch_us(max(last_maintenance))) / 86400e6 AS days_since
FROM ({CLEAN_READINGS_SQL}) r, a
GROUP BY machine_id
"""

# The smoothed quality as a sequential fold: one recursion step per reading of each machine.
SMOOTHED_QUALITY_SQL = f"""
WITH RECURSIVE
e AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp", rn,
         coalesce(state = 'RUNNING' AND alarm = false AND CAST(good_units AS BIGINT) + scrap_units > 0, false)
           AS productive,
         entered,
         CASE WHEN CAST(good_units AS BIGINT) + scrap_units > 0
              THEN least(greatest(CAST(good_units AS DOUBLE) / (CAST(good_units AS BIGINT) + scrap_units), 0), 1)
         END AS observed
  FROM ({_ENTRIES}) x
),
s AS (
  SELECT *, CASE WHEN productive THEN 0.8 WHEN entered THEN 0.95 ELSE 1.0 END AS a,
         CASE WHEN productive THEN 0.2 * observed ELSE 0.0 END AS b
  FROM e
),
q(machine_id, rn, val) AS (
  SELECT machine_id, rn, a * 1.0 + b FROM s WHERE rn = 1
  UNION ALL
  SELECT s.machine_id, s.rn, s.a * q.val + s.b FROM q JOIN s ON s.machine_id = q.machine_id AND s.rn = q.rn + 1
)
SELECT s.kafka_partition, s.kafka_offset, s.machine_id, s."timestamp",
       CAST(round(TRY_CAST(q.val AS DECIMAL(28,12)), 3) AS DOUBLE) AS quality
FROM q JOIN s ON s.machine_id = q.machine_id AND s.rn = q.rn
"""

ALERT_INCIDENTS_SQL = f"""
WITH p AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY machine_id, alert_type ORDER BY "timestamp", id) AS prev_ts
  FROM ({DEDUPE_MACHINE_ALERTS_SQL}) a
),
n AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 > 600
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY machine_id, alert_type ORDER BY "timestamp", id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident_no
  FROM p
)
SELECT machine_id, alert_type, first(alert_level ORDER BY "timestamp", id) AS alert_level,
       min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS alerts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_sec
FROM n GROUP BY machine_id, alert_type, incident_no
"""

SHIFT_HANDOVER_REPORT_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
o AS (
  SELECT machine_id, kafka_partition, kafka_offset, "timestamp", shift,
         lag(shift) OVER (PARTITION BY machine_id ORDER BY "timestamp", kafka_partition, kafka_offset) AS prev_shift,
         row_number() OVER (PARTITION BY machine_id ORDER BY "timestamp", kafka_partition, kafka_offset) AS rn
  FROM r
),
h AS (
  SELECT machine_id, kafka_partition AS handover_partition, kafka_offset AS handover_offset,
         "timestamp" AS handover_time, prev_shift AS from_shift, shift AS to_shift
  FROM o WHERE rn > 1 AND shift IS NOT NULL AND prev_shift IS NOT NULL AND shift <> prev_shift
)
SELECT h.machine_id, h.handover_partition, h.handover_offset, h.handover_time, h.from_shift, h.to_shift,
  count(r."timestamp") FILTER (WHERE r."timestamp" < h.handover_time) AS readings_before,
  count(r."timestamp") FILTER (WHERE r."timestamp" >= h.handover_time) AS readings_after,
  CAST(coalesce(sum(coalesce(r.good_units, 0)) FILTER (WHERE r."timestamp" < h.handover_time), 0) AS BIGINT)
    AS good_before,
  CAST(coalesce(sum(coalesce(r.good_units, 0)) FILTER (WHERE r."timestamp" >= h.handover_time), 0) AS BIGINT)
    AS good_after,
  CAST(coalesce(sum(coalesce(r.scrap_units, 0)) FILTER (WHERE r."timestamp" < h.handover_time), 0) AS BIGINT)
    AS scrap_before,
  CAST(coalesce(sum(coalesce(r.scrap_units, 0)) FILTER (WHERE r."timestamp" >= h.handover_time), 0) AS BIGINT)
    AS scrap_after,
  count(*) FILTER (WHERE r.alarm AND r."timestamp" < h.handover_time) AS alarms_before,
  count(*) FILTER (WHERE r.alarm AND r."timestamp" >= h.handover_time) AS alarms_after
FROM h LEFT JOIN r ON r.machine_id = h.machine_id
  AND r."timestamp" >= h.handover_time - INTERVAL 1 HOUR AND r."timestamp" < h.handover_time + INTERVAL 1 HOUR
GROUP BY ALL
"""

HALL_PEAK_DOWNTIME_SQL = f"""
WITH e AS (
  SELECT scope, e.machine_id, start_time AS s, coalesce(end_time, last_error_time) AS t
  FROM ({ERROR_EPISODES_SQL}) e LEFT JOIN machine_registry r ON e.machine_id = r.machine_id
  WHERE start_time < coalesce(end_time, last_error_time)
),
moments AS (
  SELECT scope, s AS moment FROM e
  UNION
  SELECT scope, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, t - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM e
),
c AS (
  SELECT m.scope, CAST(m.moment AS DATE) AS day, m.moment, count(*) AS down, list_sort(list(e.machine_id)) AS machines
  FROM moments m JOIN e ON m.scope IS NOT DISTINCT FROM e.scope AND e.s <= m.moment AND m.moment < e.t
  GROUP BY 1, 2, 3
)
SELECT scope, day, down AS peak_down, moment AS peak_time, machines FROM c
QUALIFY row_number() OVER (PARTITION BY scope, day ORDER BY down DESC, moment) = 1
"""

GAUGE_ANOMALIES_SQL = f"""
WITH long AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp", state, g.gauge, g.value
  FROM ({DEDUPE_READINGS_SQL}) r, unnest([
    {{'gauge': 'temperature', 'value': temperature}}, {{'gauge': 'speed', 'value': speed}},
    {{'gauge': 'oee', 'value': oee}}, {{'gauge': 'quality_score', 'value': quality_score}}]) u(g)
  WHERE g.value IS NOT NULL
),
b AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_stddev
  FROM long
  WINDOW w AS (PARTITION BY machine_id, state, gauge ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT kafka_partition, kafka_offset, machine_id, "timestamp", gauge, value, baseline_mean, baseline_stddev
FROM b
WHERE n >= 30 AND abs(value - baseline_mean) > greatest(1e-9, 3 * baseline_stddev)
"""

PRODUCTION_ORDER_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({DEDUPE_READINGS_SQL}) d WHERE job_id IS NOT NULL),
o AS (
  SELECT machine_id, job_id, min(order_start_time) AS order_start, min("timestamp") AS first_reading, max("timestamp") AS last_reading,
         last(target_units ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE target_units IS NOT NULL) AS target_units,
         CAST(sum(coalesce(good_units, 0)) AS BIGINT) AS good_units, CAST(sum(coalesce(scrap_units, 0)) AS BIGINT) AS scrap_units
  FROM r GROUP BY machine_id, job_id
),
s AS (
  SELECT machine_id, job_id, "timestamp", sum(coalesce(good_units, 0)) OVER (
    PARTITION BY machine_id, job_id ORDER BY "timestamp", kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS so_far
  FROM r
),
c AS (
  SELECT machine_id, job_id, min("timestamp") AS completed_at
  FROM s JOIN o USING (machine_id, job_id) WHERE target_units > 0 AND so_far >= target_units GROUP BY machine_id, job_id
)
SELECT machine_id, job_id, order_start, first_reading, last_reading, target_units, good_units, scrap_units,
       CASE WHEN target_units > 0 THEN good_units / target_units END AS attainment, completed_at,
       CASE WHEN NOT coalesce(target_units > 0, false) THEN NULL WHEN completed_at IS NOT NULL THEN 0.0
            WHEN good_units > 0 AND last_reading > first_reading
            THEN (target_units - good_units) / (good_units / (epoch_us(last_reading) - epoch_us(first_reading)) * 3.6e9) END AS hours_left
FROM o LEFT JOIN c USING (machine_id, job_id)
"""

SCRAP_EVENT_CONTEXT_SQL = f"""
SELECT e.id, e.machine_id, e."timestamp", e.scrap_units, e.scrap_reason, r."timestamp" AS reading_time, r.temperature, r.speed,
       r.state, r.alarm, r.operator_name, r.shift, r.firmware_version
FROM ({DEDUPE_SCRAP_EVENTS_SQL}) e LEFT JOIN ({CLEAN_READINGS_SQL}) r ON r.machine_id = e.machine_id AND r."timestamp" <= e."timestamp"
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY r."timestamp" DESC NULLS LAST, r.kafka_partition DESC, r.kafka_offset DESC) = 1
"""
