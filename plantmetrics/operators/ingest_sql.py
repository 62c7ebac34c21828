"""Cross-check SQL (DuckDB) for the ingest queries, over the landed table ``telemetry_raw``.

These statements restate what each query returns in a second engine, one
record at a time and without any of the Spark plan's bucketing; the tests
compare the two. Timestamps are returned as UTC wall-clock times.
"""

from __future__ import annotations

from plantmetrics.schemas import READING_FIELDS

# White space trimmed around field text: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?"
_INT = r"[+-]?\d+(\.\d*)?"
_DBL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _field(name: str, kind: str) -> str:
    raw = f"json_extract_string(j, '$.{name}')"
    t = f"trim({raw}, {_WS})"
    if kind == "string":
        return f"{raw} AS {name}"
    if kind == "timestamp":
        return (f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN "
                f"CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
                f"THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) "
                f"ELSE TRY_CAST({t} AS TIMESTAMP) END END AS {name}")
    if kind == "int":
        return (f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN "
                f"TRY_CAST(regexp_extract({t}, '^([+-]?\\d+)', 1) AS INTEGER) END AS {name}")
    if kind == "double":
        return f"CASE WHEN regexp_full_match({t}, '{_DBL}') THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
    if kind == "boolean":
        return (f"CASE WHEN lower({t}) IN ('t','true','y','yes','1') THEN true "
                f"WHEN lower({t}) IN ('f','false','n','no','0') THEN false END AS {name}")
    raise ValueError(kind)


_FIELDS_SQL = ",\n       ".join(_field(n, k) for n, k in READING_FIELDS)

# Every distinct landed record with its decoded text and, when accepted, its typed fields.
PARSED_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, mqtt_topic, value, txt, j,
       (j IS NOT NULL) AS is_object,
       (txt IS NULL OR regexp_full_match(txt, '\\s*')) AS is_empty,
       {_FIELDS_SQL}
FROM (
 SELECT *, CASE WHEN CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END THEN txt END AS j
 FROM (
  SELECT kafka_partition, kafka_offset, timezone('UTC', any_value(kafka_ts)) AS kafka_ts,
         any_value(mqtt_topic) AS mqtt_topic, any_value(value) AS value, decode(any_value(value)) AS txt
  FROM telemetry_raw GROUP BY kafka_partition, kafka_offset
 ) r0
) r
"""

_READING_COLS = ", ".join(n for n, _ in READING_FIELDS)

CLEAN_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, {_READING_COLS}
FROM ({PARSED_RECORDS_SQL}) p
WHERE is_object AND machine_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

# Clean readings with their arrival time and payload, for the queries that need them.
READINGS_WITH_ARRIVAL_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, value, {_READING_COLS}
FROM ({PARSED_RECORDS_SQL}) p
WHERE is_object AND machine_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, mqtt_topic,
       CASE WHEN is_empty THEN 'empty' WHEN NOT is_object THEN 'not_object' ELSE 'missing_key' END AS reason,
       txt AS raw_text
FROM ({PARSED_RECORDS_SQL}) p
WHERE NOT (is_object AND machine_id IS NOT NULL AND "timestamp" IS NOT NULL)
"""

INGEST_AUDIT_SQL = f"""
WITH p AS ({PARSED_RECORDS_SQL}),
a AS (
  SELECT count(*) AS received,
         count(*) FILTER (WHERE is_object AND machine_id IS NOT NULL AND "timestamp" IS NOT NULL) AS accepted,
         max("timestamp") FILTER (WHERE is_object AND machine_id IS NOT NULL AND "timestamp" IS NOT NULL)
           AS latest_event,
         max(kafka_ts) AS latest_arrival
  FROM p
)
SELECT CAST(received AS BIGINT) AS received, CAST(accepted AS BIGINT) AS accepted,
       CAST(received - accepted AS BIGINT) AS rejected,
       CASE WHEN received > 0
            THEN CAST(round(CAST(CAST(accepted AS DOUBLE) / received * 100 AS DECIMAL(28,12)), 2) AS DOUBLE)
            ELSE 0.0 END AS success_rate,
       latest_event, latest_arrival
FROM a
"""

ROUTE_TOPICS_SQL = """
SELECT kafka_partition, kafka_offset, timezone('UTC', any_value(kafka_ts)) AS kafka_ts,
       any_value(mqtt_topic) AS mqtt_topic, any_value(value) AS value
FROM telemetry_raw
WHERE len(string_split(mqtt_topic, '/')) = 4
  AND split_part(mqtt_topic, '/', 1) = 'factory'
  AND split_part(mqtt_topic, '/', 2) = 'machines'
  AND split_part(mqtt_topic, '/', 4) = 'telemetry'
GROUP BY kafka_partition, kafka_offset
"""

DEDUPE_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, {_READING_COLS}
FROM ({READINGS_WITH_ARRIVAL_SQL}) r
QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
"""

LATE_READINGS_SQL = f"""
WITH r AS ({READINGS_WITH_ARRIVAL_SQL}),
w AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp", kafka_ts,
         max("timestamp") OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTES
           AS watermark
  FROM r
)
SELECT kafka_partition, kafka_offset, machine_id, "timestamp", kafka_ts, watermark,
       (epoch_us(watermark) - epoch_us("timestamp")) / 1e6 AS lateness_sec
FROM w
WHERE watermark IS NOT NULL AND "timestamp" < watermark
"""

ARRIVAL_DELAY_BY_HOUR_SQL = f"""
WITH r AS (
  SELECT kafka_ts, (epoch_us(kafka_ts) - epoch_us("timestamp")) / 1e6 AS delay
  FROM ({READINGS_WITH_ARRIVAL_SQL}) x
)
SELECT date_trunc('hour', kafka_ts) AS hour, count(*) AS readings, avg(delay) AS mean_delay_sec,
       max(delay) AS max_delay_sec, count(*) FILTER (WHERE delay > 120) AS over_2_min
FROM r GROUP BY 1
"""
