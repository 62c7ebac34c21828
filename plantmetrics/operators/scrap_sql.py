"""Cross-check SQL (DuckDB) for the scrap extract and scrap analyses."""

from __future__ import annotations

from plantmetrics.operators.ingest_sql import CLEAN_READINGS_SQL
from plantmetrics.operators.stored_sql import DEDUPE_SCRAP_EVENTS_SQL

SCRAP_EVENTS_SQL = f"""
WITH e AS (
  SELECT kafka_partition, kafka_offset, machine_id, "timestamp", job_id, scrap_units, good_units,
         TRY_CAST(CAST(good_units AS BIGINT) + scrap_units AS INTEGER) AS total_produced_units,
         scrap_reason, scrap_category,
         CASE WHEN CAST(good_units AS BIGINT) + scrap_units > 0
              THEN CAST(scrap_units AS DOUBLE) / (CAST(good_units AS BIGINT) + scrap_units) ELSE 0.0 END
           AS scrap_rate,
         quality_score
  FROM ({CLEAN_READINGS_SQL}) r
  WHERE scrap_units > 0 AND scrap_reason IS NOT NULL
)
SELECT * FROM e
WHERE good_units IS NOT NULL AND total_produced_units IS NOT NULL
  AND coalesce(length(machine_id) <= 50, true) AND coalesce(length(job_id) <= 50, true)
  AND coalesce(length(scrap_reason) <= 100, true) AND coalesce(length(scrap_category) <= 50, true)
"""

SCRAP_PARETO_SQL = f"""
WITH r AS (
  SELECT scrap_reason AS reason, count(*) AS events, CAST(sum(scrap_units) AS BIGINT) AS total_scrap
  FROM ({DEDUPE_SCRAP_EVENTS_SQL}) s GROUP BY scrap_reason
),
k AS (SELECT *, row_number() OVER (ORDER BY total_scrap DESC, reason ASC NULLS LAST) AS rank FROM r)
SELECT reason, events, total_scrap, CAST(rank AS INTEGER) AS rank,
       CASE WHEN sum(total_scrap) OVER () <> 0
            THEN CAST(sum(total_scrap) OVER (ORDER BY rank) AS DOUBLE) / sum(total_scrap) OVER ()
            ELSE 0.0 END AS cumulative_share
FROM k
"""

MERGE_SCRAP_EVENTS_SQL = f"""
WITH s AS (SELECT * FROM ({DEDUPE_SCRAP_EVENTS_SQL}) x),
n AS (SELECT * FROM ({SCRAP_EVENTS_SQL}) y)
SELECT machine_id, "timestamp", job_id, scrap_units, good_units, total_produced_units, scrap_reason,
       scrap_category, scrap_rate, quality_score, 'stored' AS source
FROM s
UNION ALL
SELECT machine_id, "timestamp", job_id, scrap_units, good_units, total_produced_units, scrap_reason,
       scrap_category, scrap_rate, quality_score, 'new' AS source
FROM n
WHERE NOT EXISTS (
  SELECT 1 FROM s
  WHERE s.machine_id IS NOT DISTINCT FROM n.machine_id AND s."timestamp" IS NOT DISTINCT FROM n."timestamp"
    AND s.scrap_units IS NOT DISTINCT FROM n.scrap_units AND s.scrap_reason IS NOT DISTINCT FROM n.scrap_reason
)
"""
