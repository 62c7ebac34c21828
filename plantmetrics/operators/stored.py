"""Repairs of the stored tables: compaction of repeated inserts and removal of replayed rows.

All of them are aggregates keyed on the table's natural key, so Spark merges
partial results map-side; no key is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantmetrics.schemas import METRICS_COLUMNS, SCRAP_COLUMNS


def newest_insert(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the insert with the greatest ``created_at`` (NULL oldest), ties to the greatest id."""
    rank = F.struct(F.col("created_at").isNotNull().alias("has_ts"), F.col("created_at"), F.col("id"))
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def compact_metrics(metrics: DataFrame) -> DataFrame:
    """Each (machine_id, window_start) keeps only its newest insert, all columns unchanged."""
    return newest_insert(metrics, ["machine_id", "window_start"])


def compact_factory_kpis(kpis: DataFrame) -> DataFrame:
    """Each (scope, window_start) keeps only its newest insert; a NULL scope is its own value."""
    return newest_insert(kpis, ["scope", "window_start"])


def first_of_copies(df: DataFrame) -> DataFrame:
    """Rows equal in every column but ``id`` and ``created_at`` are one; keep the smallest id.

    Grouping treats NULL as equal to NULL and compares text exactly.
    """
    value_cols = [c for c in df.columns if c not in ("id", "created_at")]
    kept = df.groupBy(*value_cols).agg(
        F.min("id").alias("id"), F.min_by("created_at", "id").alias("created_at"))
    return kept.select(*df.columns)


def dedupe_scrap_events(scrap: DataFrame) -> DataFrame:
    return first_of_copies(scrap)


def dedupe_machine_alerts(alerts: DataFrame) -> DataFrame:
    return first_of_copies(alerts)


def latest_per_machine(metrics: DataFrame, order_col: str = "window_start") -> DataFrame:
    """Each machine's row with the greatest ``order_col``, all columns unchanged.

    An aggregate rather than a ranking window, so a busy machine is merged
    map-side instead of being sorted in one task.
    """
    others = [c for c in metrics.columns if c != "machine_id"]
    picked = metrics.groupBy("machine_id").agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*[F.col(c) if c == "machine_id" else F.col(f"_row.{c}").alias(c)
                           for c in metrics.columns])


def backfill_metrics(stored_compacted: DataFrame, recomputed: DataFrame, start, end) -> DataFrame:
    """Stored windows outside [start, end) plus recomputed windows inside it, with their source."""
    inside = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    kept = stored_compacted.where(~inside).select(
        *[F.col(c).cast(recomputed.schema[c].dataType).alias(c) for c in METRICS_COLUMNS],
        F.lit("stored").alias("source"))
    fresh = recomputed.where(inside).select(*METRICS_COLUMNS, F.lit("recomputed").alias("source"))
    return kept.unionByName(fresh)


def merge_scrap_events(stored_deduped: DataFrame, extracted: DataFrame) -> DataFrame:
    """Stored scrap events plus extracted ones the table does not hold yet.

    An extracted event matches a stored one on (machine_id, timestamp,
    scrap_units, scrap_reason), NULL equal to NULL; matching is a NULL-safe
    anti-join, so running the merge on its own result adds nothing.
    """
    match = ["machine_id", "timestamp", "scrap_units", "scrap_reason"]
    stored = stored_deduped.select(*SCRAP_COLUMNS, F.lit("stored").alias("source"))
    keys = stored_deduped.select(*match).distinct()
    cond = [extracted[c].eqNullSafe(keys[c]) for c in match]
    new = extracted.join(keys, on=cond, how="left_anti").select(*SCRAP_COLUMNS, F.lit("new").alias("source"))
    return stored.unionByName(new)


def reconcile_metrics(stored_compacted: DataFrame, recomputed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Machines and windows on which the stored rollup and a recomputed one disagree.

    ``status`` is ``missing`` for windows that aren't stored, ``orphan`` for stored ones without readings, and ``differs``
    with the names of the differing columns. Numbers may differ by ``tolerance`` times the larger absolute value.
    """
    keys = ["machine_id", "window_start"]
    values = [name for name in METRICS_COLUMNS if name not in keys]
    stored = stored_compacted.select(*keys, F.struct(*values).alias("stored"))
    fresh = recomputed.select(*keys, F.struct(*values).alias("fresh"))

    def differs(name: str) -> Column:
        left, right = F.col(f"stored.{name}"), F.col(f"fresh.{name}")
        same = left.eqNullSafe(right)
        if isinstance(recomputed.schema[name].dataType, T.NumericType):
            left, right = left.cast("double"), right.cast("double")
            near = F.abs(left - right) <= F.lit(tolerance) * F.greatest(F.abs(left), F.abs(right))
            same = same | F.coalesce(near, F.lit(False))
        return F.when(~same, F.lit(name))

    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "orphan")
              .when(F.size("names") > 0, "differs"))
    names = F.array_compact(F.array(*[differs(name) for name in sorted(values)]))
    return (stored.join(fresh, keys, "full").withColumn("names", names).withColumn("status", status).where("status IS NOT NULL")
            .select(*keys, "status", F.when(F.col("status") == "differs", F.col("names")).alias("differing_columns")))
