"""The dashboard views and panels over the stored tables.

Each view is a function of DataFrames and an ``as_of`` time (default: now), so
results can be reproduced. Time filters are literal bounds on the table's time
column, which Spark pushes into the Parquet scan. Views that need compacted
or de-duplicated tables take them already repaired (see ``operators.stored``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.functions import (
    band_higher_better,
    band_higher_worse,
    distinct_sorted_with_null,
    health_score,
    round_half_away,
    share_pct,
    state_total,
)
from plantmetrics.operators.stored import latest_per_machine


def ts(value) -> Column:
    """A timestamp column from a Column, a datetime or ISO text; None means now."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value)
    return F.lit(str(value)).cast("timestamp")


def trailing(df: DataFrame, col: str, span: str, as_of=None) -> DataFrame:
    """Rows with ``col >= as_of - span``, with no upper bound."""
    return df.where(F.col(col) >= ts(as_of) - F.expr(f"INTERVAL {span}"))


def time_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Dashboard range, inclusive at both ends; default is the two hours before ``end``."""
    end_c = ts(end)
    start_c = ts(start) if start is not None else end_c - F.expr("INTERVAL 2 HOURS")
    return df.where((F.col(col) >= start_c) & (F.col(col) <= end_c))


def _state_total() -> Column:
    return state_total("running_seconds", "idle_seconds", "maintenance_seconds", "error_seconds")


def severity_rank(level: Column | str) -> Column:
    c = F.col(level) if isinstance(level, str) else level
    return F.when(c == "CRITICAL", 1).when(c == "WARNING", 2).otherwise(3)


def _present(df: DataFrame, ordered: bool, *order) -> DataFrame:
    """Applies the dashboard's presentation order only when asked: a global sort costs a shuffle."""
    return df.orderBy(*order) if ordered else df


def current_machine_status(metrics: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Windows that started in the last five minutes, with availability, error share and health."""
    t = _state_total()
    recent = trailing(metrics, "window_start", "5 MINUTES", as_of)
    return _present(recent.select(
        "machine_id", "avg_temperature", "max_temperature", "avg_speed", "avg_oee", "alarm_count",
        share_pct("running_seconds", t).alias("availability_pct"),
        share_pct("error_seconds", t).alias("error_pct"),
        "scrap_rate", "good_units", "scrap_units", "produced_units", "avg_quality_score",
        "defect_count", "downtime_incidents", "operator_name", "shift", "location",
        "window_start", "window_end",
        health_score("avg_oee", "scrap_rate", "error_seconds", t).alias("health_score"),
    ), ordered, F.col("machine_id"), F.col("window_start").desc())


def machine_health_scores(metrics: DataFrame) -> DataFrame:
    """Availability, error share and health score of every stored window."""
    t = _state_total()
    return metrics.select(
        "machine_id", "window_start",
        share_pct("running_seconds", t).alias("availability_pct"),
        share_pct("error_seconds", t).alias("error_pct"),
        health_score("avg_oee", "scrap_rate", "error_seconds", t).alias("health_score"),
    )


def recent_alerts_summary(alerts: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Alerts of the last hour per machine and level: count, latest time, distinct types."""
    recent = trailing(alerts, "timestamp", "1 HOUR", as_of)
    out = recent.groupBy("machine_id", "alert_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("alert_count"),
        F.max("timestamp").alias("last_alert"),
        distinct_sorted_with_null("alert_type").alias("alert_types"),
    )
    return _present(out, ordered, F.col("machine_id"), severity_rank("alert_level"))


def factory_performance_trends(kpis: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Hourly fleet means over the last 24 hours of the KPI table, all scopes together."""
    recent = trailing(kpis, "window_start", "24 HOURS", as_of)
    return _present(recent.groupBy(F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.avg("avg_temperature_all").alias("avg_temp"),
        F.avg("avg_speed_all").alias("avg_speed"),
        F.avg("avg_oee_all").alias("avg_oee"),
        F.avg("availability_percentage").alias("avg_availability"),
        F.sum(F.col("total_alarms").cast("bigint")).alias("total_alarms"),
    ), ordered, F.col("hour"))


def quality_metrics_summary(scrap: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Hourly scrap and quality summary per machine for the last 24 hours."""
    recent = trailing(scrap, "timestamp", "24 HOURS", as_of)
    return _present(recent.groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum(F.col("scrap_units").cast("bigint")).alias("total_scrap"),
        F.sum(F.col("good_units").cast("bigint")).alias("total_good"),
        F.sum(F.col("total_produced_units").cast("bigint")).alias("total_produced"),
        round_half_away(F.avg("scrap_rate"), 4).alias("avg_scrap_rate"),
        round_half_away(F.avg("quality_score"), 3).alias("avg_quality_score"),
        F.count(F.lit(1)).cast("bigint").alias("scrap_incidents"),
        distinct_sorted_with_null("scrap_category").alias("scrap_categories"),
        distinct_sorted_with_null("scrap_reason").alias("scrap_reasons"),
    ), ordered, F.col("machine_id"), F.col("hour").desc())


def real_time_scrap_tracking(scrap: DataFrame, metrics: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Scrap events of the last hour with each machine's current operator and shift.

    The context is the machine's newest window over all history (one row per
    machine), not the one on duty at the event. The right side has one row per
    machine, so adaptive execution broadcasts it when its measured size is small.
    """
    recent = trailing(scrap, "timestamp", "1 HOUR", as_of)
    context = latest_per_machine(metrics.select("machine_id", "window_start", "operator_name", "shift")) \
        .select("machine_id", "operator_name", "shift")
    joined = recent.join(context, on="machine_id", how="left")
    return _present(joined.select(
        "id", "machine_id", "job_id", "scrap_units", "scrap_reason", "scrap_category", "scrap_rate",
        "quality_score", "timestamp", "operator_name", "shift",
    ), ordered, F.col("timestamp").desc())


def machine_state_analysis(metrics: DataFrame, as_of=None, ordered: bool = False) -> DataFrame:
    """Share of readings in each state per machine and window over the last 24 hours."""
    t = _state_total()
    recent = trailing(metrics, "window_start", "24 HOURS", as_of)
    return _present(recent.select(
        "machine_id", "window_start", "running_seconds", "idle_seconds", "maintenance_seconds",
        "error_seconds",
        share_pct("running_seconds", t).alias("running_pct"),
        share_pct("idle_seconds", t).alias("idle_pct"),
        share_pct("maintenance_seconds", t).alias("maintenance_pct"),
        share_pct("error_seconds", t).alias("error_pct"),
        "downtime_incidents", "defect_count",
    ), ordered, F.col("machine_id"), F.col("window_start").desc())


def series(metrics: DataFrame, measure: str, start=None, end=None, drop_nulls: bool = False) -> DataFrame:
    """One measure as a chart series ``(time, value, metric)`` over a dashboard range."""
    ranged = time_range(metrics, "window_start", start, end)
    if drop_nulls:
        ranged = ranged.where(F.col(measure).isNotNull())
    return ranged.select(F.col("window_start").alias("time"), F.col(measure).alias("value"),
                         F.col("machine_id").alias("metric"))


def temperature_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    return series(metrics, "avg_temperature", start, end)


def speed_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    return series(metrics, "avg_speed", start, end)


def oee_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    return series(metrics, "avg_oee", start, end, drop_nulls=True)


def alarm_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    return series(metrics, "alarm_count", start, end)


def machine_status_overview(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Newest in-range window per machine with rounded gauges and current context."""
    cols = ["machine_id", "window_start", "avg_temperature", "avg_speed", "avg_oee", "alarm_count",
            "operator_name", "shift", "location"]
    newest = latest_per_machine(time_range(metrics, "window_start", start, end).select(*cols))
    return newest.select(
        "machine_id", F.col("window_start").alias("last_update"),
        round_half_away("avg_temperature", 1).alias("avg_temperature"),
        round_half_away("avg_speed", 1).alias("avg_speed"),
        round_half_away("avg_oee", 3).alias("avg_oee"),
        "alarm_count", "operator_name", "shift", "location",
    )


def live_production_status(metrics: DataFrame, scrap: DataFrame, start=None, end=None) -> DataFrame:
    """Per machine: job target and produced units of its newest in-range window, in-range scrap sums.

    The newest window is picked before the join, and scrap is summed per machine
    before the join, so both sides have one row per machine.
    """
    newest = latest_per_machine(
        time_range(metrics, "window_start", start, end)
        .select("machine_id", "window_start", "target_units", "produced_units"))
    sums = time_range(scrap, "timestamp", start, end).groupBy("machine_id").agg(
        F.sum(F.col("scrap_units").cast("bigint")).alias("scrap_units"),
        F.sum(F.col("good_units").cast("bigint")).alias("good_units"),
    )
    joined = newest.join(sums, on="machine_id", how="left")
    good = F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint")
    scrap_units = F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")
    progress = F.when(F.col("target_units") > 0,
                      round_half_away(good.cast("double") / F.col("target_units").cast("double") * 100.0, 1)) \
        .otherwise(F.lit(0.0))
    return joined.select(
        "machine_id", "target_units", "produced_units", scrap_units.alias("scrap_units"),
        good.alias("good_units"), progress.alias("progress_percent"),
        F.col("window_start").alias("last_update"),
    )


def scrap_rate_trend(scrap: DataFrame, start=None, end=None) -> DataFrame:
    """Per-minute mean event scrap rate per machine as a chart series."""
    ranged = time_range(scrap, "timestamp", start, end)
    return ranged.groupBy(F.date_trunc("minute", "timestamp").alias("time"), "machine_id").agg(
        F.avg("scrap_rate").alias("value")).select("time", "value", F.col("machine_id").alias("metric"))


def good_vs_scrap(scrap: DataFrame, start=None, end=None) -> DataFrame:
    """Fleet-wide good and scrap units per minute, from the scrap table (readings with scrap only)."""
    ranged = time_range(scrap, "timestamp", start, end)
    return ranged.groupBy(F.date_trunc("minute", "timestamp").alias("time")).agg(
        F.sum(F.col("good_units").cast("bigint")).alias("good_units"),
        F.sum(F.col("scrap_units").cast("bigint")).alias("scrap_units"),
    )


def machine_selector(metrics: DataFrame, sentinel: str = "All") -> DataFrame:
    """Distinct machine ids plus the sentinel, duplicates removed."""
    spark = metrics.sparkSession
    extra = spark.range(1).select(F.lit(sentinel).alias("machine_id"))
    return metrics.select("machine_id").unionByName(extra).distinct()


def fleet_summary(metrics: DataFrame, as_of=None) -> DataFrame:
    """One row for the last hour; unweighted means over windows; NULL results become 0."""
    recent = trailing(metrics, "window_start", "1 HOUR", as_of)
    agg = recent.agg(
        F.count_distinct("machine_id").alias("active_machines"),
        F.avg("avg_temperature").alias("t"),
        F.avg("avg_oee").alias("o"),
        F.sum(F.col("alarm_count").cast("bigint")).alias("a"),
        F.avg("scrap_rate").alias("s"),
        F.sum(F.col("error_seconds").cast("bigint")).alias("e"),
    )
    return agg.select(
        F.coalesce(F.col("active_machines"), F.lit(0)).cast("bigint").alias("active_machines"),
        F.coalesce(round_half_away("t", 1), F.lit(0.0)).alias("avg_temperature"),
        F.coalesce(round_half_away("o", 3), F.lit(0.0)).alias("avg_oee"),
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("total_alarms"),
        F.coalesce(round_half_away("s", 4), F.lit(0.0)).alias("avg_scrap_rate"),
        F.coalesce(F.col("e"), F.lit(0)).cast("bigint").alias("total_error_seconds"),
    )


def scrap_breakdown(scrap: DataFrame, as_of=None) -> DataFrame:
    """Scrap incidents and units per category over the last 24 hours (NULL is a group)."""
    recent = trailing(scrap, "timestamp", "24 HOURS", as_of)
    return recent.groupBy(F.col("scrap_category").alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.sum(F.col("scrap_units").cast("bigint")).alias("total_scrap"),
    )


def recent_metrics(metrics: DataFrame, as_of=None, n: int = 50) -> DataFrame:
    """The ``n`` newest windows of the last two hours; ties broken by machine id.

    ``orderBy().limit()`` plans as a per-task top-k merged on one task
    (TakeOrderedAndProject), so only ``n`` rows per task are shuffled.
    """
    recent = trailing(metrics, "window_start", "2 HOURS", as_of)
    top = recent.orderBy(F.col("window_start").desc(), F.col("machine_id").asc()).limit(n)
    return top.select("machine_id", F.col("window_start").alias("timestamp"),
                      F.col("avg_temperature").alias("temperature"), F.col("avg_oee").alias("oee"),
                      "scrap_rate", "error_seconds")


def overview_chart(metrics: DataFrame, as_of=None, n: int = 10, pool: int = 50) -> DataFrame:
    """The ``n`` newest rows of the recent metrics, oldest first, with OEE as a percentage."""
    recent = recent_metrics(metrics, as_of, pool)
    top = recent.orderBy(F.col("timestamp").desc(), F.col("machine_id").asc()).limit(n)
    return top.select("machine_id", F.col("timestamp").alias("time"), "temperature",
                      (F.col("oee") * 100.0).alias("oee_pct")) \
        .orderBy(F.col("time").asc(), F.col("machine_id").desc())


def data_freshness(metrics: DataFrame, as_of=None) -> DataFrame:
    """Windows that started in the last ten minutes, and whether any did."""
    recent = trailing(metrics, "window_start", "10 MINUTES", as_of)
    n = F.count(F.lit(1)).cast("bigint")
    return recent.agg(n.alias("recent_windows")).select(
        "recent_windows", (F.col("recent_windows") > 0).alias("flowing"))


def threshold_bands(metrics: DataFrame) -> DataFrame:
    """Green, yellow or red per window for temperature, speed, scrap rate (higher worse) and OEE."""
    return metrics.select(
        "machine_id", "window_start",
        band_higher_worse("avg_temperature", 60, 80).alias("temperature_band"),
        band_higher_worse("avg_speed", 1500, 2000).alias("speed_band"),
        band_higher_worse("scrap_rate", 0.05, 0.1).alias("scrap_band"),
        band_higher_better("avg_oee", 0.7, 0.85).alias("oee_band"),
    )


def threshold_breach_summary(bands: DataFrame) -> DataFrame:
    """Per machine: windows, and windows in the red band per measure and for any measure."""
    red = {c: F.coalesce(F.col(f"{c}_band") == "red", F.lit(False))
           for c in ["temperature", "speed", "scrap", "oee"]}
    any_red = red["temperature"] | red["speed"] | red["scrap"] | red["oee"]
    return bands.groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.count_if(red["temperature"]).cast("bigint").alias("red_temperature"),
        F.count_if(red["speed"]).cast("bigint").alias("red_speed"),
        F.count_if(red["scrap"]).cast("bigint").alias("red_scrap"),
        F.count_if(red["oee"]).cast("bigint").alias("red_oee"),
        F.count_if(any_red).cast("bigint").alias("any_red"),
    )


def machine_availability_hourly(metrics: DataFrame) -> DataFrame:
    """Hourly availability per machine, weighted by readings rather than averaged over windows.

    State counts are summed over the hour's windows first, so a window with
    few readings does not weigh as much as a full one.
    """
    hourly = metrics.groupBy("machine_id", F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.sum(F.col("total_readings").cast("bigint")).alias("readings"),
        F.sum(F.col("running_seconds").cast("bigint")).alias("running"),
        F.sum(F.col("idle_seconds").cast("bigint")).alias("idle"),
        F.sum(F.col("maintenance_seconds").cast("bigint")).alias("maintenance"),
        F.sum(F.col("error_seconds").cast("bigint")).alias("error"),
    )
    t = state_total("running", "idle", "maintenance", "error")
    return hourly.select("machine_id", "hour", "windows", "readings",
                         share_pct("running", t).alias("availability_pct"),
                         share_pct("error", t).alias("error_pct"))


def scrap_by_machine_reason(scrap: DataFrame) -> DataFrame:
    """Scrap incidents and units per machine and reason, with the reason's share of the machine's units."""
    per = scrap.groupBy("machine_id", F.col("scrap_reason").alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.sum(F.col("scrap_units").cast("bigint")).alias("scrap_units"),
    )
    machine_totals = per.groupBy("machine_id").agg(F.sum("scrap_units").alias("_machine_units"))
    joined = per.join(machine_totals, "machine_id")
    share = F.when(F.col("_machine_units") != 0,
                   F.col("scrap_units").cast("double") / F.col("_machine_units").cast("double")) \
        .otherwise(F.lit(0.0))
    return joined.select("machine_id", "reason", "incidents", "scrap_units", share.alias("share_of_machine"))


def register_dashboard_views(spark: SparkSession, metrics: DataFrame, scrap: DataFrame,
                             alerts: DataFrame, kpis: DataFrame, as_of=None) -> list[str]:
    """Expose the stored tables and the six dashboard views to SQL by name.

    The stored tables are registered as they are; the views read the repaired
    tables (compacted metrics, de-duplicated scrap events) as of ``as_of``.
    Returns the registered names.
    """
    from plantmetrics.operators.stored import compact_metrics, dedupe_scrap_events

    compacted = compact_metrics(metrics)
    deduped = dedupe_scrap_events(scrap)
    frames = {
        "machine_metrics_5min": metrics,
        "production_scrap": scrap,
        "machine_alerts": alerts,
        "factory_kpis": kpis,
        "current_machine_status": current_machine_status(compacted, as_of, ordered=True),
        "recent_alerts_summary": recent_alerts_summary(alerts, as_of, ordered=True),
        "factory_performance_trends": factory_performance_trends(kpis, as_of, ordered=True),
        "quality_metrics_summary": quality_metrics_summary(deduped, as_of, ordered=True),
        "real_time_scrap_tracking": real_time_scrap_tracking(deduped, compacted, as_of, ordered=True),
        "machine_state_analysis": machine_state_analysis(compacted, as_of, ordered=True),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)
