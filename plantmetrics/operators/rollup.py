"""Event-time rollups of readings: per machine and five-minute window, per fleet, per day.

Every rollup is one ``groupBy().agg()``: Spark combines partial aggregates map-side
before the shuffle, so a machine that sends a third of all readings still ships
one partial row per task and window, not its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.functions import (
    availability_pct,
    count_when,
    state_count_columns,
    unit_scrap_rate,
)
from plantmetrics.schemas import METRICS_COLUMNS
from plantmetrics.schemas import STATES as STATE_NAMES

# Context taken from a window's first reading, and running totals from its last.
FIRST_CONTEXT = [
    "operator_name", "shift", "location", "firmware_version", "job_id", "job_progress",
    "target_units", "produced_units", "order_start_time", "elapsed_time_sec",
]
LAST_TOTALS = {"good_units": "total_good_units", "scrap_units": "total_scrap_units"}

#: The fields of a reading that the rollup per machine reads.
METRICS_FIELDS = ["machine_id", "timestamp", "temperature", "speed", "oee", "quality_score", "state", "alarm", "good_units",
                  "scrap_units", "error_count", "downtime_incidents", *FIRST_CONTEXT, *LAST_TOTALS.values()]


def _reading_order():
    return F.struct("timestamp", "kafka_partition", "kafka_offset")


def machine_metrics(readings: DataFrame, window: str = "5 minutes", deltas: bool = False,
                    seconds_per_reading: int = 1) -> DataFrame:
    """One row of 33 aggregates per machine and epoch-aligned, half-open event-time window.

    First and last follow the reading order (timestamp, partition, offset), so
    the result does not depend on arrival order. With ``deltas`` the window gets
    a true production count (``production_delta``) and a scrap rate over it;
    otherwise ``scrap_rate`` is the last lifetime scrap total over the first
    job-relative produced count. ``seconds_per_reading`` scales the state counts.
    """
    order = _reading_order()
    first = F.min_by(F.struct(*FIRST_CONTEXT), order).alias("_first")
    last = F.max_by(F.struct(*LAST_TOTALS.values()), order).alias("_last")
    aggs = [
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("oee").alias("avg_oee"),
        F.min("oee").alias("min_oee"),
        count_when(F.col("alarm")).alias("alarm_count"),
        *state_count_columns("state"),
        F.count(F.lit(1)).alias("total_readings"),
        first,
        last,
        F.avg("quality_score").alias("avg_quality_score"),
        F.sum("error_count").alias("defect_count"),
        F.sum("downtime_incidents").alias("downtime_incidents"),
        F.sum(F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint")).alias("_good_sum"),
        F.sum(F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")).alias("_scrap_sum"),
    ]
    grouped = readings.groupBy(F.window("timestamp", window).alias("w"), "machine_id").agg(*aggs)
    scale = int(seconds_per_reading)
    state_cols = ["running_seconds", "maintenance_seconds", "idle_seconds", "error_seconds"]
    if deltas:
        delta = (F.col("_good_sum") + F.col("_scrap_sum"))
        production_delta = delta.cast("int")
        scrap_rate = F.when(delta > 0, F.col("_scrap_sum").cast("double") / delta.cast("double")) \
            .otherwise(F.lit(0.0))
    else:
        production_delta = F.lit(0).cast("int")
        produced = F.col("_first.produced_units")
        scrap_rate = F.when(produced > 0,
                            F.col("_last.total_scrap_units").cast("double") / produced.cast("double")) \
            .otherwise(F.lit(0.0))
    cols = {
        "machine_id": F.col("machine_id"),
        "window_start": F.col("w.start"),
        "window_end": F.col("w.end"),
        "production_delta": production_delta,
        "alarm_count": F.col("alarm_count").cast("bigint"),
        "total_readings": F.col("total_readings").cast("bigint"),
        "good_units": F.col("_last.total_good_units"),
        "scrap_units": F.col("_last.total_scrap_units"),
        "scrap_rate": scrap_rate,
        "defect_count": F.col("defect_count").cast("bigint"),
        "downtime_incidents": F.col("downtime_incidents").cast("bigint"),
    }
    for c in state_cols:
        cols[c] = (F.col(c) * F.lit(scale)).cast("bigint")
    for c in FIRST_CONTEXT:
        cols[c] = F.col(f"_first.{c}")
    return grouped.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in METRICS_COLUMNS])


# Mergeable partial state of the five-minute rollup: sums and counts instead of means, and the
# first/last reading's context together with its order key, so partials of the same window
# computed from different batches of readings merge into the rollup of all of them.
_GAUGES = {"temperature": ("t", ["sum", "cnt", "max", "min"]), "speed": ("s", ["sum", "cnt", "max"]),
           "oee": ("o", ["sum", "cnt", "min"]), "quality_score": ("q", ["sum", "cnt"])}
_COUNTS = ["alarm_count", "running_seconds", "maintenance_seconds", "idle_seconds", "error_seconds",
           "total_readings"]


def metrics_partials(readings: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per machine and window, the mergeable partial state of the rollup of ``readings``."""
    order = _reading_order()
    aggs = []
    for col, (p, parts) in _GAUGES.items():
        fns = {"sum": F.sum(col), "cnt": F.count(col), "max": F.max(col), "min": F.min(col)}
        aggs += [fns[k].alias(f"_{p}_{k}") for k in parts]
    aggs += [count_when(F.col("alarm")).alias("alarm_count"), *state_count_columns("state"),
             F.count(F.lit(1)).alias("total_readings"),
             F.min(order).alias("_first_key"), F.min_by(F.struct(*FIRST_CONTEXT), order).alias("_first"),
             F.max(order).alias("_last_key"), F.max_by(F.struct(*LAST_TOTALS.values()), order).alias("_last"),
             F.sum("error_count").alias("_defects"), F.sum("downtime_incidents").alias("_downtime"),
             F.sum(F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint")).alias("_good_sum"),
             F.sum(F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")).alias("_scrap_sum")]
    grouped = readings.groupBy(F.window("timestamp", window).alias("w"), "machine_id").agg(*aggs)
    return grouped.select("machine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in ("w", "machine_id")])


def merge_metrics_partials(partials: DataFrame) -> DataFrame:
    """Merge partial states of the same (machine_id, window_start) into one."""
    aggs = [F.max("window_end").alias("window_end")]
    for _, (p, parts) in _GAUGES.items():
        fns = {"sum": F.sum, "cnt": F.sum, "max": F.max, "min": F.min}
        aggs += [fns[k](f"_{p}_{k}").alias(f"_{p}_{k}") for k in parts]
    aggs += [F.sum(c).alias(c) for c in _COUNTS]
    aggs += [F.min("_first_key").alias("_first_key"), F.min_by("_first", "_first_key").alias("_first"),
             F.max("_last_key").alias("_last_key"), F.max_by("_last", "_last_key").alias("_last"),
             F.sum("_defects").alias("_defects"), F.sum("_downtime").alias("_downtime"),
             F.sum("_good_sum").alias("_good_sum"), F.sum("_scrap_sum").alias("_scrap_sum")]
    merged = partials.groupBy("machine_id", "window_start").agg(*aggs)
    return merged.select(*partials.columns)


def finish_metrics_partials(partials: DataFrame) -> DataFrame:
    """The 33 rollup columns from merged partial states (same values as ``machine_metrics``)."""
    def mean(p):
        return F.when(F.col(f"_{p}_cnt") > 0, F.col(f"_{p}_sum") / F.col(f"_{p}_cnt"))

    produced = F.col("_first.produced_units")
    cols = {
        "avg_temperature": mean("t"), "max_temperature": F.col("_t_max"), "min_temperature": F.col("_t_min"),
        "avg_speed": mean("s"), "max_speed": F.col("_s_max"), "avg_oee": mean("o"), "min_oee": F.col("_o_min"),
        "avg_quality_score": mean("q"), "production_delta": F.lit(0).cast("int"),
        "good_units": F.col("_last.total_good_units"), "scrap_units": F.col("_last.total_scrap_units"),
        "scrap_rate": F.when(produced > 0, F.col("_last.total_scrap_units").cast("double")
                             / produced.cast("double")).otherwise(F.lit(0.0)),
        "defect_count": F.col("_defects").cast("bigint"), "downtime_incidents": F.col("_downtime").cast("bigint"),
    }
    cols.update({c: F.col(c).cast("bigint") for c in _COUNTS})
    cols.update({c: F.col(f"_first.{c}") for c in FIRST_CONTEXT})
    return partials.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in METRICS_COLUMNS])


def kpi_partials(readings: DataFrame, window: str = "5 minutes", lg_config_k: int = 12) -> DataFrame:
    """Per fleet window, mergeable KPI state: an HLL sketch of machines, sums and counts."""
    good = F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint")
    scrap_units = F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")
    grouped = readings.groupBy(F.window("timestamp", window).alias("w")).agg(
        F.hll_sketch_agg("machine_id", lg_config_k).alias("_machines"),
        F.sum("temperature").alias("_t_sum"), F.count("temperature").alias("_t_cnt"),
        F.sum("speed").alias("_s_sum"), F.count("speed").alias("_s_cnt"),
        F.sum("oee").alias("_o_sum"), F.count("oee").alias("_o_cnt"),
        count_when(F.col("alarm")).alias("_alarms"),
        count_when(F.col("state") == "RUNNING").alias("_running"),
        count_when(F.col("state").isin(*STATE_NAMES)).alias("_known"),
        F.sum(good).alias("_good"), F.sum(scrap_units).alias("_scrap"),
    )
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in grouped.columns if c != "w"])


def merge_kpi_partials(partials: DataFrame) -> DataFrame:
    sums = ["_t_sum", "_t_cnt", "_s_sum", "_s_cnt", "_o_sum", "_o_cnt", "_alarms", "_running", "_known",
            "_good", "_scrap"]
    merged = partials.groupBy("window_start").agg(
        F.max("window_end").alias("window_end"), F.hll_union_agg("_machines", True).alias("_machines"),
        *[F.sum(c).alias(c) for c in sums])
    return merged.select(*partials.columns)


def finish_kpi_partials(partials: DataFrame, scope: str = "factory_overall") -> DataFrame:
    """KPI rows from merged state; active machines is the sketch's estimate."""
    from plantmetrics.functions import round_half_away

    def mean(p):
        return F.when(F.col(f"_{p}_cnt") > 0, F.col(f"_{p}_sum") / F.col(f"_{p}_cnt"))

    availability = round_half_away(
        F.col("_running").cast("double") / F.greatest(F.col("_known"), F.lit(1)).cast("double") * 100.0, 2)
    return partials.select(
        F.lit(scope).alias("scope"), "window_start", "window_end",
        F.hll_sketch_estimate("_machines").cast("bigint").alias("active_machines"),
        mean("t").alias("avg_temperature_all"), mean("s").alias("avg_speed_all"), mean("o").alias("avg_oee_all"),
        F.col("_alarms").cast("bigint").alias("total_alarms"), availability.alias("availability_percentage"),
        (F.col("_good") + F.col("_scrap")).cast("bigint").alias("total_production_estimate"))


def factory_kpis(readings: DataFrame, window: str = "5 minutes", scope: str = "factory_overall",
                 approx_machines: bool = False, rsd: float = 0.02) -> DataFrame:
    """Fleet-wide KPIs per event-time window, in the shape of the factory KPI table.

    ``approx_machines`` counts active machines with HyperLogLog++ (relative
    standard deviation ``rsd``) so a stream keeps bounded state for any fleet size.
    """
    machines = (F.approx_count_distinct("machine_id", rsd) if approx_machines
                else F.count_distinct("machine_id"))
    production = (F.sum(F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint"))
                  + F.sum(F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")))
    grouped = readings.groupBy(F.window("timestamp", window).alias("w")).agg(
        machines.alias("active_machines"),
        F.avg("temperature").alias("avg_temperature_all"),
        F.avg("speed").alias("avg_speed_all"),
        F.avg("oee").alias("avg_oee_all"),
        count_when(F.col("alarm")).alias("total_alarms"),
        availability_pct("state").alias("availability_percentage"),
        production.alias("total_production_estimate"),
    )
    return grouped.select(
        F.lit(scope).alias("scope"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("active_machines").cast("bigint"),
        "avg_temperature_all", "avg_speed_all", "avg_oee_all",
        F.col("total_alarms").cast("bigint"),
        "availability_percentage",
        F.col("total_production_estimate").cast("bigint"),
    )


def _production_columns() -> list:
    good = F.coalesce(F.sum(F.col("good_units").cast("bigint")), F.lit(0)).cast("bigint")
    scrap = F.coalesce(F.sum(F.col("scrap_units").cast("bigint")), F.lit(0)).cast("bigint")
    return [good.alias("good_units"), scrap.alias("scrap_units")]


def daily_machine_summary(readings_with_entries: DataFrame) -> DataFrame:
    """Daily production, availability and quality per machine.

    Input readings carry ``entered_error`` (see ``sequences.with_error_entries``),
    since an entry into ERROR depends on the machine's previous reading, which may
    lie on the day before.
    """
    grouped = readings_with_entries.groupBy(
        "machine_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        availability_pct("state").alias("availability_pct"),
        F.avg("oee").alias("avg_oee"),
        *_production_columns(),
        count_when(F.col("alarm")).alias("alarm_count"),
        count_when(F.col("entered_error")).alias("error_entries"),
    )
    return grouped.select(
        "machine_id", "day", F.col("readings").cast("bigint"), "availability_pct", "avg_oee",
        "good_units", "scrap_units",
        unit_scrap_rate(F.col("good_units"), F.col("scrap_units")).alias("scrap_rate"),
        F.col("alarm_count").cast("bigint"), F.col("error_entries").cast("bigint"),
    )


def shift_summary(readings: DataFrame) -> DataFrame:
    """Production and quality per UTC day and reported shift (NULL shift is its own group)."""
    grouped = readings.groupBy(F.to_date("timestamp").alias("day"), "shift").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("machine_id").alias("machines"),
        *_production_columns(),
        F.avg("oee").alias("avg_oee"),
        count_when(F.col("alarm")).alias("alarm_count"),
    )
    return grouped.select(
        "day", "shift", F.col("readings").cast("bigint"), F.col("machines").cast("bigint"),
        "good_units", "scrap_units",
        unit_scrap_rate(F.col("good_units"), F.col("scrap_units")).alias("scrap_rate"),
        "avg_oee", F.col("alarm_count").cast("bigint"),
    )


def rebucket(df: DataFrame, time_col: str, unit: str, keys: list[str], aggs: list) -> DataFrame:
    """Re-aggregate rows by ``unit`` ("hour", "minute", "day") of ``time_col`` and ``keys``.

    Means over already-aggregated rows are unweighted, as the dashboards compute them.
    """
    return df.groupBy(F.date_trunc(unit, time_col).alias(unit), *keys).agg(*aggs)


def hourly_machine_rollup(metrics: DataFrame) -> DataFrame:
    """Re-aggregate compacted five-minute windows into hourly rows per machine (unweighted means)."""
    sums = ["alarm_count", "total_readings", "running_seconds", "idle_seconds",
            "maintenance_seconds", "error_seconds"]
    return metrics.groupBy("machine_id", F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.avg("avg_speed").alias("avg_speed"),
        F.avg("avg_oee").alias("avg_oee"),
        F.avg("avg_quality_score").alias("avg_quality_score"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_oee").alias("min_oee"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in sums],
    )


def location_hourly_oee(metrics: DataFrame) -> DataFrame:
    """Hourly mean OEE and alarms per production location from compacted windows."""
    return metrics.groupBy("location", F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count_distinct("machine_id").cast("bigint").alias("machines"),
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.avg("avg_oee").alias("avg_oee"),
        F.sum(F.col("alarm_count").cast("bigint")).alias("alarm_count"),
    )

