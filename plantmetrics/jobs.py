"""Named jobs: each reads the stored tables from a folder and returns one result DataFrame.

A job is ``job(spark, folder, **params)``. Jobs over the dashboard tables take
``as_of`` (or ``start``/``end``); when it is not given, it is the latest time
recorded in the table the job reads, so a job over a historical export asks
"as of the end of the data" rather than "as of the wall clock".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.operators import anomalies, derive, ingest, orders, rollup, scrap, sequences, stored
from plantmetrics.operators.scan import in_order
from plantmetrics.plans import views
from plantmetrics.schemas import READING_COLUMNS, READING_ORDER, RECORD_KEY
from plantmetrics.session import run_dir, use_utc
from plantmetrics.sources import read_table, read_telemetry


# --- inputs -----------------------------------------------------------------

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_telemetry(spark, folder)


def readings(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return ingest.clean_readings(_raw(spark, folder), keep)


def stored_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """These columns of the clean readings, in machine order, written once below ``spark.checkpoint.dir``.

    The per-machine scans read their input more than once; from the written table each
    pass reads only its columns instead of parsing the landed JSON again, and busy
    machines are cut into even buckets.
    """
    kept = readings(spark, folder).select(*RECORD_KEY, "machine_id", "timestamp", *columns)
    return in_order(kept, ["machine_id", *READING_ORDER], run_dir(spark, "readings"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def compacted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return stored.compact_metrics(_table(spark, folder, "metrics_5min"))


def deduped_scrap(spark: SparkSession, folder: str) -> DataFrame:
    return stored.dedupe_scrap_events(_table(spark, folder, "production_scrap"))


def latest_time(df: DataFrame, column: str) -> _dt.datetime | None:
    """The greatest value of a time column: one scalar, computed by Spark."""
    return df.agg(F.max(column)).first()[0]


def _as_of(as_of, spark: SparkSession, folder: str, table: str, column: str):
    if as_of is not None:
        return as_of
    return latest_time(_table(spark, folder, table).select(column), column)


# --- ingest -----------------------------------------------------------------

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_messages(_raw(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_audit(_raw(spark, folder))


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.route_topics(_raw(spark, folder))


def enrich_envelope(spark: SparkSession, folder: str, bridge_id: str = "mqtt-kafka-bridge-01") -> DataFrame:
    # A key repeated inside one message keeps its last value, as JSON readers do.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return ingest.enrich_envelope(_raw(spark, folder), bridge_id)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.dedupe_readings(_raw(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    arrived = readings(spark, folder, keep=["kafka_ts"]).select(*RECORD_KEY, "machine_id", "timestamp", "kafka_ts")
    return ingest.late_readings(in_order(arrived, ["kafka_ts", *RECORD_KEY], run_dir(spark, "arrivals")))


def arrival_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return derive.arrival_delay_by_hour(readings(spark, folder, keep=["kafka_ts"]))


# --- rollups ----------------------------------------------------------------

def machine_metrics_5min(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.machine_metrics(readings(spark, folder))


def machine_metrics_1h(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup over hourly windows straight from readings, so means weigh every reading equally."""
    return rollup.machine_metrics(readings(spark, folder), window="1 hour")


def machine_metrics_5min_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.machine_metrics(readings(spark, folder), deltas=True)


def factory_kpis_5min(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.factory_kpis(readings(spark, folder))


def daily_machine_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored_readings(spark, folder, "state", "oee", "good_units", "scrap_units", "alarm")
    return rollup.daily_machine_summary(sequences.with_error_entries(rows))


def shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.shift_summary(readings(spark, folder))


def hourly_machine_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.hourly_machine_rollup(compacted_metrics(spark, folder))


def location_hourly_oee(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.location_hourly_oee(compacted_metrics(spark, folder))


def compact_metrics_5min(spark: SparkSession, folder: str) -> DataFrame:
    return compacted_metrics(spark, folder)


def backfill_metrics_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Default range: the last six hours of the stored table."""
    if end is None:
        end = latest_time(_table(spark, folder, "metrics_5min").select("window_start"), "window_start")
    if start is None:
        start = end - _dt.timedelta(hours=6) if end is not None else None
    recomputed = rollup.machine_metrics(
        readings(spark, folder).where((F.col("timestamp") >= F.lit(start))
                                      & (F.col("timestamp") < F.lit(end) + F.expr("INTERVAL 5 MINUTES"))))
    return stored.backfill_metrics(compacted_metrics(spark, folder), recomputed, start, end)


def reconcile_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return stored.reconcile_metrics(compacted_metrics(spark, folder), machine_metrics_5min(spark, folder))


# --- per-machine sequences ----------------------------------------------------

def downtime_counters(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.downtime_counters(stored_readings(spark, folder, "state"))


def production_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.production_totals(stored_readings(spark, folder, "good_units", "scrap_units"))


def smoothed_quality(spark: SparkSession, folder: str, initial: float = 1.0) -> DataFrame:
    rows = stored_readings(spark, folder, "state", "alarm", "good_units", "scrap_units")
    return sequences.smoothed_quality(rows, initial)


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.state_transitions(stored_readings(spark, folder, "state"))


def state_chain_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.state_chain_steady_state(stored_readings(spark, folder, "state"))


def error_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.error_episodes(stored_readings(spark, folder, "state"))


def hall_peak_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.hall_peak_downtime(error_episodes(spark, folder), _table(spark, folder, "machine_registry"))


def oee_loss_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return derive.oee_loss_breakdown(_table(spark, folder, "oee_factors"))


def repair_and_failure_times(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.repair_and_failure_times(
        sequences.error_episodes(stored_readings(spark, folder, "state"), keep_number=True))


def shift_handover_report(spark: SparkSession, folder: str, span_seconds: int = 3600) -> DataFrame:
    rows = stored_readings(spark, folder, "shift", "alarm", "good_units", "scrap_units")
    return sequences.shift_handover_report(rows, span_seconds)


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.alarm_episodes(stored_readings(spark, folder, "alarm", "temperature"))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.counter_resets(stored_readings(spark, folder, *sequences.COUNTERS))


def reporting_gaps(spark: SparkSession, folder: str, gap_seconds: float = 60.0) -> DataFrame:
    return sequences.reporting_gaps(stored_readings(spark, folder), gap_seconds)


def gauge_anomalies(spark: SparkSession, folder: str, span_seconds: int = 3600, limit: float = 3.0, min_values: int = 30) -> DataFrame:
    return anomalies.gauge_anomalies(dedupe_readings(spark, folder), span_seconds, limit, min_values)


def production_order_report(spark: SparkSession, folder: str) -> DataFrame:
    made = dedupe_readings(spark, folder).where("job_id IS NOT NULL").select(
        *RECORD_KEY, "machine_id", "job_id", "timestamp", "order_start_time", "target_units", "good_units", "scrap_units")
    return orders.production_order_report(in_order(made, ["machine_id", "job_id", *READING_ORDER], run_dir(spark, "orders")))


def failure_forecast(spark: SparkSession, folder: str, horizon_seconds: int = 600, cutoff=None, base: str | None = None) -> DataFrame:
    """Chance that each machine enters the error state within the horizon, for all windows from ``cutoff`` on.

    The model is saved to ``<base>/model`` and its error to ``<base>/error``, next to that of a constant forecast. The
    forecast comes from the saved model, as ``forecast.failure_forecast`` would use it later.
    """
    from pyspark.ml import PipelineModel

    from plantmetrics.operators import forecast

    base = base or run_dir(spark, "failure_forecast")
    read = readings(spark, folder).select(*RECORD_KEY, *READING_COLUMNS)
    rows = in_order(read, ["machine_id", *READING_ORDER], f"{base}/readings")
    metrics = rollup.machine_metrics(rows)
    last_seen = rows.groupBy("machine_id").agg(F.max("timestamp").alias("last_reading"))
    forecast.failure_examples(metrics, sequences.error_episodes(rows), last_seen, horizon_seconds).write.parquet(f"{base}/examples")
    examples = spark.read.parquet(f"{base}/examples")
    cutoff = cutoff or forecast.cutoff_of(examples)
    if cutoff is None:
        return forecast.failure_forecast(examples, None, 0.0)
    known = forecast.training_examples(examples, rows, cutoff, horizon_seconds)
    share = known.agg(F.avg(F.col("failed").cast("double"))).first()[0] or 0.0
    model = forecast.fit_forecast(known)
    if model is not None:
        model.save(f"{base}/model")
        model = PipelineModel.load(f"{base}/model")
    result = forecast.failure_forecast(examples.where(F.col("window_start") >= F.lit(cutoff)), model, share)
    forecast.forecast_error(result, share).write.json(f"{base}/error")
    return result


def machine_last_seen(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = _as_of(as_of, spark, folder, "telemetry_raw", "kafka_ts")
    return sequences.machine_last_seen(readings(spark, folder), as_of)


def maintenance_age(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = _as_of(as_of, spark, folder, "telemetry_raw", "kafka_ts")
    return derive.maintenance_age(readings(spark, folder), as_of)


# --- row rules and fleet reports ----------------------------------------------

def condition_quality(spark: SparkSession, folder: str, optimal: float = 1000.0) -> DataFrame:
    return derive.condition_quality(readings(spark, folder), optimal)


def job_progress(spark: SparkSession, folder: str) -> DataFrame:
    return derive.job_progress(readings(spark, folder))


def classify_scrap(spark: SparkSession, folder: str) -> DataFrame:
    return derive.classify_scrap(readings(spark, folder))


def scrap_category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return derive.scrap_category_mismatch(readings(spark, folder))


def scrap_condition_gap(spark: SparkSession, folder: str, optimal: float = 1000.0) -> DataFrame:
    return derive.scrap_condition_gap(readings(spark, folder), optimal)


def operator_performance(spark: SparkSession, folder: str) -> DataFrame:
    return derive.operator_performance(readings(spark, folder))


def firmware_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return derive.firmware_comparison(readings(spark, folder))


def machine_alerts_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    return derive.machine_alerts(readings(spark, folder))


# --- scrap ------------------------------------------------------------------

def scrap_events(spark: SparkSession, folder: str) -> DataFrame:
    return scrap.scrap_events(readings(spark, folder))


def conform_metrics_rows(spark: SparkSession, folder: str) -> DataFrame:
    return scrap.conform_metrics_rows(rollup.machine_metrics(readings(spark, folder)))


def dedupe_scrap_events(spark: SparkSession, folder: str) -> DataFrame:
    return deduped_scrap(spark, folder)


def scrap_event_context(spark: SparkSession, folder: str) -> DataFrame:
    return orders.scrap_event_context(deduped_scrap(spark, folder), readings(spark, folder), run_dir(spark, "scrap-context"))


def scrap_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return scrap.scrap_pareto(deduped_scrap(spark, folder))


def merge_scrap_events(spark: SparkSession, folder: str) -> DataFrame:
    extracted = scrap.scrap_events(readings(spark, folder)).drop(*RECORD_KEY)
    return stored.merge_scrap_events(deduped_scrap(spark, folder), extracted)


def dedupe_machine_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return stored.dedupe_machine_alerts(_table(spark, folder, "machine_alerts"))


def compact_factory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return stored.compact_factory_kpis(_table(spark, folder, "factory_kpis"))


def alert_incidents(spark: SparkSession, folder: str, gap_seconds: float = 600.0) -> DataFrame:
    alerts = (stored.dedupe_machine_alerts(_table(spark, folder, "machine_alerts"))
              .select("machine_id", "alert_type", "timestamp", "id", "alert_level"))
    ordered = in_order(alerts, ["machine_id", "alert_type", "timestamp", "id"], run_dir(spark, "alerts"))
    return sequences.alert_incidents(ordered, gap_seconds)


def alert_frequency(spark: SparkSession, folder: str) -> DataFrame:
    alerts = stored.dedupe_machine_alerts(_table(spark, folder, "machine_alerts"))
    return alerts.groupBy("machine_id", F.to_date("timestamp").alias("day"), "alert_type", "alert_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
    )


# --- dashboard views and panels -------------------------------------------------

def _metrics_as_of(as_of, spark, folder):
    return _as_of(as_of, spark, folder, "metrics_5min", "window_end")


def _scrap_as_of(as_of, spark, folder):
    return _as_of(as_of, spark, folder, "production_scrap", "timestamp")


def current_machine_status(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.current_machine_status(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder))


def machine_health_scores(spark: SparkSession, folder: str) -> DataFrame:
    return views.machine_health_scores(compacted_metrics(spark, folder))


def latest_window_per_machine(spark: SparkSession, folder: str) -> DataFrame:
    return stored.latest_per_machine(compacted_metrics(spark, folder))


def recent_alerts_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = _as_of(as_of, spark, folder, "machine_alerts", "timestamp")
    return views.recent_alerts_summary(_table(spark, folder, "machine_alerts"), as_of)


def factory_performance_trends(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = _as_of(as_of, spark, folder, "factory_kpis", "window_end")
    return views.factory_performance_trends(_table(spark, folder, "factory_kpis"), as_of)


def quality_metrics_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.quality_metrics_summary(deduped_scrap(spark, folder), _scrap_as_of(as_of, spark, folder))


def real_time_scrap_tracking(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.real_time_scrap_tracking(deduped_scrap(spark, folder), compacted_metrics(spark, folder),
                                          _scrap_as_of(as_of, spark, folder))


def machine_state_analysis(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.machine_state_analysis(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder))


def temperature_series(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.temperature_series(compacted_metrics(spark, folder), start, _metrics_as_of(end, spark, folder))


def speed_series(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.speed_series(compacted_metrics(spark, folder), start, _metrics_as_of(end, spark, folder))


def oee_series(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.oee_series(compacted_metrics(spark, folder), start, _metrics_as_of(end, spark, folder))


def alarm_series(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.alarm_series(compacted_metrics(spark, folder), start, _metrics_as_of(end, spark, folder))


def machine_status_overview(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.machine_status_overview(compacted_metrics(spark, folder), start,
                                         _metrics_as_of(end, spark, folder))


def live_production_status(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.live_production_status(compacted_metrics(spark, folder), deduped_scrap(spark, folder), start,
                                        _metrics_as_of(end, spark, folder))


def scrap_rate_trend(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.scrap_rate_trend(deduped_scrap(spark, folder), start, _scrap_as_of(end, spark, folder))


def good_vs_scrap(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return views.good_vs_scrap(deduped_scrap(spark, folder), start, _scrap_as_of(end, spark, folder))


def machine_selector(spark: SparkSession, folder: str) -> DataFrame:
    return views.machine_selector(_table(spark, folder, "metrics_5min"))


def threshold_bands(spark: SparkSession, folder: str) -> DataFrame:
    return views.threshold_bands(compacted_metrics(spark, folder))


def threshold_breach_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.threshold_breach_summary(views.threshold_bands(compacted_metrics(spark, folder)))


def fleet_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.fleet_summary(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder))


def scrap_breakdown(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.scrap_breakdown(deduped_scrap(spark, folder), _scrap_as_of(as_of, spark, folder))


def recent_metrics(spark: SparkSession, folder: str, as_of=None, n: int = 50) -> DataFrame:
    return views.recent_metrics(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder), n)


def overview_chart(spark: SparkSession, folder: str, as_of=None, n: int = 10) -> DataFrame:
    return views.overview_chart(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder), n)


def data_freshness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return views.data_freshness(compacted_metrics(spark, folder), _metrics_as_of(as_of, spark, folder))


def machine_availability_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return views.machine_availability_hourly(compacted_metrics(spark, folder))


def scrap_by_machine_reason(spark: SparkSession, folder: str) -> DataFrame:
    return views.scrap_by_machine_reason(deduped_scrap(spark, folder))


def alarm_rate_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    return derive.alarm_rate_by_temperature_band(readings(spark, folder))


def register_dashboard_views(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Registers the tables and views, then returns the catalogue of registered names."""
    as_of = _metrics_as_of(as_of, spark, folder)
    names = views.register_dashboard_views(
        spark, _table(spark, folder, "metrics_5min"), _table(spark, folder, "production_scrap"),
        _table(spark, folder, "machine_alerts"), _table(spark, folder, "factory_kpis"), as_of)
    counts = [spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(n).alias("name"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- table refresh ----------------------------------------------------------------

def refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored tables from the landed telemetry below the shared folder; rows per table."""
    from plantmetrics.plans.refresh import refresh_tables as refresh

    written = refresh(spark, _raw(spark, folder), run_dir(spark, "refresh_tables"))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name, path in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- streams ------------------------------------------------------------------
# Each stream job runs its query over everything landed so far (trigger
# "available now") with a fresh checkpoint below ``spark.checkpoint.dir`` and
# returns the table the sink maintains.

#: Landed files that a stream takes up at once, so that a backlog becomes many batches of bounded size.
STREAM_FILES_AT_ONCE = 1000


def _stream_readings(spark: SparkSession, folder: str, fields: list[str] = READING_COLUMNS) -> DataFrame:
    from plantmetrics.sources import read_telemetry_stream
    from plantmetrics.streaming.pipelines import clean_stream

    use_utc(spark)
    return clean_stream(read_telemetry_stream(spark, folder, STREAM_FILES_AT_ONCE), fields=fields)


def stream_machine_metrics(spark: SparkSession, folder: str) -> DataFrame:
    from plantmetrics.streaming import pipelines, sinks

    base = run_dir(spark, "stream_machine_metrics")
    query = pipelines.start_machine_metrics_merged(_stream_readings(spark, folder, rollup.METRICS_FIELDS), base, trigger=None)
    query.awaitTermination()
    schema = rollup.machine_metrics(readings(spark, folder)).schema
    return sinks.read_upserted(spark, f"{base}/table", schema, ["machine_id", "window_start"])


def stream_factory_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    from plantmetrics.streaming import pipelines, sinks

    base = run_dir(spark, "stream_factory_kpis_approx")
    query = pipelines.start_factory_kpis_merged(_stream_readings(spark, folder), base, trigger=None)
    query.awaitTermination()
    schema = rollup.factory_kpis(readings(spark, folder)).schema
    return sinks.read_upserted(spark, f"{base}/table", schema, ["window_start"])


def _stream_sequence(spark: SparkSession, folder: str, name: str, kind: str, operator) -> DataFrame:
    from plantmetrics.streaming import pipelines, sinks

    base = run_dir(spark, name)
    query = pipelines.start_sequence(_stream_readings(spark, folder, pipelines.SEQUENCE_FIELDS[kind]), kind, base, name, trigger=None)
    query.awaitTermination()
    # Some operators run on what they are given at once; for the schema alone, that is no row.
    schema = operator(readings(spark, folder).limit(0)).schema
    return sinks.read_upserted(spark, f"{base}/output", schema, RECORD_KEY)


def stream_downtime_counters(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_sequence(spark, folder, "stream_downtime_counters", "downtime_counters",
                            sequences.downtime_counters)


def stream_smoothed_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_sequence(spark, folder, "stream_smoothed_quality", "smoothed_quality",
                            sequences.smoothed_quality)


def run_telemetry_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the rollup and scrap streams from one cleaned stream; returns rows per sink."""
    from plantmetrics.sources import read_telemetry_stream
    from plantmetrics.streaming import pipelines, sinks

    use_utc(spark)
    base = run_dir(spark, "run_telemetry_streams")
    started = pipelines.run_pipeline(spark, read_telemetry_stream(spark, folder, STREAM_FILES_AT_ONCE), base, None, None)
    for query in started.values():
        query.awaitTermination()
    batch = readings(spark, folder)
    metrics_schema = rollup.machine_metrics(batch).schema
    scrap_schema = scrap.scrap_events(batch).schema
    rejects_schema = scrap.scrap_event_rejects(batch).schema
    tables = {
        "machine_metrics_5min": sinks.read_upserted(spark, f"{base}/machine_metrics_5min/table", metrics_schema,
                                                    ["machine_id", "window_start"]),
        "production_scrap": sinks.read_appended(spark, f"{base}/production_scrap", scrap_schema),
        "production_scrap_rejects": sinks.read_appended(spark, f"{base}/production_scrap_rejects",
                                                        rejects_schema),
    }
    counts = [t.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("sink"), "rows")
              for n, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out



def load_dashboard_database(spark: SparkSession, folder: str, url: str | None = None, properties: dict[str, str] | None = None,
                            base: str | None = None) -> DataFrame:
    """Loads the dashboards' metrics and scrap tables from the telemetry stream into a relational database.

    ``url`` and ``properties`` name the database, and ``base`` a folder for checkpoints; running again with the
    same folder takes up only new records. Without ``url`` the tables go to a database in the memory of this
    process, which works in local mode only. Returns what the database then holds per table and machine.
    """
    from plantmetrics.sources import read_telemetry_stream
    from plantmetrics.streaming import database, pipelines

    use_utc(spark)
    base = base or run_dir(spark, "load_dashboard_database")
    if url is None:
        url = f"jdbc:derby:memory:{base.rsplit('/', 1)[-1]};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    keys = {"machine_metrics_5min": pipelines.METRICS_KEY, "production_scrap": RECORD_KEY}
    targets = {table: database.upsert_sink(url, table, key, f"{base}/rejects/{table}", properties) for table, key in keys.items()}
    started = pipelines.run_pipeline(spark, read_telemetry_stream(spark, folder, STREAM_FILES_AT_ONCE), base, None, None,
                                     metrics=targets["machine_metrics_5min"], scrap_events=targets["production_scrap"])
    for query in started.values():
        query.awaitTermination()
    stored = [database.read_stored(spark, url, table, properties).select(
        F.lit(table).alias("table_name"), "machine_id", F.col(time).alias("time"), "good_units", "scrap_units")
        for table, time in (("machine_metrics_5min", "window_start"), ("production_scrap", "timestamp"))]
    return stored[0].union(stored[1]).groupBy("table_name", "machine_id").agg(
        F.count("*").alias("stored_rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.sum("good_units").alias("good_units"), F.sum("scrap_units").alias("scrap_units"))
