"""Each query against its DuckDB cross-check statement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, data_dir, duck
from plantmetrics import jobs
from plantmetrics.operators import derive_sql, ingest_sql, rollup_sql, scrap_sql, sequences_sql, stored_sql
from plantmetrics.plans import views_sql

CASES = {
    "gauge_anomalies": (jobs.gauge_anomalies, sequences_sql.GAUGE_ANOMALIES_SQL),
    "production_order_report": (jobs.production_order_report, sequences_sql.PRODUCTION_ORDER_REPORT_SQL),
    "scrap_event_context": (jobs.scrap_event_context, sequences_sql.SCRAP_EVENT_CONTEXT_SQL),
    "reconcile_metrics": (jobs.reconcile_metrics, rollup_sql.RECONCILE_METRICS_SQL),
    "clean_readings": (jobs.clean_readings, ingest_sql.CLEAN_READINGS_SQL),
    "rejected_messages": (jobs.rejected_messages, ingest_sql.REJECTED_MESSAGES_SQL),
    "ingest_audit": (jobs.ingest_audit, ingest_sql.INGEST_AUDIT_SQL),
    "route_topics": (jobs.route_topics, ingest_sql.ROUTE_TOPICS_SQL),
    "dedupe_readings": (jobs.dedupe_readings, ingest_sql.DEDUPE_READINGS_SQL),
    "late_readings": (jobs.late_readings, ingest_sql.LATE_READINGS_SQL),
    "arrival_delay_by_hour": (jobs.arrival_delay_by_hour, ingest_sql.ARRIVAL_DELAY_BY_HOUR_SQL),
    "machine_metrics_5min": (jobs.machine_metrics_5min, rollup_sql.MACHINE_METRICS_5MIN_SQL),
    "machine_metrics_5min_deltas": (jobs.machine_metrics_5min_deltas, rollup_sql.MACHINE_METRICS_5MIN_DELTAS_SQL),
    "machine_metrics_1h": (jobs.machine_metrics_1h, rollup_sql.MACHINE_METRICS_1H_SQL),
    "factory_kpis_5min": (jobs.factory_kpis_5min, rollup_sql.FACTORY_KPIS_5MIN_SQL),
    "daily_machine_summary": (jobs.daily_machine_summary, rollup_sql.DAILY_MACHINE_SUMMARY_SQL),
    "shift_summary": (jobs.shift_summary, rollup_sql.SHIFT_SUMMARY_SQL),
    "hourly_machine_rollup": (jobs.hourly_machine_rollup, rollup_sql.HOURLY_MACHINE_ROLLUP_SQL),
    "location_hourly_oee": (jobs.location_hourly_oee, rollup_sql.LOCATION_HOURLY_OEE_SQL),
    "conform_metrics_rows": (jobs.conform_metrics_rows, rollup_sql.CONFORM_METRICS_ROWS_SQL),
    "backfill_metrics_range": (jobs.backfill_metrics_range, rollup_sql.BACKFILL_METRICS_RANGE_SQL),
    "compact_metrics_5min": (jobs.compact_metrics_5min, stored_sql.COMPACT_METRICS_5MIN_SQL),
    "compact_factory_kpis": (jobs.compact_factory_kpis, stored_sql.COMPACT_FACTORY_KPIS_SQL),
    "dedupe_scrap_events": (jobs.dedupe_scrap_events, stored_sql.DEDUPE_SCRAP_EVENTS_SQL),
    "dedupe_machine_alerts": (jobs.dedupe_machine_alerts, stored_sql.DEDUPE_MACHINE_ALERTS_SQL),
    "latest_window_per_machine": (jobs.latest_window_per_machine, stored_sql.LATEST_WINDOW_PER_MACHINE_SQL),
    "alert_frequency": (jobs.alert_frequency, stored_sql.ALERT_FREQUENCY_SQL),
    "alert_incidents": (jobs.alert_incidents, sequences_sql.ALERT_INCIDENTS_SQL),
    "shift_handover_report": (jobs.shift_handover_report, sequences_sql.SHIFT_HANDOVER_REPORT_SQL),
    "downtime_counters": (jobs.downtime_counters, sequences_sql.DOWNTIME_COUNTERS_SQL),
    "production_totals": (jobs.production_totals, sequences_sql.PRODUCTION_TOTALS_SQL),
    "smoothed_quality": (jobs.smoothed_quality, sequences_sql.SMOOTHED_QUALITY_SQL),
    "state_transitions": (jobs.state_transitions, sequences_sql.STATE_TRANSITIONS_SQL),
    "state_chain_steady_state": (jobs.state_chain_steady_state, sequences_sql.STATE_CHAIN_STEADY_STATE_SQL),
    "error_episodes": (jobs.error_episodes, sequences_sql.ERROR_EPISODES_SQL),
    "repair_and_failure_times": (jobs.repair_and_failure_times, sequences_sql.REPAIR_AND_FAILURE_TIMES_SQL),
    "hall_peak_downtime": (jobs.hall_peak_downtime, sequences_sql.HALL_PEAK_DOWNTIME_SQL),
    "oee_loss_breakdown": (jobs.oee_loss_breakdown, derive_sql.OEE_LOSS_BREAKDOWN_SQL),
    "alarm_episodes": (jobs.alarm_episodes, sequences_sql.ALARM_EPISODES_SQL),
    "counter_resets": (jobs.counter_resets, sequences_sql.COUNTER_RESETS_SQL),
    "reporting_gaps": (jobs.reporting_gaps, sequences_sql.REPORTING_GAPS_SQL),
    "machine_last_seen": (jobs.machine_last_seen, sequences_sql.MACHINE_LAST_SEEN_SQL),
    "maintenance_age": (jobs.maintenance_age, sequences_sql.MAINTENANCE_AGE_SQL),
    "classify_scrap": (jobs.classify_scrap, derive_sql.CLASSIFY_SCRAP_SQL),
    "scrap_category_mismatch": (jobs.scrap_category_mismatch, derive_sql.SCRAP_CATEGORY_MISMATCH_SQL),
    "condition_quality": (jobs.condition_quality, derive_sql.CONDITION_QUALITY_SQL),
    "job_progress": (jobs.job_progress, derive_sql.JOB_PROGRESS_SQL),
    "scrap_condition_gap": (jobs.scrap_condition_gap, derive_sql.SCRAP_CONDITION_GAP_SQL),
    "operator_performance": (jobs.operator_performance, derive_sql.OPERATOR_PERFORMANCE_SQL),
    "firmware_comparison": (jobs.firmware_comparison, derive_sql.FIRMWARE_COMPARISON_SQL),
    "scrap_events": (jobs.scrap_events, scrap_sql.SCRAP_EVENTS_SQL),
    "scrap_pareto": (jobs.scrap_pareto, scrap_sql.SCRAP_PARETO_SQL),
    "merge_scrap_events": (jobs.merge_scrap_events, scrap_sql.MERGE_SCRAP_EVENTS_SQL),
    "current_machine_status": (jobs.current_machine_status, views_sql.CURRENT_MACHINE_STATUS_SQL),
    "machine_health_scores": (jobs.machine_health_scores, views_sql.MACHINE_HEALTH_SCORES_SQL),
    "machine_state_analysis": (jobs.machine_state_analysis, views_sql.MACHINE_STATE_ANALYSIS_SQL),
    "recent_alerts_summary": (jobs.recent_alerts_summary, views_sql.RECENT_ALERTS_SUMMARY_SQL),
    "factory_performance_trends": (jobs.factory_performance_trends, views_sql.FACTORY_PERFORMANCE_TRENDS_SQL),
    "quality_metrics_summary": (jobs.quality_metrics_summary, views_sql.QUALITY_METRICS_SUMMARY_SQL),
    "real_time_scrap_tracking": (jobs.real_time_scrap_tracking, views_sql.REAL_TIME_SCRAP_TRACKING_SQL),
    "temperature_series": (jobs.temperature_series, views_sql.TEMPERATURE_SERIES_SQL),
    "speed_series": (jobs.speed_series, views_sql.SPEED_SERIES_SQL),
    "oee_series": (jobs.oee_series, views_sql.OEE_SERIES_SQL),
    "alarm_series": (jobs.alarm_series, views_sql.ALARM_SERIES_SQL),
    "machine_status_overview": (jobs.machine_status_overview, views_sql.MACHINE_STATUS_OVERVIEW_SQL),
    "live_production_status": (jobs.live_production_status, views_sql.LIVE_PRODUCTION_STATUS_SQL),
    "scrap_rate_trend": (jobs.scrap_rate_trend, views_sql.SCRAP_RATE_TREND_SQL),
    "good_vs_scrap": (jobs.good_vs_scrap, views_sql.GOOD_VS_SCRAP_SQL),
    "machine_selector": (jobs.machine_selector, views_sql.MACHINE_SELECTOR_SQL),
    "threshold_bands": (jobs.threshold_bands, views_sql.THRESHOLD_BANDS_SQL),
    "threshold_breach_summary": (jobs.threshold_breach_summary, views_sql.THRESHOLD_BREACH_SUMMARY_SQL),
    "fleet_summary": (jobs.fleet_summary, views_sql.FLEET_SUMMARY_SQL),
    "scrap_breakdown": (jobs.scrap_breakdown, views_sql.SCRAP_BREAKDOWN_SQL),
    "recent_metrics": (jobs.recent_metrics, views_sql.RECENT_METRICS_SQL),
    "overview_chart": (jobs.overview_chart, views_sql.OVERVIEW_CHART_SQL),
    "data_freshness": (jobs.data_freshness, views_sql.DATA_FRESHNESS_SQL),
    "machine_availability_hourly": (jobs.machine_availability_hourly, views_sql.MACHINE_AVAILABILITY_HOURLY_SQL),
    "scrap_by_machine_reason": (jobs.scrap_by_machine_reason, views_sql.SCRAP_BY_MACHINE_REASON_SQL),
    "alarm_rate_by_temperature_band": (jobs.alarm_rate_by_temperature_band,
                                       derive_sql.ALARM_RATE_BY_TEMPERATURE_BAND_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder_name):
    folder = data_dir(folder_name)
    job, sql = CASES[name]
    con = duck(folder)
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_alerts_match_duckdb_apart_from_wording(spark, folder_name):
    """The alert message's wording is free, so the rows are compared without it."""
    folder = data_dir(folder_name)
    alerts = jobs.machine_alerts_from_readings(spark, folder)
    assert alerts.where("alert_message IS NULL OR alert_message = ''").count() == 0
    assert_same(alerts.drop("alert_message"), duck(folder), derive_sql.MACHINE_ALERTS_FROM_READINGS_SQL)
