"""The table refresh writes every stored table, and its rows match the queries that define them."""

from __future__ import annotations

from plantmetrics import jobs


def test_refresh_tables(spark, sf001):
    out = {r["table"]: r["rows"] for r in jobs.refresh_tables(spark, sf001).collect()}
    assert out["readings"] == jobs.clean_readings(spark, sf001).count()
    assert out["rejected_messages"] == jobs.rejected_messages(spark, sf001).count()
    metrics = jobs.machine_metrics_5min(spark, sf001).count()
    assert out["machine_metrics_5min"] + out["machine_metrics_5min_rejects"] == metrics
    assert out["machine_metrics_5min_rejects"] == jobs.conform_metrics_rows(spark, sf001).count()
    assert out["production_scrap"] == jobs.scrap_events(spark, sf001).count()
    assert out["machine_alerts"] == jobs.machine_alerts_from_readings(spark, sf001).count()
    assert out["factory_kpis"] == jobs.factory_kpis_5min(spark, sf001).count()
