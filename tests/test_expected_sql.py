"""Each deterministic query equals its expected-result SQL run by DuckDB on the same tables."""

import pytest

from fleetlens.plans import forecast, health, history, kpis, models, rootcause, telemetry
from fleetlens.plans.expected_sql import EXPECTED_SQL
from tests.compare import duck_connection, duck_rows, mismatches, rows_of

QUERIES = {
    "fibre_ingest": telemetry.fibre_ingest,
    "dsl_ingest": telemetry.dsl_ingest,
    "fibre_mean_impute": telemetry.fibre_mean_impute,
    "dsl_mean_impute": telemetry.dsl_mean_impute,
    "fibre_snapshot": telemetry.fibre_snapshot,
    "dsl_snapshot": telemetry.dsl_snapshot,
    "vendor_counts": telemetry.vendor_counts,
    "fibre_telemetry_profile": telemetry.fibre_telemetry_profile,
    "dsl_telemetry_profile": telemetry.dsl_telemetry_profile,
    "fibre_class_distribution": telemetry.fibre_class_distribution,
    "dsl_class_distribution": telemetry.dsl_class_distribution,
    "root_cause_distribution": telemetry.root_cause_distribution,
    "fibre_label_correlations": telemetry.fibre_label_correlations,
    "dsl_label_correlations": telemetry.dsl_label_correlations,
    "fibre_rule_labels": telemetry.fibre_rule_labels,
    "dsl_rule_labels": telemetry.dsl_rule_labels,
    "dsl_line_capacity": telemetry.dsl_line_capacity,
    "dsl_profile_labels": telemetry.dsl_profile_labels,
    "rule_label_agreement": telemetry.rule_label_agreement,
    "fibre_forecast_job": forecast.fibre_forecast_job,
    "dsl_forecast_job": forecast.dsl_forecast_job,
    "fibre_critical_devices": forecast.fibre_critical_devices,
    "dsl_critical_devices": forecast.dsl_critical_devices,
    "forecast_summary": forecast.forecast_summary,
    "fibre_wide_series": forecast.fibre_wide_series,
    "dsl_wide_series": forecast.dsl_wide_series,
    "forecast_lead_time": forecast.forecast_lead_time,
    "health_incidents": history.health_incidents,
    "fleet_health_history": history.fleet_health_history,
    "risk_counts": kpis.risk_counts,
    "urgent_counts": kpis.urgent_counts,
    "mean_slope": kpis.mean_slope,
    "health_state_counts": kpis.health_state_counts,
    "model_kpis": kpis.model_kpis,
    "fleet_kpis": kpis.fleet_kpis,
    "cause_documents": rootcause.cause_documents,
    "run_confusion_cells": models.run_confusion_cells,
    "run_classification_report": models.run_classification_report,
    "run_summary_metrics": models.run_summary_metrics,
    "run_quality_gate": models.run_quality_gate,
    "run_vendor_metrics": models.run_vendor_metrics,
    "champion_promotion": models.champion_promotion,
    "champion_registry": models.champion_registry,
    "current_champions": models.current_champions,
    "source_versions": models.source_versions,
    "retrain_signals": models.retrain_signals,
    "class_weights": health.class_weights,
}


def test_every_expected_sql_has_a_query():
    assert set(EXPECTED_SQL) == set(QUERIES)


def _check(spark, data_dir, name):
    df = QUERIES[name](spark, data_dir)
    cols = df.columns
    got = rows_of(df, cols)
    want = duck_rows(duck_connection(data_dir), EXPECTED_SQL[name], cols)
    bad = mismatches(got, want)
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:2]}"
