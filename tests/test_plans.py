"""Physical-plan properties: rules stay in the JVM, shuffles are shared, aggregates are partial."""

import pytest

from fleetlens.plans import forecast, kpis, models, telemetry
from fleetlens.plans.common import family_snapshot
from fleetlens.spec import FIBRE

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: forecast.fibre_forecast(s, d),
    lambda s, d: family_snapshot(s, d, FIBRE),
    lambda s, d: kpis.risk_counts(s, d),
    lambda s, d: models.run_summary_metrics(s, d),
    lambda s, d: telemetry.dsl_profile_labels(s, d),
])
def test_rule_queries_have_no_python_stage(spark, small_dir, build):
    plan = _final_plan(build(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_forecast_counts_devices_once(spark, small_dir):
    plan = _final_plan(forecast.fibre_forecast(spark, small_dir))
    assert "ReusedExchange" in plan


def test_snapshot_aggregates_before_the_shuffle(spark, small_dir):
    df = family_snapshot(spark, small_dir, FIBRE)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    exchange = text.index("Exchange hashpartitioning(device_id")
    assert "SortAggregate" in text[exchange:] or "HashAggregate" in text[exchange:]
    assert text.count("Aggregate") >= 2


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = forecast.fibre_forecast(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp)" in plan
    assert "supply_voltage_v" not in plan.split("ReadSchema:")[1].split("\n")[0]
