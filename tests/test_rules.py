"""Boundary tables and known answers of the forecast, decision and matrix rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.operators import evaluation, series
from fleetlens.operators.prepare import parse_telemetry
from fleetlens.spec import DSL, FIBRE


def _one(spark, exprs, schema, rows):
    return spark.createDataFrame(rows, schema).select(*exprs).collect()


def test_steps_to_threshold(spark):
    rows = _one(
        spark,
        [rules.steps_to_threshold(F.col("last"), F.col("slope"), -28.0).alias("fibre"),
         rules.steps_to_threshold(F.col("last2"), F.col("slope"), 6.0).alias("dsl")],
        "last double, last2 double, slope double",
        [(-25.0, 9.0, -0.5), (-25.0, 9.0, 0.0), (-25.0, 9.0, None), (-30.0, 5.0, -0.5)],
    )
    assert [(r.fibre, r.dsl) for r in rows] == [(6.0, 6.0), (None, None), (None, None), (-4.0, -2.0)]


@pytest.mark.parametrize(
    "slope,steps,level",
    [(-0.1, 2.0, "critique"), (-0.1, 7.0, "eleve"), (-0.1, 30.0, "modere"), (-0.1, 60.0, "faible"),
     (-0.1, -3.0, "critique"), (0.0, None, "stable"), (None, None, "faible"), (-0.1, 7.01, "modere")],
)
def test_forecast_risk(spark, slope, steps, level):
    r = _one(spark, [rules.forecast_risk(F.col("s"), F.col("k")).alias("x")], "s double, k double", [(slope, steps)])
    assert r[0].x == level


def test_trend_labels(spark):
    slopes = [2.0, 0.45, -0.02, -0.11, -0.95, -40.0, 0.5, -0.1, -1.0, None]
    rows = _one(spark, [rules.trend_label(F.col("s")).alias("t")], "s double", [(s,) for s in slopes])
    assert [r.t for r in rows] == [
        "amélioration rapide", "amélioration légère", "stable", "dégradation légère", "dégradation modérée",
        "dégradation rapide", "amélioration rapide", "stable", "dégradation modérée", "dégradation rapide",
    ]


def test_health_metrics_and_decisions(spark):
    probs = [(0.0, 1.0, 0.0), (0.0, 0.1, 0.9), (0.1, 0.8, 0.1), (0.8, 0.0, 0.2), (0.1, 0.1, 0.8)]
    df = spark.createDataFrame(probs, "o double, d double, c double")
    hm = rules.health_metrics(F.col("o"), F.col("d"), F.col("c"))
    rows = df.select(
        hm["confidence"].alias("conf"), hm["health"].alias("health"), hm["risk_score"].alias("risk"),
        rules.risk_level(hm["risk_score"]).alias("level"), rules.recommended_action(F.col("d"), F.col("c")).alias("action"),
        rules.priority_level(hm["risk_score"]).alias("prio"), rules.auto_ticket(F.col("c"), hm["confidence"]).alias("ticket"),
    ).collect()
    assert (rows[0].health, rows[0].risk, rows[0].level, rows[0].action) == (0.5, 0.5, "medium", "monitor")
    assert (rows[1].action, rows[1].prio, rows[1].ticket, rows[1].level) == ("dispatch_technician", 1, True, "high")
    assert (rows[2].action, rows[2].conf) == ("monitor", 0.8)
    assert (rows[3].action, rows[3].level, rows[3].prio) == ("no_action", "low", 3)
    assert (rows[4].action, rows[4].ticket) == ("dispatch_technician", False)


def _runs(spark, matrices):
    rows = [(i, "d", "fibre", "v", dt.datetime(2026, 3, 1) + dt.timedelta(hours=i), 100, 7, train, test, None)
            for i, (train, test) in enumerate(matrices)]
    from fleetlens.sources.schemas import EVALUATION_RUNS
    return spark.createDataFrame(rows, EVALUATION_RUNS)


def test_shipped_matrices_give_shipped_scores(spark):
    fibre = [[60, 1, 0], [2, 47, 0], [0, 0, 10]]
    dsl = [[29, 4, 0], [3, 8, 3], [0, 0, 13]]
    dsl_train = [[140, 8, 0], [6, 56, 2], [0, 0, 28]]
    s = {r.run_id: r for r in evaluation.summary_metrics(_runs(spark, [(fibre, fibre), (dsl_train, dsl)])).collect()}
    assert s[0].accuracy == pytest.approx(0.975)
    assert s[0].f1_macro == pytest.approx(0.98156064, abs=1e-8)
    assert s[1].accuracy == pytest.approx(0.83333333, abs=1e-8)
    assert s[1].f1_macro == pytest.approx(0.80141468, abs=1e-8)


def test_gap_boundary_and_gate(spark):
    # 224 of 240 right on train, 50 of 60 on test: the gap is 0.09999999999999998, hence good.
    train = [[100, 6, 0], [5, 70, 5], [0, 0, 54]]
    test = [[25, 3, 0], [3, 12, 1], [0, 3, 13]]
    g = evaluation.quality_gate(_runs(spark, [(train, test), (None, test)])).orderBy("run_id").collect()
    assert g[0].gap == pytest.approx(224 / 240 - 50 / 60) and g[0].gap < 0.1
    assert g[0].status == "good" and g[0].gate_passed
    assert g[1].gap is None and g[1].status is None and not g[1].gate_passed


def test_missing_class_gives_zero_scores(spark):
    m = [[10, 0, 0], [0, 0, 0], [0, 0, 5]]
    rep = {r["class"]: r for r in evaluation.classification_report(_runs(spark, [(m, m)])).collect()}
    assert rep[1].precision == 0.0 and rep[1].recall == 0.0 and rep[1].f1 == 0.0 and rep[1].support == 0
    s = evaluation.summary_metrics(_runs(spark, [(m, m)])).first()
    assert s.f1_macro == pytest.approx(1.0)


def _series_rows(device, values, start=dt.datetime(2026, 3, 1)):
    """Made-up daily fibre readings for the test, one per value."""
    return [(device, "X", start + dt.timedelta(days=i), start + dt.timedelta(days=i, minutes=1),
             "40", v, "9000", "3.3", 1, "OPTICAL_AGING", "HUAWEI", "Valmorin") for i, v in enumerate(values)]


def test_forecast_of_linear_series(spark):
    from fleetlens.sources.schemas import FIBRE_RAW
    rows = _series_rows("A", [str(-20 - 0.5 * t) for t in range(1, 11)])
    rows += _series_rows("NINE", ["-20"] * 9) + _series_rows("ELEVEN", ["-20"] * 11)
    rows += _series_rows("GAP", ["-20"] * 9 + ["N/A"])
    fc = {r.device_id: r for r in series.forecast(parse_telemetry(spark.createDataFrame(rows, FIBRE_RAW), FIBRE, True), FIBRE).collect()}
    assert set(fc) == {"A", "GAP"}
    a = fc["A"]
    assert a.slope == pytest.approx(-0.5) and a.steps_to_threshold == 6.0
    assert a.risk_level == "eleve" and a.trend == "dégradation légère"
    assert fc["GAP"].slope is None and fc["GAP"].risk_level == "faible" and fc["GAP"].trend == "dégradation rapide"


def test_dsl_forecast_of_linear_series(spark):
    from fleetlens.sources.schemas import DSL_RAW
    start = dt.datetime(2026, 3, 1)
    rows = [("IGD_1", start + dt.timedelta(days=t), start + dt.timedelta(days=t, minutes=1), "10000", "16000", "900", "1000",
             f"{15 - 0.3 * t:.2f}", "12", "30", "31", "100", 0, "NORMAL", "Lorvane") for t in range(1, 11)]
    fc = series.forecast(parse_telemetry(spark.createDataFrame(rows, DSL_RAW), DSL, True), DSL).first()
    assert fc.slope == pytest.approx(-0.3) and fc.steps_to_threshold == 20.0 and fc.risk_level == "modere"


def test_equal_timestamps_order_by_arrival(spark):
    from fleetlens.sources.schemas import FIBRE_RAW
    rows = _series_rows("A", [str(-20.0 - t) for t in range(10)])
    t9 = rows[9][2]
    rows[8] = ("A", "X", t9, t9 + dt.timedelta(seconds=5), "40", "-40", "9000", "3.3", 1, "C", "HUAWEI", "V")
    fc = series.forecast(parse_telemetry(spark.createDataFrame(rows, FIBRE_RAW), FIBRE, True), FIBRE).first()
    assert fc.rx_series[-1] == -29.0 and fc.rx_series[-2] == -40.0
