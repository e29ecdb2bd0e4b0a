"""Releases of trained models, and the rate expected of DSL lines."""

from pyspark.sql import functions as F

from fleetlens.operators import expected_rate, governance
from fleetlens.plans import health


def test_release_decisions(spark):
    champions = [("a", "fibre", 1, 0.9, 0.8), ("b", "fibre", 2, 0.95, 0.8), ("c", "fibre", 3, 0.92, 0.8), ("d", "fibre", 4, 0.92, 0.9), ("a", "dsl", 5, 0.1, 0.1)]
    champions = spark.createDataFrame(champions, "deployment string, family string, champion_run_id long, accuracy double, f1_macro double")
    pairs = spark.createDataFrame([(d, "fibre") for d in "abcde"] + [("a", "dsl"), ("e", "dsl")], "deployment string, family string")
    trained = spark.createDataFrame([("fibre", 0.92, 0.85, True), ("dsl", 0.99, 0.99, False)], "family string, accuracy double, f1_macro double, gate_passed boolean")
    found = {(r.deployment, r.family): (r.decision, r.reason) for r in governance.release_decisions(pairs, champions, trained).collect()}
    assert found == {
        ("a", "fibre"): ("promote", "accuracy"), ("b", "fibre"): ("keep", "not_better"), ("c", "fibre"): ("promote", "f1_tie"),
        ("d", "fibre"): ("keep", "not_better"), ("e", "fibre"): ("promote", "initial"), ("a", "dsl"): ("keep", "gate_failed"), ("e", "dsl"): ("keep", "gate_failed"),
    }


def test_expected_rates_beat_the_mean(spark, small_dir):
    found = health.dsl_expected_rate(spark, small_dir).persist()
    mean = found.where("split = 'train'").agg(F.avg("actual_kbps")).first()[0]
    error, plain = found.where("split = 'test'").agg(F.avg(F.abs("shortfall_kbps")), F.avg(F.abs(F.col("actual_kbps") - mean))).first()
    assert error < plain
    sizes = {r.split: r["count"] for r in found.groupBy("split").count().collect()}
    assert sizes["test"] == -(-(sizes["test"] + sizes["train"]) // 5)
    assert found.where("expected_kbps IS NULL").isEmpty()


def test_nothing_is_expected_without_healthy_lines(spark):
    schema = f"device_id string, health_score int, {expected_rate.RATE} double, " + ", ".join(f"{c} double" for c in expected_rate.LINE_INPUTS)
    lines = expected_rate.split_healthy(spark.createDataFrame([("x", 1, 5.0, 1.0, 1.0, 1.0, 1.0), ("y", None, None, 1.0, 1.0, 1.0, 1.0)], schema))
    model = expected_rate.fit_expected_rate(lines)
    assert model is None and {tuple(r)[1:4:2] for r in expected_rate.shortfalls(lines, model).collect()} == {(None, None)}
