"""Forest invariants on a small built fleet: probabilities and importances, scoring records."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.spec import FIBRE


@pytest.fixture(scope="module")
def fleet(spark):
    # A made-up fleet for the test: three well separated health classes.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        label = i % 3
        temp = {0: 40, 1: 58, 2: 70}[label] + rng.uniform(-3, 3)
        rows.append((f"D{i:04d}", temp, -20 - 3 * label + rng.uniform(-1, 1), 9000 + 2500 * label + rng.uniform(-300, 300), 3.3, label, "HUAWEI", "X"))
    return spark.createDataFrame(rows, "device_id string, temperature_c double, rx_power_dbm double, bias_current_ua double, "
                                       "supply_voltage_v double, health_score int, vendor string, city string")


def test_forest_scores_separable_fleet(spark, fleet):
    split = training.stratified_split(fleet)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = training.train_forest(train, FIBRE)
    assert sum(model.featureImportances.toArray()) == pytest.approx(1.0)
    preds = training.predict(model, test, FIBRE, ["device_id", "health_score", "vendor"])
    rows = preds.collect()
    assert len(rows) == test.count()
    for r in rows:
        assert r.p_optimal + r.p_degraded + r.p_critical == pytest.approx(1.0)
        assert r.predicted_class in ("optimal", "degraded", "critical")
        assert r.confidence == round(max(r.p_optimal, r.p_degraded, r.p_critical), 3)
    acc = sum(1 for r in rows if r.predicted_label == r.health_score) / len(rows)
    assert acc > 0.9
    cm = training.confusion(preds).first().matrix
    assert sum(map(sum, cm)) == len(rows)
    again = training.predict(model, test, FIBRE, ["device_id"]).select("device_id", "p_optimal")
    assert again.exceptAll(preds.select("device_id", "p_optimal")).count() == 0


def test_saved_model_scores_the_same(spark, fleet, tmp_path):
    from pyspark.ml.classification import RandomForestClassificationModel

    split = training.stratified_split(fleet)
    model = training.train_forest(split.where(F.col("split") == "train"), FIBRE)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = RandomForestClassificationModel.load(path)
    test = split.where(F.col("split") == "test")
    a = training.predict(model, test, FIBRE, ["device_id"]).select("device_id", "p_optimal", "p_degraded", "p_critical")
    b = training.predict(again, test, FIBRE, ["device_id"]).select("device_id", "p_optimal", "p_degraded", "p_critical")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
