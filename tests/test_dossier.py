"""Device dossiers, stored model records and nearest causes on small rows made up for the tests or the smallest tables."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import retrieval
from fleetlens.plans import  forecast, health
from fleetlens.spec import DSL


def test_model_records_agree_with_the_health_jobs(spark, small_dir):
    jobs = {"fibre": health.fibre_health_job(spark, small_dir).collect(), "dsl": health.dsl_health_job(spark, small_dir).collect()}
    records = health.prediction_records(spark, small_dir).collect()
    assert len(records) == sum(map(len, jobs.values()))
    by_device = {r.device_id: r for rows in jobs.values() for r in rows}
    for r in records:
        job, chances = by_device[r.device_id], r.prediction.class_probabilities
        assert tuple(chances) == tuple(pytest.approx(x, abs=6e-4) for x in (job.p_optimal, job.p_degraded, job.p_critical))
        assert all(round(x, 3) == x for x in chances)
        assert (r.health_metrics.risk_score, r.decision_support.recommended_action) == (job.risk_score, job.recommended_action)
    split = {"fibre": health.fibre_train_test_split, "dsl": health.dsl_train_test_split}
    evaluated = health.health_model_evaluation(spark, small_dir).collect()
    for r in evaluated:
        chosen = [x for x in jobs[r.family] if r.vendor in (None, x.asDict().get("vendor"))]
        cells = Counter((x.health_score, ("optimal", "degraded", "critical").index(x.predicted_class)) for x in chosen)
        assert r.test_confusion == [[cells[i, j] for j in range(3)] for i in range(3)] and r.test_n == len(chosen)
        if r.vendor is None:
            labels = Counter(x.health_score for x in split[r.family](spark, small_dir).where("split = 'train'").collect())
            assert [sum(row) for row in r.train_confusion] == [labels[i] for i in range(3)]
        else:
            assert (r.train_confusion, r.gap, r.gate_passed) == (None, None, None)
    importances = {(r.family, r.feature): r.importance for r in health.model_feature_importance(spark, small_dir).collect()}
    for r in health.model_info(spark, small_dir).collect():
        assert [x.importance for x in r.feature_importance] == sorted((importances[r.family, f] for f in r.feature_names), reverse=True)


def test_new_telemetry_leads_to_a_new_model(spark, small_dir, tmp_path):
    telemetry = spark.read.parquet(f"{small_dir}/dsl_readings.parquet").coalesce(1)
    telemetry.write.parquet(f"{tmp_path}/dsl_readings.parquet")
    first = health.trained_run(spark, str(tmp_path), DSL, gate=False)
    assert health.trained_run(spark, str(tmp_path), DSL, gate=False) == first
    telemetry.limit(200).write.mode("append").parquet(f"{tmp_path}/dsl_readings.parquet")
    assert health.trained_run(spark, str(tmp_path), DSL, gate=False).model_version != first.model_version


def test_nearest_causes_equal_a_plain_version(spark):
    documents = [("dsl", 1, "a", "Bruit élevé, bruit fort"), ("dsl", 2, "b", "ligne dégradée"), ("dsl", 3, "c", "bruit ligne"), ("fibre", 1, "d", "laser")]
    devices = [("dsl", "D1", "BRUIT de la ligne ligne"), ("dsl", "D2", None), ("dsl", "D3", "dégradée"), ("fibre", "F1", "rien")]
    found = retrieval.nearest_causes(
        spark.createDataFrame(devices, "family string, device_id string, text string"), spark.createDataFrame(documents, "family string, cause_no int, cause string, document string"), 2
    ).collect()
    words = lambda text: Counter(re.findall(r"\w+", (text or "").lower()))

    def vector(family, text):
        own = [words(d[3]) for d in documents if d[0] == family]
        weights = {w: n * (math.log((1 + len(own)) / (1 + sum(w in d for d in own))) + 1) for w, n in words(text).items()}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1
        return {w: x / length for w, x in weights.items()}

    want = {}
    for family, device, text in devices:
        q = vector(family, text)
        ranked = sorted((2 - 2 * sum(x * vector(family, d[3]).get(w, 0) for w, x in q.items()), d[1]) for d in documents if d[0] == family)
        want |= {(device, rank + 1): pytest.approx(pair) for rank, pair in enumerate(ranked[:2])}
    assert {(r.device_id, r["rank"]): (r.distance, r.cause_no) for r in found} == want
