"""Queries without expected-result SQL, checked by brute force, round trips, laws and held-out accuracy."""

import json
import os
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import generation
from fleetlens.plans import health, kpis, rootcause, scoring, telemetry
from fleetlens.sources.tables import read_raw_telemetry
from fleetlens.spec import DSL, FIBRE
from fleetlens.streaming.kpis import KpiRefreshStream
from tests.compare import mismatches, rows_of


def test_approx_device_counts_close_to_exact(spark, odd_dir):
    est = {(r.family, r.city): r.devices_estimate for r in telemetry.approx_device_counts(spark, odd_dir).collect()}
    for spec in (FIBRE, DSL):
        raw = read_raw_telemetry(spark, odd_dir, spec).withColumn("city", F.coalesce("city", F.lit("UNKNOWN")))
        exact = {r.city: r.n for r in raw.groupBy("city").agg(F.count_distinct("device_id").alias("n")).collect()}
        exact[None] = raw.select("device_id").distinct().count()
        for city, n in exact.items():
            got = est[(spec.name, city)]
            assert (1 <= got <= 2) if n == 1 else abs(got - n) <= 0.05 * n


def test_embedding_round_trip(spark, small_dir):
    stored = rootcause.embed_cause_documents(spark, small_dir).collect()
    embedder = generation.HashingEmbedder()
    again = embedder.embed([r.document for r in stored])
    assert np.allclose(np.array([r.embedding for r in stored], dtype=np.float32), again)
    assert np.allclose(np.linalg.norm(again, axis=1), 1.0, atol=1e-5)


def test_prompts_and_generation(spark, small_dir):
    prompts = rootcause.diagnosis_prompts(spark, small_dir)
    rows = prompts.collect()
    assert rows and all(r.predicted_class in ("degraded", "critical") for r in rows)
    catalog = rootcause.cause_documents(spark, small_dir).collect()
    for r in rows[:20]:
        for c in catalog:
            if c.family == r.family:
                assert f"{c.cause_no}. {c.cause} — " in r.prompt
        assert r.device_id in r.prompt and '"probabilites"' in r.prompt
    with pytest.raises(RuntimeError, match="text-generation service"):
        rootcause.generate_diagnoses(spark, small_dir)


class ListedCauses:
    """A stand-in made up for the test: answers every prompt with the first three causes that it lists."""

    model_name = "listed"

    def open(self):
        return self

    def generate(self, prompts):
        found = [re.findall(r"^(\d+)\. (.*?) — ", p, re.M)[:3] for p in prompts]
        named = [[f"Cause {number} : {cause}" for number, cause in causes] for causes in found]
        causes = [{f"cause_{k}": {"nom": name, "probabilite": "30.0%"} for k, name in enumerate(names, 1)} for names in named]
        return [json.dumps({"diagnostic": {"cause_principale": names[0], "probabilites": c, "explication": "", "action_recommandee": ""}}) for names, c in zip(named, causes, strict=True)]


def test_root_cause_job_ranks_three_catalog_causes(spark, small_dir, tmp_path):
    out = rootcause.run_root_cause_job(spark, small_dir, FIBRE, str(tmp_path), ListedCauses()).collect()
    names = {f"Cause {c.cause_no} : {c.cause}" for c in rootcause.cause_documents(spark, small_dir).collect() if c.family == "fibre"}
    assert out and all(r.parsed for r in out)
    for r in out:
        assert {r.cause_1, r.cause_2, r.cause_3} <= names and len({r.cause_1, r.cause_2, r.cause_3}) == 3


@pytest.mark.parametrize("job,spec", [(health.fibre_health_job, FIBRE), (health.dsl_health_job, DSL)])
def test_health_job_laws(spark, small_dir, job, spec):
    preds = job(spark, small_dir).collect()
    assert preds
    for r in preds:
        assert r.p_optimal + r.p_degraded + r.p_critical == pytest.approx(1.0)
        assert r.health_score in (0, 1, 2)
    acc = sum(1 for r in preds if ("optimal", "degraded", "critical")[r.health_score] == r.predicted_class) / len(preds)
    assert acc >= 0.8
    run = health.trained_run(spark, small_dir, spec)
    for sub in ("snapshot", "split", "model", "model_info", "metrics", "predictions"):
        assert os.path.exists(os.path.join(run.out_dir, sub))


def test_importances_and_class_counts(spark, small_dir):
    imp = health.model_feature_importance(spark, small_dir).collect()
    for fam in ("fibre", "dsl"):
        rows = sorted((r for r in imp if r.family == fam), key=lambda r: r.rank)
        assert sum(r.importance for r in rows) == pytest.approx(1.0)
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    counts = health.predicted_class_counts(spark, small_dir)
    for fam in ("fibre", "dsl"):
        per_group = counts.where(F.col("family") == fam).groupBy(F.col("vendor").isNull(), F.col("city").isNull()).agg(F.sum("value").alias("s"))
        assert len({r.s for r in per_group.collect()}) == 1


def test_score_requests_laws(spark, small_dir):
    scored = scoring.score_requests(spark, small_dir)
    valid = scoring.validate_scoring_requests(spark, small_dir).where(F.col("status") == "valid")
    assert scored.count() == valid.count()
    joined = scored.join(valid.select("request_id", "instance_no", "features"), ["request_id", "instance_no"])
    same = joined.groupBy("family", "features").agg(F.countDistinct("p_optimal", "p_degraded", "p_critical").alias("k"))
    assert same.where(F.col("k") > 1).count() == 0


def test_kpi_stream_equals_fleet_kpis(spark, small_dir):
    state = tempfile.mkdtemp(prefix="kpi-stream-")
    stream = KpiRefreshStream(spark, state, buckets=8)
    stream.run(small_dir)
    got = stream.table()
    want = kpis.fleet_kpis(spark, small_dir)
    cols = want.columns
    assert not mismatches(rows_of(got, cols), rows_of(want, cols))


def test_forecast_reports(spark, small_dir):
    from fleetlens.plans import forecast

    fc = {r.device_id: r for r in forecast.fibre_forecast(spark, small_dir).collect()}
    reports = forecast.fibre_forecast_report(spark, small_dir).collect()
    assert len(reports) == len(fc)
    for r in reports:
        f = fc[r.device_id]
        assert r.prediction.niveau_risque == f.risk_level and r.rx_evolution.tendance == f.trend
        assert r.prediction.slope == (None if f.slope is None else round(f.slope, 4))
        assert r.rx_evolution.rx_last == (None if f.rx_last is None else round(f.rx_last, 2))
        assert r.diagnostic.message and r.diagnostic.action_recommandee and r.diagnostic.risque_identifie
        if f.risk_level == "stable":
            assert r.diagnostic.risque_identifie == "none"
    dsl = forecast.dsl_forecast_report(spark, small_dir)
    assert "snr_evolution" in dsl.columns and dsl.count() == forecast.dsl_forecast(spark, small_dir).count()
