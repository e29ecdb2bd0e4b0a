"""Evaluation-run metrics and model governance queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import evaluation, governance
from fleetlens.plans.health import health_model_evaluation, trained_run
from fleetlens.sources.sinks import append_table, write_table
from fleetlens.sources.tables import read_dataset_polls, read_evaluation_runs, read_scoring_requests
from fleetlens.spec import FAMILIES
from fleetlens.streaming.registry import ChampionRegistry
from fleetlens.workspace import new_run_dir, work_root


def run_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_cells(read_evaluation_runs(spark, data_dir))


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(read_evaluation_runs(spark, data_dir))


def run_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.summary_metrics(read_evaluation_runs(spark, data_dir))


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.quality_gate(read_evaluation_runs(spark, data_dir))


def run_vendor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.vendor_metrics(read_evaluation_runs(spark, data_dir))


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.promotion_decisions(evaluation.run_scores(read_evaluation_runs(spark, data_dir)))


PROMOTION_COLUMNS = [
    "deployment", "family", "run_id", "finished_at", "accuracy", "f1_macro", "champion_run_id", "decision", "reason",
]


def run_promotion(spark: SparkSession, data_dir: str, registry_path: str) -> DataFrame:
    """Append decisions for runs not yet in the registry; return the registry.

    The registry is append-only: a run already recorded is never rewritten, so replaying the
    job after a failure adds nothing twice.
    """
    decisions = _decisions(spark, data_dir)
    try:
        seen = spark.read.parquet(registry_path).select("run_id")
        decisions = decisions.join(seen, "run_id", "left_anti")
    except Exception as exc:  # first run: no registry yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    append_table(decisions.select(*PROMOTION_COLUMNS, "model_version"), registry_path)
    return spark.read.parquet(registry_path)


def champion_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = run_promotion(spark, data_dir, f"{new_run_dir(spark, 'champion_registry')}/registry")
    return registry.select(*PROMOTION_COLUMNS)


def champion_registry(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Adds the evaluation runs that have landed since the last call to the champion registry and returns it.

    The registry lasts: without ``registry_dir`` it lies in the jobs' shared folder, one for each ``data_dir``. Every file of
    runs is read once, so that new runs come in new files.
    """
    if registry_dir is None:
        registry_dir = f"{work_root(spark)}/champion_registry/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    registry = ChampionRegistry(spark, registry_dir)
    registry.run(data_dir)
    return registry.table()


def current_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion in force of each deployment and family, from the lasting registry."""
    return governance.current_champions(champion_registry(spark, data_dir))


def release_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lets the newly trained forests challenge the champion of every deployment, and releases those that win.

    The run's ``released`` table names the winners' stored model and figures per deployment. Deployments that it doesn't name keep their champion.
    """
    out = new_run_dir(spark, "release")
    trained = health_model_evaluation(spark, data_dir).where("vendor IS NULL").select("family", "accuracy", "f1_macro", "gate_passed")
    pairs = read_evaluation_runs(spark, data_dir).select("deployment", "family").distinct()
    write_table(governance.release_decisions(pairs, current_champions(spark, data_dir), trained), f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    runs = [trained_run(spark, data_dir, spec, gate=False) for spec in FAMILIES.values()]
    for run in runs:
        run.model().write().save(f"{out}/models/{run.spec.name}")
    models = spark.createDataFrame([(run.spec.name, run.model_version, f"{out}/models/{run.spec.name}") for run in runs], "family string, model_version string, model_path string")
    released = decisions.where(F.col("decision") == "promote").join(F.broadcast(models), "family")
    write_table(released.select("deployment", "family", "model_version", "model_path", "accuracy", "f1_macro"), f"{out}/released")
    return decisions


def request_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the online scorer: the champion in force for each request when it arrived."""
    return governance.champions_at_requests(read_scoring_requests(spark, data_dir), _decisions(spark, data_dir))


def source_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.source_versions(read_dataset_polls(spark, data_dir))


def retrain_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = evaluation.run_scores(read_evaluation_runs(spark, data_dir))
    return governance.retrain_signals(read_dataset_polls(spark, data_dir), scores)


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retraining watcher replayed over whole poll logs."""
    scores = evaluation.run_scores(read_evaluation_runs(spark, data_dir))
    return governance.retrain_decisions(governance.poll_times(read_dataset_polls(spark, data_dir), scores))
