"""Health classification job: snapshot, exact split, forest, evaluation, gate and scoring.

Every step writes its table under the run folder and the next step reads it back, so
lineage stays short and a retried step does not recompute the ones before it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import half_up
from fleetlens.operators import evaluation, expected_rate, kpis, prepare, training
from fleetlens.plans.common import family_snapshot, typed_telemetry
from fleetlens.sources import schemas
from fleetlens.sources.sinks import write_results, write_table
from fleetlens.sources.tables import read_results, table_path
from fleetlens.spec import CLASS_NAMES, DSL, FIBRE, VENDORS, FamilySpec
from fleetlens.workspace import exists, input_version, new_run_dir, work_root


class QualityGateFailed(RuntimeError):
    """The trained model does not meet the accuracy, macro F1 or overfitting requirements."""


@dataclass(frozen=True)
class HealthRun:
    """A trained and evaluated forest, and the folder that holds its tables."""

    spec: FamilySpec
    out_dir: str
    model_version: str
    gate_passed: bool
    status: str | None

    @property
    def model_path(self) -> str:
        return f"{self.out_dir}/model"

    def model(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.model_path)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The latest reading of every device, labelled or not, that the run was made from."""
        return spark.read.parquet(f"{self.out_dir}/snapshot")


MODEL_INFO_SCHEMA = (
    "family string, n_estimators int, max_depth int, class_weight string, random_state int, n_features int, n_samples_train bigint, "
    "feature_names array<string>, feature_importance array<struct<feature: string, importance: double>>, classes array<int>"
)


def nested_predictions(preds: DataFrame, spec: FamilySpec) -> DataFrame:
    """One nested record per scored device; decisions rest on the probabilities before rounding."""
    vendor = F.col("vendor") if spec.has_vendor else F.lit(None).cast("string")
    return preds.select(
        F.lit(spec.name).alias("family"), "device_id", vendor.alias("vendor"), "city",
        F.struct(
            "predicted_class",
            F.struct(*[half_up(F.col(f"p_{name}"), 3).alias(name) for name in CLASS_NAMES]).alias("class_probabilities"),
            "confidence",
        ).alias("prediction"),
        F.struct(F.col("health").alias("health_score"), "risk_score", "risk_level").alias("health_metrics"),
        F.struct("recommended_action", "priority_level", "auto_ticket").alias("decision_support"),
    )


def ranked_importances(model: RandomForestClassificationModel, spec: FamilySpec) -> list[tuple[str, float]]:
    return sorted(zip(spec.features, model.featureImportances.toArray().tolist(), strict=True), key=lambda x: (-x[1], x[0]))


def run_health_job(spark: SparkSession, data_dir: str, spec: FamilySpec, out_dir: str, version: str) -> HealthRun:
    """Snapshot, split, forest with its info record, scored test devices and metrics, each written before the next step.

    Nested predictions are only written for a model that passes the quality gate.
    """
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    snap = family_snapshot(spark, data_dir, spec).select(*prepare.snapshot_columns(spec))
    write_table(snap, f"{out_dir}/snapshot")
    snap = spark.read.parquet(f"{out_dir}/snapshot")

    labelled = snap.where(F.col("health_score").isin(0, 1, 2))
    write_table(training.stratified_split(labelled), f"{out_dir}/split", partition_by=["split"])
    split = spark.read.parquet(f"{out_dir}/split")
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")

    model = training.train_forest(train, spec)
    model.write().overwrite().save(f"{out_dir}/model")
    sizes = {r["health_score"]: r["count"] for r in train.groupBy("health_score").count().collect()}
    info = (spec.name, spec.n_trees, spec.max_depth, "balanced", training.SEED, len(spec.features), sum(sizes.values()), list(spec.features), ranked_importances(model, spec), sorted(sizes))
    write_results(spark.createDataFrame([info], MODEL_INFO_SCHEMA), f"{out_dir}/model_info")

    keep = ["device_id", *spec.metadata, "health_score"]
    write_table(training.predict(model, test, spec, keep), f"{out_dir}/scored_test")
    scored_test = spark.read.parquet(f"{out_dir}/scored_test")
    # Training-split predictions only feed one 3x3 matrix: aggregated directly, not stored.
    scored_train = training.predict(model, train, spec, keep)
    metrics = evaluation_row(spark, spec, version, finished, scored_train, scored_test)
    write_results(metrics, f"{out_dir}/metrics")
    metrics = spark.read.json(f"{out_dir}/metrics", schema=metrics.schema)
    write_results(evaluation.summary_metrics(metrics).join(evaluation.quality_gate(metrics), "run_id"), f"{out_dir}/metrics_summary")
    if spec.has_vendor:
        write_results(evaluation.vendor_metrics(metrics), f"{out_dir}/vendor_metrics")
    verdict = evaluation.quality_gate(metrics).first()
    if verdict["gate_passed"]:
        write_results(nested_predictions(scored_test, spec), f"{out_dir}/predictions")
    return HealthRun(spec, out_dir, version, verdict["gate_passed"], verdict["status"])


def evaluation_row(spark, spec, version, finished, scored_train, scored_test) -> DataFrame:
    """One evaluation-run row (same layout as the evaluation log) for this model.

    The matrices are 3x3 counts (and one per vendor), so they are gathered as plain lists.
    """
    train_cm = training.confusion(scored_train).first()["matrix"]
    test_cm = training.confusion(scored_test).first()["matrix"]
    vendors = None
    if spec.has_vendor:
        vendors = [(r["vendor"], r["matrix"]) for r in training.confusion(scored_test, by=["vendor"]).collect()]
    row = (0, "local", spec.name, version, finished, spec.n_trees, spec.max_depth, train_cm, test_cm, vendors)
    return spark.createDataFrame([row], schemas.EVALUATION_RUNS)


_RUN_SCHEMA = "out_dir string, model_version string, gate_passed boolean, status string"


def trained_run(spark: SparkSession, data_dir: str, spec: FamilySpec, gate: bool = True) -> HealthRun:
    """The health run on the telemetry in ``data_dir`` as it is now; trains only if there is none yet for these files and settings.

    Runs are recorded in the jobs' shared folder, so that later sessions find them too. With ``gate``, a model that fails the
    quality gate is an error.
    """
    files = input_version(spark, table_path(data_dir, spec.table))
    key = hashlib.sha256(f"{files} {spec}".encode()).hexdigest()[:16]
    record = f"{work_root(spark)}/health_models/{spec.name}/{key}"
    if exists(spark, f"{record}/_SUCCESS"):
        run = HealthRun(spec, *spark.read.schema(_RUN_SCHEMA).json(record).first())
    else:
        run = run_health_job(spark, data_dir, spec, new_run_dir(spark, f"{spec.name}_health"), f"{spec.name}-rf-{key}")
        write_results(spark.createDataFrame([(run.out_dir, run.model_version, run.gate_passed, run.status)], _RUN_SCHEMA), record)
    if gate and not run.gate_passed:
        raise QualityGateFailed(f"{spec.name} model {run.model_version} failed the quality gate (status {run.status})")
    return run


PREDICTION_COLUMNS = [
    "predicted_class", "p_optimal", "p_degraded", "p_critical", "confidence", "health", "risk_score", "risk_level",
    "recommended_action", "priority_level", "auto_ticket",
]


def _job(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    run = trained_run(spark, data_dir, spec)
    return spark.read.parquet(f"{run.out_dir}/scored_test").select("device_id", *spec.metadata, "health_score", *PREDICTION_COLUMNS)


def fibre_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir, FIBRE)


def dsl_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir, DSL)


def _split(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    out = new_run_dir(spark, f"{spec.name}_split")
    snap = family_snapshot(spark, data_dir, spec).where(F.col("health_score").isin(0, 1, 2))
    write_table(training.stratified_split(snap.select(*prepare.snapshot_columns(spec))), f"{out}/split", partition_by=["split"])
    return spark.read.parquet(f"{out}/split").select("device_id", "health_score", "split")


def fibre_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, FIBRE)


def dsl_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, DSL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec in (FIBRE, DSL):
        typed = typed_telemetry(spark, data_dir, spec)
        latest = prepare.latest_reading(typed, spec).select("device_id", "health_score")
        snap = latest.where(F.col("health_score").isin(0, 1, 2))
        train = training.stratified_split(snap).where(F.col("split") == "train")
        parts.append(training.balanced_weights(train).select(F.lit(spec.name).alias("family"), "health_score", "train_rows", "weight"))
    return parts[0].unionByName(parts[1])


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for spec in (FIBRE, DSL):
        ranked = ranked_importances(trained_run(spark, data_dir, spec).model(), spec)
        rows += [(spec.name, f, float(v), i + 1, spec.n_trees, spec.max_depth) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "family string, feature string, importance double, rank int, n_trees int, max_depth int")


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec in (FIBRE, DSL):
        run = trained_run(spark, data_dir, spec)
        preds = spark.read.parquet(f"{run.out_dir}/scored_test")
        vendor = F.col("vendor") if spec.has_vendor else F.lit(None).cast("string")
        parts.append(preds.select(F.lit(spec.name).alias("family"), vendor.alias("vendor"), "city", "predicted_class"))
    return kpis.predicted_class_counts(parts[0].unionByName(parts[1]))


def _both(frames: list[DataFrame]) -> DataFrame:
    return frames[0].unionByName(frames[1])


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The info record stored with each family's forest: settings, training size, classes and importances."""
    return _both([read_results(spark, f"{trained_run(spark, data_dir, spec, gate=False).out_dir}/model_info", MODEL_INFO_SCHEMA) for spec in (FIBRE, DSL)])


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested prediction records that the health jobs wrote for their test devices."""
    runs = [trained_run(spark, data_dir, spec) for spec in (FIBRE, DSL)]
    schema = nested_predictions(spark.read.parquet(f"{runs[0].out_dir}/scored_test"), FIBRE).schema
    return _both([read_results(spark, f"{run.out_dir}/predictions", schema) for run in runs])


def health_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrices and scores of each family's forest, and of the fibre forest by vendor, whether or not it passes the gate."""
    runs = [trained_run(spark, data_dir, spec, gate=False) for spec in (FIBRE, DSL)]
    return evaluation.evaluation_records(_both([read_results(spark, f"{run.out_dir}/metrics", schemas.EVALUATION_RUNS).withColumn("run_id", F.lit(k).cast("long")) for k, run in enumerate(runs)]), VENDORS)


def dsl_expected_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each DSL line falls short of the rate that healthy lines like it carry; the model and its test error are stored too."""
    out = new_run_dir(spark, "dsl_expected_rate")
    snap = family_snapshot(spark, data_dir, DSL).select("device_id", *DSL.features, "health_score")
    write_table(snap, f"{out}/snapshot")
    write_table(expected_rate.split_healthy(spark.read.parquet(f"{out}/snapshot")), f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    model = expected_rate.fit_expected_rate(lines)
    if model is not None:
        model.write().save(f"{out}/model")
    write_table(expected_rate.shortfalls(lines, model), f"{out}/shortfalls")
    found = spark.read.parquet(f"{out}/shortfalls")
    write_results(expected_rate.test_errors(found), f"{out}/test_errors")
    return found
