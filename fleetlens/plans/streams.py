"""Streaming queries over a folder of table files: each runs its stream over everything
available, then returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import evaluation
from fleetlens.plans.health import trained_run
from fleetlens.sources.tables import read_evaluation_runs
from fleetlens.spec import DSL, FIBRE
from fleetlens.streaming.forecast import RESULT_COLUMNS, ForecastStream, read_forecasts
from fleetlens.streaming.kpis import KpiRefreshStream
from fleetlens.streaming.latest import LatestReadingStream, read_latest
from fleetlens.streaming.scoring import ScoreRequestStream, read_predictions
from fleetlens.streaming.watcher import RetrainDecisionStream, read_decisions
from fleetlens.workspace import new_run_dir


def forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "forecast_stream")
    for spec in (FIBRE, DSL):
        ForecastStream(spark, spec, state).run(data_dir)
    return read_forecasts(spark, state, (FIBRE, DSL), RESULT_COLUMNS)


def fibre_latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "fibre_latest_stream")
    LatestReadingStream(spark, FIBRE, state).run(data_dir)
    return read_latest(spark, state, FIBRE)


def dsl_latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "dsl_latest_stream")
    LatestReadingStream(spark, DSL, state).run(data_dir)
    return read_latest(spark, state, DSL)


def champion_models(spark: SparkSession, data_dir: str) -> dict:
    models = {}
    for spec in (FIBRE, DSL):
        run = trained_run(spark, data_dir, spec)
        models[spec.name] = (spec, run.model(), run.model_version)
    return models


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "score_stream")
    ScoreRequestStream(spark, champion_models(spark, data_dir), state).run(data_dir)
    return read_predictions(spark, state)


def retrain_decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "watcher_stream")
    scores = evaluation.run_scores(read_evaluation_runs(spark, data_dir)).persist()
    watcher = RetrainDecisionStream(spark, scores, state)
    watcher.run(data_dir)
    watcher.close()
    return read_decisions(spark, state)


def kpi_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "kpi_stream")
    kpis = KpiRefreshStream(spark, state)
    kpis.run(data_dir)
    return kpis.table()
