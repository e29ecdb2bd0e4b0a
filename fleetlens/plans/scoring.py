"""Scoring-request queries: validation with quarantine and scoring with the champion forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import scoring
from fleetlens.plans.health import trained_run
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import read_scoring_requests
from fleetlens.spec import DSL, FIBRE
from fleetlens.workspace import new_run_dir, stored


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "validate_requests")
    validated = scoring.validate_requests(read_scoring_requests(spark, data_dir))
    write_table(validated, f"{out}/validated")
    validated = spark.read.parquet(f"{out}/validated")
    write_table(scoring.quarantine(validated), f"{out}/quarantine")
    return validated


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored, so that the requests are read and checked once for both families.
    validated = stored(spark, scoring.validate_requests(read_scoring_requests(spark, data_dir)), "score_requests")
    parts = []
    for spec in (FIBRE, DSL):
        run = trained_run(spark, data_dir, spec)
        parts.append(scoring.score_valid(validated, run.model(), spec, run.model_version))
    return parts[0].unionByName(parts[1])
