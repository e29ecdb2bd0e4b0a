"""Scoring requests as they arrive, exactly once per (request_id, instance).

Copies of a request are removed by the stream's own deduplication on ``request_id``, whose
seen ids live in the checkpointed state store: each batch costs in proportion to its size, and
a replayed batch sees the same state. Each batch then validates, scores with models loaded once
per run, and writes predictions and quarantine under its batch id (overwrite), so a replay
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import scoring
from fleetlens.sources.schemas import SCORING_REQUESTS
from fleetlens.streaming.common import run_available, table_stream, write_batch
from fleetlens.workspace import exists


class ScoreRequestStream:
    def __init__(self, spark: SparkSession, models: dict, state_dir: str):
        """``models``: family name -> (spec, fitted forest, model version)."""
        self.spark = spark
        self.models = models
        self.sink = f"{state_dir}/predictions"
        self.quarantine = f"{state_dir}/quarantine"
        self.checkpoint = f"{state_dir}/checkpoints/scoring"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        validated = scoring.validate_requests(batch).persist()
        parts = [scoring.score_valid(validated, model, spec, version) for spec, model, version in self.models.values()]
        scored = parts[0]
        for p in parts[1:]:
            scored = scored.unionByName(p)
        write_batch(scored, self.sink, batch_id)
        write_batch(scoring.quarantine(validated), self.quarantine, batch_id)
        validated.unpersist()

    def run(self, source_dir: str, max_files_per_trigger: int | None = None):
        stream = table_stream(self.spark, source_dir, "scoring_requests", SCORING_REQUESTS, max_files_per_trigger)
        return run_available(stream.dropDuplicates(["request_id"]), self.handle, self.checkpoint)


def read_predictions(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/predictions"
    if not exists(spark, path):  # no request has come yet
        return spark.createDataFrame([], scoring.SCORE_SCHEMA)
    return spark.read.parquet(path).select(*scoring.SCORE_COLUMNS)
