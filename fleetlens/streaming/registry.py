"""The champion registry, kept from one run of the promotion job to the next while evaluation runs stream in.

A champion is a run that beats every earlier one of its deployment and family. The promoted runs are therefore all that a
later decision needs: a run that arrives late is judged at its own place among them, ends the periods that it cuts
short and takes out the promotions that it forestalls. Each batch merges its runs with the stored promotions of the
deployments it touches, so that repeated runs and replayed batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import evaluation, governance
from fleetlens.sources.schemas import EVALUATION_RUNS
from fleetlens.streaming.common import bucket_of, run_available, table_stream, touched_buckets
from fleetlens.streaming.versioned import VersionedBuckets

BUCKETS = 16


class ChampionRegistry:
    def __init__(self, spark: SparkSession, registry_dir: str, buckets: int = BUCKETS):
        """``registry_dir`` holds the registry and how far its stream has read; name the same folder to go on."""
        self.spark = spark
        self.buckets = buckets
        self.periods = VersionedBuckets(spark, f"{registry_dir}/periods", governance.REGISTRY_SCHEMA, keys=("deployment", "family", "run_id"))
        self.checkpoint = f"{registry_dir}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        scores = evaluation.run_scores(batch.dropDuplicates(["run_id"]))
        fresh = scores.withColumn("bucket", bucket_of("deployment", "family", buckets=self.buckets)).persist()
        buckets = touched_buckets(fresh)
        if buckets:
            promoted = self.periods.read(before=batch_id, buckets=buckets)
            merged = governance.champion_periods(fresh, promoted).withColumn("bucket", bucket_of("deployment", "family", buckets=self.buckets))
            # A run that arrives late can undo promotions that came after it.
            undone = promoted.join(merged.select("run_id"), "run_id", "left_anti").withColumn("gone", F.lit(True))
            self.periods.write(merged.withColumn("gone", F.lit(False)).unionByName(undone), batch_id, buckets)
        fresh.unpersist()

    def run(self, source_dir: str, max_files_per_trigger: int | None = None):
        return run_available(table_stream(self.spark, source_dir, "evaluation_runs", EVALUATION_RUNS, max_files_per_trigger), self.handle, self.checkpoint)

    def table(self) -> DataFrame:
        return self.periods.read().drop("bucket")
