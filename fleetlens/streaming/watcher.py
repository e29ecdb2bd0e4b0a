"""The retraining watcher as a stream over its poll log.

A poll time can be decided only once the earlier ones of its deployment are complete. By default that is when
the log ends: batches are stored, and ``close()`` decides everything. With ``lateness_s``, each batch also
decides the poll times that lie that far behind the newest poll of their deployment; polls that arrive after
their time was decided go to the ``missed`` table instead of changing it.

The state of a deployment (first poll time, last firing, last decided time, newest modification time per
dataset) is saved with every step. Steps are numbered: twice the batch id for a batch, one more for a closing after it.
A step starts from the state of the step before and overwrites only its own output, so that a
repeated step writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import governance
from fleetlens.sources.schemas import DATASET_POLLS
from fleetlens.streaming.common import run_available, table_stream, write_batch
from fleetlens.workspace import exists

STATE_SCHEMA = (
    "deployment string, first_at timestamp_ntz, last_fire timestamp_ntz, decided_upto timestamp_ntz, "
    "seen map<string, timestamp_ntz>"
)


class RetrainDecisionStream:
    def __init__(self, spark: SparkSession, scores: DataFrame, state_dir: str, lateness_s: int | None = None):
        """``scores``: ``evaluation.run_scores`` of the evaluation log (a small, slowly growing table)."""
        self.spark = spark
        self.scores = scores
        self.lateness_s = lateness_s
        self.polls = f"{state_dir}/polls"
        self.waiting = f"{state_dir}/waiting"
        self.missed = f"{state_dir}/missed"
        self.decisions = f"{state_dir}/decisions"
        self.state = f"{state_dir}/watcher_state"
        self.checkpoint = f"{state_dir}/checkpoints/watcher"

    def _last_step(self, path: str, before: int | None = None) -> int | None:
        if not exists(self.spark, path):
            return None
        steps = self.spark.read.parquet(path).select("batch_id")
        return (steps if before is None else steps.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]

    def _undecided(self, step: int) -> tuple[DataFrame, DataFrame]:
        """The state before ``step`` and every stored poll that it hasn't decided."""
        polls = self.spark.read.parquet(self.polls).where(F.col("batch_id") <= step)
        last = self._last_step(self.state, step)
        if last is None:
            return self.spark.createDataFrame([], STATE_SCHEMA), polls.drop("batch_id")
        state = self.spark.read.parquet(self.state).where(F.col("batch_id") == last).drop("batch_id")
        waiting = self.spark.read.parquet(f"{self.waiting}/batch_id={last}")
        return state, waiting.unionByName(polls.where(F.col("batch_id") > last).drop("batch_id"))

    def _decide(self, step: int, lateness_s: int | None) -> None:
        state, polls = self._undecided(step)
        polls = polls.dropDuplicates(["poll_id"]).join(state.select("deployment", "decided_upto"), "deployment", "left")
        missed = F.coalesce(F.col("polled_at") <= F.col("decided_upto"), F.lit(False))
        write_batch(polls.where(missed).drop("decided_upto"), self.missed, step)
        polls = polls.where(~missed).drop("decided_upto")
        if lateness_s is None:
            due, waiting = polls, polls.limit(0)
        else:
            newest = polls.groupBy("deployment").agg((F.max("polled_at") - F.make_dt_interval(secs=F.lit(lateness_s))).alias("upto"))
            polls = polls.join(newest, "deployment")
            due, waiting = (polls.where(c).drop("upto") for c in (F.col("polled_at") <= F.col("upto"), F.col("polled_at") > F.col("upto")))
        write_batch(waiting, self.waiting, step)

        seen = state.select("deployment", F.explode("seen").alias("dataset", "modified_at"))
        write_batch(governance.retrain_decisions(governance.poll_times(due, self.scores, seen), state), self.decisions, step)
        decided = self.spark.read.schema(governance.DECISION_SCHEMA).parquet(f"{self.decisions}/batch_id={step}")
        progress = decided.groupBy("deployment").agg(
            F.min("polled_at").alias("first"), F.max("polled_at").alias("upto"), F.max(F.when(F.col("fired"), F.col("polled_at"))).alias("fire"),
        )
        seen = seen.unionByName(due.select("deployment", "dataset", "modified_at")).where("dataset IS NOT NULL AND modified_at IS NOT NULL")
        seen = seen.groupBy("deployment", "dataset").agg(F.max("modified_at").alias("modified_at"))
        seen = seen.groupBy("deployment").agg(F.map_from_entries(F.collect_list(F.struct("dataset", "modified_at"))).alias("seen"))
        new_state = state.drop("seen").join(progress, "deployment", "full").join(seen, "deployment", "left").select(
            "deployment", F.coalesce("first_at", "first").alias("first_at"), F.greatest("last_fire", "fire").alias("last_fire"),
            F.greatest("decided_upto", "upto").alias("decided_upto"), "seen",
        )
        write_batch(new_state, self.state, step)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.polls, 2 * batch_id)
        if self.lateness_s is not None:
            self._decide(2 * batch_id, self.lateness_s)

    def run(self, source_dir: str, max_files_per_trigger: int | None = None):
        stream = table_stream(self.spark, source_dir, "dataset_polls", DATASET_POLLS, max_files_per_trigger)
        return run_available(stream, self.handle, self.checkpoint)

    def close(self) -> None:
        """The log is complete so far: decide every remaining poll time. Later batches go on from there."""
        steps = [s for s in (self._last_step(self.polls), self._last_step(self.state)) if s is not None]
        if steps:
            self._decide(max(steps) | 1, None)


def read_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/decisions"
    if not exists(spark, path):
        return spark.createDataFrame([], governance.DECISION_SCHEMA)
    return spark.read.parquet(path).select(*governance.DECISION_COLUMNS)
