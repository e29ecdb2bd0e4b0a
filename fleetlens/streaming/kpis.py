"""Fleet KPI table refreshed while telemetry, replies and evaluation runs stream in.

Telemetry feeds the incremental forecast state, and replies a latest-reply-per-device table. The KPIs themselves are kept as
totals: each batch takes away the old figures of the devices that it changed and adds their new ones, so that its work and
what it writes follow the batch, not the fleet. Runs are appended to a small store. After every batch of any input the KPI
table is replaced as a whole, from the totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import diagnosis, evaluation, kpis
from fleetlens.plans.kpis import write_kpis
from fleetlens.sources.schemas import EVALUATION_RUNS, MODEL_REPLIES, raw_telemetry_schema
from fleetlens.spec import DSL, FIBRE
from fleetlens.streaming.common import DEFAULT_BUCKETS, bucket_of, run_available, table_stream, touched_buckets, write_batch
from fleetlens.streaming.forecast import STORED_SCHEMA, ForecastStream
from fleetlens.streaming.versioned import VersionedBuckets, columns_of
from fleetlens.workspace import exists, hadoop_path

FORECAST_METRICS = ("risk_counts", "urgent_counts", "mean_slope", "health_state_counts")


class KpiTotals:
    """Running totals of one input, a version per batch."""

    def __init__(self, spark: SparkSession, path: str, totals_of: Callable[[DataFrame], DataFrame], schema: str):
        """``totals_of`` sums rows of ``schema``, one row per device."""
        self.spark = spark
        self.path = path
        self.totals_of = totals_of
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """The totals as of the last batch (before ``before``)."""
        batches = []
        if exists(self.spark, self.path):
            fs, folder = hadoop_path(self.spark, self.path)
            names = [status.getPath().getName() for status in fs.listStatus(folder)]
            batches = [int(name.removeprefix("batch_id=")) for name in names if exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        batches = [b for b in batches if before is None or b < before]
        if not batches:
            return self.totals_of(self.spark.createDataFrame([], self.schema))
        return self.spark.read.schema(kpis.TOTALS_SCHEMA).parquet(f"{self.path}/batch_id={max(batches)}")

    def move(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        old, new = old.persist(), new.persist()  # each figure reads them once more
        write_batch(kpis.move_totals(self.read(batch_id), self.totals_of(old), self.totals_of(new)).coalesce(1), self.path, batch_id)
        old.unpersist()
        new.unpersist()


class KpiRefreshStream:
    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.state_dir = state_dir
        self.buckets = buckets
        self.forecasts = [ForecastStream(spark, spec, state_dir, buckets) for spec in (FIBRE, DSL)]
        none = diagnosis.latest_per_device(diagnosis.parse_diagnoses(spark.createDataFrame([], MODEL_REPLIES)))
        self.replies = VersionedBuckets(spark, f"{state_dir}/latest_replies", columns_of(none), keys=("family", "device_id"))
        self.runs = f"{state_dir}/runs"
        self.kpi_dir = f"{state_dir}/kpi"
        self.forecast_totals = {
            fs.spec.name: KpiTotals(spark, f"{state_dir}/totals/{fs.spec.name}", kpis.forecast_totals, STORED_SCHEMA) for fs in self.forecasts
        }
        self.cause_totals = KpiTotals(spark, f"{state_dir}/totals/replies", kpis.cause_totals, columns_of(none))

    def _stored(self, path: str, schema, key: str) -> DataFrame:
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).drop("batch_id").dropDuplicates([key])

    def refresh(self) -> None:
        fibre, dsl = (totals.read() for totals in self.forecast_totals.values())
        forecasts, causes = fibre.unionByName(dsl), self.cause_totals.read()
        runs = self._stored(self.runs, EVALUATION_RUNS, "run_id")
        groups = {metric: lambda metric=metric: kpis.kpis_of_totals(forecasts, metric) for metric in FORECAST_METRICS}
        groups["cause_counts"] = lambda: kpis.kpis_of_totals(causes, "cause_counts")
        groups["model_kpis"] = lambda: kpis.model_kpis(evaluation.run_scores(runs), evaluation.vendor_metrics(runs))
        write_kpis(self.spark, groups, self.kpi_dir)

    def _replies_handler(self, batch: DataFrame, batch_id: int) -> None:
        newest = diagnosis.latest_per_device(diagnosis.parse_diagnoses(batch.dropDuplicates(["reply_id"])))
        newest = newest.withColumn("bucket", bucket_of("family", "device_id", buckets=self.buckets)).persist()
        buckets = touched_buckets(newest)
        if buckets:
            device = ["family", "device_id"]
            stored = self.replies.read(before=batch_id, buckets=buckets).join(newest.select(*device), device, "left_semi")
            self.replies.write(diagnosis.latest_per_device(stored.unionByName(newest)), batch_id, buckets)
            self.cause_totals.move(*self.replies.changes(batch_id), batch_id)
        newest.unpersist()
        self.refresh()

    def _telemetry_handler(self, fs: ForecastStream):
        def handle(batch: DataFrame, batch_id: int) -> None:
            fs.handle(batch, batch_id)
            self.forecast_totals[fs.spec.name].move(*fs.result.changes(batch_id), batch_id)
            self.refresh()
        return handle

    def _store_handler(self, path: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, path, batch_id)
            self.refresh()
        return handle

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> None:
        for fs in self.forecasts:
            stream = table_stream(self.spark, source_dir, fs.spec.table, raw_telemetry_schema(fs.spec), max_files_per_trigger)
            run_available(stream, self._telemetry_handler(fs), fs.checkpoint)
        replies = table_stream(self.spark, source_dir, "model_replies", MODEL_REPLIES, max_files_per_trigger)
        run_available(replies, self._replies_handler, f"{self.state_dir}/checkpoints/model_replies")
        runs = table_stream(self.spark, source_dir, "evaluation_runs", EVALUATION_RUNS, max_files_per_trigger)
        run_available(runs, self._store_handler(self.runs), f"{self.state_dir}/checkpoints/evaluation_runs")

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.kpi_dir}/kpis")
