"""Forecasts kept current while telemetry streams in, from a bounded state per device.

A device's forecast needs exactly ten readings, and a device past ten never returns, so the
state of a device is its reading count plus, while the count is at most ten, its readings.
Each batch is reduced per device on the map side (counts by partial aggregate; readings are
collected only for devices with at most ten rows in the batch, so a device flooding a batch
adds a count, never a list) and merged into the state of the same devices; only their states and
forecasts are written. Late rows simply join the state; their timestamp
decides their place. State and results are versioned per bucket and batch id, so a replayed
batch reads the versions before it and rewrites the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import prepare, series
from fleetlens.operators.skew import HOT_KEY_LIMIT
from fleetlens.sources.schemas import raw_telemetry_schema
from fleetlens.spec import FamilySpec
from fleetlens.streaming.common import DEFAULT_BUCKETS, bucket_of, run_available, table_stream, touched_buckets, write_batch
from fleetlens.streaming.versioned import VersionedBuckets

N = series.SERIES_LENGTH
RESULT_COLUMNS = ["family", "device_id", "signal_last", "slope", "steps_to_threshold", "risk_level", "trend"]
STORED_COLUMNS = [*RESULT_COLUMNS, "vendor", "city", "health_score"]
STORED_SCHEMA = (
    "family string, device_id string, signal_last double, slope double, steps_to_threshold double, "
    "risk_level string, trend string, vendor string, city string, health_score int"
)


def _state_schema(spec: FamilySpec) -> str:
    return f"device_id string, n bigint, readings array<{series.reading_schema(spec)}>"


class ForecastStream:
    def __init__(self, spark: SparkSession, spec: FamilySpec, state_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.spec = spec
        self.buckets = buckets
        self.quarantine = f"{state_dir}/quarantine/{spec.name}"
        self.state = VersionedBuckets(spark, f"{state_dir}/series_state/{spec.name}", _state_schema(spec))
        self.result = VersionedBuckets(spark, f"{state_dir}/forecast/{spec.name}", STORED_SCHEMA)
        self.checkpoint = f"{state_dir}/checkpoints/forecast_{spec.name}"

    def _batch_state(self, typed: DataFrame) -> DataFrame:
        """Per device of the batch: its row count and, when at most ten, its readings."""
        counts = typed.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
        few = counts.where(F.col("n") <= N).select("device_id")
        hot = counts.where(F.col("n") > N).orderBy(F.col("n").desc()).limit(HOT_KEY_LIMIT).select("device_id")
        small = typed.join(F.broadcast(hot), "device_id", "left_anti").join(few, "device_id", "left_semi")
        lists = small.groupBy("device_id").agg(F.collect_list(series.reading_struct(self.spec)).alias("readings"))
        return counts.join(lists, "device_id", "left")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spec = self.spec
        batch = batch.persist()
        write_batch(prepare.quarantine_telemetry(batch), self.quarantine, batch_id)
        typed = prepare.parse_telemetry(batch, spec, keep_signal_text=True).persist()
        fresh = self._batch_state(typed).withColumn("bucket", bucket_of("device_id", buckets=self.buckets)).persist()
        buckets = touched_buckets(fresh)
        if buckets:
            old = self.state.read(before=batch_id, buckets=buckets)
            merged = fresh.alias("f").join(old.alias("o"), ["device_id", "bucket"], "left")
            n = F.coalesce(F.col("o.n"), F.lit(0)) + F.col("f.n")
            readings = F.when(n <= N, F.concat(F.coalesce("o.readings", F.array()), F.coalesce("f.readings", F.array())))
            state = merged.select("device_id", n.alias("n"), readings.alias("readings"), "bucket", (F.col("o.n") == N).alias("was_complete")).persist()
            self.state.write(state.drop("was_complete"), batch_id, buckets)
            complete = state.where(F.col("n") == N).withColumn("readings", F.array_sort("readings"))
            fc = series.from_readings(complete, spec, N, keep=("bucket",))
            vendor = F.col("vendor") if spec.has_vendor else F.lit(None).cast("string")
            rows = fc.select(
                F.lit(spec.name).alias("family"), "device_id", F.col(f"{spec.prefix}_last").alias("signal_last"), "slope",
                "steps_to_threshold", "risk_level", "trend", vendor.alias("vendor"), "city", "health_score", "bucket",
                F.lit(False).alias("gone"),
            )
            over = state.where(F.col("was_complete") & (F.col("n") > N)).select("device_id", "bucket", F.lit(True).alias("gone"))
            self.result.write(rows.unionByName(over, allowMissingColumns=True), batch_id, buckets)
            state.unpersist()
        fresh.unpersist()
        typed.unpersist()
        batch.unpersist()

    def run(self, source_dir: str, max_files_per_trigger: int | None = None):
        stream = table_stream(self.spark, source_dir, self.spec.table, raw_telemetry_schema(self.spec), max_files_per_trigger)
        return run_available(stream, self.handle, self.checkpoint)

    def forecasts(self) -> DataFrame:
        return self.result.read().select(*STORED_COLUMNS)


def read_forecasts(spark: SparkSession, state_dir: str, specs, columns=None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    parts = [ForecastStream(spark, spec, state_dir, buckets).forecasts() for spec in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*(columns or STORED_COLUMNS))
