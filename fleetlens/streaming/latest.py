"""Latest reading per device, upserted while telemetry streams in.

Each batch is reduced to its newest row per device (a partial aggregate), then merged with the
stored rows of the same devices by the same ordering; only those devices are written again.
Merging takes a maximum, so late rows win only when newer; old versions stay, so that a batch can be repeated after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import prepare
from fleetlens.sources.schemas import raw_telemetry_schema
from fleetlens.spec import FamilySpec
from fleetlens.streaming.common import DEFAULT_BUCKETS, bucket_of, run_available, table_stream, touched_buckets, write_batch
from fleetlens.streaming.versioned import VersionedBuckets, columns_of

ORDER = ["timestamp", "received_at", prepare.SIGNAL_TEXT]


class LatestReadingStream:
    def __init__(self, spark: SparkSession, spec: FamilySpec, state_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.spec = spec
        self.buckets = buckets
        empty = prepare.parse_telemetry(spark.createDataFrame([], raw_telemetry_schema(spec)), spec, keep_signal_text=True)
        self.latest = VersionedBuckets(spark, f"{state_dir}/latest/{spec.name}", columns_of(empty))
        self.quarantine = f"{state_dir}/quarantine/{spec.name}"
        self.checkpoint = f"{state_dir}/checkpoints/latest_{spec.name}"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        typed = prepare.parse_telemetry(batch, self.spec, keep_signal_text=True)
        write_batch(prepare.quarantine_telemetry(batch), self.quarantine, batch_id)
        newest = prepare.latest_per_device(typed, ORDER).withColumn("bucket", bucket_of("device_id", buckets=self.buckets)).persist()
        buckets = touched_buckets(newest)
        if buckets:
            stored = self.latest.read(before=batch_id, buckets=buckets).join(newest.select("device_id"), "device_id", "left_semi")
            self.latest.write(prepare.latest_per_device(stored.unionByName(newest), ORDER), batch_id, buckets)
        newest.unpersist()

    def run(self, source_dir: str, max_files_per_trigger: int | None = None):
        stream = table_stream(self.spark, source_dir, self.spec.table, raw_telemetry_schema(self.spec), max_files_per_trigger)
        return run_available(stream, self.handle, self.checkpoint)


def read_latest(spark: SparkSession, state_dir: str, spec: FamilySpec) -> DataFrame:
    cols = [c for c in prepare.ingest_columns(spec) if c not in spec.passthrough]
    return LatestReadingStream(spark, spec, state_dir).latest.read().select(*cols)
