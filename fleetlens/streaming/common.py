"""Shared pieces of the streaming jobs: sources, bucketed tables, per-batch idempotent writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def table_stream(spark: SparkSession, source_dir: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """What lands in ``source_dir`` as ``<table>*.parquet``, single files or folders of part files, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None):
    """Process everything available now, batch by batch, then stop. Progress is in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def bucket_of(*cols: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write this batch's rows to ``path/batch_id=N``, replacing what a failed attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def touched_buckets(df: DataFrame, col: str = "bucket") -> list[int]:
    """The bucket numbers of a batch: at most the configured bucket count, so bounded."""
    return [r[0] for r in df.select(col).distinct().collect()]
