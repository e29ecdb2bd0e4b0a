"""A table kept as device buckets, each batch writing only the rows that it changed.

``data/batch_id=N/bucket=B`` holds what batch N changed in bucket B; a key's newest row counts, and a row marked ``gone``
removes its key. Every FULL_EVERY-th version of a bucket holds the whole bucket, so that reading it takes few files.
``manifest/batch_id=N`` lists the buckets batch N wrote. Batch N reads versions older than N and writes version N with
overwrite, so a replayed batch reproduces the same content.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.workspace import exists

FULL_EVERY = 10


def columns_of(df: DataFrame) -> str:
    """The columns of ``df`` as a schema text."""
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


class VersionedBuckets:
    def __init__(self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...] = ("device_id",)):
        """``schema``: DDL of the rows without the ``bucket`` column; ``keys`` tell them apart."""
        self.spark = spark
        self.data = f"{path}/data"
        self.manifest = f"{path}/manifest"
        self.schema = schema
        self.keys = list(keys)

    def versions(self, before: int | None = None, buckets: list[int] | None = None) -> dict[int, list[int]]:
        """The batches that make up each bucket: its last full version and those after it, at most FULL_EVERY."""
        if not exists(self.spark, self.manifest):
            return {}
        m = self.spark.read.schema("bucket int, full boolean, batch_id bigint").parquet(self.manifest)
        if before is not None:
            m = m.where(F.col("batch_id") < before)
        if buckets is not None:
            m = m.where(F.col("bucket").isin(buckets))
        last_full = m.where("full").groupBy("bucket").agg(F.max("batch_id").alias("since"))
        found = defaultdict(list)
        for row in m.join(last_full, "bucket").where("batch_id >= since").collect():
            found[row.bucket].append(row.batch_id)
        return dict(found)

    def _load(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, gone boolean, bucket int, batch_id bigint"
        return self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths)

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        versions = self.versions(before, buckets)
        if not versions:
            return self.spark.createDataFrame([], f"{self.schema}, bucket int")
        rows = self._load([f"{self.data}/batch_id={v}/bucket={b}" for b, batches in versions.items() for v in batches])
        if any(len(batches) > 1 for batches in versions.values()):
            kept = [c for c in rows.columns if c not in (*self.keys, "bucket")]
            newest = rows.groupBy(*self.keys, "bucket").agg(F.max_by(F.struct(*kept), "batch_id").alias("newest"))
            rows = newest.select(*self.keys, "bucket", "newest.*").select(*rows.columns)
        return rows.where("NOT gone").drop("gone", "batch_id")

    def write(self, changed: DataFrame, batch_id: int, buckets: list[int]) -> None:
        """Write the new rows of the keys that changed; ``buckets`` names all buckets that they may lie in."""
        if "gone" not in changed.columns:
            changed = changed.withColumn("gone", F.lit(False))
        versions = self.versions(batch_id, buckets)
        due = [b for b in buckets if len(versions.get(b, [])) >= FULL_EVERY - 1]
        if due:
            others = self.read(batch_id, due).join(changed.select(*self.keys), self.keys, "left_anti")
            changed = changed.unionByName(others.withColumn("gone", F.lit(False)))
        target = f"{self.data}/batch_id={batch_id}"
        # Rows of one bucket are brought together first: one file per bucket and version,
        # instead of one per task and bucket.
        changed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        rows = [(b, b in due or b not in versions) for b in sorted(_written_buckets(self.spark, target))]
        self.spark.createDataFrame(rows, "bucket int, full boolean").coalesce(1).write.mode("overwrite").parquet(f"{self.manifest}/batch_id={batch_id}")

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The rows of all keys that a batch wrote, as they were before it and as they are since."""
        target = f"{self.data}/batch_id={batch_id}"
        buckets = sorted(_written_buckets(self.spark, target))
        if not buckets:
            none = self.spark.createDataFrame([], f"{self.schema}, bucket int")
            return none, none
        written = self._load([f"{target}/bucket={b}" for b in buckets])
        old = self.read(batch_id, buckets).join(written.select(*self.keys), self.keys, "left_semi")
        return old, written.where("NOT gone").drop("gone", "batch_id")


def _written_buckets(spark: SparkSession, path: str) -> set[int]:
    """Bucket numbers of the ``bucket=B`` folders a partitioned write created (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return {int(n.split("=", 1)[1]) for n in names if n.startswith("bucket=")}
