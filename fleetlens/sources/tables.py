"""Table readers. Each reads Parquet with its declared schema and, where a table may hold
a row logged twice under one key, keeps one copy per key (copies are identical)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import schemas
from fleetlens.spec import FamilySpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_raw_telemetry(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    return read_table(spark, data_dir, spec.table, schemas.raw_telemetry_schema(spec))


def read_cause_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cause_catalog", schemas.CAUSE_CATALOG).dropDuplicates(["family", "cause_no"])


def read_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies", schemas.MODEL_REPLIES).dropDuplicates(["reply_id"])


def read_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "evaluation_runs", schemas.EVALUATION_RUNS).dropDuplicates(["run_id"])


def read_dataset_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_polls", schemas.DATASET_POLLS).dropDuplicates(["poll_id"])


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests", schemas.SCORING_REQUESTS).dropDuplicates(["request_id"])


def read_telemetry_csv(spark: SparkSession, path: str, spec: FamilySpec) -> DataFrame:
    """Raw telemetry exported as UTF-8 CSV with a header, columns taken by name and cast as declared.

    Columns that the file lacks are null, and others than the declared ones are left out.
    """
    raw = spark.read.option("header", "true").option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(path)
    declared = schemas.raw_telemetry_schema(spec)
    names = {c.strip().lower(): c for c in raw.columns}
    value = lambda f: F.col(f"`{names[f.name.lower()]}`").try_cast(f.dataType) if f.name.lower() in names else F.lit(None).cast(f.dataType)
    return raw.select(*[value(f).alias(f.name) for f in declared])


def read_results(spark: SparkSession, path: str, schema, optional: bool = False, lines: bool = True) -> DataFrame:
    """JSON results with a declared schema: one record to a line, or without ``lines`` an array or object to a file.

    A malformed record fails the read, as does a file of the other layout whose records span lines. With ``optional``, a missing path reads as an empty frame, as monitoring treats absent results.
    """
    try:
        return spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", str(not lines).lower()).json(path)
    except Exception as exc:
        if optional and ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise


def read_knowledge_base(spark: SparkSession, path: str, family: str) -> DataFrame:
    """A cause catalog stored as one JSON array of ``{Cause, Indicators, Description}``; the
    position in the file gives ``cause_no`` from 1."""
    item = "array<struct<Cause: string, Indicators: array<string>, Description: string>>"
    doc = spark.read.text(path, wholetext=True)
    return doc.select(F.posexplode(F.from_json("value", item)).alias("pos", "c")).select(
        F.lit(family).alias("family"), (F.col("pos") + 1).cast("int").alias("cause_no"),
        F.col("c.Cause").alias("cause"), F.col("c.Indicators").alias("indicators"), F.col("c.Description").alias("description"),
    )


def file_versions(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Last modification time of each watched raw dataset (``{dataset: path or glob}``).

    The binary-file source lists files with their modification times; file contents are not
    read because only metadata columns are selected.
    """
    parts = [
        spark.read.format("binaryFile").load(p).select(F.lit(name).alias("dataset"), "path", "modificationTime")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset").agg(
        F.max("modificationTime").cast("timestamp_ntz").alias("modified_at"), F.count(F.lit(1)).alias("files")
    )
