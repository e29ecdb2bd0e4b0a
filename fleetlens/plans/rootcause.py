"""Root-cause jobs: unhealthy devices, prompts with the whole catalog, model calls, parsed causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import class_name
from fleetlens.functions.text import build_prompt, describe_device, display_label
from fleetlens.operators import diagnosis, generation, prepare, retrieval, training
from fleetlens.plans.common import family_snapshot
from fleetlens.plans.health import trained_run
from fleetlens.sources.sinks import write_results, write_table
from fleetlens.sources.tables import read_cause_catalog
from fleetlens.spec import DSL, FIBRE, FamilySpec
from fleetlens.workspace import new_run_dir

UNHEALTHY = ("degraded", "critical")


def configured_backend(spark: SparkSession) -> generation.HttpGenerateBackend:
    """The text-generation service that ``fleetlens.llm.url`` and ``fleetlens.llm.model`` name."""
    url = spark.conf.get("fleetlens.llm.url", None)
    if not url:
        raise RuntimeError("set fleetlens.llm.url to the address of a text-generation service")
    return generation.HttpGenerateBackend(url, spark.conf.get("fleetlens.llm.model", "default"))


def unhealthy_devices(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    """Snapshot devices the family's forest predicts degraded or critical, with their measures."""
    model = trained_run(spark, data_dir, spec).model()
    snap = family_snapshot(spark, data_dir, spec).select(*prepare.snapshot_columns(spec))
    keep = ["device_id", *spec.features, "health_score", *spec.metadata]
    scored = training.predict(model, snap, spec, keep)
    return scored.where(F.col("predicted_class").isin(*UNHEALTHY))


def prompts(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    devices = unhealthy_devices(spark, data_dir, spec)
    context = retrieval.catalog_context(read_cause_catalog(spark, data_dir).where(F.col("family") == spec.name))
    desc = describe_device(spec, F.col("predicted_class"))
    # One context row per family (nine causes): a bounded broadcast.
    return devices.withColumn("family", F.lit(spec.name)).join(F.broadcast(context), "family").select(
        "family", "device_id", "predicted_class", display_label(F.col("predicted_class"), spec).alias("health_label"),
        "confidence", "risk_level", "recommended_action",
        build_prompt(desc, F.col("confidence"), F.col("context")).alias("prompt"),
    )


def diagnosis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts(spark, data_dir, FIBRE).unionByName(prompts(spark, data_dir, DSL))


def run_generation(spark: SparkSession, prompt_rows: DataFrame, backend, out_dir: str) -> DataFrame:
    """Call the backend once per prompt and store the raw replies; return the stored table."""
    write_table(generation.generate_replies(prompt_rows, backend), f"{out_dir}/raw_replies")
    return spark.read.parquet(f"{out_dir}/raw_replies")


def generate_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "generate_diagnoses")
    return run_generation(spark, diagnosis_prompts(spark, data_dir), configured_backend(spark), out)


def run_root_cause_job(spark: SparkSession, data_dir: str, spec: FamilySpec, out_dir: str, backend=None) -> DataFrame:
    """Prompt, generate, store, parse: one row per unhealthy device with its three ranked causes."""
    p = prompts(spark, data_dir, spec)
    write_table(p, f"{out_dir}/prompts")
    p = spark.read.parquet(f"{out_dir}/prompts")
    replies = run_generation(spark, p, backend or configured_backend(spark), out_dir)
    parsed = diagnosis.parse_diagnoses(replies.withColumn("reply_id", F.monotonically_increasing_id()))
    probs = F.try_variant_get(F.col("diag"), "$.probabilites", "map<string,struct<nom:string,probabilite:string>>")
    joined = parsed.join(p.select("device_id", "predicted_class", "health_label", "confidence", "risk_level", "recommended_action"), "device_id")
    records = joined.select(
        "device_id", "predicted_class", "health_label",
        F.when(F.col("parsed"), F.struct("cause_principale", probs.alias("probabilites"), "explication", "action_recommandee")).alias("diagnostic"),
        "raw_response",
        F.col("confidence").alias("scenario1_confidence"), F.col("risk_level").alias("scenario1_risk_level"),
        F.col("recommended_action").alias("scenario1_action"),
    )
    write_results(records, f"{out_dir}/diagnoses")
    stored = spark.read.json(f"{out_dir}/diagnoses", schema=records.schema)
    ranked = [F.col("diagnostic.probabilites")[f"cause_{i}"]["nom"].alias(f"cause_{i}") for i in (1, 2, 3)]
    return stored.select(
        F.lit(spec.name).alias("family"), "device_id", "predicted_class", "health_label",
        F.col("diagnostic").isNotNull().alias("parsed"), F.col("diagnostic.cause_principale").alias("cause_principale"),
        *ranked, "scenario1_confidence", "scenario1_risk_level", "scenario1_action",
    )


def fibre_root_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_root_cause_job(spark, data_dir, FIBRE, new_run_dir(spark, "fibre_root_cause"))


def dsl_root_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_root_cause_job(spark, data_dir, DSL, new_run_dir(spark, "dsl_root_cause"))


def cause_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.cause_documents(read_cause_catalog(spark, data_dir))


def embed_cause_documents(spark: SparkSession, data_dir: str, embedder: generation.HashingEmbedder | None = None) -> DataFrame:
    """Embed each cause document and store vector and text together (Parquet)."""
    embedder = embedder or generation.HashingEmbedder()
    out = new_run_dir(spark, "cause_embeddings")
    docs = cause_documents(spark, data_dir)
    write_table(docs.withColumn("embedding", generation.embedding_udf(embedder)(F.col("document"))), f"{out}/embeddings")
    return spark.read.parquet(f"{out}/embeddings")


def nearest_causes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k catalog causes whose documents are nearest to every snapshot device's description, per family."""
    parts = []
    for spec in (FIBRE, DSL):
        snap = family_snapshot(spark, data_dir, spec)
        state = F.coalesce(class_name(F.col("health_score")), F.lit("inconnu"))
        parts.append(snap.select(F.lit(spec.name).alias("family"), "device_id", describe_device(spec, state).alias("text")))
    return retrieval.nearest_causes(parts[0].unionByName(parts[1]), cause_documents(spark, data_dir), k)
