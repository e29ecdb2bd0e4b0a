"""Telemetry queries: typed ingest, imputation, snapshots, profiles, label audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import labels, prepare, profile
from fleetlens.plans.common import family_snapshot, typed_telemetry
from fleetlens.sources.sinks import write_all, write_table
from fleetlens.sources.tables import read_raw_telemetry
from fleetlens.spec import DSL, FIBRE, FamilySpec
from fleetlens.workspace import new_run_dir


def run_ingest(spark: SparkSession, data_dir: str, spec: FamilySpec, out_dir: str) -> DataFrame:
    """Typed rows to ``out_dir/typed``, rows without reading time to ``out_dir/quarantine``."""
    raw = read_raw_telemetry(spark, data_dir, spec)
    write_all([
        lambda: write_table(prepare.parse_telemetry(raw, spec), f"{out_dir}/typed"),
        lambda: write_table(prepare.quarantine_telemetry(raw), f"{out_dir}/quarantine"),
    ])
    return spark.read.parquet(f"{out_dir}/typed")


def fibre_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, FIBRE, new_run_dir(spark, "fibre_ingest"))


def dsl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, DSL, new_run_dir(spark, "dsl_ingest"))


def _impute(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    typed = typed_telemetry(spark, data_dir, spec, keep_signal_text=False)
    cols = [c for c in prepare.ingest_columns(spec) if c not in spec.passthrough]
    return prepare.impute_mean(typed, spec.measures).select(*cols)


def fibre_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute(spark, data_dir, FIBRE)


def dsl_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute(spark, data_dir, DSL)


def run_snapshot(spark: SparkSession, data_dir: str, spec: FamilySpec, out_dir: str) -> DataFrame:
    """Overwrite the snapshot table and return it."""
    write_table(family_snapshot(spark, data_dir, spec).select(*prepare.snapshot_columns(spec)), f"{out_dir}/snapshot")
    return spark.read.parquet(f"{out_dir}/snapshot")


def fibre_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_snapshot(spark, data_dir, FIBRE, new_run_dir(spark, "fibre_snapshot"))


def dsl_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_snapshot(spark, data_dir, DSL, new_run_dir(spark, "dsl_snapshot"))


def vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and devices per vendor prefix of the device id, over all stored rows."""
    raw = read_raw_telemetry(spark, data_dir, FIBRE).select("device_id")
    vendors = ["HUAWEI", "NOKIA"]
    tagged = raw.select(
        "device_id",
        F.when(F.col("device_id").startswith("HUAWEI"), "HUAWEI").when(F.col("device_id").startswith("NOKIA"), "NOKIA").alias("vendor"),
    ).where(F.col("vendor").isNotNull())
    counts = tagged.groupBy("vendor").agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"))
    all_vendors = spark.createDataFrame([(v,) for v in vendors], "vendor string")
    return all_vendors.join(F.broadcast(counts), "vendor", "left").select(
        "vendor", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("devices", F.lit(0)).alias("devices")
    )


def _profile(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    return profile.profile_telemetry(typed_telemetry(spark, data_dir, spec, keep_signal_text=False), spec.measures)


def fibre_telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, FIBRE)


def dsl_telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, DSL)


def _class_distribution(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    # Labels need no filled measures, so no means are computed.
    snap = prepare.snapshot(typed_telemetry(spark, data_dir, spec), spec, means=dict.fromkeys(spec.features))
    return profile.value_distribution(snap, ["health_score"], "devices")


def fibre_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_distribution(spark, data_dir, FIBRE)


def dsl_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_distribution(spark, data_dir, DSL)


def root_cause_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per recorded root cause and family; the counts are partial-aggregated per family."""
    parts = [
        typed_telemetry(spark, data_dir, spec, keep_signal_text=False).select(F.lit(spec.name).alias("family"), "root_cause")
        for spec in (FIBRE, DSL)
    ]
    both = parts[0].unionByName(parts[1])
    return profile.value_distribution(both, ["family", "root_cause"], "readings", within=["family"]).select(
        "family", "root_cause", "readings", "percent"
    )


def _correlations(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    return profile.label_correlations(family_snapshot(spark, data_dir, spec), spec.features)


def fibre_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correlations(spark, data_dir, FIBRE)


def dsl_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correlations(spark, data_dir, DSL)


def fibre_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.fibre_rule_labels(family_snapshot(spark, data_dir, FIBRE))


def dsl_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.dsl_rule_labels(family_snapshot(spark, data_dir, DSL))


def dsl_line_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.line_capacity(family_snapshot(spark, data_dir, DSL))


def dsl_profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.profile_labels(family_snapshot(spark, data_dir, DSL))


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded label against rule label per family; the rule is computed on the snapshot row itself."""
    parts = []
    for spec, rule in (
        (FIBRE, labels.fibre_rule_label(F.col("temperature_c"), F.col("bias_current_ua"))),
        (DSL, labels.dsl_rule_label(
            labels.rate_ratio(F.col("downstream_curr_rate_kbps"), F.col("downstream_max_rate_kbps")), F.col("crc_errors_total"))),
    ):
        snap = family_snapshot(spark, data_dir, spec)
        parts.append(snap.select(F.lit(spec.name).alias("family"), "health_score", rule.alias("rule_label")))
    both = parts[0].unionByName(parts[1])
    dist = profile.value_distribution(both, ["family", "health_score", "rule_label"], "devices", within=["family", "health_score"])
    return dist.select("family", "health_score", "rule_label", "devices", (F.col("percent") / 100.0).alias("share"))


def approx_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per family and city (HyperLogLog++, 1% target error).

    Sketches merge in the partial aggregate, so the exchange carries one sketch per group and
    map task whatever the number of devices.
    """
    parts = [
        read_raw_telemetry(spark, data_dir, spec).select(
            F.lit(spec.name).alias("family"), F.coalesce("city", F.lit("UNKNOWN")).alias("city"), "device_id"
        )
        for spec in (FIBRE, DSL)
    ]
    both = parts[0].unionByName(parts[1])
    return both.rollup("family", "city").agg(F.approx_count_distinct("device_id", 0.01).alias("devices_estimate")).where(
        F.col("family").isNotNull()
    ).select("family", "city", "devices_estimate")
