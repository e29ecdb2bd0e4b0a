"""Shared building blocks of the queries: typed telemetry, snapshots and forecasts per family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import prepare, series
from fleetlens.sources.tables import read_raw_telemetry
from fleetlens.spec import DSL, FIBRE, FamilySpec


def typed_telemetry(spark: SparkSession, data_dir: str, spec: FamilySpec, keep_signal_text: bool = True) -> DataFrame:
    return prepare.parse_telemetry(read_raw_telemetry(spark, data_dir, spec), spec, keep_signal_text)


def family_snapshot(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    """Latest imputed reading per device, with root cause and arrival time of the chosen row."""
    return prepare.snapshot(typed_telemetry(spark, data_dir, spec), spec)


def family_forecast(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    return series.forecast(typed_telemetry(spark, data_dir, spec), spec)


def both_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fibre and DSL forecasts in one frame: family, vendor (NULL for DSL), city and the signal."""
    parts = []
    for spec in (FIBRE, DSL):
        fc = family_forecast(spark, data_dir, spec)
        vendor = F.col("vendor") if spec.has_vendor else F.lit(None).cast("string")
        parts.append(
            fc.select(
                F.lit(spec.name).alias("family"), "device_id", vendor.alias("vendor"), "city", "health_score",
                F.col(f"{spec.prefix}_last").alias("signal_last"), "slope", "steps_to_threshold", "risk_level", "trend",
            )
        )
    return parts[0].unionByName(parts[1])
