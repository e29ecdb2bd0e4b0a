"""Proactive forecast queries and the forecast job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import lead_time, series
from fleetlens.plans.common import family_forecast, typed_telemetry
from fleetlens.sources.sinks import write_all, write_results, write_table
from fleetlens.sources.tables import read_results
from fleetlens.spec import DSL, FIBRE, FamilySpec
from fleetlens.workspace import new_run_dir


def run_forecast_job(spark: SparkSession, data_dir: str, spec: FamilySpec, out_dir: str) -> DataFrame:
    """Write the wide series table, the nested reports and the summary; return the forecast rows.

    The forecast is written once and read back, so the three outputs share one computation.
    """
    fc = series.forecast(typed_telemetry(spark, data_dir, spec), spec)
    write_table(fc, f"{out_dir}/forecast")
    fc = spark.read.parquet(f"{out_dir}/forecast")
    write_all([
        lambda: write_table(series.wide_series(fc, spec), f"{out_dir}/wide_series"),
        lambda: write_results(series.forecast_report(fc, spec), f"{out_dir}/report"),
        lambda: write_table(series.forecast_summary(fc), f"{out_dir}/summary"),
    ])
    return fc.select(*series.forecast_columns(spec))


def fibre_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forecast_job(spark, data_dir, FIBRE, new_run_dir(spark, "fibre_forecast"))


def dsl_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forecast_job(spark, data_dir, DSL, new_run_dir(spark, "dsl_forecast"))


def fibre_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows without writing anything."""
    return series.forecast(typed_telemetry(spark, data_dir, FIBRE), FIBRE).select(*series.forecast_columns(FIBRE))


def dsl_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forecast(typed_telemetry(spark, data_dir, DSL), DSL).select(*series.forecast_columns(DSL))


def _critical(spark: SparkSession, data_dir: str, spec: FamilySpec) -> DataFrame:
    fc = series.forecast(typed_telemetry(spark, data_dir, spec), spec)
    return series.critical_devices(fc).select(
        "device_id", *spec.metadata, f"{spec.prefix}_last", "slope", "steps_to_threshold"
    )


def fibre_critical_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _critical(spark, data_dir, FIBRE)


def dsl_critical_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _critical(spark, data_dir, DSL)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: forecast devices, mean of the unrounded slopes and devices per risk level."""
    from pyspark.sql import functions as F

    parts = [
        series.forecast_summary(series.forecast(typed_telemetry(spark, data_dir, spec), spec)).select(F.lit(spec.name).alias("family"), "*")
        for spec in (FIBRE, DSL)
    ]
    return parts[0].unionByName(parts[1])


def fibre_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide layout of the fibre forecast: rx_T1..T10, timestamp_T1..T10, statistics, horizon, risk."""
    fc = series.forecast(typed_telemetry(spark, data_dir, FIBRE), FIBRE)
    return series.wide_series(fc, FIBRE)


def dsl_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = series.forecast(typed_telemetry(spark, data_dir, DSL), DSL)
    return series.wide_series(fc, DSL)


def fibre_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested report per fibre device: rounded evolution, prediction, message, action, cause risk."""
    fc = series.forecast(typed_telemetry(spark, data_dir, FIBRE), FIBRE)
    return series.forecast_report(fc, FIBRE)


def dsl_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = series.forecast(typed_telemetry(spark, data_dir, DSL), DSL)
    return series.forecast_report(fc, DSL)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested forecast reports of both families, written as JSON Lines with nulls kept, and read back."""
    out = f"{new_run_dir(spark, 'forecast-report')}/reports"
    reports = [series.coded_report(family_forecast(spark, data_dir, spec), spec) for spec in (FIBRE, DSL)]
    reports = reports[0].unionByName(reports[1])
    write_results(reports, out)
    return read_results(spark, out, reports.schema)


def forecast_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device whether the forecast would have warned before its signal left the norm, and how long before.

    The run's folder also gets the devices per outcome and the mean lead of each family.
    """
    out = new_run_dir(spark, "forecast-lead-time")
    parts = [lead_time.warnings(typed_telemetry(spark, data_dir, spec, keep_signal_text=False), spec) for spec in (FIBRE, DSL)]
    write_table(parts[0].unionByName(parts[1]), f"{out}/devices")
    found = spark.read.parquet(f"{out}/devices")
    write_results(lead_time.outcome_summary(found), f"{out}/summary")
    return found
