"""Fleet KPI queries and the KPI refresh job."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import diagnosis, evaluation, kpis
from fleetlens.operators.grouping import KPI_COLUMNS
from fleetlens.plans.common import both_forecasts
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import read_evaluation_runs, read_model_replies
from fleetlens.workspace import new_run_dir

log = logging.getLogger(__name__)


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.risk_counts(both_forecasts(spark, data_dir))


def urgent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.urgent_counts(both_forecasts(spark, data_dir))


def mean_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.mean_slope(both_forecasts(spark, data_dir))


def health_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.health_state_counts(both_forecasts(spark, data_dir))


def model_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_evaluation_runs(spark, data_dir)
    return kpis.model_kpis(evaluation.run_scores(runs), evaluation.vendor_metrics(runs))


def kpi_groups(forecasts: DataFrame, latest_replies: DataFrame, runs: DataFrame) -> dict:
    """Builders of each KPI group from prepared inputs: forecast rows, the latest parsed reply per
    (family, device), and evaluation runs."""
    return {
        "risk_counts": lambda: kpis.risk_counts(forecasts),
        "urgent_counts": lambda: kpis.urgent_counts(forecasts),
        "mean_slope": lambda: kpis.mean_slope(forecasts),
        "health_state_counts": lambda: kpis.health_state_counts(forecasts),
        "cause_counts": lambda: diagnosis.cause_counts(latest_replies),
        "model_kpis": lambda: kpis.model_kpis(evaluation.run_scores(runs), evaluation.vendor_metrics(runs)),
    }


def refresh_kpis(spark: SparkSession, forecasts: DataFrame, latest_replies: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    return write_kpis(spark, kpi_groups(forecasts, latest_replies, runs), out_dir)


def write_kpis(spark: SparkSession, builders: dict, out_dir: str) -> DataFrame:
    """Compute every group into its own folder, then replace the KPI table with the union.

    A group that fails is logged and left out; the others are still written. The KPI table is
    overwritten as a whole, so groups that vanished from the data vanish from it.
    """
    def compute(item) -> str | None:
        name, build = item
        try:
            write_table(build().select(F.lit(name).alias("metric"), *KPI_COLUMNS), f"{out_dir}/groups/{name}")
            return name
        except Exception:
            log.exception("KPI group %s failed; the other groups are kept", name)
            return None

    # The groups are small independent jobs: submitted together, Spark runs them side by side.
    groups = list(builders.items())
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        done = [n for n in pool.map(compute, groups) if n is not None]
    if not done:
        raise RuntimeError("every KPI group failed; the KPI table is left as it was")
    parts = [spark.read.parquet(f"{out_dir}/groups/{n}") for n in done]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    write_table(table, f"{out_dir}/kpis")
    return spark.read.parquet(f"{out_dir}/kpis")


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "fleet_kpis")
    write_table(both_forecasts(spark, data_dir), f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    latest = diagnosis.latest_per_device(diagnosis.parse_diagnoses(read_model_replies(spark, data_dir)))
    return refresh_kpis(spark, forecasts, latest, read_evaluation_runs(spark, data_dir), out)
