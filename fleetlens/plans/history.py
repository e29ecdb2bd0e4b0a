"""Health histories: incidents, the fleet's state by the hour, and outcomes of served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import history
from fleetlens.plans.common import typed_telemetry
from fleetlens.plans.scoring import score_requests
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import read_scoring_requests
from fleetlens.spec import DSL, FIBRE
from fleetlens.workspace import new_run_dir, stored

COLUMNS = ["device_id", "timestamp", "received_at", "health_score", "root_cause", "city"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [typed_telemetry(spark, data_dir, spec, keep_signal_text=False).select(F.lit(spec.name).alias("family"), *COLUMNS) for spec in (FIBRE, DSL)]
    return parts[0].unionByName(parts[1])


def health_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken period in which a device was degraded or critical."""
    return history.incidents(_readings(spark, data_dir))


def fleet_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per state and city at every full hour, from the readings received by then."""
    return history.hourly_states(_readings(spark, data_dir))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions with the health state recorded next; the scores per deployment are written beside them."""
    requests = read_scoring_requests(spark, data_dir).select("request_id", "deployment", "family", "device_id", "received_at")
    followed = history.next_states(requests, _readings(spark, data_dir))
    outcomes = stored(spark, history.prediction_outcomes(score_requests(spark, data_dir), followed), "prediction_outcomes")
    write_table(history.outcome_scores(outcomes), f"{new_run_dir(spark, 'prediction_outcomes')}/scores")
    return outcomes
