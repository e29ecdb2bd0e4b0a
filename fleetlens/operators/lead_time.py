"""How early the threshold forecast warns, replayed over each device's whole history.

Every reading gets the forecast that was possible when it was taken, from itself and up to nine readings before it. Readings are
numbered per device and cut into chunks that repeat the last nine readings of the chunk before, so that each
forecast finds what it needs in its own chunk and no task has to take a device's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.operators.series import SERIES_LENGTH
from fleetlens.spec import FamilySpec

ALERT_STEPS = 7
CHUNK_READINGS = 10_000
NUMBERED_SECONDS = 3600


def number_in_order(readings: DataFrame, seconds: int = NUMBERED_SECONDS) -> DataFrame:
    """Adds ``number``, each reading's place from 1 in its device's order of time, arrival and signal.

    Readings are numbered within short periods, and each period goes on from the count of those before.
    """
    period = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', timestamp) div {seconds}")
    placed = readings.withColumn("__period", period)
    order = Window.partitionBy("device_id", "__period").orderBy("timestamp", "received_at", "signal")
    counts = placed.groupBy("device_id", "__period").agg(F.count(F.lit(1)).alias("__readings"))
    earlier = Window.partitionBy("device_id").orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("device_id", "__period", F.coalesce(F.sum("__readings").over(earlier), F.lit(0)).alias("__before"))
    numbered = placed.withColumn("__own", F.row_number().over(order)).join(before, ["device_id", "__period"])
    return numbered.select(*readings.columns, (F.col("__before") + F.col("__own")).alias("number"))


def warnings(typed: DataFrame, spec: FamilySpec, chunk: int = CHUNK_READINGS, seconds: int = NUMBERED_SECONDS) -> DataFrame:
    """``(family, device_id, alert_at, breached_at, outcome, lead_hours)`` of every device with a signal.

    A device is alerted at the first reading whose forecast sees the threshold within ALERT_STEPS readings, and breached at the first reading
    at or below it; only alerts before the breach count. Repeated readings count once; those without time or signal are left out.
    """
    readings = typed.select("device_id", "timestamp", "received_at", F.col(spec.signal).alias("signal")).dropna(subset=["device_id", "timestamp", "signal"]).distinct()
    numbered = number_in_order(readings, seconds)
    own = F.floor((F.col("number") - 1) / chunk)
    repeated = (F.col("number") - 1) % chunk >= chunk - (SERIES_LENGTH - 1)
    chunks = numbered.withColumn("__home", own).withColumn("__chunk", F.explode(F.when(repeated, F.array(own, own + 1)).otherwise(F.array(own))))
    frame = Window.partitionBy("device_id", "__chunk").orderBy("number").rowsBetween(-(SERIES_LENGTH - 1), 0)
    forecast = chunks.withColumn("__first", F.first("signal").over(frame)).where(F.col("__chunk") == F.col("__home"))
    steps_back = F.least(F.col("number"), F.lit(SERIES_LENGTH)) - 1
    slope = F.when(steps_back > 0, (F.col("signal") - F.col("__first")) / steps_back)
    steps = rules.steps_to_threshold(F.col("signal"), slope, spec.threshold)
    event = F.struct("number", "timestamp")
    devices = forecast.groupBy("device_id").agg(
        F.min(F.when(F.col("signal") <= spec.threshold, event)).alias("breach"), F.min(F.when(steps <= ALERT_STEPS, event)).alias("alert")
    )
    breach, alert = F.col("breach"), F.when(F.col("breach").isNull() | (F.col("alert.number") < F.col("breach.number")), F.col("alert"))
    outcome = (
        F.when(breach["number"] <= 2, "too_early").when(breach.isNotNull() & F.col("alert_at").isNotNull(), "warned")
        .when(breach.isNotNull(), "missed").when(F.col("alert_at").isNotNull(), "false_alarm").otherwise("quiet")
    )
    lead = F.expr("timestampdiff(MICROSECOND, alert_at, breached_at)") / 3.6e9
    return devices.withColumn("alert_at", alert["timestamp"]).withColumn("breached_at", breach["timestamp"]).select(
        F.lit(spec.name).alias("family"), "device_id", "alert_at", "breached_at", outcome.alias("outcome"), lead.alias("lead_hours")
    )


def outcome_summary(found: DataFrame) -> DataFrame:
    """Devices and mean lead hours per family and outcome."""
    return found.groupBy("family", "outcome").agg(F.count(F.lit(1)).alias("devices"), F.avg("lead_hours").alias("mean_lead_hours"))
