"""Health over time: incidents of each device, the fleet's state hour by hour, and what followed each prediction.

Histories are searched in two steps, within short periods and over one row a period, so that no task has to order
all readings of a device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.governance import prior_max
from fleetlens.operators.grouping import UNKNOWN
from fleetlens.spec import CLASS_NAMES

PERIOD_SECONDS = 3600
HEALTHY_CAUSE = "NORMAL"


def class_of(score: Column) -> Column:
    """The health class of a recorded score, null for any other value."""
    return F.when(score.isin(0, 1, 2), F.try_element_at(F.array(*map(F.lit, CLASS_NAMES)), score + 1))


def _hours_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / 3.6e9


def incidents(readings: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One row per unbroken run of degraded or critical readings of a device.

    ``readings``: family, device_id, timestamp, health_score, root_cause. Readings of the same moment count as one, the worst. All readings
    with the same healthy reading before them belong together: the ill ones are an incident, and the healthy one, if there is one, ends it.
    """
    device = ["family", "device_id"]
    causes = F.collect_set(F.when(F.col("root_cause") != HEALTHY_CAUSE, F.col("root_cause")))
    moments = readings.where(F.col("health_score").isin(0, 1, 2)).groupBy(*device, "timestamp").agg(
        F.max("health_score").alias("score"), causes.alias("causes")
    )
    ill, at = F.col("score") > 0, F.col("timestamp")
    moments = moments.withColumn("healthy_at", F.when(~ill, at))
    placed = prior_max(moments, device, "timestamp", ["timestamp"], "healthy_at", seconds)
    runs = placed.groupBy(*device, "__prior").agg(
        F.min(F.when(ill, at)).alias("started_at"), F.max("healthy_at").alias("ended_at"), F.count_if(ill).alias("readings"),
        F.max("score").alias("worst"), F.flatten(F.collect_set(F.when(ill, F.col("causes")))).alias("causes"),
    )
    return runs.where(F.col("readings") > 0).select(
        *device, "started_at", "ended_at", _hours_between("started_at", "ended_at").alias("hours"), "readings",
        class_of(F.col("worst")).alias("worst_state"), F.array_sort(F.array_distinct("causes")).alias("root_causes"),
    )


def hourly_states(readings: DataFrame) -> DataFrame:
    """Devices per family, full hour, city and state, each by its newest reading among those received by then.

    ``readings``: family, device_id, timestamp, received_at, health_score, city. Readings are first reduced to the newest of each device and
    hour of arrival. Only changes are counted then: a device leaves its old city and state and enters the new ones.
    """
    device = ["family", "device_id"]
    full = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
    hour = F.when(full == F.col("received_at"), full).otherwise(full + F.expr("INTERVAL 1 HOUR"))
    newest = F.max(F.struct("timestamp", "received_at", "health_score", "city"))
    arrivals = readings.groupBy(*device, hour.alias("hour")).agg(newest.alias("reading"))
    order = Window.partitionBy(*device).orderBy("hour")
    known = arrivals.withColumn("reading", F.max("reading").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct(
        F.coalesce("reading.city", F.lit(UNKNOWN)).alias("city"), F.coalesce(class_of(F.col("reading.health_score")), F.lit("unknown")).alias("state")
    )
    moves = known.select(*device, "hour", place.alias("new")).withColumn("old", F.lag("new").over(order))
    moves = moves.where(~F.col("new").eqNullSafe(F.col("old")))
    steps = F.array(F.struct(F.col("new").alias("place"), F.lit(1).alias("change")), F.struct(F.col("old").alias("place"), F.lit(-1).alias("change")))
    changes = moves.select("family", "hour", F.inline(steps)).where("place IS NOT NULL").groupBy(
        "family", "place.city", "place.state", "hour"
    ).agg(F.sum("change").alias("change"))

    in_time = Window.partitionBy("family", "city", "state").orderBy("hour")
    levels = changes.withColumn("devices", F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    levels = levels.withColumn("next", F.lead("hour").over(in_time)).where(F.col("devices") > 0)
    last = arrivals.groupBy("family").agg(F.max("hour").alias("last"))  # one row a family
    until = F.coalesce(F.col("next") - F.expr("INTERVAL 1 HOUR"), F.col("last"))
    hours = F.explode(F.sequence(F.col("hour"), until, F.expr("INTERVAL 1 HOUR")))
    return levels.join(F.broadcast(last), "family").select("family", hours.alias("hour"), "city", "state", "devices")


def next_states(requests: DataFrame, readings: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Adds to each request the first state its device recorded after it: ``observed_at`` and ``observed_score``.

    ``requests``: family, device_id, received_at and others; ``readings``: family, device_id, timestamp, health_score. Requests that no
    reading follows are left out. Of readings of the same moment the worst counts.
    """
    device = ["family", "device_id"]
    states = readings.where(F.col("health_score").isin(0, 1, 2)).groupBy(*device, F.col("timestamp").alias("at")).agg(F.max("health_score").alias("score"))
    states = states.select(*device, "at", F.struct("at", "score").alias("state"), F.lit(None).cast(requests.select(F.struct("*")).schema[0].dataType).alias("request"))
    asked = requests.select(*device, F.col("received_at").alias("at"), F.lit(None).cast(states.schema["state"].dataType).alias("state"), F.struct("*").alias("request"))
    period = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', at) div {seconds}")
    events = states.unionByName(asked).withColumn("period", period)

    # Latest first, and at the same moment requests first: what lies before a request in this order came after it.
    before = (Window.unboundedPreceding, -1)
    periods = events.groupBy(*device, "period").agg(F.min("state").alias("first"))
    later = F.min("first").over(Window.partitionBy(*device).orderBy(F.desc("period")).rowsBetween(*before))
    inside = Window.partitionBy(*device, "period").orderBy(F.desc("at"), F.col("state").isNotNull()).rowsBetween(*before)
    found = events.withColumn("inside", F.min("state").over(inside)).where("request IS NOT NULL").join(
        periods.select(*device, "period", later.alias("later")), [*device, "period"]
    ).withColumn("next", F.coalesce("inside", "later"))
    return found.where("next IS NOT NULL").select("request.*", F.col("next.at").alias("observed_at"), F.col("next.score").alias("observed_score"))


def prediction_outcomes(predictions: DataFrame, followed: DataFrame) -> DataFrame:
    """Predictions (rows of the scorer) with the state that followed their request (rows of ``next_states``)."""
    observed = class_of(F.col("observed_score"))
    return predictions.select("request_id", "instance_no", "predicted_class").join(followed, "request_id").select(
        "request_id", "instance_no", "deployment", "family", "device_id", "received_at", "predicted_class", observed.alias("observed_class"),
        "observed_at", _hours_between("received_at", "observed_at").alias("hours_later"), (F.col("predicted_class") == observed).alias("correct"),
    )


def outcome_scores(outcomes: DataFrame) -> DataFrame:
    """Accuracy and degraded recall of the served predictions, per deployment and family."""
    degraded = F.col("observed_class") == "degraded"
    return outcomes.groupBy("deployment", "family").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(F.when(degraded, F.col("correct").cast("double"))).alias("degraded_recall"),
    )
