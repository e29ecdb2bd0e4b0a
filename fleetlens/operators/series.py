"""Forecast of the readings left before a device's signal crosses its critical threshold.

Per device with exactly ten readings: the ordered series, its statistics, the endpoint slope,
the horizon in readings, a risk level and a trend label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.operators.prepare import OTHER_TEXTS, SIGNAL_TEXT, other_measures
from fleetlens.operators.skew import keep_keys_with_count
from fleetlens.spec import FamilySpec

SERIES_LENGTH = 10


def _ordering_columns(spec: FamilySpec) -> list[tuple[str, str, str]]:
    """Name, source column and type of what orders readings of one time and arrival: the raw columns, signal first."""
    texts = [(f"{m}_text", f"{OTHER_TEXTS}.{m}", "string") for m in other_measures(spec)]
    named = [(c, c, "string") for c in (*spec.passthrough, "root_cause", *spec.metadata)]
    split = len(spec.passthrough)
    return [(SIGNAL_TEXT, SIGNAL_TEXT, "string"), *named[:split], *texts, ("health_score", "health_score", "int"), *named[split:]]


def reading_struct(spec: FamilySpec):
    """One reading as a struct whose natural order is the series order: time, arrival, then the raw columns, missing values last."""
    ties = [c for name, source, _ in _ordering_columns(spec) for c in (F.col(source).isNull().alias(f"{name}_missing"), F.col(source).alias(name))]
    return F.struct("timestamp", "received_at", *ties, F.col(spec.signal).alias("value"))


def reading_schema(spec: FamilySpec) -> str:
    """The type of ``reading_struct``."""
    ties = "".join(f"{name}_missing: boolean, {name}: {kind}, " for name, _, kind in _ordering_columns(spec))
    return f"struct<timestamp: timestamp_ntz, received_at: timestamp_ntz, {ties}value: double>"


def ordered_series(typed: DataFrame, spec: FamilySpec, n: int = SERIES_LENGTH) -> DataFrame:
    """One row per device with exactly ``n`` readings: the readings sorted by time, plus statistics.

    Devices with more readings are removed before the shuffle (see ``keep_keys_with_count``),
    so each reducer group holds at most ``n`` rows and ``collect_list`` stays bounded.
    """
    p = spec.prefix
    rows = keep_keys_with_count(typed, "device_id", n)
    return rows.groupBy("device_id").agg(
        F.array_sort(F.collect_list(reading_struct(spec))).alias("readings"),
        F.avg(spec.signal).alias(f"{p}_mean"),
        F.stddev_samp(spec.signal).alias(f"{p}_std"),
        F.min(spec.signal).alias(f"{p}_min"),
        F.max(spec.signal).alias(f"{p}_max"),
    )


def from_readings(s: DataFrame, spec: FamilySpec, n: int = SERIES_LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forecast fields from a sorted ``readings`` array of ``n`` readings (plus ``keep`` columns)."""
    p = spec.prefix
    last_reading = F.element_at("readings", n)
    meta = [last_reading[c].alias(c) for c in spec.metadata]
    base = s.select(
        "device_id", *meta, *keep,
        last_reading["health_score"].alias("health_score"),
        last_reading["root_cause"].alias("root_cause"),
        F.transform("readings", lambda r: r["value"]).alias(f"{p}_series"),
        F.transform("readings", lambda r: r["timestamp"]).alias("timestamp_series"),
        F.element_at("readings", 1)["value"].alias(f"{p}_first"),
        last_reading["value"].alias(f"{p}_last"),
    )
    slope = rules.endpoint_slope(F.col(f"{p}_first"), F.col(f"{p}_last"), n)
    steps = rules.steps_to_threshold(F.col(f"{p}_last"), F.col("slope"), spec.threshold)
    return (
        base.withColumn("slope", slope)
        .withColumn("steps_to_threshold", steps)
        .withColumn("risk_level", rules.forecast_risk(F.col("slope"), F.col("steps_to_threshold")))
        .withColumn("trend", rules.trend_label(F.col("slope")))
    )


def forecast(typed: DataFrame, spec: FamilySpec, n: int = SERIES_LENGTH) -> DataFrame:
    """The forecast row per complete device (``typed`` must carry ``SIGNAL_TEXT``)."""
    p = spec.prefix
    stats = (f"{p}_mean", f"{p}_std", f"{p}_min", f"{p}_max")
    fc = from_readings(ordered_series(typed, spec, n), spec, n, keep=stats)
    lower, upper = rules.confidence_band(F.col(f"{p}_last"), F.col(f"{p}_std"))
    return fc.withColumn("ci_lower", lower).withColumn("ci_upper", upper)


def forecast_columns(spec: FamilySpec) -> list[str]:
    p = spec.prefix
    return [
        "device_id", *spec.metadata, "health_score", "root_cause", f"{p}_series", f"{p}_first", f"{p}_last",
        f"{p}_mean", f"{p}_std", f"{p}_min", f"{p}_max", "slope", "steps_to_threshold", "ci_lower", "ci_upper",
        "risk_level", "trend",
    ]


def wide_series(fc: DataFrame, spec: FamilySpec, n: int = SERIES_LENGTH) -> DataFrame:
    """The wide layout: ``<p>_T1..Tn`` values and ``timestamp_T1..Tn`` columns per device."""
    p = spec.prefix
    values = [F.col(f"{p}_series")[i].alias(f"{p}_T{i + 1}") for i in range(n)]
    times = [F.col("timestamp_series")[i].alias(f"timestamp_T{i + 1}") for i in range(n)]
    stats = [f"{p}_mean", f"{p}_std", f"{p}_min", f"{p}_max", f"{p}_last", f"{p}_first"]
    return fc.select(
        "device_id", *values, *times, "health_score", "root_cause", *spec.metadata, "slope", *stats,
        "ci_lower", "ci_upper", F.lit(spec.threshold).alias(f"{p}_threshold"),
        F.col("steps_to_threshold").alias("jours_avant_seuil"), F.col("risk_level").alias("niveau_risque"),
    )


def _r2(c: str):
    return F.round(F.col(c), 2)


def forecast_report(fc: DataFrame, spec: FamilySpec, n: int = SERIES_LENGTH) -> DataFrame:
    """One nested report per device: rounded evolution, prediction and diagnostic texts."""
    p = spec.prefix
    evolution = F.struct(
        *[F.round(F.col(f"{p}_series")[i], 2).alias(f"{p}_T{i + 1}") for i in range(n)],
        _r2(f"{p}_first").alias(f"{p}_first"), _r2(f"{p}_last").alias(f"{p}_last"),
        _r2(f"{p}_mean").alias(f"{p}_mean"), _r2(f"{p}_std").alias(f"{p}_std"),
        _r2(f"{p}_min").alias(f"{p}_min"), _r2(f"{p}_max").alias(f"{p}_max"),
        F.col("trend").alias("tendance"),
    )
    prediction = F.struct(
        F.round("slope", 4).alias("slope"),
        F.col("steps_to_threshold").alias("jours_avant_seuil"),
        F.lit(spec.threshold).alias(f"{p}_threshold"),
        F.col("risk_level").alias("niveau_risque"),
        F.struct(_r2("ci_lower").alias("lower"), _r2("ci_upper").alias("upper")).alias("intervalle_confiance"),
    )
    diagnostic = F.struct(
        rules.forecast_message(F.col("risk_level"), F.col("steps_to_threshold"), F.col(f"{p}_last"), F.col("root_cause"), spec).alias("message"),
        rules.cause_risk(F.col("root_cause"), F.col("risk_level"), spec).alias("risque_identifie"),
        rules.forecast_action(F.col("risk_level")).alias("action_recommandee"),
    )
    return fc.select(
        "device_id", *spec.metadata, "health_score", "root_cause",
        evolution.alias(f"{p}_evolution"), prediction.alias("prediction"), diagnostic.alias("diagnostic"),
    )


def forecast_summary(fc: DataFrame) -> DataFrame:
    """Device count, raw mean slope and devices per risk level, as one row."""
    levels = ["critique", "eleve", "modere", "faible", "stable"]
    return fc.agg(
        F.count(F.lit(1)).alias("devices"),
        F.avg("slope").alias("mean_slope"),
        *[F.count_if(F.col("risk_level") == lv).alias(lv) for lv in levels],
    )


def critical_devices(fc: DataFrame, k: int = 5) -> DataFrame:
    """The report's short list: the first ``k`` devices at level 'critique' in device-id order."""
    return fc.where(F.col("risk_level") == "critique").orderBy("device_id").limit(k)


def coded_report(fc: DataFrame, spec: FamilySpec) -> DataFrame:
    """One nested report per device in the layout that both families share, with codes for outcome, action and cause."""
    p, risk, steps = spec.prefix, F.col("risk_level"), F.col("steps_to_threshold")
    text = lambda name: (F.col(name) if name in fc.columns else F.lit(None)).cast("string").alias(name)
    evolution = F.struct(
        F.transform(F.col(f"{p}_series").cast("array<double>"), lambda x: F.round(x, 2)).alias("series"),
        *[_r2(f"{p}_{name}").alias(name) for name in ("first", "last", "std", "min", "max")], F.col("trend").alias("trend"),
    )
    prediction = F.struct(
        F.round("slope", 4).alias("slope"), steps.cast("double").alias("steps_to_threshold"), F.lit(float(spec.threshold)).alias("threshold"), risk.alias("risk_level"),
        _r2("ci_lower").alias("ci_lower"), _r2("ci_upper").alias("ci_upper"),
    )
    return fc.select(
        F.lit(spec.name).alias("family"), "device_id", text("vendor"), text("city"), F.col("health_score").cast("int").alias("health_score"), "root_cause",
        evolution.alias("evolution"), _r2(f"{p}_mean").alias("signal_mean"), prediction.alias("prediction"),
        rules.forecast_outcome(risk, steps).alias("message_code"), rules.forecast_action(risk).alias("action_code"), rules.cause_risk(F.col("root_cause"), risk, spec).alias("cause_code"),
        rules.forecast_message(risk, steps, F.col(f"{p}_last"), F.col("root_cause"), spec).alias("message"),
    )
