"""Telemetry preparation: typed ingest with quarantine, mean imputation, latest row per device.

``SIGNAL_TEXT`` carries the raw text of the family's forecast signal, and ``OTHER_TEXTS`` those of the other measures:
they order the readings of a device that share both timestamp and arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse_decimal
from fleetlens.spec import FamilySpec

SIGNAL_TEXT = "signal_text"
OTHER_TEXTS = "other_texts"


def other_measures(spec: FamilySpec) -> list[str]:
    return [m for m in spec.measures if m != spec.signal]


def ingest_columns(spec: FamilySpec) -> list[str]:
    return (
        ["device_id", *spec.passthrough, "timestamp", "received_at", *spec.measures, "health_score", "root_cause"]
        + list(spec.metadata)
    )


def parse_telemetry(raw: DataFrame, spec: FamilySpec, keep_signal_text: bool = False) -> DataFrame:
    """Rows with a reading time, measures parsed to doubles (NaN and junk become NULL)."""
    cols = []
    for c in ingest_columns(spec):
        cols.append(parse_decimal(F.col(c)).alias(c) if c in spec.measures else F.col(c))
    if keep_signal_text:
        cols += [F.col(spec.signal).alias(SIGNAL_TEXT), F.struct(*other_measures(spec)).alias(OTHER_TEXTS)]
    return raw.where(F.col("timestamp").isNotNull()).select(*cols)


def quarantine_telemetry(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be placed in time, with the reason."""
    return raw.where(F.col("timestamp").isNull()).withColumn("reason", F.lit("missing_timestamp"))


def measure_means(typed: DataFrame, cols) -> dict:
    """Mean of every column over the whole history: one global aggregate (partial per task, then
    one row), returned as plain numbers."""
    cols = list(cols)
    row = typed.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(typed: DataFrame, cols, means: dict | None = None) -> DataFrame:
    """Fill NULL measures with their mean over all rows of ``typed`` (or the given ``means``).

    The means are scalars applied as literals, so the rows are filled in a narrow projection.
    A column that is NULL everywhere stays NULL.
    """
    cols = list(cols)
    means = measure_means(typed, cols) if means is None else means
    return typed.select(
        *[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in cols else F.col(c) for c in typed.columns]
    )


def latest_per_device(typed: DataFrame, order_cols: list[str], key: str = "device_id") -> DataFrame:
    """The whole newest row per key, by ``order_cols`` descending (NULLs lose).

    Rows that tie on every ordering column go to the greatest remaining values, in column
    order, a missing value counting as the smallest: a filled copy wins over a blank one.

    Planned as a max over a struct that leads with the ordering columns: a partial aggregate
    runs before the shuffle, so a device holding a large share of all rows costs one row per
    map task in the exchange, not all its rows in one reducer.
    """
    rest = [c for c in typed.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    return (
        typed.groupBy(key)
        .agg(F.max(packed).alias("__latest"))
        .select(key, *[F.col(f"__latest.{c}").alias(c) for c in typed.columns if c != key])
    )


def latest_order(spec: FamilySpec) -> list[str]:
    """What the latest reading is greatest by: time, arrival, signal text, then the other raw columns as the table has them."""
    return ["timestamp", "received_at", SIGNAL_TEXT, *spec.passthrough, OTHER_TEXTS, "health_score", "root_cause", *spec.metadata]


def latest_reading(typed_with_text: DataFrame, spec: FamilySpec) -> DataFrame:
    """The newest row per device by ``latest_order``.

    The order covers every raw column, so the measures are left out of the search and parsed again for the chosen rows only.
    """
    latest = latest_per_device(typed_with_text.drop(*spec.measures), latest_order(spec))
    texts = {m: F.col(SIGNAL_TEXT) if m == spec.signal else F.col(OTHER_TEXTS)[m] for m in spec.measures}
    return latest.withColumns({m: parse_decimal(text) for m, text in texts.items()}).select(*typed_with_text.columns)


def snapshot(typed_with_text: DataFrame, spec: FamilySpec, means: dict | None = None) -> DataFrame:
    """Latest reading per device, measures imputed with the all-history means.

    Imputation is per value and the choice of row uses only raw columns, so
    choosing first and imputing after gives the same rows while filling only one row per device.
    """
    means = measure_means(typed_with_text, spec.features) if means is None else means
    filled = impute_mean(latest_reading(typed_with_text, spec), spec.features, means)
    cols = ["device_id", "timestamp", *spec.features, "health_score", *spec.metadata]
    return filled.select(*cols, "root_cause", "received_at")


def snapshot_columns(spec: FamilySpec) -> list[str]:
    return ["device_id", "timestamp", *spec.features, "health_score", *spec.metadata]


def union_vendors(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack per-vendor telemetry tables, tagging each row with its vendor.

    The tables must carry the same columns; a mismatch is an error rather than silent NULLs.
    """
    items = list(frames.items())
    first_cols = set(items[0][1].columns)
    for vendor, df in items[1:]:
        if set(df.columns) != first_cols:
            raise ValueError(f"columns of {vendor} differ: {sorted(set(df.columns) ^ first_cols)}")
    tagged = [df.withColumn("vendor", F.lit(vendor)) for vendor, df in items]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def preview(df: DataFrame, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a top-k, planned as a bounded take-ordered."""
    return df.orderBy(*order).limit(k)
