"""Telemetry profiles, label distributions and label correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_telemetry(typed: DataFrame, measures) -> DataFrame:
    """One row per measure: rows, devices, time range, rows the snapshot drops, and value stats.

    A single aggregate over the table (partial aggregation, one exchange for the distinct
    devices), then unpivoted to one row per measure.
    """
    measures = list(measures)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device_id").alias("devices"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__non_null"),
            F.avg(m).alias(f"{m}__mean"),
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
        ]
    one = typed.agg(*aggs)
    per_measure = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}__non_null").alias("non_null"),
                    F.col(f"{m}__mean").alias("mean"),
                    F.col(f"{m}__min").alias("min"),
                    F.col(f"{m}__max").alias("max"),
                )
                for m in measures
            ]
        )
    ).alias("m")
    return one.select("rows", "devices", "first_timestamp", "last_timestamp", per_measure).select(
        "m.measure", "rows", "devices", "first_timestamp", "last_timestamp",
        (F.col("rows") - F.col("devices")).alias("rows_removed_by_latest"),
        "m.non_null", "m.mean", "m.min", "m.max",
    )


def value_distribution(df: DataFrame, keys: list[str], count_name: str, within: list[str] | None = None) -> DataFrame:
    """Count per key value and its percent of all rows (or of the rows sharing ``within``).

    The grouped counts are small; the share uses a window over that small result.
    """
    from pyspark.sql import Window

    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*(within or [])))
    return counts.withColumn("percent", F.lit(100.0) * F.col(count_name) / total)


def label_correlations(snapshot: DataFrame, features, label: str = "health_score") -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by absolute value.

    Each correlation is computed over the rows where that feature is present, from sums in one
    aggregate; a constant side or fewer than two rows gives NULL.
    """
    from pyspark.sql import Window

    features = list(features)
    y = F.col(label).cast("double")
    aggs = []
    for f in features:
        x = F.col(f)
        yy = F.when(x.isNotNull(), y)
        aggs.append(F.corr(x, yy).alias(f))
        aggs.append(F.count(x).alias(f"{f}__n"))
    one = snapshot.where(F.col(label).isin(0, 1, 2)).agg(*aggs)
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.when(F.col(f"{f}__n") >= 2, F.nanvl(F.col(f), F.lit(None).cast("double"))).alias("correlation"),
                    )
                    for f in features
                ]
            )
        ).alias("c")
    ).select("c.feature", "c.correlation")
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc())
    return rows.withColumn("rank", F.row_number().over(order))
