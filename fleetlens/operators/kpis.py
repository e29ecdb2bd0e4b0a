"""Fleet KPIs in one long layout ``(deployment, family, vendor, city, bucket, value)``.

Each KPI group is one grouping-sets aggregate over the forecast rows of both families.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.diagnosis import cause_counts
from fleetlens.operators.grouping import KPI_COLUMNS, UNKNOWN
from fleetlens.spec import CLASS_NAMES, FAMILIES, RISK_LEVELS

OVERALL: tuple[str, ...] = ()
BY_VENDOR = ("vendor",)
BY_CITY = ("city",)
BY_CITY_VENDOR = ("city", "vendor")


def _keyed(rows: DataFrame) -> DataFrame:
    """Family rows with NULL vendor/city as UNKNOWN; DSL keeps vendor NULL (it has none)."""
    vendor = F.when(F.col("family") == "fibre", F.coalesce("vendor", F.lit(UNKNOWN)))
    return rows.withColumn("vendor", vendor).withColumn("city", F.coalesce("city", F.lit(UNKNOWN)))


def _sets_for(family_has_vendor: bool, sets) -> list[tuple[str, ...]]:
    return [s for s in sets if family_has_vendor or "vendor" not in s]


def _grouped(rows: DataFrame, sets, aggs: dict) -> DataFrame:
    """Grouping sets per family (vendor sets only where the family has vendors), and an overall row for each family.

    One empty row a family is added to ``rows``, so that a family without any device gets its overall row from the same aggregate.
    """
    counted = rows.withColumn("__device", F.lit(1))
    families = rows.sparkSession.createDataFrame([(name,) for name in FAMILIES], "family string")
    rows = counted.unionByName(families, allowMissingColumns=True)
    fibre_sets = _sets_for(True, sets)
    grouped = rows.groupingSets([["family", *s] for s in fibre_sets], "family", "vendor", "city").agg(
        *[a.alias(n) for n, a in aggs.items()],
        F.count("__device").alias("__devices"), F.grouping("vendor").alias("__gv"), F.grouping("city").alias("__gc"),
    )
    # DSL has no vendor: its vendor sets would repeat the city-only or overall sets.
    dsl_ok = (F.col("family") != "dsl") | (F.col("__gv") == 1)
    return grouped.where(dsl_ok & (_overall(grouped) | (F.col("__devices") > 0)))


def _kpi(df: DataFrame, bucket, value) -> DataFrame:
    return df.select(
        F.lit(None).cast("string").alias("deployment"), "family",
        F.when(F.col("__gv") == 0, F.col("vendor")).cast("string").alias("vendor"),
        F.when(F.col("__gc") == 0, F.col("city")).cast("string").alias("city"),
        bucket.cast("string").alias("bucket"), value.cast("double").alias("value"),
    )


def _overall(df: DataFrame) -> Column:
    return (F.col("__gv") == 1) & (F.col("__gc") == 1)


def risk_counts(fc: DataFrame) -> DataFrame:
    rows = _keyed(fc)
    levels = list(RISK_LEVELS)
    aggs = {lv: F.count_if(F.col("risk_level") == lv) for lv in levels}
    aggs["total"] = F.count("__device")
    g = _grouped(rows, [OVERALL, BY_VENDOR, BY_CITY, BY_CITY_VENDOR], aggs)
    names = levels + ["total"]
    long = g.select(
        "family", "vendor", "city", "__gv", "__gc",
        F.explode(F.array(*[F.struct(F.lit(n).alias("b"), F.col(n).alias("v")) for n in names])).alias("k"),
    )
    keep = _overall(long) | (F.col("k.b") == "total") | (F.col("k.v") > 0)
    return _kpi(long.where(keep), F.col("k.b"), F.coalesce("k.v", F.lit(0)))


def urgent_counts(fc: DataFrame) -> DataFrame:
    rows = _keyed(fc)
    urgent = F.col("steps_to_threshold").isNotNull() & (F.col("steps_to_threshold") <= 7)
    g = _grouped(rows, [OVERALL, BY_VENDOR, BY_CITY, BY_CITY_VENDOR], {"urgent": F.count_if(urgent)})
    return _kpi(g.where(_overall(g) | (F.col("urgent") > 0)), F.lit("urgent"), F.coalesce("urgent", F.lit(0)))


def _slope_sums(fc: DataFrame) -> DataFrame:
    # Four-place slopes are summed as exact decimals: the mean is then the same whatever the
    # partitioning or batch split that fed the sum.
    rows = _keyed(fc).withColumn("__s", F.round("slope", 4).cast("decimal(24,4)"))
    return _grouped(rows, [OVERALL, BY_VENDOR, BY_CITY], {"total": F.sum("__s"), "n": F.count("__s")})


def mean_slope(fc: DataFrame) -> DataFrame:
    g = _slope_sums(fc)
    g = g.where(_overall(g) | (F.col("n") > 0))
    return _kpi(g, F.lit("mean_slope"), F.coalesce(F.try_divide(F.col("total").cast("double"), "n"), F.lit(0.0)))


def health_state_counts(fc: DataFrame) -> DataFrame:
    state = F.coalesce(
        F.element_at(F.create_map(*[x for i, n in enumerate(CLASS_NAMES) for x in (F.lit(i), F.lit(n))]), F.col("health_score")),
        F.lit("unknown"),
    )
    rows = _keyed(fc).withColumn("__state", F.when(F.col("health_score").isin(0, 1, 2), state).otherwise("unknown"))
    sets = [BY_VENDOR, BY_CITY, BY_CITY_VENDOR]
    g = rows.groupingSets([["family", "__state", *s] for s in sets], "family", "__state", "vendor", "city").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("vendor").alias("__gv"), F.grouping("city").alias("__gc")
    )
    g = g.where((F.col("family") != "dsl") | (F.col("__gv") == 1))
    return _kpi(g, F.col("__state"), F.col("n"))


def predicted_class_counts(preds: DataFrame) -> DataFrame:
    rows = _keyed(preds)
    classes = list(CLASS_NAMES)
    aggs = {c: F.count_if(F.col("predicted_class") == c) for c in classes}
    g = _grouped(rows, [OVERALL, BY_VENDOR, BY_CITY, BY_CITY_VENDOR], aggs)
    long = g.select(
        "family", "vendor", "city", "__gv", "__gc",
        F.explode(F.array(*[F.struct(F.lit(n).alias("b"), F.col(n).alias("v")) for n in classes])).alias("k"),
    )
    return _kpi(long.where(_overall(long) | (F.col("k.v") > 0)), F.col("k.b"), F.col("k.v"))


def model_kpis(scores: DataFrame, vendor_scores: DataFrame) -> DataFrame:
    """Figures of the latest run with a matrix per (deployment, family); per-vendor scores for fibre."""
    key = F.struct("finished_at", "run_id")
    latest = scores.groupBy("deployment", "family").agg(
        F.max_by(F.struct("run_id", "accuracy", "f1_macro", "gap", "degraded_recall", "trigger_retraining"), key).alias("r")
    ).select("deployment", "family", "r.*")
    gate = (F.coalesce(F.col("accuracy") >= 0.80, F.lit(False)) & F.coalesce(F.col("f1_macro") >= 0.75, F.lit(False))).cast("double")
    figures = [
        ("accuracy", F.col("accuracy")),
        ("f1_macro", F.col("f1_macro")),
        ("train_test_gap", F.col("gap")),
        ("degraded_recall", F.col("degraded_recall")),
        ("trigger_retraining", F.col("trigger_retraining").cast("double")),
        ("gatekeeping", gate),
    ]
    run_rows = latest.select(
        "deployment", "family", F.explode(F.array(*[F.struct(F.lit(b).alias("bucket"), v.cast("double").alias("value")) for b, v in figures])).alias("k")
    ).where((F.col("k.bucket") != "train_test_gap") | F.col("k.value").isNotNull()).select(
        "deployment", "family", F.lit(None).cast("string").alias("vendor"), F.lit(None).cast("string").alias("city"),
        "k.bucket", "k.value",
    )
    vend = latest.where(F.col("family") == "fibre").select("deployment", "family", "run_id").join(vendor_scores, "run_id")
    vend_rows = vend.select(
        "deployment", "family", "vendor",
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("bucket"), F.col("accuracy").cast("double").alias("value")),
            F.struct(F.lit("f1_macro").alias("bucket"), F.col("f1_macro").cast("double").alias("value")),
        )).alias("k"),
    ).select("deployment", "family", "vendor", F.lit(None).cast("string").alias("city"), "k.bucket", "k.value")
    return run_rows.unionByName(vend_rows).select(*KPI_COLUMNS)


TOTAL_KEYS = ["metric", "family", "vendor", "city", "bucket"]
TOTALS_SCHEMA = ", ".join(f"{key} string" for key in TOTAL_KEYS) + ", total decimal(38,4), n bigint"


def _as_totals(metric: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(metric).alias("metric"), *TOTAL_KEYS[1:], F.col("value").cast("decimal(38,4)").alias("total"), F.col("value").cast("long").alias("n"))


def forecast_totals(fc: DataFrame) -> DataFrame:
    """The forecast figures as sums over devices, so that figures of some devices can be added to or taken from others."""
    slopes = _slope_sums(fc).select(
        F.lit("mean_slope").alias("metric"), "family", F.when(F.col("__gv") == 0, F.col("vendor")).alias("vendor"),
        F.when(F.col("__gc") == 0, F.col("city")).alias("city"), F.lit("mean_slope").alias("bucket"), F.coalesce("total", F.lit(0)).cast("decimal(38,4)").alias("total"), "n",
    )
    for build in (risk_counts, urgent_counts, health_state_counts):
        slopes = slopes.unionByName(_as_totals(build.__name__, build(fc)))
    return slopes


def cause_totals(latest_replies: DataFrame) -> DataFrame:
    """The diagnosis counts as sums over devices."""
    return _as_totals("cause_counts", cause_counts(latest_replies))


def move_totals(before: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``before`` without the figures ``old`` and with ``new``. Groups without any device left vanish, but for those of a whole family."""
    taken = old.withColumns({"total": -F.col("total"), "n": -F.col("n")})
    moved = before.unionByName(taken).unionByName(new).groupBy(*TOTAL_KEYS).agg(F.sum("total").cast("decimal(38,4)").alias("total"), F.sum("n").alias("n"))
    return moved.where((F.col("n") > 0) | (F.col("vendor").isNull() & F.col("city").isNull()))


def kpis_of_totals(totals: DataFrame, metric: str) -> DataFrame:
    """The KPI rows of one metric from totals, which may come in several parts."""
    summed = totals.where(F.col("metric") == metric).groupBy(*TOTAL_KEYS).agg(F.sum("total").cast("double").alias("total"), F.sum("n").alias("n"))
    value = F.coalesce(F.try_divide("total", "n"), F.lit(0.0)) if metric == "mean_slope" else F.col("total")
    return summed.withColumn("deployment", F.lit(None).cast("string")).withColumn("value", value).select(*KPI_COLUMNS)
