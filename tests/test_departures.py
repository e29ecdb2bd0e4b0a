"""Cases with hand-written results: absent families, late failures to parse, missing values, files in other layouts."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.text import describe_device
from fleetlens.operators import kpis, labels
from fleetlens.sources.sinks import write_results
from fleetlens.sources.tables import read_results, read_telemetry_csv
from fleetlens.spec import FIBRE


def test_overall_figures_of_a_family_without_forecasts(spark):
    schema = "family string, vendor string, city string, risk_level string, steps_to_threshold double, slope double"
    fc = spark.createDataFrame([("fibre", "NOKIA", "TUNIS", "critique", 2.0, -1.0)], schema)
    overall = lambda df: {(r.family, r.bucket): r.value for r in df.collect() if r.vendor is None and r.city is None}
    counts = overall(kpis.risk_counts(fc))
    assert len(counts) == 12 and counts["dsl", "total"] == 0 and counts["fibre", "critique"] == 1
    assert overall(kpis.urgent_counts(fc)) == {("fibre", "urgent"): 1, ("dsl", "urgent"): 0}
    assert overall(kpis.mean_slope(fc)) == {("fibre", "mean_slope"): -1, ("dsl", "mean_slope"): 0}


def test_missing_attenuation_gives_no_rate(spark):
    df = spark.createDataFrame([(100.0, 30.0, None), (100.0, 30.0, 10.0)], "m double, s double, a double")
    rates = [r[0] for r in df.select(labels.theoretical_rate(F.col("m"), F.col("s"), F.col("a"))).collect()]
    assert rates[0] is None and rates[1] is not None


def test_missing_measures_are_named_unknown(spark):
    row = spark.range(1).select(F.lit("D1").alias("device_id"), *[F.lit(None).cast("double").alias(f) for f in FIBRE.features])
    text = row.select(describe_device(FIBRE, F.lit("optimal"))).first()[0]
    assert text.count("inconnu") == len(FIBRE.features)


def test_json_results_read_back_whole(spark, tmp_path):
    rows = spark.range(100).select("id", F.lit(None).cast("string").alias("note")).coalesce(1)
    write_results(rows, f"{tmp_path}/results")
    assert read_results(spark, f"{tmp_path}/results", rows.schema).count() == 100


def test_csv_columns_are_taken_by_name(spark, tmp_path):
    # A made-up export with columns in another order, one more and several missing.
    (tmp_path / "export.csv").write_text("extra,rx_power_dbm,timestamp,device_id\nx,-23.02,2026-03-01 06:00:00,HUAWEI_1\n")
    row = read_telemetry_csv(spark, str(tmp_path / "export.csv"), FIBRE).first()
    assert (row.device_id, row.rx_power_dbm, row.timestamp, row.temperature_c) == ("HUAWEI_1", "-23.02", dt.datetime(2026, 3, 1, 6), None)
