"""What downstream rate a DSL line should carry, learned from healthy lines."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import training

RATE = "downstream_curr_rate_kbps"
LINE_INPUTS = ("downstream_max_rate_kbps", "snr_margin_down_db", "attenuation_down_db", "crc_errors_total")


def split_healthy(lines: DataFrame) -> DataFrame:
    """Adds ``split``: 'train' or 'test' for lines with health score 0, null for the others."""
    healthy = F.coalesce(F.col("health_score") == 0, F.lit(False))
    return training.stratified_split(lines.where(healthy)).unionByName(lines.where(~healthy).withColumn("split", F.lit(None).cast("string")))


def _with_inputs(lines: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(LINE_INPUTS), outputCol="inputs", handleInvalid="keep").transform(lines)


def fit_expected_rate(lines: DataFrame, seed: int = training.SEED) -> RandomForestRegressionModel | None:
    """A forest trained on the 'train' lines that have a rate; None if there are none."""
    train = lines.where((F.col("split") == "train") & F.col(RATE).isNotNull())
    if train.isEmpty():
        return None
    forest = RandomForestRegressor(
        featuresCol="inputs", labelCol=RATE, predictionCol="expected_kbps", numTrees=100, maxDepth=8, minInstancesPerNode=3,
        # The attainable rate explains most of the rate in use, so every split may choose it.
        featureSubsetStrategy="all", maxBins=training.MAX_BINS, seed=seed,
    )
    return forest.fit(_with_inputs(train))


def shortfalls(lines: DataFrame, model: RandomForestRegressionModel | None) -> DataFrame:
    """Each line's rate, the rate expected of it and the difference; nothing is expected without a model."""
    known = lines.withColumn("expected_kbps", F.lit(None).cast("double")) if model is None else model.transform(_with_inputs(lines))
    return known.select(
        "device_id", "split", F.col(RATE).alias("actual_kbps"), "expected_kbps", (F.col("expected_kbps") - F.col(RATE)).alias("shortfall_kbps")
    )


def test_errors(found: DataFrame) -> DataFrame:
    """The mean absolute error over the held-out healthy lines."""
    return found.where(F.col("split") == "test").agg(F.count("shortfall_kbps").alias("lines"), F.avg(F.abs("shortfall_kbps")).alias("mean_absolute_error"))
