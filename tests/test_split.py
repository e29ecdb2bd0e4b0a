"""The stratified split: exact sizes, stable membership whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import training


@pytest.mark.parametrize("sizes,expected", [((303, 247, 50), (61, 49, 10)), ((164, 73, 63), (33, 14, 13)), ((5, 0, 1), (2, 0, 0))])
def test_quotas(spark, sizes, expected):
    counts = spark.createDataFrame([(c, n) for c, n in enumerate(sizes) if n], "label int, n_class bigint")
    got = {r.label: r.quota for r in training.test_quotas(counts).collect()}
    assert tuple(got.get(c, 0) for c in range(3)) == expected


def _devices(spark, sizes):
    rows = [(f"dev-{c}-{i:05d}", c) for c, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "device_id string, health_score int")


def test_split_sizes_and_stability(spark):
    df = _devices(spark, (303, 247, 50))
    a = training.stratified_split(df.repartition(3))
    b = training.stratified_split(df.repartition(17, "health_score"))
    sizes = {r.health_score: r["count"] for r in a.where(F.col("split") == "test").groupBy("health_score").count().collect()}
    assert sizes == {0: 61, 1: 49, 2: 10}
    assert a.count() == 600
    assert a.exceptAll(b).count() == 0


def test_balanced_weights(spark):
    train = _devices(spark, (6, 3, 1))
    w = {r.health_score: r.weight for r in training.balanced_weights(train).collect()}
    assert w[0] == pytest.approx(10 / 18) and w[1] == pytest.approx(10 / 9) and w[2] == pytest.approx(10 / 3)
