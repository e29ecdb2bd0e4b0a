"""Health-model training: exact stratified split, balanced class weights, random forest, scoring.

The split is exact and independent of partitioning. Each device gets a 64-bit hash of
(seed, device_id); per class, the devices with the smallest hashes form the test share. The
threshold is found without a global sort: devices are counted per (class, top-16-bit bucket),
a fixed-size table, whose running sums give the one boundary bucket per class; only the rows
of those boundary buckets are ranked.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.spec import CLASS_NAMES, FamilySpec

TEST_SHARE = 0.2
SEED = 42
BUCKET_BITS = 16
MAX_BINS = 128


def test_quotas(class_counts: DataFrame, share: float = TEST_SHARE) -> DataFrame:
    """Test seats per class: ceil(share * n) seats shared by largest remainder, smaller class first on ties.

    ``class_counts`` has one row per class (``label``, ``n_class``); the arithmetic is exact
    in integers, over a frame of at most three rows.
    """
    pct = round(share * 100)
    w_all = Window.partitionBy()
    c = class_counts.withColumn("n", F.sum("n_class").over(w_all))
    c = c.withColumn("t", F.expr(f"CAST(ceil(n * {pct} / 100.0) AS BIGINT)"))
    c = c.withColumn("floor_q", F.expr("(t * n_class) div n")).withColumn("rem", F.expr("(t * n_class) % n"))
    c = c.withColumn("left", F.col("t") - F.sum("floor_q").over(w_all))
    order = Window.orderBy(F.col("rem").desc(), F.col("n_class").asc(), F.col("label").asc())
    c = c.withColumn("__r", F.row_number().over(order))
    return c.select("label", "n_class", (F.col("floor_q") + F.when(F.col("__r") <= F.col("left"), 1).otherwise(0)).alias("quota"))


def stratified_split(df: DataFrame, label: str = "health_score", seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    """Adds ``split`` ('train' / 'test') to each row of ``df`` (one row per device)."""
    h = F.xxhash64(F.lit(seed), F.col("device_id"))
    keyed = df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - BUCKET_BITS))
    counts = keyed.groupBy(F.col(label).alias("label"), F.col("__b")).agg(F.count(F.lit(1)).alias("__nb"))
    quotas = test_quotas(counts.groupBy("label").agg(F.sum("__nb").alias("n_class")), share)
    run = Window.partitionBy("label").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    bounds = (
        counts.join(quotas, "label")
        .withColumn("__before", F.coalesce(F.sum("__nb").over(run), F.lit(0)))
        .select("label", "__b", "__before", "__nb", "quota")
    )
    # At most 3 * 2**16 rows: a fixed bound, so the broadcast cannot grow with the data.
    tagged = keyed.join(F.broadcast(bounds), (keyed[label] == bounds["label"]) & (keyed["__b"] == bounds["__b"])).drop(bounds["__b"])
    whole_test = F.col("__before") + F.col("__nb") <= F.col("quota")
    whole_train = F.col("__before") >= F.col("quota")
    edge = tagged.where(~whole_test & ~whole_train)
    rank = F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h", "device_id"))
    edge = edge.withColumn("split", F.when(F.col("__before") + rank <= F.col("quota"), "test").otherwise("train"))
    rest = tagged.where(whole_test | whole_train).withColumn("split", F.when(whole_test, "test").otherwise("train"))
    cols = [*df.columns, "split"]
    return rest.select(*cols).unionByName(edge.select(*cols))


def balanced_weights(train: DataFrame, label: str = "health_score") -> DataFrame:
    """weight = n_train / (k * n_class) for the k classes present in the training rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    w_all = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("train_rows").over(w_all) / (F.count(F.lit(1)).over(w_all) * F.col("train_rows"))
    )


def with_weights(train: DataFrame, label: str = "health_score") -> DataFrame:
    # One row per class present: at most three rows.
    return train.join(F.broadcast(balanced_weights(train, label).select(label, "weight")), label)


def assemble(df: DataFrame, spec: FamilySpec) -> DataFrame:
    return VectorAssembler(inputCols=list(spec.features), outputCol="features", handleInvalid="keep").transform(df)


def train_forest(train: DataFrame, spec: FamilySpec, seed: int = SEED) -> RandomForestClassificationModel:
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", probabilityCol="probability",
        numTrees=spec.n_trees, maxDepth=spec.max_depth, minInstancesPerNode=spec.min_instances_per_node,
        featureSubsetStrategy="sqrt", maxBins=MAX_BINS, seed=seed,
        cacheNodeIds=True,  # else every level sends each row down all trees again
    )
    data = assemble(with_weights(train), spec).withColumn("label", F.col("health_score").cast("double"))
    return rf.fit(data)


def class_probabilities(prob: Column) -> list[Column]:
    arr = vector_to_array(prob)
    return [F.coalesce(F.try_element_at(arr, F.lit(i + 1)), F.lit(0.0)).alias(f"p_{n}") for i, n in enumerate(CLASS_NAMES)]


def decision_columns(p_opt: Column, p_deg: Column, p_crit: Column) -> list[Column]:
    hm = rules.health_metrics(p_opt, p_deg, p_crit)
    return [
        hm["confidence"].alias("confidence"),
        hm["health"].alias("health"),
        hm["risk_score"].alias("risk_score"),
        rules.risk_level(hm["risk_score"]).alias("risk_level"),
        rules.recommended_action(p_deg, p_crit).alias("recommended_action"),
        rules.priority_level(hm["risk_score"]).alias("priority_level"),
        rules.auto_ticket(p_crit, hm["confidence"]).alias("auto_ticket"),
    ]


def predict(model: RandomForestClassificationModel, df: DataFrame, spec: FamilySpec, keep: list[str]) -> DataFrame:
    """Class, probabilities and support decision per row (M13 on any frame with the features)."""
    scored = model.transform(assemble(df, spec))
    probs = scored.select(*keep, "prediction", *class_probabilities(F.col("probability")))
    p_opt, p_deg, p_crit = F.col("p_optimal"), F.col("p_degraded"), F.col("p_critical")
    return probs.select(
        *keep, rules.class_name(F.col("prediction").cast("int")).alias("predicted_class"),
        F.col("prediction").cast("int").alias("predicted_label"),
        "p_optimal", "p_degraded", "p_critical", *decision_columns(p_opt, p_deg, p_crit),
    )


def confusion(scored: DataFrame, label: str = "health_score", by: list[str] | None = None) -> DataFrame:
    """3x3 confusion matrix (row = true, column = predicted) as ``array<array<bigint>>``, per ``by``."""
    by = by or []
    cells = scored.groupBy(*by, F.col(label).alias("t"), F.col("predicted_label").alias("p")).agg(F.count(F.lit(1)).alias("n"))
    k = len(CLASS_NAMES)
    grid = [F.sum(F.when((F.col("t") == i) & (F.col("p") == j), F.col("n")).otherwise(0)).alias(f"c{i}{j}") for i in range(k) for j in range(k)]
    agg = cells.groupBy(*by).agg(*grid) if by else cells.agg(*grid)
    matrix = F.array(*[F.array(*[F.col(f"c{i}{j}").cast("long") for j in range(k)]) for i in range(k)])
    return agg.select(*by, matrix.alias("matrix"))
