"""Model-quality tables derived from evaluation runs: cells, per-class report, summary, gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import matrix as mx
from fleetlens.spec import CLASS_NAMES

ACCURACY_GATE = 0.80
F1_GATE = 0.75
DEGRADED_RECALL_FLOOR = 0.55


def confusion_cells(runs: DataFrame) -> DataFrame:
    """Nine rows per run and split with a matrix, with row percentages."""
    parts = []
    for split, col in (("train", "train_confusion"), ("test", "test_confusion")):
        staged = mx.with_cells(runs.where(F.col(col).isNotNull()).select("run_id", col), col, "c")
        cells = [
            F.struct(
                F.lit(i).alias("true_class"), F.lit(j).alias("predicted_class"), mx.cell("c", i, j).alias("count"),
                F.when(mx.row_sum("c", i) > 0, F.lit(100.0) * mx.cell("c", i, j) / mx.row_sum("c", i)).alias("row_percent"),
            )
            for i in range(mx.K)
            for j in range(mx.K)
        ]
        parts.append(staged.select("run_id", F.lit(split).alias("split"), F.explode(F.array(*cells)).alias("x")))
    return parts[0].unionByName(parts[1]).select("run_id", "split", "x.*")


def classification_report(runs: DataFrame) -> DataFrame:
    staged = mx.with_cells(runs.where(F.col("test_confusion").isNotNull()), "test_confusion", "t")
    per_class = F.array(
        *[
            F.struct(
                F.lit(i).alias("class"), F.lit(CLASS_NAMES[i]).alias("class_name"),
                mx.precision("t", i).alias("precision"), mx.recall("t", i).alias("recall"),
                mx.f1("t", i).alias("f1"), mx.row_sum("t", i).alias("support"),
            )
            for i in range(mx.K)
        ]
    )
    return staged.select("run_id", F.explode(per_class).alias("c")).select("run_id", "c.*")


def summary_metrics(runs: DataFrame) -> DataFrame:
    staged = mx.with_cells(mx.with_cells(runs.where(F.col("test_confusion").isNotNull()), "test_confusion", "t"), "train_confusion", "r")
    has_train = F.col("train_confusion").isNotNull()
    return staged.select(
        "run_id", "deployment", "family", "finished_at",
        mx.total("t").alias("test_n"),
        mx.accuracy("t").alias("accuracy"),
        mx.macro("t", mx.precision).alias("precision_macro"),
        mx.macro("t", mx.recall).alias("recall_macro"),
        mx.macro("t", mx.f1).alias("f1_macro"),
        mx.weighted("t", mx.precision).alias("precision_weighted"),
        mx.weighted("t", mx.recall).alias("recall_weighted"),
        mx.weighted("t", mx.f1).alias("f1_weighted"),
        F.when(has_train, mx.accuracy("r")).alias("train_accuracy"),
        F.when(has_train, mx.macro("r", mx.f1)).alias("train_f1_macro"),
    )


def overfitting_status(gap):
    return F.when(gap < 0.10, "good").when(gap < 0.15, "moderate").when(gap.isNotNull(), "high")


def run_scores(runs: DataFrame) -> DataFrame:
    """Summary figures and gate of each run: one narrow projection over the staged cells."""
    summary = summary_metrics(runs)
    staged = mx.with_cells(runs.where(F.col("test_confusion").isNotNull()).select("run_id", "model_version", "test_confusion"), "test_confusion", "t")
    rec = staged.select("run_id", "model_version", mx.recall("t", 1).alias("degraded_recall"))
    gap = F.col("train_accuracy") - F.col("accuracy")
    passed = (
        F.coalesce(F.col("accuracy") >= ACCURACY_GATE, F.lit(False))
        & F.coalesce(F.col("f1_macro") >= F1_GATE, F.lit(False))
        & F.coalesce(F.col("status").isin("good", "moderate"), F.lit(False))
    )
    return (
        summary.join(rec, "run_id")
        .withColumn("gap", gap)
        .withColumn("status", overfitting_status(F.col("gap")))
        .withColumn("trigger_retraining", F.col("degraded_recall") < DEGRADED_RECALL_FLOOR)
        .withColumn("gate_passed", passed)
        .select(
            "run_id", "deployment", "family", "model_version", "finished_at", "accuracy", "f1_macro", "gap", "status",
            "degraded_recall", "trigger_retraining", "gate_passed",
        )
    )


def vendor_metrics(runs: DataFrame) -> DataFrame:
    v = runs.select("run_id", F.explode("vendor_confusion").alias("v")).where(F.col("v").isNotNull())
    staged = mx.with_cells(v.select("run_id", F.col("v.vendor").alias("vendor"), F.col("v.confusion").alias("m")), "m", "v")
    return staged.select(
        "run_id", "vendor", mx.total("v").alias("n_test"), mx.accuracy("v").alias("accuracy"), mx.macro("v", mx.f1).alias("f1_macro"),
    ).where(F.col("n_test") > 0)


def quality_gate(runs: DataFrame) -> DataFrame:
    """Gap and status, degraded recall and retrain flag, and the pass/fail of the quality gate."""
    return run_scores(runs).select("run_id", "gap", "status", "degraded_recall", "trigger_retraining", "gate_passed")


def evaluation_records(runs: DataFrame, vendors: tuple[str, ...]) -> DataFrame:
    """One record per run with its matrices, scores and gate, and one per run and named vendor with the vendor's own."""
    matrices = runs.select("run_id", "test_confusion", "train_confusion")
    sizes = summary_metrics(runs).select("run_id", "test_n")
    whole = run_scores(runs).join(sizes, "run_id").join(matrices, "run_id").select(
        "family", F.lit(None).cast("string").alias("vendor"), "test_n", "accuracy", "f1_macro", "test_confusion", "train_confusion",
        "gap", "status", "degraded_recall", "trigger_retraining", "gate_passed",
    )
    own = runs.select("run_id", "family", F.explode("vendor_confusion").alias("v")).select("run_id", "family", F.col("v.vendor").alias("vendor"), F.col("v.confusion").alias("test_confusion"))
    parts = vendor_metrics(runs).where(F.col("vendor").isin(*vendors)).join(own, ["run_id", "vendor"])
    return whole.unionByName(parts.select("family", "vendor", F.col("n_test").alias("test_n"), "accuracy", "f1_macro", "test_confusion"), allowMissingColumns=True)
