"""Online scoring requests: validation of each instance, then scoring with a family's forest.

Bodies are parsed JVM-side as VARIANT. As for model replies, the body is wrapped in '[...]'
and must hold exactly one JSON value, so trailing text makes a body malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse_decimal
from fleetlens.operators import training
from fleetlens.spec import FAMILIES, FamilySpec

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _feature_value(elem: Column, name: str) -> Column:
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(elem, path, "variant"))
    return (
        F.when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(elem, path, "double"))
        .when(kind == "STRING", parse_decimal(F.try_variant_get(elem, path, "string")))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per instance (``instance_no`` from 1), or one 'malformed' row per unusable body.

    One pass: each body is parsed once, instances are exploded with ``posexplode_outer`` (a
    missing array gives the malformed row, an empty one gives no row), and the feature list is
    chosen per row by family. The values are read once; what is missing is told from them.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    single = F.try_variant_get(F.col("__w"), "$[1]", "variant").isNull()
    instances = F.try_variant_get(F.col("__w"), "$[0].instances", "array<variant>")
    staged = (
        requests.select("request_id", "family", "device_id", wrapped.alias("__w"))
        .select("request_id", "family", "device_id", F.when(F.col("__w").isNotNull() & single, instances).alias("__inst"))
        .where(F.col("__inst").isNull() | (F.size("__inst") > 0))
        .select("request_id", "family", "device_id", F.col("__inst").isNull().alias("__bad"), F.posexplode_outer("__inst").alias("__pos", "__e"))
    )
    is_obj = F.coalesce(F.schema_of_variant(F.col("__e")).startswith("OBJECT"), F.lit(False))
    missing_by_family, values_by_family = None, None
    for spec in FAMILIES.values():
        values = [F.when(is_obj, _feature_value(F.col("__e"), f)) for f in spec.features]
        missing = F.filter(F.array(*[F.when(F.col("__vals")[i].isNull(), F.lit(f)) for i, f in enumerate(spec.features)]), lambda x: x.isNotNull())
        fam = F.col("family") == spec.name
        missing_by_family = F.when(fam, missing) if missing_by_family is None else missing_by_family.when(fam, missing)
        values_by_family = F.when(fam, F.array(*values)) if values_by_family is None else values_by_family.when(fam, F.array(*values))
    missing_col = F.when(~F.col("__bad"), missing_by_family.otherwise(F.array().cast("array<string>")))
    known = F.col("family").isin(*FAMILIES)
    checked = staged.withColumn("__vals", values_by_family).select(
        "request_id", "family", "device_id", "__bad",
        F.when(~F.col("__bad"), (F.col("__pos") + 1).cast("int")).alias("instance_no"),
        missing_col.alias("missing_features"), "__vals",
    )
    status = (
        F.when(F.col("__bad"), "malformed")
        .when(known & (F.size("missing_features") == 0), "valid")
        .otherwise("rejected")
    )
    return checked.select(
        "request_id", "instance_no", "family", "device_id", status.alias("status"),
        "missing_features",
        F.when(known & ~F.col("__bad") & (F.size("missing_features") == 0), F.col("__vals")).alias("features"),
    )


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") != "valid").withColumn(
        "reason",
        F.when(F.col("status") == "malformed", F.lit("malformed_body")).otherwise(
            F.concat(F.lit("missing_features:"), F.array_join("missing_features", ","))
        ),
    )


SCORE_COLUMNS = [
    "request_id", "instance_no", "family", "device_id", "model_version", "predicted_class", "p_optimal",
    "p_degraded", "p_critical", "confidence", "health", "risk_score", "risk_level", "recommended_action",
    "priority_level", "auto_ticket",
]
SCORE_SCHEMA = (
    "request_id bigint, instance_no int, family string, device_id string, model_version string, predicted_class string, p_optimal double, "
    "p_degraded double, p_critical double, confidence double, health double, risk_score double, risk_level string, recommended_action string, "
    "priority_level int, auto_ticket boolean"
)


def score_valid(validated: DataFrame, model, spec: FamilySpec, model_version: str) -> DataFrame:
    """Score the valid instances of one family; the model is applied as a narrow transform."""
    rows = validated.where((F.col("status") == "valid") & (F.col("family") == spec.name))
    feats = rows.select(
        "request_id", "instance_no", "family", "device_id",
        *[F.col("features")[i].alias(f) for i, f in enumerate(spec.features)],
    )
    scored = training.predict(model, feats, spec, keep=["request_id", "instance_no", "family", "device_id"])
    return scored.withColumn("model_version", F.lit(model_version)).select(*SCORE_COLUMNS)
