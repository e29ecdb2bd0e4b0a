"""Declared schemas of every table the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from fleetlens.spec import DSL, FIBRE, FamilySpec

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
MATRIX = T.ArrayType(T.ArrayType(L))


def raw_telemetry_schema(spec: FamilySpec) -> T.StructType:
    head = [T.StructField("device_id", S)]
    head += [T.StructField(c, S) for c in spec.passthrough]
    head += [T.StructField("timestamp", TS), T.StructField("received_at", TS)]
    body = [T.StructField(m, S) for m in spec.measures]
    tail = [T.StructField("health_score", I), T.StructField("root_cause", S)]
    tail += [T.StructField(c, S) for c in spec.metadata]
    return T.StructType(head + body + tail)


FIBRE_RAW = raw_telemetry_schema(FIBRE)
DSL_RAW = raw_telemetry_schema(DSL)

CAUSE_CATALOG = T.StructType(
    [
        T.StructField("family", S),
        T.StructField("cause_no", I),
        T.StructField("cause", S),
        T.StructField("indicators", T.ArrayType(S)),
        T.StructField("description", S),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", L),
        T.StructField("family", S),
        T.StructField("device_id", S),
        T.StructField("requested_at", TS),
        T.StructField("model_name", S),
        T.StructField("raw_response", S),
    ]
)

EVALUATION_RUNS = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("deployment", S),
        T.StructField("family", S),
        T.StructField("model_version", S),
        T.StructField("finished_at", TS),
        T.StructField("n_trees", I),
        T.StructField("max_depth", I),
        T.StructField("train_confusion", MATRIX),
        T.StructField("test_confusion", MATRIX),
        T.StructField(
            "vendor_confusion",
            T.ArrayType(T.StructType([T.StructField("vendor", S), T.StructField("confusion", MATRIX)])),
        ),
    ]
)

DATASET_POLLS = T.StructType(
    [
        T.StructField("poll_id", L),
        T.StructField("deployment", S),
        T.StructField("polled_at", TS),
        T.StructField("dataset", S),
        T.StructField("modified_at", TS),
        T.StructField("metrics_run_id", L),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("received_at", TS),
        T.StructField("deployment", S),
        T.StructField("family", S),
        T.StructField("device_id", S),
        T.StructField("body", S),
    ]
)
