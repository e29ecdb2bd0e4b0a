"""Readers and writers: CSV telemetry, optional results, knowledge base, file versions, unions."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.prepare import parse_telemetry, preview, union_vendors
from fleetlens.sources import schemas, tables
from fleetlens.sources.sinks import write_results, write_table
from fleetlens.spec import FIBRE


def test_csv_round_trip(spark, small_dir):
    raw = tables.read_raw_telemetry(spark, small_dir, FIBRE)
    out = tempfile.mkdtemp(prefix="csv-")
    write_table(raw, f"{out}/fibre", fmt="csv")
    back = tables.read_telemetry_csv(spark, f"{out}/fibre", FIBRE)
    a = parse_telemetry(raw, FIBRE).select("device_id", "timestamp", "rx_power_dbm")
    b = parse_telemetry(back, FIBRE).select("device_id", "timestamp", "rx_power_dbm")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_optional_results(spark):
    missing = os.path.join(tempfile.mkdtemp(), "nothing-here")
    assert tables.read_results(spark, missing, schemas.MODEL_REPLIES, optional=True).count() == 0
    with pytest.raises(Exception):
        tables.read_results(spark, missing, schemas.MODEL_REPLIES).count()


def test_results_in_lines_and_arrays(spark, tmp_path):
    # Made-up results for the test.
    records = [{"device": "é1", "steps": 3}, {"device": "d2", "steps": None}]
    whole, lines, broken = (str(tmp_path / name) for name in ("whole.json", "lines.json", "broken.json"))
    for path, text in ((whole, json.dumps(records, indent=2)), (lines, "\n".join(map(json.dumps, records))), (broken, '{"device": "d1"}\n{"device": ')):
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    schema = "device string, steps int"
    expected = [("é1", 3), ("d2", None)]
    assert [tuple(r) for r in tables.read_results(spark, whole, schema, lines=False).collect()] == expected
    assert [tuple(r) for r in tables.read_results(spark, lines, schema).collect()] == expected
    for path in (whole, broken):
        with pytest.raises(Exception, match="MALFORMED"):
            tables.read_results(spark, path, schema).collect()


def test_knowledge_base_numbering(spark):
    path = os.path.join(tempfile.mkdtemp(), "kb.json")
    # A made-up two-cause catalog for the test.
    kb = [{"Cause": "Câble abîmé", "Indicators": ["a", "b"], "Description": "d1"},
          {"Cause": "Port saturé", "Indicators": [], "Description": "d2"}]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(kb, f, ensure_ascii=False, indent=2)
    rows = tables.read_knowledge_base(spark, path, "fibre").orderBy("cause_no").collect()
    assert [(r.cause_no, r.cause, r.indicators) for r in rows] == [(1, "Câble abîmé", ["a", "b"]), (2, "Port saturé", [])]


def test_file_versions(spark, small_dir):
    v = {r.dataset: r for r in tables.file_versions(spark, {"HN": os.path.join(small_dir, "fibre_readings.parquet")}).collect()}
    assert v["HN"].files == 1 and v["HN"].modified_at is not None


def test_union_vendors_and_preview(spark):
    a = spark.createDataFrame([("H1", 1.0)], "device_id string, v double")
    b = spark.createDataFrame([("N1", 2.0)], "device_id string, v double")
    u = union_vendors({"HUAWEI": a, "NOKIA": b})
    assert sorted((r.device_id, r.vendor) for r in u.collect()) == [("H1", "HUAWEI"), ("N1", "NOKIA")]
    with pytest.raises(ValueError):
        union_vendors({"HUAWEI": a, "NOKIA": b.withColumn("extra", F.lit(1))})
    assert [r.device_id for r in preview(u, ["device_id"], 1).collect()] == ["H1"]


def test_nested_results_keep_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(), "res")
    df = spark.createDataFrame([("é", None)], "a string, b string").select(F.struct("a", "b").alias("s"))
    write_results(df, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"b":null' in text and "é" in text
