"""Forecasts replayed over histories, the filter before the forecast shuffle, and the order of tied readings, on made-up rows."""

import datetime as dt

import numpy as np
import pytest

from fleetlens.operators import lead_time, prepare, series, skew
from fleetlens.sources.schemas import raw_telemetry_schema
from fleetlens.spec import FIBRE

T0 = dt.datetime(2026, 3, 1)


def plain_warning(readings):
    """The replay of one device as a loop over its sorted readings (timestamp, received_at, signal)."""
    readings = sorted(set(readings))
    alert = breach = None
    for i, (at, _, value) in enumerate(readings):
        if value <= -28:
            breach = (i, at)
            break
        first = readings[max(0, i - 9)][2]
        slope = (value - first) / min(i, 9) if i else 0
        if alert is None and slope < 0 and round((-28 - value) / slope, 2) <= 7:
            alert = (i, at)
    if breach and breach[0] < 2:
        outcome = "too_early"
    else:
        outcome = {(True, True): "warned", (False, True): "missed", (True, False): "false_alarm", (False, False): "quiet"}[bool(alert), bool(breach)]
    return alert and alert[1], breach and breach[1], outcome


@pytest.mark.parametrize("chunk", [9, 25, 10_000])
def test_warnings_equal_a_plain_loop(spark, chunk):
    rng, rows = np.random.default_rng(3), []
    for device in range(60):
        count = 700 if device == 0 else int(rng.integers(1, 30))  # the first sends about half of all rows
        signal = -26 + np.cumsum(rng.normal(-0.02, 0.25, count)) * (0.15 if device == 0 else 1)
        for k in range(count):
            at = T0 + dt.timedelta(minutes=int(rng.integers(0, 40_000)))
            rows.append((f"D{device}", at, at + dt.timedelta(minutes=int(k % 2)), round(float(signal[k]), 2)))
    rows += rows[::7]
    odd = [("D1", None, T0, -20.0), ("D1", T0, T0, None), ("D99", T0, T0, None)]
    typed = spark.createDataFrame(rows + odd, "device_id string, timestamp timestamp_ntz, received_at timestamp_ntz, rx_power_dbm double")
    found = {r.device_id: r for r in lead_time.warnings(typed, FIBRE, chunk).collect()}
    want = {device: plain_warning([r[1:] for r in rows if r[0] == device]) for device in {r[0] for r in rows}}
    assert {i: (r.alert_at, r.breached_at, r.outcome) for i, r in found.items()} == want
    assert len({outcome for _, _, outcome in want.values()}) >= 4
    for r in found.values():
        assert r.lead_hours == (pytest.approx((r.breached_at - r.alert_at).total_seconds() / 3600) if r.outcome == "warned" else None)


def test_rows_of_other_keys_are_dropped_before_the_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 500)
    rows = [(f"ten{i}", k) for i in range(20) for k in range(10)] + [(f"long{i}", k) for i in range(50) for k in range(100)] + [("lab", k) for k in range(5000)] + [(None, 1)] * 10
    spark.createDataFrame(rows, "device_id string, k int").repartition(4).write.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        kept = skew.keep_keys_with_count(spark.read.parquet(f"{tmp_path}/rows"), "device_id", 10)
        assert sorted(r.device_id for r in kept.collect()) == sorted(d for d, _ in rows if d and d.startswith("ten"))
        plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(device_id") < plan.index("BroadcastHashJoin [__word")


def _raw(**changes):
    row = {"device_id": "D", "product_class": "A", "timestamp": T0, "received_at": T0, "temperature_c": "9.5", "rx_power_dbm": "-20", "bias_current_ua": "1", "supply_voltage_v": "3", "health_score": 1, "root_cause": "X", "vendor": "V", "city": "C"}
    return tuple((row | changes).values())


@pytest.mark.parametrize("changes,wins", [
    ({"temperature_c": "10.0"}, False),  # text by code point: "10.0" is less than "9.5"
    ({"product_class": "B", "temperature_c": None}, True),
    ({"supply_voltage_v": None}, False),
    ({"city": "D"}, True),
    ({"health_score": 2, "root_cause": "A"}, True),
])
def test_last_ties_go_by_raw_columns(spark, changes, wins):
    tied = spark.createDataFrame([_raw(), _raw(**changes)], raw_telemetry_schema(FIBRE))
    found = prepare.latest_per_device(prepare.parse_telemetry(tied, FIBRE, True), prepare.latest_order(FIBRE)).first()
    winner = dict(zip(tied.columns, _raw(**changes) if wins else _raw(), strict=True))
    assert (found.city, found.health_score, found.root_cause, found.product_class) == tuple(winner[c] for c in ("city", "health_score", "root_cause", "product_class"))


def test_tied_readings_of_a_series_end_with_missing_values(spark):
    rows = [_raw(timestamp=T0 - dt.timedelta(hours=k + 1)) for k in range(8)] + [_raw(supply_voltage_v=None, health_score=0), _raw(health_score=2)]
    found = series.forecast(prepare.parse_telemetry(spark.createDataFrame(rows, raw_telemetry_schema(FIBRE)), FIBRE, True), FIBRE).first()
    assert found.health_score == 0
