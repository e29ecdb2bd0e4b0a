"""Watcher fold and champion/challenger replay on small built inputs."""

import datetime as dt

import pytest

from fleetlens.operators import governance

T0 = dt.datetime(2026, 3, 1)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_watcher_cooldown_and_schedule():
    polls = [("d", _at(0), False, False), ("d", _at(15), True, False), ("d", _at(30), True, False),
             ("d", _at(44), True, False), ("d", _at(45), False, True), ("d", _at(60), False, False),
             ("d", _at(405), False, False), ("d", _at(406), False, False)]
    rows = governance.fold_poll_times(governance.WatcherState(), polls)
    assert [r[6] for r in rows] == [False, True, False, False, True, False, True, False]
    assert [r[5] for r in rows] == [False, False, True, True, False, True, False, True]
    assert [r[3] for r in rows] == [False, False, False, False, False, False, True, False]
    assert [r[2] for r in rows] == [False, True, True, True, False, False, False, False]


def test_watcher_schedule_without_firing():
    polls = [("d", _at(0), False, False), ("d", _at(359), False, False), ("d", _at(360), False, False), ("d", _at(400), False, False)]
    rows = governance.fold_poll_times(governance.WatcherState(), polls)
    assert [r[3] for r in rows] == [False, False, True, False]
    assert [r[6] for r in rows] == [False, False, True, False]


def test_promotion_rules(spark):
    rows = [
        (1, "d", "fibre", "v1", _at(1), 0.85, 0.80, True),
        (2, "d", "fibre", "v2", _at(2), 0.90, 0.70, False),
        (3, "d", "fibre", "v3", _at(3), 0.85, 0.82, True),
        (4, "d", "fibre", "v4", _at(4), 0.85, 0.82, True),
        (5, "d", "fibre", "v5", _at(5), 0.86, 0.10, True),
        (6, "e", "fibre", "v6", _at(0), 0.81, 0.76, True),
    ]
    scores = spark.createDataFrame(
        rows, "run_id bigint, deployment string, family string, model_version string, finished_at timestamp_ntz, "
        "accuracy double, f1_macro double, gate_passed boolean",
    )
    got = {r.run_id: (r.decision, r.reason, r.champion_run_id) for r in governance.promotion_decisions(scores).collect()}
    assert got == {
        1: ("promote", "initial", None), 2: ("keep", "gate_failed", 1), 3: ("promote", "f1_tie", 1),
        4: ("keep", "not_better", 3), 5: ("promote", "accuracy", 3), 6: ("promote", "initial", None),
    }
    champ = {r.deployment: r for r in governance.current_champions(governance.champion_periods(scores)).collect()}
    assert champ["d"].champion_run_id == 5 and champ["d"].promotions == 3


@pytest.mark.parametrize("batch_rows", [1, 5, 10_000])
def test_replay_carries_state_across_batches(spark, batch_rows):
    # Poll times chosen around the cooldown and schedule boundaries.
    minutes = [0, 15, 30, 44, 45, 60, 405, 406, 800, 829, 830, 1300]
    events = {15: (True, False), 30: (True, False), 44: (True, False), 45: (False, True), 829: (True, False), 830: (True, False)}
    rows = [("d", _at(m), *events.get(m, (False, False))) for m in minutes]
    rows += [("e", _at(m), False, False) for m in (0, 360, 361, 720)]
    times = spark.createDataFrame(rows[::-1], "deployment string, polled_at timestamp_ntz, new_data boolean, degraded boolean")
    want = [out for name in ("d", "e") for out in governance.fold_poll_times(governance.WatcherState(), [r for r in rows if r[0] == name])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = sorted(map(tuple, governance.retrain_decisions(times).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want


def test_replay_continues_from_a_state(spark):
    times = spark.createDataFrame([("d", _at(20), True, False), ("d", _at(30), True, False), ("e", _at(0), False, False)], "deployment string, polled_at timestamp_ntz, new_data boolean, degraded boolean")
    state = spark.createDataFrame([("d", _at(-100), _at(0))], "deployment string, first_at timestamp_ntz, last_fire timestamp_ntz")
    got = {(r.deployment, r.polled_at): (r.in_cooldown, r.fired) for r in governance.retrain_decisions(times, state).collect()}
    assert got == {("d", _at(20)): (True, False), ("d", _at(30)): (False, True), ("e", _at(0)): (False, False)}


def test_request_meets_the_champion_in_force(spark):
    decisions = spark.createDataFrame(
        [("d", "dsl", 1, "v1", _at(10), "promote"), ("d", "dsl", 2, "v2", _at(20), "promote"), ("d", "dsl", 3, "v3", _at(20), "promote"), ("d", "dsl", 4, "v4", _at(30), "keep")],
        "deployment string, family string, run_id long, model_version string, finished_at timestamp_ntz, decision string",
    )
    requests = spark.createDataFrame(
        [(1, _at(9), "d", "dsl", "a"), (2, _at(10), "d", "dsl", "a"), (3, _at(20), "d", "dsl", "a"), (4, _at(40), "d", "dsl", "a"), (5, _at(40), "d", "fibre", "a")],
        "request_id long, received_at timestamp_ntz, deployment string, family string, device_id string",
    )
    found = governance.champions_at_requests(requests, decisions)
    assert {r.request_id: r.champion_run_id for r in found.collect()} == {1: None, 2: 1, 3: 3, 4: 3, 5: None}
