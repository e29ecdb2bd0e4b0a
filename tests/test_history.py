"""Health histories on made-up readings, against plain loops."""

import bisect
import datetime as dt
import random

import pytest

from fleetlens.operators import history

T0 = dt.datetime(2026, 3, 1)


def moment(rng, minutes=6000):
    return T0 + dt.timedelta(minutes=rng.randrange(minutes))


@pytest.mark.parametrize("seconds", [600, 3600, 10**9])
def test_next_states_equal_a_search_in_sorted_readings(spark, seconds):
    rng = random.Random(5)
    devices = ["hot"] * 10 + [f"d{i}" for i in range(20)]
    readings = [("fibre", rng.choice(devices), moment(rng), rng.choice([0, 1, 2, 3, None])) for _ in range(3000)]
    requests = [(k, "fibre", rng.choice(devices + ["unknown"]), moment(rng, 7000), "site") for k in range(800)]
    requests += [(900, "dsl", "hot", T0, "site"), (901, "fibre", None, T0, "site")]
    states = {}
    for _, device, at, score in readings:
        if score in (0, 1, 2):
            states.setdefault(device, {}).setdefault(at, []).append(score)
    want = {}
    for key, family, device, at, _ in requests:
        times = sorted(states.get(device, {})) if family == "fibre" else []
        place = bisect.bisect_right(times, at)
        if place < len(times):
            want[key] = (times[place], max(states[device][times[place]]))
    asked = spark.createDataFrame(requests, "request_id long, family string, device_id string, received_at timestamp_ntz, deployment string")
    known = spark.createDataFrame(readings, "family string, device_id string, timestamp timestamp_ntz, health_score int")
    found = history.next_states(asked, known, seconds).collect()
    assert {r.request_id: (r.observed_at, r.observed_score) for r in found} == want and len(found) == len(want)


def test_outcomes_pair_each_instance_with_the_state_that_followed(spark):
    predictions = spark.createDataFrame([(1, 1, "optimal"), (1, 2, "degraded"), (2, 1, "critical")], "request_id long, instance_no int, predicted_class string")
    followed = spark.createDataFrame(
        [(1, "site", "fibre", "d", T0, T0 + dt.timedelta(minutes=90), 1)],
        "request_id long, deployment string, family string, device_id string, received_at timestamp_ntz, observed_at timestamp_ntz, observed_score int",
    )
    outcomes = history.prediction_outcomes(predictions, followed)
    rows = sorted((r.instance_no, r.observed_class, r.hours_later, r.correct) for r in outcomes.collect())
    assert rows == [(1, "degraded", 1.5, False), (2, "degraded", 1.5, True)]
    assert [tuple(r) for r in history.outcome_scores(outcomes).collect()] == [("site", "fibre", 2, 0.5, 0.5)]


def test_a_device_with_most_readings_has_the_same_incidents_for_any_period(spark):
    rng = random.Random(8)
    rows = [("dsl", "hot" if k % 3 else f"d{k % 50}", moment(rng), rng.choice([0, 0, 1, 2]), rng.choice(["NORMAL", "Crosstalk", None])) for k in range(4000)]
    readings = spark.createDataFrame(rows, "family string, device_id string, timestamp timestamp_ntz, health_score int, root_cause string")
    short, whole = (sorted(map(str, history.incidents(readings, seconds).collect())) for seconds in (900, 10**9))
    assert short == whole and len(short) > 500
    assert not history.incidents(readings.limit(0)).collect()
