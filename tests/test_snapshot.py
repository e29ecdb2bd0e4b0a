"""The latest reading of each device, and who takes it from where it is stored."""

import datetime as dt

from fleetlens.operators import prepare
from fleetlens.plans.health import trained_run
from fleetlens.sources.schemas import FIBRE_RAW
from fleetlens.spec import FIBRE


def test_measures_are_parsed_for_the_chosen_readings_only(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("a", "x", day(1), day(1), "1", "-20", "3", "4", 0, None, "NOKIA", "Sfax"),
        ("a", "x", day(2), day(2), " 5.5 ", "junk", None, "1e1", 1, None, "NOKIA", "Sfax"),
        ("b", "x", day(1), day(1), "7", "-21", "8", "NaN", 2, None, "HUAWEI", None),
    ]
    typed = prepare.parse_telemetry(spark.createDataFrame(rows, FIBRE_RAW), FIBRE, keep_signal_text=True)
    found = prepare.snapshot(typed, FIBRE, means=dict.fromkeys(FIBRE.features))
    got = {r.device_id: tuple(r[m] for m in FIBRE.measures) for r in found.collect()}
    assert got == {"a": (5.5, None, None, 10.0), "b": (7.0, -21.0, 8.0, None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.index("Aggregate"):]
