"""The champion registry outlasts stops, and its content doesn't depend on how evaluation runs arrive."""

import datetime as dt

import numpy as np
import pytest

from fleetlens.plans import models
from fleetlens.sources.schemas import EVALUATION_RUNS
from fleetlens.streaming.registry import ChampionRegistry
from tests.compare import duck_connection, duck_rows, mismatches, rows_of


def _runs(n):
    """Runs made up for the test: two deployments, rising accuracies with ties, some failing, some without figures."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(n):
        right = 25 + k // 12 + int(rng.integers(0, 3))
        test = None if k % 11 == 0 else [[right, 33 - right, 0], [0, right, 33 - right], [int(rng.integers(0, 3)), 0, 30]]
        rows.append((k, f"site{k % 2}", "dsl", f"v{k}", dt.datetime(2026, 3, 1) + dt.timedelta(hours=int(k // 3)), 100, 6, [[30, 3, 0], [3, 30, 0], [0, 0, 33]], test, None))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_order_gives_the_same_registry(spark, tmp_path, seed):
    from fleetlens.plans.expected_sql import CHAMPION_REGISTRY_SQL

    rows, landing = _runs(60), tmp_path / "landing"
    order = np.random.default_rng(seed).permutation(len(rows))
    parts = [[rows[i] for i in order[k::5]] for k in range(5)]
    parts[3] += parts[0][:4]  # runs logged twice
    save = lambda part, path: spark.createDataFrame(part, EVALUATION_RUNS).coalesce(1).write.parquet(str(path))
    save(rows, tmp_path / "whole" / "evaluation_runs.parquet")
    con = duck_connection(tmp_path)
    con.sql(f"CREATE VIEW evaluation_runs AS SELECT * FROM read_parquet('{tmp_path}/whole/evaluation_runs.parquet/*.parquet')")
    for k, part in enumerate(parts):
        save(part, tmp_path / f"part{k}")
        landing.mkdir(exist_ok=True)
        (written,) = (tmp_path / f"part{k}").glob("*.parquet")
        (landing / f"evaluation_runs-{k}.parquet").write_bytes(written.read_bytes())
        if k in (0, 2, 4):  # the job runs three times, each time by a new object
            ChampionRegistry(spark, f"{tmp_path}/registry", buckets=3).run(str(landing), max_files_per_trigger=1)
    found = ChampionRegistry(spark, f"{tmp_path}/registry", buckets=3)
    want = duck_rows(con, CHAMPION_REGISTRY_SQL, found.table().columns)
    assert len(want) > 4 and not mismatches(rows_of(found.table(), found.table().columns), want)
    found.run(str(landing))
    found.handle(spark.createDataFrame(parts[4], EVALUATION_RUNS), 4)  # a batch repeated after a failure
    assert not mismatches(rows_of(found.table(), found.table().columns), want)


def test_registry_lasts_from_call_to_call(spark, small_dir):
    first = models.champion_registry(spark, small_dir)
    again = models.champion_registry(spark, small_dir)
    assert not mismatches(rows_of(again, first.columns), rows_of(first, first.columns))
    current = models.current_champions(spark, small_dir)
    assert {r.champion_run_id for r in current.collect()} == {r.run_id for r in first.where("valid_to IS NULL").collect()}
