"""Streams fed in several files with a stop and restart end equal to the batch queries."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import evaluation, prepare
from fleetlens.plans import forecast, kpis, models, scoring as scoring_plans
from fleetlens.plans.health import trained_run
from fleetlens.sources.schemas import DATASET_POLLS
from fleetlens.sources.tables import read_evaluation_runs
from fleetlens.spec import DSL, FIBRE
from fleetlens.streaming.forecast import RESULT_COLUMNS, ForecastStream, read_forecasts
from fleetlens.streaming import versioned
from fleetlens.streaming.common import run_available, table_stream
from fleetlens.streaming.kpis import KpiRefreshStream
from fleetlens.streaming.latest import LatestReadingStream, read_latest
from fleetlens.streaming.scoring import ScoreRequestStream, read_predictions
from fleetlens.streaming.watcher import RetrainDecisionStream, read_decisions
from tests.compare import mismatches, rows_of


def _split_table(src_dir, table, landing, parts, shuffle=True):
    """Cut a table into ``parts`` files, rows shuffled so late rows land in any part."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if shuffle:
        import numpy as np

        t = t.take(np.random.default_rng(3).permutation(t.num_rows))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{table}-part-{i}.parquet")
        paths.append((path, t.slice(i * step, step)))
    return paths


def _feed(paths, upto):
    for path, piece in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(piece, path)


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


@pytest.fixture()
def state(spark):
    return tempfile.mkdtemp(prefix="stream-state-")


def test_streams_read_files_and_folders_of_part_files(spark, landing, state):
    rows = spark.range(5).select(F.col("id").alias("poll_id"), F.lit("a").alias("deployment"))
    rows.where("poll_id < 4").repartition(2).write.parquet(os.path.join(landing, "dataset_polls.parquet"))
    pq.write_table(pa.table({"poll_id": [4], "deployment": ["a"]}), os.path.join(landing, "dataset_polls-later.parquet"))
    pq.write_table(pa.table({"poll_id": [9], "deployment": ["a"]}), os.path.join(landing, "other.parquet"))
    seen = []
    for _ in range(2):  # the second run finds nothing new
        run_available(table_stream(spark, landing, "dataset_polls", DATASET_POLLS), lambda batch, _: seen.extend(r.poll_id for r in batch.collect()), state)
    assert sorted(seen) == [0, 1, 2, 3, 4]


def test_forecast_stream_equals_batch(spark, odd_dir, landing, state):
    fibre = _split_table(odd_dir, "fibre_readings", landing, 4)
    dsl = _split_table(odd_dir, "dsl_readings", landing, 3)
    _feed(fibre, 2)
    _feed(dsl, 1)
    for spec in (FIBRE, DSL):
        ForecastStream(spark, spec, state, buckets=8).run(landing, max_files_per_trigger=1)
    _feed(fibre, 4)
    _feed(dsl, 3)
    for spec in (FIBRE, DSL):
        ForecastStream(spark, spec, state, buckets=8).run(landing, max_files_per_trigger=1)
    got = rows_of(read_forecasts(spark, state, (FIBRE, DSL), RESULT_COLUMNS), RESULT_COLUMNS)
    parts = []
    for spec, fn in ((FIBRE, forecast.fibre_forecast), (DSL, forecast.dsl_forecast)):
        parts.append(fn(spark, odd_dir).select(F.lit(spec.name).alias("family"), "device_id",
                                                F.col(f"{spec.prefix}_last").alias("signal_last"), "slope",
                                                "steps_to_threshold", "risk_level", "trend"))
    want = rows_of(parts[0].unionByName(parts[1]), RESULT_COLUMNS)
    assert not mismatches(got, want)


@pytest.mark.parametrize("spec", [FIBRE, DSL], ids=["fibre", "dsl"])
def test_latest_reading_stream_equals_batch(spark, odd_dir, landing, state, spec):
    parts = _split_table(odd_dir, spec.table, landing, 3)
    _feed(parts, 1)
    LatestReadingStream(spark, spec, state, buckets=4).run(landing, max_files_per_trigger=1)
    _feed(parts, 3)
    LatestReadingStream(spark, spec, state, buckets=4).run(landing, max_files_per_trigger=1)
    got = read_latest(spark, state, spec)
    raw = spark.read.parquet(os.path.join(odd_dir, f"{spec.table}.parquet"))
    typed = prepare.parse_telemetry(raw, spec, True)
    want = prepare.latest_per_device(typed, ["timestamp", "received_at", prepare.SIGNAL_TEXT]).select(*got.columns)
    assert not mismatches(rows_of(got, got.columns), rows_of(want, got.columns))
    quarantined = spark.read.parquet(f"{state}/quarantine/{spec.name}").count()
    assert quarantined == raw.where("timestamp IS NULL").count()


def test_kpi_stream_in_small_batches_equals_batch_and_writes_only_changed_devices(spark, odd_dir, landing, state, monkeypatch):
    monkeypatch.setattr(versioned, "FULL_EVERY", 2)
    tables = {name: _split_table(odd_dir, name, landing, 3) for name in ("fibre_readings", "dsl_readings", "model_replies", "evaluation_runs")}
    for upto in (1, 3):
        for parts in tables.values():
            _feed(parts, upto)
        KpiRefreshStream(spark, state, buckets=2).run(landing, max_files_per_trigger=1)
    want = kpis.fleet_kpis(spark, odd_dir)
    got = KpiRefreshStream(spark, state, buckets=2).table()
    assert not mismatches(rows_of(got, want.columns), rows_of(want, want.columns))

    device = pq.read_table(os.path.join(odd_dir, "dsl_readings.parquet")).slice(0, 1)
    pq.write_table(device, os.path.join(landing, "dsl_readings-last.parquet"))
    stream = ForecastStream(spark, DSL, state, buckets=2)
    monkeypatch.setattr(versioned, "FULL_EVERY", 100)
    stream.run(landing)
    written = spark.read.parquet(f"{stream.state.data}/batch_id=3")
    assert written.count() == 1


def _ordered_parts_with_late_rows(src_dir, landing, parts):
    """Poll log cut in time order, the last rows of each part arriving with the next one."""
    t = pq.read_table(os.path.join(src_dir, "dataset_polls.parquet")).sort_by("polled_at")
    step = -(-t.num_rows // parts)
    pieces = [t.slice(i * step, step) for i in range(parts)]
    late = 5
    heads = [p.slice(0, p.num_rows - late) if i < parts - 1 else p for i, p in enumerate(pieces)]
    tails = [p.slice(p.num_rows - late) for p in pieces[:-1]]
    pieces = [heads[0]] + [pa.concat_tables([heads[i], tails[i - 1]]) for i in range(1, parts)]
    return [(os.path.join(landing, f"dataset_polls-part-{i}.parquet"), p) for i, p in enumerate(pieces)]


def test_watcher_stream_with_lateness_equals_batch(spark, odd_dir, landing, state):
    parts = _ordered_parts_with_late_rows(odd_dir, landing, 4)
    scores = evaluation.run_scores(read_evaluation_runs(spark, odd_dir))
    _feed(parts, 2)
    RetrainDecisionStream(spark, scores, state, lateness_s=86400).run(landing, max_files_per_trigger=1)
    assert read_decisions(spark, state).count() > 0
    _feed(parts, 4)
    watcher = RetrainDecisionStream(spark, scores, state, lateness_s=86400)
    watcher.run(landing, max_files_per_trigger=1)
    watcher.close()
    got = read_decisions(spark, state)
    cols = got.columns
    assert got.count() == got.select("deployment", "polled_at").distinct().count()
    assert not mismatches(rows_of(got, cols), rows_of(models.retrain_decisions(spark, odd_dir), cols))


def test_watcher_stream_of_a_shuffled_log_equals_batch(spark, odd_dir, landing, state):
    parts = _split_table(odd_dir, "dataset_polls", landing, 3)
    scores = evaluation.run_scores(read_evaluation_runs(spark, odd_dir))
    for fed in (1, 3):
        _feed(parts, fed)
        watcher = RetrainDecisionStream(spark, scores, state)
        watcher.run(landing, max_files_per_trigger=1)
    want = models.retrain_decisions(spark, odd_dir)
    for _ in range(2):  # closing again changes nothing
        watcher.close()
        got = read_decisions(spark, state)
        assert not mismatches(rows_of(got, want.columns), rows_of(want, want.columns))


def test_watcher_stream_goes_on_after_closing_and_keeps_missed_polls(spark, odd_dir, landing, state):
    table = pq.read_table(os.path.join(odd_dir, "dataset_polls.parquet")).to_pandas().drop_duplicates("poll_id").sort_values("polled_at", kind="stable")
    middle = table["polled_at"].iloc[len(table) // 2]
    early, late = table[table["polled_at"] <= middle], table[table["polled_at"] > middle]
    scores = evaluation.run_scores(read_evaluation_runs(spark, odd_dir))
    schema = pq.read_schema(os.path.join(odd_dir, "dataset_polls.parquet"))
    for k, part in enumerate((early, late, early.head(3))):
        pq.write_table(pa.Table.from_pandas(part, schema, preserve_index=False), os.path.join(landing, f"dataset_polls-part-{k}.parquet"))
        watcher = RetrainDecisionStream(spark, scores, state)
        watcher.run(landing)
        watcher.close()
    want = models.retrain_decisions(spark, odd_dir)
    assert not mismatches(rows_of(read_decisions(spark, state), want.columns), rows_of(want, want.columns))
    assert spark.read.parquet(f"{state}/missed").count() == 3


def test_score_stream_reads_a_folder_of_part_files_and_may_wait_for_its_first_request(spark, small_dir, landing, state):
    run = trained_run(spark, small_dir, FIBRE)
    stream = ScoreRequestStream(spark, {"fibre": (FIBRE, run.model(), run.model_version)}, state)
    stream.run(landing)
    empty = read_predictions(spark, state)
    assert empty.count() == 0
    spark.read.parquet(os.path.join(small_dir, "scoring_requests.parquet")).repartition(2).write.parquet(os.path.join(landing, "scoring_requests.parquet"))
    stream.run(landing)
    got, want = read_predictions(spark, state), scoring_plans.score_requests(spark, small_dir).where("family = 'fibre'")
    assert got.dtypes == empty.dtypes
    assert not mismatches(rows_of(got, got.columns), rows_of(want, got.columns))


def test_scored_requests_are_checked_once_for_both_families(spark, small_dir):
    files = scoring_plans.score_requests(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "scoring_requests" in f]


def test_score_stream_exactly_once(spark, small_dir, landing, state):
    parts = _split_table(small_dir, "scoring_requests", landing, 3)
    dup = pq.read_table(parts[0][0]) if os.path.exists(parts[0][0]) else parts[0][1]
    models_ = {}
    for spec in (FIBRE, DSL):
        run = trained_run(spark, small_dir, spec)
        models_[spec.name] = (spec, run.model(), run.model_version)
    _feed(parts, 2)
    ScoreRequestStream(spark, models_, state).run(landing, max_files_per_trigger=1)
    _feed(parts, 3)
    # A retried upload: the first part arrives a second time under another name.
    pq.write_table(dup, os.path.join(landing, "scoring_requests-part-retry.parquet"))
    ScoreRequestStream(spark, models_, state).run(landing, max_files_per_trigger=1)
    got = read_predictions(spark, state)
    want = scoring_plans.score_requests(spark, small_dir)
    cols = got.columns
    assert got.count() == got.select("request_id", "instance_no").distinct().count()
    assert not mismatches(rows_of(got, cols), rows_of(want, cols))


def test_kpi_stream_with_restart_equals_batch(spark, small_dir, landing, state):
    from fleetlens.plans import kpis
    from fleetlens.streaming.kpis import KpiRefreshStream

    tables = ["fibre_readings", "dsl_readings", "model_replies", "evaluation_runs"]
    parts = {t: _split_table(small_dir, t, landing, 2) for t in tables}
    for t in tables:
        _feed(parts[t], 1)
    KpiRefreshStream(spark, state, buckets=4).run(landing, max_files_per_trigger=1)
    for t in tables:
        _feed(parts[t], 2)
    stream = KpiRefreshStream(spark, state, buckets=4)
    stream.run(landing, max_files_per_trigger=1)
    want = kpis.fleet_kpis(spark, small_dir)
    cols = want.columns
    assert not mismatches(rows_of(stream.table(), cols), rows_of(want, cols))
