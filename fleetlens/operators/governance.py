"""Model governance as tables: champion/challenger replay and retraining signals and decisions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEDULE_EVERY_S = 21600
COOLDOWN_S = 1800
DECISION_COLUMNS = ["deployment", "polled_at", "new_data", "scheduled", "degraded", "in_cooldown", "fired"]
DECISION_SCHEMA = (
    "deployment string, polled_at timestamp_ntz, new_data boolean, scheduled boolean, degraded boolean, "
    "in_cooldown boolean, fired boolean"
)


def _decision(decision: str, reason: str):
    return F.struct(F.lit(decision).alias("decision"), F.lit(reason).alias("reason"))


def promotion_decisions(scores: DataFrame) -> DataFrame:
    """Replay champion/challenger per (deployment, family) in (finished_at, run_id) order, margin 0.

    A challenger wins on higher accuracy, or equal accuracy and higher macro F1, so the champion
    before a run is the earliest gated earlier run with the lexicographically greatest
    (accuracy, f1). That is a running max over a window: no sequential loop is needed.
    Missing figures compare as 0.
    """
    acc = F.coalesce(F.col("accuracy"), F.lit(0.0))
    f1 = F.coalesce(F.col("f1_macro"), F.lit(0.0))
    order = Window.partitionBy("deployment", "family").orderBy("finished_at", "run_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = scores.withColumn("__seq", F.row_number().over(order))
    best = F.max(F.when(F.col("gate_passed"), F.struct(acc.alias("a"), f1.alias("f"), (-F.col("__seq")).alias("s"), F.col("run_id").alias("r")))).over(before)
    champ = ranked.withColumn("__champ", best)
    decision = (
        F.when(~F.col("gate_passed"), _decision("keep", "gate_failed"))
        .when(F.col("__champ").isNull(), _decision("promote", "initial"))
        .when(acc > F.col("__champ.a"), _decision("promote", "accuracy"))
        .when((acc == F.col("__champ.a")) & (f1 > F.col("__champ.f")), _decision("promote", "f1_tie"))
        .otherwise(_decision("keep", "not_better"))
    )
    return champ.select(
        "deployment", "family", "run_id", "finished_at", "accuracy", "f1_macro", "model_version",
        F.col("__champ.r").alias("champion_run_id"), decision.alias("d"),
    ).select("deployment", "family", "run_id", "finished_at", "accuracy", "f1_macro", "champion_run_id",
             F.col("d.decision").alias("decision"), F.col("d.reason").alias("reason"), "model_version")


def current_champions(registry: DataFrame) -> DataFrame:
    """The champion in force per (deployment, family), and how many promotions there were, from ``champion_periods``."""
    in_force = F.struct("run_id", "model_version", "accuracy", "f1_macro", "valid_from")
    return registry.groupBy("deployment", "family").agg(
        F.max(F.when(F.col("valid_to").isNull(), in_force)).alias("c"), F.count(F.lit(1)).alias("promotions")
    ).select(
        "deployment", "family", F.col("c.run_id").alias("champion_run_id"), "c.model_version", "c.accuracy",
        "c.f1_macro", F.col("c.valid_from").alias("promoted_at"), "promotions",
    )


REGISTRY_SCHEMA = (
    "deployment string, family string, run_id bigint, model_version string, reason string, accuracy double, f1_macro double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def champion_periods(scores: DataFrame, promoted: DataFrame | None = None) -> DataFrame:
    """Each promoted run with its reason and the period in which it was champion; ``valid_to`` is null for the one in force.

    ``promoted`` is an earlier result for the same deployments. Only promoted runs can keep a later one from being
    promoted, so that they stand for all runs that it was made from.
    """
    runs = scores.select("deployment", "family", "run_id", "model_version", "accuracy", "f1_macro", "finished_at", "gate_passed")
    if promoted is not None:
        earlier = promoted.withColumnRenamed("valid_from", "finished_at").withColumn("gate_passed", F.lit(True))
        runs = runs.unionByName(earlier.select(*runs.columns)).dropDuplicates(["run_id"])
    decisions = promotion_decisions(runs).where(F.col("decision") == "promote")
    order = Window.partitionBy("deployment", "family").orderBy("finished_at", "run_id")
    return decisions.select(
        "deployment", "family", "run_id", "model_version", "reason", "accuracy", "f1_macro",
        F.col("finished_at").alias("valid_from"), F.lead("finished_at").over(order).alias("valid_to"),
    )


def release_decisions(pairs: DataFrame, champions: DataFrame, trained: DataFrame) -> DataFrame:
    """Whether each family's newly trained model replaces the champion of each deployment, and why.

    ``pairs (deployment, family)``; ``champions`` as from ``current_champions``; ``trained (family, accuracy, f1_macro, gate_passed)`` has one
    row a family. A model has to pass its gate and be more accurate, or as accurate with a higher macro F1.
    """
    champion = champions.select("deployment", "family", "champion_run_id", F.col("accuracy").alias("champion_accuracy"), F.col("f1_macro").alias("champion_f1_macro"))
    met = pairs.join(F.broadcast(trained), "family", "left").join(champion, ["deployment", "family"], "left")
    tied = F.col("accuracy") == F.col("champion_accuracy")
    decision = (
        F.when(~F.col("gate_passed"), _decision("keep", "gate_failed"))
        .when(F.col("champion_run_id").isNull(), _decision("promote", "initial"))
        .when(F.col("accuracy") > F.col("champion_accuracy"), _decision("promote", "accuracy"))
        .when(tied & (F.col("f1_macro") > F.col("champion_f1_macro")), _decision("promote", "f1_tie"))
        .otherwise(_decision("keep", "not_better"))
    )
    return met.withColumn("__d", decision).select(
        "deployment", "family", "champion_run_id", "champion_accuracy", "champion_f1_macro", "accuracy", "f1_macro", "gate_passed", "__d.decision", "__d.reason"
    )


def champions_at_requests(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each scoring request with the champion in force when it arrived; nulls where there was none yet.

    A champion is in force from its run's end to the next promotion. Of promotions at the same moment only the last
    has a period that isn't empty, so a request meets at most one.
    """
    order = Window.partitionBy("deployment", "family").orderBy("finished_at", "run_id")
    periods = decisions.where(F.col("decision") == "promote").select(
        "deployment", "family", F.col("run_id").alias("champion_run_id"), "model_version",
        F.col("finished_at").alias("champion_since"), F.lead("finished_at").over(order).alias("__until"),
    )
    at, until = F.col("received_at"), F.col("__until")
    in_force = (at >= F.col("champion_since")) & (until.isNull() | (at < until))
    r, p = requests.alias("r"), periods.alias("p")
    same = (F.col("r.deployment") == F.col("p.deployment")) & (F.col("r.family") == F.col("p.family"))
    return r.join(p, same & in_force, "left").select(
        "request_id", "received_at", "r.deployment", "r.family", "device_id", "champion_run_id", "model_version", "champion_since"
    )


def source_versions(polls: DataFrame) -> DataFrame:
    return polls.groupBy("deployment", "dataset").agg(
        F.max("modified_at").alias("last_modified"),
        F.count_distinct("modified_at").alias("versions"),
        F.count_distinct("poll_id").alias("polls"),
        F.count_if(F.col("modified_at").isNull()).alias("missing_polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


CHUNK_SECONDS = 86400


def prior_max(df: DataFrame, keys: list[str], time_col: str, order: list[str], value: str, chunk_s: int = CHUNK_SECONDS):
    """Max of ``value`` over the strictly earlier rows of each key (in ``order``), as ``__prior``.

    A two-level prefix maximum: per (key, day) maxima are carried forward by a window over
    days (a few hundred rows per key and year), and combined with a running max inside each
    day. Every window partition holds at most one day of one key, so a key holding a large share
    of all rows is still spread over many tasks.
    """
    chunk = F.floor(F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time_col})") / chunk_s)
    chunked = df.withColumn("__chunk", chunk)
    per_chunk = chunked.groupBy(*keys, "__chunk").agg(F.max(value).alias("__cmax"))
    earlier_chunks = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "__chunk", F.max("__cmax").over(earlier_chunks).alias("__carry"))
    inside = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("__in", F.max(value).over(inside))
    return within.join(carried, [*keys, "__chunk"]).withColumn("__prior", F.greatest("__in", "__carry")).drop(
        "__chunk", "__in", "__carry"
    )


def new_data_flags(polls: DataFrame) -> DataFrame:
    """Per poll: is its modification time above every earlier one of the same dataset?

    The first sighting is silent (no earlier value). Earlier means earlier in (polled_at, poll_id).
    """
    flagged = prior_max(polls, ["deployment", "dataset"], "polled_at", ["polled_at", "poll_id"], "modified_at")
    return flagged.withColumn("new_data", F.coalesce(F.col("modified_at") > F.col("__prior"), F.lit(False))).drop("__prior")


def retrain_signals(polls: DataFrame, scores: DataFrame) -> DataFrame:
    """New-data and degradation flags per poll; ``scores`` is ``evaluation.run_scores``."""
    runs = scores.select(F.col("run_id").alias("metrics_run_id"), "accuracy", "trigger_retraining")
    flagged = new_data_flags(polls).join(runs, "metrics_run_id", "left")
    degraded = F.coalesce(F.col("accuracy") < 0.80, F.lit(False)) | F.coalesce(F.col("trigger_retraining"), F.lit(False))
    return flagged.select(
        "poll_id", "deployment", "polled_at", "dataset", "modified_at", "new_data", "accuracy", degraded.alias("degraded")
    )


def poll_times(polls: DataFrame, scores: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per (deployment, polled_at): new data seen for any dataset, and degradation.

    New data compares a dataset's newest modification time at this poll time with the highest
    seen at strictly earlier poll times of the deployment. ``seen (deployment, dataset, modified_at)`` adds what
    was seen before the first of ``polls``.
    """
    per_ds = polls.groupBy("deployment", "dataset", "polled_at").agg(
        F.max("modified_at").alias("modified_at"), F.collect_set("metrics_run_id").alias("run_ids")
    )
    per_ds = prior_max(per_ds, ["deployment", "dataset"], "polled_at", ["polled_at"], "modified_at")
    if seen is not None:
        before = seen.withColumnRenamed("modified_at", "__before")
        per_ds = per_ds.join(before, ["deployment", "dataset"], "left").withColumn("__prior", F.greatest("__prior", "__before")).drop("__before")
    per_ds = per_ds.withColumn("new", F.coalesce(F.col("modified_at") > F.col("__prior"), F.lit(False))).drop("__prior")
    bad = scores.where(
        F.coalesce(F.col("accuracy") < 0.80, F.lit(False)) | F.coalesce(F.col("degraded_recall") < 0.55, F.lit(False))
    ).select(F.col("run_id").alias("bad_run"))
    runs = per_ds.select("deployment", "dataset", "polled_at", F.explode("run_ids").alias("bad_run")).join(bad, "bad_run", "left_semi")
    deg = runs.select("deployment", "polled_at").distinct().withColumn("degraded", F.lit(True))
    times = per_ds.groupBy("deployment", "polled_at").agg(F.max(F.col("new").cast("int")).cast("boolean").alias("new_data"))
    return times.join(deg, ["deployment", "polled_at"], "left").select(
        "deployment", "polled_at", "new_data", F.coalesce("degraded", F.lit(False)).alias("degraded")
    )


class WatcherState:
    """What the retraining watcher remembers per deployment between poll times."""

    __slots__ = ("first_at", "last_fire")

    def __init__(self, first_at=None, last_fire=None):
        self.first_at = first_at
        self.last_fire = last_fire


def _seconds(a, b) -> float:
    return (a - b).total_seconds()


def fold_poll_times(state: WatcherState, rows, every_s: int = SCHEDULE_EVERY_S, cooldown_s: int = COOLDOWN_S) -> list[tuple]:
    """Advance the watcher over poll times in time order; rows are (deployment, polled_at, new_data, degraded).

    Scheduled: ``every_s`` since the last firing (or the first poll time). A poll fires on any
    reason unless a firing lies less than ``cooldown_s`` before; firing resets both clocks.
    """
    out = []
    for deployment, at, new_data, degraded in rows:
        at = at.to_pydatetime() if hasattr(at, "to_pydatetime") else at
        if state.first_at is None:
            state.first_at = at
        ref = state.last_fire if state.last_fire is not None else state.first_at
        scheduled = _seconds(at, ref) >= every_s
        in_cooldown = state.last_fire is not None and _seconds(at, state.last_fire) < cooldown_s
        fired = bool(new_data or degraded or scheduled) and not in_cooldown
        if fired:
            state.last_fire = at
        out.append((deployment, at, bool(new_data), bool(scheduled), bool(degraded), bool(in_cooldown), fired))
    return out


def _moment(value):
    return None if pd.isna(value) else value.to_pydatetime()


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Folds rows sorted by deployment and time; a deployment's state carries over from batch to batch."""
    current, state = object(), WatcherState()
    for batch in batches:
        rows = []
        for deployment, group in groupby(batch.itertuples(index=False), key=lambda row: row.deployment):
            times = list(group)
            if deployment != current:
                current, state = deployment, WatcherState(_moment(times[0].first_at), _moment(times[0].last_fire))
            rows += fold_poll_times(state, (row[:4] for row in times))
        if rows:
            yield pd.DataFrame(rows, columns=DECISION_COLUMNS)


def retrain_decisions(times: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Reasons, cooldown and firing of every poll time (rows of ``poll_times``).

    Each firing depends on the one before, so a deployment's poll times are folded in order by one task. It reads
    them as a sorted stream and keeps two moments, so memory doesn't grow with the log. ``state (deployment,
    first_at, last_fire)`` continues an earlier replay.
    """
    if state is None:
        times = times.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("first_at", "last_fire")})
    else:
        times = times.join(state.select("deployment", "first_at", "last_fire"), "deployment", "left")
    rows = times.select("deployment", "polled_at", "new_data", "degraded", "first_at", "last_fire")
    return rows.repartition("deployment").sortWithinPartitions("deployment", "polled_at").mapInPandas(_replay, DECISION_SCHEMA)
