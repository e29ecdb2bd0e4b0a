"""Decision rules as Column expressions: forecast horizon, risk, trend, texts, health scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.parsing import half_up
from fleetlens.spec import CLASS_NAMES, RISK_ACTIONS, FamilySpec


def endpoint_slope(first: Column, last: Column, n: int = 10) -> Column:
    """Mean change per reading between the first and the last reading (not a regression)."""
    return (last - first) / F.lit(float(n - 1))


def confidence_band(last: Column, std: Column) -> tuple[Column, Column]:
    return last - F.lit(1.96) * std, last + F.lit(1.96) * std


def steps_to_threshold(last: Column, slope: Column, threshold: float) -> Column:
    """Readings left before the signal crosses ``threshold``: NULL unless falling; may be negative."""
    return F.when(slope < 0, half_up((F.lit(threshold) - last) / slope, 2))


def forecast_risk(slope: Column, steps: Column) -> Column:
    return (
        F.when(slope >= 0, "stable")
        .when(steps <= 2, "critique")
        .when(steps <= 7, "eleve")
        .when(steps <= 30, "modere")
        .otherwise("faible")
    )


def trend_label(slope: Column) -> Column:
    return (
        F.when(slope >= 0.5, "amélioration rapide")
        .when(slope >= 0.1, "amélioration légère")
        .when(slope >= -0.1, "stable")
        .when(slope >= -0.5, "dégradation légère")
        .when(slope >= -1.0, "dégradation modérée")
        .otherwise("dégradation rapide")
    )


def literal_lookup(key: Column, pairs, default: str | None = None) -> Column:
    expr = None
    for k, v in pairs:
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr.otherwise(default) if default is not None else expr


def forecast_action(risk: Column) -> Column:
    return literal_lookup(risk, RISK_ACTIONS)


def forecast_outcome(risk: Column, steps: Column) -> Column:
    """Whether the signal is ``stable``, ``crossing`` its threshold, has ``crossed`` it, or is ``undetermined``."""
    return F.when(risk == "stable", "stable").when(steps.isNull(), "undetermined").when(steps <= 0, "crossed").otherwise("crossing")


def forecast_message(risk: Column, steps: Column, last: Column, root_cause: Column, spec: FamilySpec) -> Column:
    """The facts of a forecast in one line: last value, threshold, readings left, risk level and recorded cause."""
    number = lambda value: F.when(value.isNotNull(), F.format_string("%.2f", value)).otherwise("inconnu")
    return F.concat(
        F.lit(f"{spec.signal_label} : "), number(last), F.lit(f" {spec.unit}, seuil {spec.threshold} {spec.unit}, relevés avant le seuil : "), number(steps),
        F.lit(", risque : "), F.coalesce(risk, F.lit("inconnu")), F.lit(", cause enregistrée : "), F.coalesce(root_cause, F.lit("inconnue")),
    )


def first_keyword_match(text: Column, rules, default: str) -> Column:
    """First rule whose keyword is contained in the lower-cased text; ``rules`` = (result, keywords)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    expr = None
    for result, keywords in rules:
        cond = None
        for k in keywords:
            c = low.contains(k.lower())
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, result) if expr is None else expr.when(cond, result)
    return expr.otherwise(default)


def cause_risk(root_cause: Column, risk: Column, spec: FamilySpec) -> Column:
    """The family's known cause that the recorded one names; ``none`` while the signal is stable."""
    return F.when(risk == "stable", "none").otherwise(first_keyword_match(root_cause, [(cause, (cause,)) for cause in spec.root_causes], "other"))


def cause_bucket(text: Column, spec: FamilySpec) -> Column:
    return first_keyword_match(text, spec.cause_buckets, "other")


def class_name(label: Column) -> Column:
    return literal_lookup(label, list(enumerate(CLASS_NAMES)))


def health_metrics(p_opt: Column, p_deg: Column, p_crit: Column) -> dict[str, Column]:
    confidence = half_up(F.greatest(p_opt, p_deg, p_crit), 3)
    health = half_up(p_opt + F.lit(0.5) * p_deg, 3)
    risk = half_up(F.lit(1.0) - health, 3)
    return {"confidence": confidence, "health": health, "risk_score": risk}


def risk_level(risk_score: Column) -> Column:
    return F.when(risk_score < 0.3, "low").when(risk_score < 0.6, "medium").otherwise("high")


def recommended_action(p_deg: Column, p_crit: Column) -> Column:
    return F.when(p_crit > 0.7, "dispatch_technician").when(p_deg > 0.7, "monitor").otherwise("no_action")


def priority_level(risk_score: Column) -> Column:
    return F.when(risk_score > 0.8, 1).when(risk_score > 0.5, 2).otherwise(3)


def auto_ticket(p_crit: Column, confidence: Column) -> Column:
    return (p_crit > 0.8) & (confidence > 0.8)
