"""Text builders for the diagnosis model: cause documents, device descriptions, prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.spec import FamilySpec

# Number formats of the measures in device descriptions (explicit, never scientific notation).
MEASURE_FORMATS = {
    "temperature_c": ("Température", "%.2f", "°C"),
    "rx_power_dbm": ("Puissance reçue", "%.2f", "dBm"),
    "bias_current_ua": ("Courant laser", "%.2f", "µA"),
    "supply_voltage_v": ("Tension", "%.3f", "V"),
    "downstream_curr_rate_kbps": ("Débit descendant", "%.0f", "kbit/s"),
    "downstream_max_rate_kbps": ("Débit max descendant", "%.0f", "kbit/s"),
    "snr_margin_down_db": ("Marge SNR descendante", "%.2f", "dB"),
    "attenuation_down_db": ("Atténuation descendante", "%.2f", "dB"),
    "crc_errors_total": ("Erreurs CRC cumulées", "%.0f", ""),
}


def cause_document(cause: Column, indicators: Column, description: Column) -> Column:
    """Three lines: the cause, its indicators joined by ', ', its description (no trailing newline)."""
    return F.concat(
        F.lit("Cause: "), cause, F.lit("\n"),
        F.lit("Indicateurs: "), F.array_join(indicators, ", "), F.lit("\n"),
        F.lit("Description: "), description,
    )


def display_label(predicted_class: Column, spec: FamilySpec) -> Column:
    names = ("optimal", "degraded", "critical")
    expr = F.when(predicted_class == names[0], spec.display_labels[0])
    for n, label in zip(names[1:], spec.display_labels[1:]):
        expr = expr.when(predicted_class == n, label)
    return expr.otherwise(predicted_class)


def describe_device(spec: FamilySpec, predicted_class: Column) -> Column:
    """One line naming the device, its predicted state and each model feature with its unit."""
    parts = []
    for f in spec.features:
        label, fmt, unit = MEASURE_FORMATS[f]
        value = F.when(F.col(f).isNotNull(), F.format_string(fmt, F.col(f))).otherwise("inconnu")
        parts.append(F.concat(F.lit(f"{label} : "), value, F.lit(f" {unit}".rstrip())))
    return F.concat(
        F.lit("Équipement "), F.col("device_id"), F.lit(" (état "), display_label(predicted_class, spec), F.lit(") : "),
        F.concat_ws(", ", *parts),
    )


ANSWER_SHAPE = (
    '{"diagnostic": {"cause_principale": "...", "probabilites": {'
    '"cause_1": {"nom": "Cause N : ...", "probabilite": "NN.N%"}, '
    '"cause_2": {"nom": "Cause N : ...", "probabilite": "NN.N%"}, '
    '"cause_3": {"nom": "Cause N : ...", "probabilite": "NN.N%"}}, '
    '"explication": "...", "action_recommandee": "..."}}'
)


def build_prompt(description: Column, confidence: Column, context: Column) -> Column:
    """Prompt: the device line, the model confidence, the whole numbered catalog, the answer shape."""
    return F.concat(
        F.lit("Vous diagnostiquez un équipement réseau d'accès.\n"),
        description, F.lit("\n"),
        F.lit("Confiance du modèle de santé : "), F.format_string("%.1f%%", confidence * 100), F.lit("\n"),
        F.lit("Causes possibles :\n"), context, F.lit("\n"),
        F.lit("Choisissez les trois causes les plus probables de la liste, avec des probabilités dont la somme fait 100 %. "),
        F.lit("Répondez uniquement avec un objet JSON de la forme : "), F.lit(ANSWER_SHAPE),
    )
