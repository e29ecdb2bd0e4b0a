"""Family specifications: everything that differs between fibre and DSL devices.

Every operator is written once and receives one of these specs.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FamilySpec:
    name: str
    table: str
    dataset_code: str
    measures: tuple[str, ...]
    features: tuple[str, ...]
    passthrough: tuple[str, ...]
    metadata: tuple[str, ...]
    signal: str
    prefix: str
    unit: str
    signal_label: str
    threshold: float
    n_trees: int
    max_depth: int
    min_instances_per_node: int
    display_labels: tuple[str, str, str]
    cause_buckets: tuple[tuple[str, tuple[str, ...]], ...]
    root_causes: tuple[str, ...]

    @property
    def has_vendor(self) -> bool:
        return "vendor" in self.metadata

    @property
    def bucket_names(self) -> list[str]:
        return [b for b, _ in self.cause_buckets] + ["other"]


# Risk levels of a forecast, from the most to the least urgent.
RISK_LEVELS = ("critique", "eleve", "modere", "faible", "stable")

# What each risk level calls for.
RISK_ACTIONS = (("stable", "none"), ("faible", "watch"), ("modere", "plan_check"), ("eleve", "prevent"), ("critique", "urgent"))

# Vendors whose share of a fibre model's figures is reported.
VENDORS = ("HUAWEI", "NOKIA")

# Health classes: label 0, 1, 2.
CLASS_NAMES = ("optimal", "degraded", "critical")

FIBRE = FamilySpec(
    name="fibre",
    table="fibre_readings",
    dataset_code="HN",
    measures=("temperature_c", "rx_power_dbm", "bias_current_ua", "supply_voltage_v"),
    features=("temperature_c", "rx_power_dbm", "bias_current_ua", "supply_voltage_v"),
    passthrough=("product_class",),
    metadata=("vendor", "city"),
    signal="rx_power_dbm",
    prefix="rx",
    unit="dBm",
    signal_label="RxPower",
    threshold=-28.0,
    n_trees=100,
    max_depth=7,
    min_instances_per_node=5,
    display_labels=("Optimal", "Dégradé", "Critique"),
    # Main-cause keyword buckets for monitoring: first keyword found wins.
    cause_buckets=(
        ("perturbation", ("perturbation",)),
        ("saturation", ("saturation",)),
        ("attenuation", ("atténuation", "attenuation")),
        ("vieillissement", ("vieillissement",)),
        ("macrobend", ("macrobend",)),
        ("rupture", ("rupture",)),
    ),
    # Recorded root-cause codes that name a forecast risk, checked in this order.
    root_causes=("OPTICAL_AGING", "CRITICAL_FIBER_ISSUE", "ENVIRONMENTAL", "POWER_ISSUE", "NORMAL"),
)

DSL = FamilySpec(
    name="dsl",
    table="dsl_readings",
    dataset_code="IGD",
    measures=(
        "downstream_curr_rate_kbps",
        "downstream_max_rate_kbps",
        "upstream_curr_rate_kbps",
        "upstream_max_rate_kbps",
        "snr_margin_down_db",
        "snr_margin_up_db",
        "attenuation_down_db",
        "attenuation_up_db",
        "crc_errors_total",
    ),
    features=(
        "downstream_curr_rate_kbps",
        "downstream_max_rate_kbps",
        "snr_margin_down_db",
        "attenuation_down_db",
        "crc_errors_total",
    ),
    passthrough=(),
    metadata=("city",),
    signal="snr_margin_down_db",
    prefix="snr",
    unit="dB",
    signal_label="Marge SNR",
    threshold=6.0,
    n_trees=100,
    max_depth=6,
    min_instances_per_node=8,
    display_labels=("Normal", "Dégradé", "Critique"),
    cause_buckets=(
        ("line_degradation", ("line degradation", "dégradation")),
        ("interference", ("interference", "noise")),
        ("crosstalk", ("crosstalk",)),
        ("config", ("config",)),
    ),
    root_causes=("Line degradation", "High Interference / Noise", "Crosstalk / Saturation", "Configuration / Ports overload", "NORMAL"),
)

FAMILIES = {FIBRE.name: FIBRE, DSL.name: DSL}
