"""Fixed labelling rules used to audit recorded labels, and the DSL line-capacity model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _true(c: Column) -> Column:
    """A comparison that counts as false when it is NULL."""
    return F.coalesce(c, F.lit(False))


def fibre_rule_label(temp: Column, bias: Column) -> Column:
    critical = _true(temp > 65) | _true(bias > 15000)
    degraded = _true(temp > 55) | _true(bias > 13000)
    return F.when(critical, 2).when(degraded, 1).otherwise(0)


def rate_ratio(curr: Column, maximum: Column) -> Column:
    return F.try_divide(curr, F.when(maximum != 0, maximum))


def dsl_rule_label(ratio: Column, crc: Column) -> Column:
    critical = _true(ratio < 0.3) | _true(crc > 3000)
    degraded = _true(ratio < 0.6) | _true(crc > 1000)
    return F.when(critical, 2).when(degraded, 1).otherwise(0)


def fibre_rule_labels(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "device_id", "temperature_c", "bias_current_ua",
        fibre_rule_label(F.col("temperature_c"), F.col("bias_current_ua")).alias("rule_label"),
    )


def dsl_rule_labels(snapshot: DataFrame) -> DataFrame:
    ratio = rate_ratio(F.col("downstream_curr_rate_kbps"), F.col("downstream_max_rate_kbps"))
    return snapshot.select("device_id", ratio.alias("rate_ratio"), "crc_errors_total").withColumn(
        "rule_label", dsl_rule_label(F.col("rate_ratio"), F.col("crc_errors_total"))
    )


def theoretical_rate(max_rate: Column, snr: Column, atten: Column) -> Column:
    """Attainable rate: the max rate capped by a Shannon-style SNR term and an attenuation factor."""
    shannon = max_rate * F.log2(F.lit(1.0) + F.pow(F.lit(10.0), snr / 10.0)) / 10.0
    factor = F.greatest(F.lit(0.1), F.lit(1.0) - atten / 80.0)
    capped = shannon * factor
    return F.when(max_rate.isNotNull() & atten.isNotNull() & capped.isNotNull(), F.least(max_rate, capped))


def line_capacity(snapshot: DataFrame) -> DataFrame:
    rate = theoretical_rate(F.col("downstream_max_rate_kbps"), F.col("snr_margin_down_db"), F.col("attenuation_down_db"))
    return snapshot.select("device_id", "downstream_curr_rate_kbps", rate.alias("theoretical_rate_kbps")).select(
        "device_id", "theoretical_rate_kbps",
        F.try_divide(F.col("downstream_curr_rate_kbps"), F.when(F.col("theoretical_rate_kbps") != 0, F.col("theoretical_rate_kbps"))).alias("efficiency"),
    )


def fault_profile(root_cause: Column) -> Column:
    low = F.lower(root_cause)
    return (
        F.when(low.contains("line"), "line")
        .when(low.contains("interference") | low.contains("noise"), "interference")
        .when(low.contains("crosstalk"), "crosstalk")
        .when(low.contains("config"), "config")
        .when(F.trim(low) == "normal", "stable")
        .otherwise("other")
    )


def profile_label(profile: Column, snr: Column, att: Column, efficiency: Column) -> Column:
    stable = F.when(_true(snr >= 10) & _true(att < 45), 0).otherwise(1)
    line = F.when(_true(snr < 6) | _true(att > 55), 2).when(_true(snr < 10) | _true(att > 45), 1).otherwise(0)
    interference = F.when(_true(snr < 8), 2).otherwise(1)
    config = F.when(_true(efficiency < 0.5), 1).otherwise(0)
    crosstalk = F.when(_true(snr < 7), 2).when(_true(snr < 10), 1).otherwise(0)
    return (
        F.when(profile == "stable", stable)
        .when(profile == "line", line)
        .when(profile == "interference", interference)
        .when(profile == "config", config)
        .when(profile == "crosstalk", crosstalk)
        .otherwise(0)
    )


def profile_labels(snapshot_with_cause: DataFrame) -> DataFrame:
    """Label per fault profile. Snapshot and capacity come from the same row, so no join is needed."""
    rate = theoretical_rate(F.col("downstream_max_rate_kbps"), F.col("snr_margin_down_db"), F.col("attenuation_down_db"))
    eff = F.try_divide(F.col("downstream_curr_rate_kbps"), F.when(rate != 0, rate))
    prof = fault_profile(F.col("root_cause"))
    return snapshot_with_cause.select(
        "device_id", "root_cause", prof.alias("profile"),
        profile_label(prof, F.col("snr_margin_down_db"), F.col("attenuation_down_db"), eff).alias("profile_label"),
    )
