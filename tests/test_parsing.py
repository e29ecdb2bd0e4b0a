"""Parsing of stored model replies and of scoring-request bodies, on made-up edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import scoring
from fleetlens.sources.schemas import CAUSE_CATALOG, MODEL_REPLIES, SCORING_REQUESTS

T0 = dt.datetime(2026, 3, 5, 12, 0)
GOOD = '{"diagnostic": {"cause_principale": "Cause 2 : Saturation", "probabilites": {"cause_1": {"nom": "Cause 2 : Saturation", "probabilite": " 61.5% "}, "cause_2": {"nom": "Cause 12: Inconnue", "probabilite": "n/a"}, "cause_3": {"nom": "Autre", "probabilite": "8%"}}, "explication": "Accentué", "action_recommandee": 7}}'

# Replies below are made up for the test: shapes a language model may return.
REPLIES = [
    (1, "Voici mon analyse :\n```json\n" + GOOD + "\n```\nBonne journée", "parsed"),
    (2, '{"diagnostic": {"cause_principale": "x"', "no_json"),
    (3, "Pas de JSON ici.", "no_json"),
    (4, GOOD + " et aussi {ceci}", "invalid_json"),
    (5, '{"resultat": {"cause_principale": "x"}}', "no_diagnostic"),
    (6, '{"diagnostic": "texte"}', "no_diagnostic"),
    (7, "   ", "empty"),
    (8, None, "empty"),
    (9, '{"diagnostic": {"cause_principale": "a"}', "invalid_json"),
]


def _replies(spark):
    rows = [(rid, "fibre", f"D{rid}", T0, "m", text) for rid, text, _ in REPLIES]
    rows.append(rows[0])  # the same reply stored twice
    return spark.createDataFrame(rows, MODEL_REPLIES).dropDuplicates(["reply_id"])


# Request bodies below are made up for the test.
BODIES = [
    (1, "fibre", '{"instances": [{"temperature_c": 41, "rx_power_dbm": "-20.5", "bias_current_ua": 9000.5, "supply_voltage_v": 3.3, "extra": true}]}'),
    (2, "fibre", '{"instances": [{"temperature_c": null, "rx_power_dbm": "abc", "bias_current_ua": true, "supply_voltage_v": 3.3}, 5]}'),
    (3, "dsl", '{"instances": [{"downstream_curr_rate_kbps": 1, "downstream_max_rate_kbps": 2, "snr_margin_down_db": 3, "attenuation_down_db": 4, "crc_errors_total": 5}, {"downstream_curr_rate_kbps": 1}]}'),
    (4, "dsl", '{"instances": {"a": 1}}'),
    (5, "dsl", "not json at all"),
    (6, "fibre", '{"instances": []} trailing'),
]


def test_validation(spark):
    rows = [(rid, T0, "site", fam, "dev", body) for rid, fam, body in BODIES]
    v = {(r.request_id, r.instance_no): r for r in scoring.validate_requests(spark.createDataFrame(rows, SCORING_REQUESTS)).collect()}
    assert v[(1, 1)].status == "valid" and v[(1, 1)].features == [41.0, -20.5, 9000.5, 3.3]
    assert v[(2, 1)].status == "rejected" and v[(2, 1)].missing_features == ["temperature_c", "rx_power_dbm", "bias_current_ua"]
    assert v[(2, 2)].missing_features == ["temperature_c", "rx_power_dbm", "bias_current_ua", "supply_voltage_v"]
    assert v[(3, 1)].status == "valid" and v[(3, 2)].status == "rejected"
    assert all(v[(k, None)].status == "malformed" for k in (4, 5, 6))
    assert len(v) == 8
    q = scoring.quarantine(scoring.validate_requests(spark.createDataFrame(rows, SCORING_REQUESTS)))
    assert q.where(F.col("reason").isNull()).count() == 0 and q.count() == 6
