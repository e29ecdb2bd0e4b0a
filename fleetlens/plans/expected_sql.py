"""Expected results as SQL (DuckDB dialect): what each deterministic query returns.

Each constant is a standalone query over the input tables registered as views under their
own names. Tests run them with DuckDB and compare the results with the Spark queries; they
are written as plain window and group-by SQL, independently of the Spark plans.
"""

from __future__ import annotations

from fleetlens.spec import DSL, FIBRE, FamilySpec

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{_DECIMAL}') THEN CAST({t} AS DOUBLE) END"


def _typed(spec: FamilySpec) -> str:
    cols = ["device_id", *spec.passthrough, "timestamp", "received_at"]
    cols += [f"{_num(m)} AS {m}" for m in spec.measures]
    cols += ["health_score", "root_cause", *spec.metadata, f"{spec.signal} AS signal_text"]
    cols += [f"{m} AS {m}_text" for m in spec.measures if m != spec.signal]
    return f"SELECT {', '.join(cols)} FROM {spec.table} WHERE timestamp IS NOT NULL"


def _ties(spec: FamilySpec, direction: str = "") -> str:
    """Readings of one time and arrival are ordered by the signal's raw text, then by the other raw columns."""
    texts = [f"{m}_text" for m in spec.measures if m != spec.signal]
    cols = ["signal_text", *spec.passthrough, *texts, "health_score", "root_cause", *spec.metadata]
    return ", ".join(f"{c} {direction} NULLS LAST" for c in cols)


def _ingest(spec: FamilySpec) -> str:
    cols = ["device_id", *spec.passthrough, "timestamp", "received_at", *spec.measures, "health_score", "root_cause", *spec.metadata]
    return f"SELECT {', '.join(cols)} FROM ({_typed(spec)})"


def _impute(spec: FamilySpec) -> str:
    means = ", ".join(f"avg({m}) AS m_{m}" for m in spec.measures)
    cols = ["device_id", "timestamp", "received_at"]
    cols += [f"coalesce(t.{m}, m.m_{m}) AS {m}" for m in spec.measures]
    cols += ["health_score", "root_cause", *spec.metadata]
    return f"WITH t AS ({_typed(spec)}), m AS (SELECT {means} FROM t) SELECT {', '.join(cols)} FROM t, m"


def _snapshot(spec: FamilySpec, extra: str = "") -> str:
    means = ", ".join(f"avg({f}) AS m_{f}" for f in spec.features)
    cols = ["device_id", "timestamp"] + [f"coalesce(l.{f}, m.m_{f}) AS {f}" for f in spec.features]
    cols += ["health_score", *spec.metadata]
    return (
        f"WITH t AS ({_typed(spec)}), m AS (SELECT {means} FROM t), "
        "l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY device_id "
        f"ORDER BY timestamp DESC, received_at DESC, {_ties(spec, 'DESC')}) = 1) "
        f"SELECT {', '.join(cols)}{extra} FROM l, m"
    )


def _forecast(spec: FamilySpec) -> str:
    p, thr = spec.prefix, spec.threshold
    meta = ", ".join(f"max(CASE WHEN i = 10 THEN {c} END) AS {c}" for c in spec.metadata)
    return f"""
WITH t AS ({_typed(spec)}),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, received_at, {_ties(spec)}) AS i,
             count(*) OVER (PARTITION BY device_id) AS cnt FROM t),
s AS (SELECT device_id, {meta},
        max(CASE WHEN i = 10 THEN health_score END) AS health_score,
        max(CASE WHEN i = 10 THEN root_cause END) AS root_cause,
        list({spec.signal} ORDER BY i) AS {p}_series,
        max(CASE WHEN i = 1 THEN {spec.signal} END) AS {p}_first,
        max(CASE WHEN i = 10 THEN {spec.signal} END) AS {p}_last,
        avg({spec.signal}) AS {p}_mean, stddev_samp({spec.signal}) AS {p}_std,
        min({spec.signal}) AS {p}_min, max({spec.signal}) AS {p}_max
      FROM n WHERE cnt = 10 GROUP BY device_id),
d AS (SELECT *, ({p}_last - {p}_first) / 9.0 AS slope FROM s),
e AS (SELECT *, CASE WHEN slope < 0 THEN round(({thr}::DOUBLE - {p}_last) / slope, 2) END AS steps_to_threshold FROM d)
SELECT device_id, {', '.join(spec.metadata)}, health_score, root_cause, {p}_series, {p}_first, {p}_last,
  {p}_mean, {p}_std, {p}_min, {p}_max, slope, steps_to_threshold,
  {p}_last - 1.96::DOUBLE * {p}_std AS ci_lower, {p}_last + 1.96::DOUBLE * {p}_std AS ci_upper,
  CASE WHEN slope >= 0 THEN 'stable' WHEN steps_to_threshold <= 2 THEN 'critique' WHEN steps_to_threshold <= 7 THEN 'eleve'
       WHEN steps_to_threshold <= 30 THEN 'modere' ELSE 'faible' END AS risk_level,
  CASE WHEN slope >= 0.5 THEN 'amélioration rapide' WHEN slope >= 0.1 THEN 'amélioration légère'
       WHEN slope >= -0.1 THEN 'stable' WHEN slope >= -0.5 THEN 'dégradation légère'
       WHEN slope >= -1.0 THEN 'dégradation modérée' ELSE 'dégradation rapide' END AS trend
FROM e"""


def _lead_time(spec: FamilySpec) -> str:
    order = "PARTITION BY device_id ORDER BY timestamp, received_at, signal"
    return f"""
SELECT '{spec.name}' AS family, device_id, alert_at, breached_at,
  CASE WHEN b <= 2 THEN 'too_early' WHEN alert_at IS NULL AND breached_at IS NULL THEN 'quiet' WHEN alert_at IS NULL THEN 'missed'
       WHEN breached_at IS NULL THEN 'false_alarm' ELSE 'warned' END AS outcome,
  CASE WHEN alert_at IS NOT NULL THEN epoch(breached_at - alert_at) / 3600.0 END AS lead_hours
FROM (
  SELECT device_id, any_value(b) AS b, min(timestamp) FILTER (i = b) AS breached_at, arg_min(timestamp, i) FILTER (steps <= 7 AND (b IS NULL OR i < b)) AS alert_at
  FROM (
    SELECT *, min(i) FILTER (signal <= {spec.threshold}) OVER (PARTITION BY device_id) AS b,
      CASE WHEN signal < earliest THEN round(({spec.threshold}::DOUBLE - signal) / ((signal - earliest) / (least(i, 10) - 1)), 2) END AS steps
    FROM (
      SELECT *, row_number() OVER ({order}) AS i, first_value(signal) OVER ({order} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS earliest
      FROM (SELECT DISTINCT device_id, timestamp, received_at, {spec.signal} AS signal FROM ({_typed(spec)}) WHERE {spec.signal} IS NOT NULL)))
  GROUP BY device_id)"""


def _both_forecasts() -> str:
    return (
        f"SELECT 'fibre' AS family, device_id, vendor, city, health_score, rx_last AS signal_last, slope, steps_to_threshold, risk_level, trend FROM ({_forecast(FIBRE)}) "
        f"UNION ALL SELECT 'dsl', device_id, NULL, city, health_score, snr_last, slope, steps_to_threshold, risk_level, trend FROM ({_forecast(DSL)})"
    )


def _keyed_forecasts() -> str:
    return (
        "SELECT family, CASE WHEN family = 'fibre' THEN coalesce(vendor, 'UNKNOWN') END AS vendor, "
        "coalesce(city, 'UNKNOWN') AS city, health_score, slope, steps_to_threshold, risk_level "
        f"FROM ({_both_forecasts()})"
    )


FIBRE_INGEST_SQL = _ingest(FIBRE)
DSL_INGEST_SQL = _ingest(DSL)
FIBRE_MEAN_IMPUTE_SQL = _impute(FIBRE)
DSL_MEAN_IMPUTE_SQL = _impute(DSL)
FIBRE_SNAPSHOT_SQL = _snapshot(FIBRE)
DSL_SNAPSHOT_SQL = _snapshot(DSL)
FIBRE_FORECAST_SQL = _forecast(FIBRE)
DSL_FORECAST_SQL = _forecast(DSL)

FORECAST_LEAD_TIME_SQL = f"{_lead_time(FIBRE)} UNION ALL {_lead_time(DSL)}"

VENDOR_COUNTS_SQL = """
SELECT v.vendor, count(r.device_id) AS readings, count(DISTINCT r.device_id) AS devices
FROM (VALUES ('HUAWEI'), ('NOKIA')) AS v(vendor) LEFT JOIN fibre_readings r ON starts_with(r.device_id, v.vendor)
GROUP BY v.vendor"""


def _profile(spec: FamilySpec) -> str:
    parts = []
    for m in spec.measures:
        parts.append(
            f"SELECT '{m}' AS measure, count(*) AS rows, count(DISTINCT device_id) AS devices, min(timestamp) AS first_timestamp, "
            f"max(timestamp) AS last_timestamp, count(*) - count(DISTINCT device_id) AS rows_removed_by_latest, "
            f"count({m}) AS non_null, avg({m}) AS mean, min({m}) AS min, max({m}) AS max FROM t"
        )
    return f"WITH t AS ({_typed(spec)}) " + " UNION ALL ".join(parts)


FIBRE_TELEMETRY_PROFILE_SQL = _profile(FIBRE)
DSL_TELEMETRY_PROFILE_SQL = _profile(DSL)


def _class_distribution(spec: FamilySpec) -> str:
    return (
        f"WITH s AS ({_snapshot(spec)}) SELECT health_score, count(*) AS devices, "
        "100.0 * count(*) / (SELECT count(*) FROM s) AS percent FROM s GROUP BY health_score"
    )


FIBRE_CLASS_DISTRIBUTION_SQL = _class_distribution(FIBRE)
DSL_CLASS_DISTRIBUTION_SQL = _class_distribution(DSL)

ROOT_CAUSE_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT 'fibre' AS family, root_cause FROM ({_typed(FIBRE)}) UNION ALL SELECT 'dsl', root_cause FROM ({_typed(DSL)}))
SELECT family, root_cause, count(*) AS readings, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY family) AS percent
FROM r GROUP BY family, root_cause"""


def _correlations(spec: FamilySpec) -> str:
    parts = [
        f"SELECT '{f}' AS feature, CASE WHEN count({f}) >= 2 THEN corr({f}, CASE WHEN {f} IS NOT NULL THEN health_score::DOUBLE END) END AS correlation FROM s"
        for f in spec.features
    ]
    return (
        f"WITH s AS ({_snapshot(spec)} WHERE health_score IN (0, 1, 2)), c AS ({' UNION ALL '.join(parts)}) "
        "SELECT feature, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation, "
        "row_number() OVER (ORDER BY abs(CASE WHEN isnan(correlation) THEN NULL ELSE correlation END) DESC NULLS LAST, feature) AS rank FROM c"
    )


FIBRE_LABEL_CORRELATIONS_SQL = _correlations(FIBRE)
DSL_LABEL_CORRELATIONS_SQL = _correlations(DSL)

_FIBRE_RULE = (
    "CASE WHEN coalesce(temperature_c > 65, false) OR coalesce(bias_current_ua > 15000, false) THEN 2 "
    "WHEN coalesce(temperature_c > 55, false) OR coalesce(bias_current_ua > 13000, false) THEN 1 ELSE 0 END"
)
_RATIO = "CASE WHEN downstream_max_rate_kbps <> 0 THEN downstream_curr_rate_kbps / downstream_max_rate_kbps END"
_DSL_RULE = (
    f"CASE WHEN coalesce(({_RATIO}) < 0.3, false) OR coalesce(crc_errors_total > 3000, false) THEN 2 "
    f"WHEN coalesce(({_RATIO}) < 0.6, false) OR coalesce(crc_errors_total > 1000, false) THEN 1 ELSE 0 END"
)

FIBRE_RULE_LABELS_SQL = f"SELECT device_id, temperature_c, bias_current_ua, {_FIBRE_RULE} AS rule_label FROM ({FIBRE_SNAPSHOT_SQL})"
DSL_RULE_LABELS_SQL = f"SELECT device_id, {_RATIO} AS rate_ratio, crc_errors_total, {_DSL_RULE} AS rule_label FROM ({DSL_SNAPSHOT_SQL})"

_THEORETICAL = (
    "least(downstream_max_rate_kbps, downstream_max_rate_kbps * log2(1 + pow(10, snr_margin_down_db / 10)) / 10 "
    "* greatest(0.1, 1 - attenuation_down_db / 80))"
)

DSL_LINE_CAPACITY_SQL = f"""
WITH c AS (SELECT device_id, downstream_curr_rate_kbps,
  CASE WHEN downstream_max_rate_kbps IS NOT NULL AND snr_margin_down_db IS NOT NULL AND attenuation_down_db IS NOT NULL
       THEN {_THEORETICAL} END AS theoretical_rate_kbps FROM ({DSL_SNAPSHOT_SQL}))
SELECT device_id, theoretical_rate_kbps,
  CASE WHEN theoretical_rate_kbps <> 0 THEN downstream_curr_rate_kbps / theoretical_rate_kbps END AS efficiency FROM c"""

DSL_PROFILE_LABELS_SQL = f"""
WITH s AS ({_snapshot(DSL, ", l.root_cause AS root_cause")}),
c AS (SELECT s.*, CASE WHEN downstream_max_rate_kbps IS NOT NULL AND snr_margin_down_db IS NOT NULL AND attenuation_down_db IS NOT NULL
       THEN {_THEORETICAL} END AS th FROM s),
p AS (SELECT *, CASE WHEN th <> 0 THEN downstream_curr_rate_kbps / th END AS eff,
  CASE WHEN contains(lower(root_cause), 'line') THEN 'line'
       WHEN contains(lower(root_cause), 'interference') OR contains(lower(root_cause), 'noise') THEN 'interference'
       WHEN contains(lower(root_cause), 'crosstalk') THEN 'crosstalk'
       WHEN contains(lower(root_cause), 'config') THEN 'config'
       WHEN trim(lower(root_cause)) = 'normal' THEN 'stable' ELSE 'other' END AS profile FROM c)
SELECT device_id, root_cause, profile,
  CASE profile
    WHEN 'stable' THEN CASE WHEN coalesce(snr_margin_down_db >= 10, false) AND coalesce(attenuation_down_db < 45, false) THEN 0 ELSE 1 END
    WHEN 'line' THEN CASE WHEN coalesce(snr_margin_down_db < 6, false) OR coalesce(attenuation_down_db > 55, false) THEN 2
                          WHEN coalesce(snr_margin_down_db < 10, false) OR coalesce(attenuation_down_db > 45, false) THEN 1 ELSE 0 END
    WHEN 'interference' THEN CASE WHEN coalesce(snr_margin_down_db < 8, false) THEN 2 ELSE 1 END
    WHEN 'config' THEN CASE WHEN coalesce(eff < 0.5, false) THEN 1 ELSE 0 END
    WHEN 'crosstalk' THEN CASE WHEN coalesce(snr_margin_down_db < 7, false) THEN 2 WHEN coalesce(snr_margin_down_db < 10, false) THEN 1 ELSE 0 END
    ELSE 0 END AS profile_label
FROM p"""

RULE_LABEL_AGREEMENT_SQL = f"""
WITH r AS (SELECT 'fibre' AS family, health_score, {_FIBRE_RULE} AS rule_label FROM ({FIBRE_SNAPSHOT_SQL})
           UNION ALL SELECT 'dsl', health_score, {_DSL_RULE} FROM ({DSL_SNAPSHOT_SQL}))
SELECT family, health_score, rule_label, count(*) AS devices,
  count(*) / sum(count(*)) OVER (PARTITION BY family, health_score) AS share
FROM r GROUP BY family, health_score, rule_label"""


def _critical(spec: FamilySpec) -> str:
    return (
        f"SELECT device_id, {', '.join(spec.metadata)}, {spec.prefix}_last, slope, steps_to_threshold "
        f"FROM ({_forecast(spec)}) WHERE risk_level = 'critique' ORDER BY device_id LIMIT 5"
    )


FIBRE_CRITICAL_DEVICES_SQL = _critical(FIBRE)
DSL_CRITICAL_DEVICES_SQL = _critical(DSL)

_KPI = "NULL::VARCHAR AS deployment, family, vendor::VARCHAR AS vendor, city::VARCHAR AS city, bucket::VARCHAR AS bucket, value::DOUBLE AS value"

RISK_COUNTS_SQL = f"""
WITH k AS ({_keyed_forecasts()}),
lv AS (SELECT unnest(['critique', 'eleve', 'modere', 'faible', 'stable']) AS bucket),
fam AS (SELECT DISTINCT family FROM k),
overall AS (SELECT fam.family, NULL AS vendor, NULL AS city, lv.bucket,
              (SELECT count(*) FROM k WHERE k.family = fam.family AND k.risk_level = lv.bucket) AS value FROM fam, lv),
tot AS (SELECT family, NULL AS vendor, NULL AS city, 'total' AS bucket, count(*) AS value FROM k GROUP BY family),
v AS (SELECT family, vendor, NULL AS city, risk_level AS bucket, count(*) AS value FROM k WHERE family = 'fibre' GROUP BY ALL
      UNION ALL SELECT family, vendor, NULL, 'total', count(*) FROM k WHERE family = 'fibre' GROUP BY family, vendor),
c AS (SELECT family, NULL AS vendor, city, risk_level AS bucket, count(*) AS value FROM k GROUP BY family, city, risk_level
      UNION ALL SELECT family, NULL, city, 'total', count(*) FROM k GROUP BY family, city),
cv AS (SELECT family, vendor, city, risk_level AS bucket, count(*) AS value FROM k WHERE family = 'fibre' GROUP BY family, vendor, city, risk_level
      UNION ALL SELECT family, vendor, city, 'total', count(*) FROM k WHERE family = 'fibre' GROUP BY family, vendor, city)
SELECT {_KPI} FROM (SELECT * FROM overall UNION ALL SELECT * FROM tot UNION ALL SELECT * FROM v UNION ALL SELECT * FROM c UNION ALL SELECT * FROM cv)"""

URGENT_COUNTS_SQL = f"""
WITH k AS (SELECT *, steps_to_threshold IS NOT NULL AND steps_to_threshold <= 7 AS urgent FROM ({_keyed_forecasts()})),
g AS (SELECT family, NULL AS vendor, NULL AS city, count_if(urgent) AS value, true AS overall FROM k GROUP BY family
      UNION ALL SELECT family, vendor, NULL, count_if(urgent), false FROM k WHERE family = 'fibre' GROUP BY family, vendor
      UNION ALL SELECT family, NULL, city, count_if(urgent), false FROM k GROUP BY family, city
      UNION ALL SELECT family, vendor, city, count_if(urgent), false FROM k WHERE family = 'fibre' GROUP BY family, vendor, city)
SELECT NULL::VARCHAR AS deployment, family, vendor::VARCHAR AS vendor, city::VARCHAR AS city, 'urgent' AS bucket, value::DOUBLE AS value
FROM g WHERE overall OR value > 0"""

MEAN_SLOPE_SQL = f"""
WITH k AS (SELECT *, round(slope, 4)::DECIMAL(24, 4) AS s FROM ({_keyed_forecasts()})),
g AS (SELECT family, NULL AS vendor, NULL AS city, coalesce(avg(s)::DOUBLE, 0) AS value, true AS overall, count(s) AS n FROM k GROUP BY family
      UNION ALL SELECT family, vendor, NULL, avg(s)::DOUBLE, false, count(s) FROM k WHERE family = 'fibre' GROUP BY family, vendor
      UNION ALL SELECT family, NULL, city, avg(s)::DOUBLE, false, count(s) FROM k GROUP BY family, city)
SELECT NULL::VARCHAR AS deployment, family, vendor::VARCHAR AS vendor, city::VARCHAR AS city, 'mean_slope' AS bucket, value::DOUBLE AS value
FROM g WHERE overall OR n > 0"""

HEALTH_STATE_COUNTS_SQL = f"""
WITH k AS (SELECT *, CASE health_score WHEN 0 THEN 'optimal' WHEN 1 THEN 'degraded' WHEN 2 THEN 'critical' ELSE 'unknown' END AS state
           FROM ({_keyed_forecasts()})),
g AS (SELECT family, vendor, NULL AS city, state AS bucket, count(*) AS value FROM k WHERE family = 'fibre' GROUP BY family, vendor, state
      UNION ALL SELECT family, NULL, city, state, count(*) FROM k GROUP BY family, city, state
      UNION ALL SELECT family, vendor, city, state, count(*) FROM k WHERE family = 'fibre' GROUP BY family, vendor, city, state)
SELECT {_KPI} FROM g"""

_REPLIES = "SELECT DISTINCT ON (reply_id) * FROM model_replies"

_CANDIDATE = (
    "CASE WHEN strpos(raw_response, '{') > 0 AND strpos(raw_response, '}') > 0 "
    "AND length(raw_response) - strpos(reverse(raw_response), '}') + 1 > strpos(raw_response, '{') "
    "THEN substr(raw_response, strpos(raw_response, '{'), length(raw_response) - strpos(reverse(raw_response), '}') + 2 - strpos(raw_response, '{')) END"
)

_OUTCOME = f"""
WITH r AS ({_REPLIES}), c AS (SELECT *, {_CANDIDATE} AS candidate FROM r)
SELECT *, CASE WHEN raw_response IS NULL OR trim(raw_response) = '' THEN 'empty'
               WHEN candidate IS NULL THEN 'no_json'
               WHEN NOT json_valid(candidate) OR json_type(candidate::JSON) <> 'OBJECT' THEN 'invalid_json'
               WHEN coalesce(json_type(candidate::JSON, '$.diagnostic'), '') <> 'OBJECT' THEN 'no_diagnostic'
               ELSE 'parsed' END AS outcome FROM c"""


def _diag_string(key: str) -> str:
    path = f"'$.diagnostic.{key}'"
    return f"CASE WHEN json_type(candidate::JSON, {path}) = 'VARCHAR' THEN json_extract_string(candidate::JSON, {path}) END"


PARSE_DIAGNOSES_SQL = f"""
WITH o AS ({_OUTCOME})
SELECT reply_id, family, device_id, requested_at, model_name, outcome = 'parsed' AS parsed,
  CASE WHEN outcome = 'parsed' THEN {_diag_string('cause_principale')} END AS cause_principale,
  CASE WHEN outcome = 'parsed' THEN {_diag_string('explication')} END AS explication,
  CASE WHEN outcome = 'parsed' THEN {_diag_string('action_recommandee')} END AS action_recommandee,
  CASE WHEN outcome = 'parsed' THEN NULL ELSE raw_response END AS raw_response
FROM o"""

DIAGNOSIS_PARSE_QUALITY_SQL = f"""
WITH o AS ({_OUTCOME})
SELECT family, model_name, outcome, count(*) AS replies, count(*) / sum(count(*)) OVER (PARTITION BY family, model_name) AS share
FROM o GROUP BY family, model_name, outcome"""

_LATEST = f"""SELECT * FROM ({PARSE_DIAGNOSES_SQL})
QUALIFY row_number() OVER (PARTITION BY family, device_id ORDER BY requested_at DESC, reply_id DESC) = 1"""

_LATEST_PARSED = f"""SELECT * FROM ({PARSE_DIAGNOSES_SQL}) WHERE parsed
QUALIFY row_number() OVER (PARTITION BY family, device_id ORDER BY requested_at DESC, reply_id DESC) = 1"""


def _bucket_case(spec: FamilySpec) -> str:
    whens = []
    for bucket, keys in spec.cause_buckets:
        cond = " OR ".join(f"contains(lower(coalesce(cause_principale, '')), '{k}')" for k in keys)
        whens.append(f"WHEN {cond} THEN '{bucket}'")
    return f"CASE {' '.join(whens)} ELSE 'other' END"


def _cause_counts() -> str:
    parts = []
    for spec in (FIBRE, DSL):
        names = ", ".join(f"('{b}')" for b in spec.bucket_names)
        parts.append(
            f"SELECT '{spec.name}' AS family, 'diagnosed_total' AS bucket, (SELECT count(*) FROM l WHERE family = '{spec.name}') AS value "
            f"UNION ALL SELECT '{spec.name}', b.bucket, (SELECT count(*) FROM l WHERE family = '{spec.name}' AND parsed AND {_bucket_case(spec)} = b.bucket) "
            f"FROM (VALUES {names}) AS b(bucket)"
        )
    return (
        f"WITH l AS ({_LATEST}) SELECT NULL::VARCHAR AS deployment, family, NULL::VARCHAR AS vendor, NULL::VARCHAR AS city, bucket, value::DOUBLE AS value "
        f"FROM ({' UNION ALL '.join(parts)})"
    )


CAUSE_COUNTS_SQL = _cause_counts()

_SNAP_DEVICES = (
    f"SELECT 'fibre' AS family, device_id, rx_power_dbm AS signal, health_score, city FROM ({FIBRE_SNAPSHOT_SQL}) "
    f"UNION ALL SELECT 'dsl', device_id, snr_margin_down_db, health_score, city FROM ({DSL_SNAPSHOT_SQL})"
)

DIAGNOSIS_SUMMARY_SQL = f"""
WITH l AS ({_LATEST}), s AS ({_SNAP_DEVICES}), a AS ({PARSE_DIAGNOSES_SQL})
SELECT l.family, (SELECT count(DISTINCT reply_id) FROM a WHERE a.family = l.family) AS replies, count(*) AS devices,
  count_if(parsed) AS parsed, count(*) - count_if(parsed) AS unparsed,
  count_if(NOT EXISTS (SELECT 1 FROM s WHERE s.family = l.family AND s.device_id = l.device_id)) AS unknown_devices
FROM l GROUP BY l.family"""

DIAGNOSIS_WITH_MEASUREMENTS_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY family, device_id ORDER BY requested_at DESC NULLS LAST, reply_id DESC) AS latest
                          FROM ({PARSE_DIAGNOSES_SQL})) WHERE latest = 1 AND parsed), s AS ({_SNAP_DEVICES})
SELECT l.family, l.device_id, l.reply_id, l.cause_principale, l.action_recommandee, s.signal, s.health_score, s.city
FROM l JOIN s ON s.family = l.family AND s.device_id = l.device_id"""

URGENT_DEVICES_REPORT_SQL = f"""
WITH f AS ({_both_forecasts()}), l AS ({_LATEST_PARSED})
SELECT f.family, f.device_id, f.vendor, f.city, f.signal_last AS last_signal, f.steps_to_threshold, f.risk_level, l.cause_principale
FROM f LEFT JOIN l ON l.family = f.family AND l.device_id = f.device_id
WHERE f.steps_to_threshold IS NOT NULL AND f.steps_to_threshold <= 7"""

CITY_RISK_OVERVIEW_SQL = f"""
WITH f AS (SELECT *, coalesce(city, 'UNKNOWN') AS c FROM ({_both_forecasts()})),
d AS (SELECT DISTINCT family, device_id FROM ({PARSE_DIAGNOSES_SQL}) WHERE parsed)
SELECT f.family, f.c AS city, count(*) AS devices, count_if(risk_level IN ('critique', 'eleve')) AS at_risk,
  count_if(risk_level IN ('critique', 'eleve')) / count(*) AS at_risk_share, avg(slope) AS mean_slope,
  count_if(d.device_id IS NOT NULL) AS diagnosed
FROM f LEFT JOIN d ON d.family = f.family AND d.device_id = f.device_id GROUP BY f.family, f.c"""

DIAGNOSIS_PROBABILITIES_SQL = f"""
WITH p AS (SELECT r.reply_id, r.family, r.device_id, CASE WHEN o.outcome = 'parsed' THEN o.candidate END AS candidate
           FROM ({_OUTCOME}) o JOIN ({PARSE_DIAGNOSES_SQL}) r USING (reply_id) WHERE r.parsed),
e AS (SELECT reply_id, family, device_id, unnest(json_keys(candidate::JSON, '$.diagnostic.probabilites')) AS slot, candidate FROM p
      WHERE json_type(candidate::JSON, '$.diagnostic.probabilites') = 'OBJECT'),
v AS (SELECT reply_id, family, device_id, slot, json_extract(candidate::JSON, '$.diagnostic.probabilites') -> slot AS item FROM e),
f AS (SELECT reply_id, family, device_id, slot,
        CASE WHEN json_type(item, '$.nom') = 'VARCHAR' THEN json_extract_string(item, '$.nom') END AS nom,
        CASE WHEN json_type(item, '$.probabilite') = 'VARCHAR' THEN json_extract_string(item, '$.probabilite') END AS ptxt FROM v),
g AS (SELECT *, regexp_replace(regexp_replace(ptxt, '^\\s+|\\s+$', '', 'g'), '%$', '') AS pnum FROM f)
SELECT g.reply_id, g.family, g.device_id, g.slot, g.nom,
  CASE WHEN regexp_matches(trim(pnum), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim(pnum) AS DOUBLE) END AS probability_pct,
  CASE WHEN regexp_matches(nom, '^Cause [0-9]+\\s*:') THEN CAST(regexp_extract(nom, '^Cause ([0-9]+)', 1) AS INTEGER) END AS cause_no,
  EXISTS (SELECT 1 FROM cause_catalog k WHERE k.family = g.family
          AND k.cause_no = CASE WHEN regexp_matches(nom, '^Cause [0-9]+\\s*:') THEN CAST(regexp_extract(nom, '^Cause ([0-9]+)', 1) AS INTEGER) END) AS in_catalog
FROM g"""

CAUSE_DOCUMENTS_SQL = """
SELECT family, cause_no, cause,
  'Cause: ' || cause || chr(10) || 'Indicateurs: ' || array_to_string(indicators, ', ') || chr(10) || 'Description: ' || description AS document
FROM (SELECT DISTINCT ON (family, cause_no) * FROM cause_catalog)"""

# Evaluation runs: one copy per run_id, cells of each matrix as columns.
_RUNS = "SELECT DISTINCT ON (run_id) * FROM evaluation_runs"


def _cells(m: str, p: str) -> str:
    return ", ".join(f"coalesce({m}[{i + 1}][{j + 1}], 0) AS {p}{i}{j}" for i in range(3) for j in range(3))


def _rs(p, i):
    return f"({p}{i}0 + {p}{i}1 + {p}{i}2)"


def _cs(p, j):
    return f"({p}0{j} + {p}1{j} + {p}2{j})"


def _tot(p):
    return "(" + " + ".join(_rs(p, i) for i in range(3)) + ")"


def _prec(p, i):
    return f"(CASE WHEN {_cs(p, i)} > 0 THEN {p}{i}{i}::DOUBLE / {_cs(p, i)} ELSE 0.0 END)"


def _rec(p, i):
    return f"(CASE WHEN {_rs(p, i)} > 0 THEN {p}{i}{i}::DOUBLE / {_rs(p, i)} ELSE 0.0 END)"


def _f1(p, i):
    pr, rc = _prec(p, i), _rec(p, i)
    return f"(CASE WHEN {pr} + {rc} > 0 THEN 2 * {pr} * {rc} / ({pr} + {rc}) ELSE 0.0 END)"


def _present(p, i):
    return f"({_rs(p, i)} + {_cs(p, i)} > 0)"


def _macro(p, fn):
    num = " + ".join(f"(CASE WHEN {_present(p, i)} THEN {fn(p, i)} ELSE 0 END)" for i in range(3))
    den = " + ".join(f"(CASE WHEN {_present(p, i)} THEN 1 ELSE 0 END)" for i in range(3))
    return f"(CASE WHEN {den} > 0 THEN ({num}) / ({den}) END)"


def _weighted(p, fn):
    num = " + ".join(f"{fn(p, i)} * {_rs(p, i)}" for i in range(3))
    return f"(CASE WHEN {_tot(p)} > 0 THEN ({num}) / {_tot(p)} END)"


def _acc(p):
    return f"(CASE WHEN {_tot(p)} > 0 THEN ({p}00 + {p}11 + {p}22)::DOUBLE / {_tot(p)} END)"


_STAGED = f"SELECT *, {_cells('test_confusion', 't')}, {_cells('train_confusion', 'r')} FROM ({_RUNS}) WHERE test_confusion IS NOT NULL"

RUN_SUMMARY_METRICS_SQL = f"""
SELECT run_id, deployment, family, finished_at, {_tot('t')} AS test_n, {_acc('t')} AS accuracy,
  {_macro('t', _prec)} AS precision_macro, {_macro('t', _rec)} AS recall_macro, {_macro('t', _f1)} AS f1_macro,
  {_weighted('t', _prec)} AS precision_weighted, {_weighted('t', _rec)} AS recall_weighted, {_weighted('t', _f1)} AS f1_weighted,
  CASE WHEN train_confusion IS NOT NULL THEN {_acc('r')} END AS train_accuracy,
  CASE WHEN train_confusion IS NOT NULL THEN {_macro('r', _f1)} END AS train_f1_macro
FROM ({_STAGED})"""

RUN_CLASSIFICATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT run_id, {i} AS class, '{n}' AS class_name, {_prec('t', i)} AS precision, {_rec('t', i)} AS recall, "
    f"{_f1('t', i)} AS f1, {_rs('t', i)} AS support FROM ({_STAGED})"
    for i, n in enumerate(("optimal", "degraded", "critical"))
)

RUN_CONFUSION_CELLS_SQL = " UNION ALL ".join(
    f"SELECT run_id, '{split}' AS split, {i} AS true_class, {j} AS predicted_class, {p}{i}{j} AS count, "
    f"CASE WHEN {_rs(p, i)} > 0 THEN 100.0 * {p}{i}{j} / {_rs(p, i)} END AS row_percent "
    f"FROM (SELECT *, {_cells(col, p)} FROM ({_RUNS}) WHERE {col} IS NOT NULL)"
    for split, col, p in (("train", "train_confusion", "r"), ("test", "test_confusion", "t"))
    for i in range(3)
    for j in range(3)
)

_GATE = f"""
WITH s AS ({RUN_SUMMARY_METRICS_SQL}), st AS ({_STAGED}),
g AS (SELECT s.*, st.model_version, s.train_accuracy - s.accuracy AS gap, {_rec('st.t', 1)} AS degraded_recall
      FROM s JOIN st USING (run_id)),
h AS (SELECT *, CASE WHEN gap < 0.10 THEN 'good' WHEN gap < 0.15 THEN 'moderate' WHEN gap IS NOT NULL THEN 'high' END AS status FROM g)
SELECT *, degraded_recall < 0.55 AS trigger_retraining,
  coalesce(accuracy >= 0.80, false) AND coalesce(f1_macro >= 0.75, false) AND coalesce(status IN ('good', 'moderate'), false) AS gate_passed
FROM h"""

RUN_QUALITY_GATE_SQL = f"SELECT run_id, gap, status, degraded_recall, trigger_retraining, gate_passed FROM ({_GATE})"

RUN_VENDOR_METRICS_SQL = f"""
WITH v AS (SELECT run_id, unnest(vendor_confusion) AS vc FROM ({_RUNS}) WHERE vendor_confusion IS NOT NULL),
w AS (SELECT run_id, vc.vendor AS vendor, {_cells('vc.confusion', 'v')} FROM v WHERE vc IS NOT NULL)
SELECT run_id, vendor, {_tot('v')} AS n_test, {_acc('v')} AS accuracy, {_macro('v', _f1)} AS f1_macro FROM w WHERE {_tot('v')} > 0"""

_VENDOR_ONLY_RUN = "(SELECT run_id, vendor, accuracy, f1_macro FROM (" + RUN_VENDOR_METRICS_SQL + "))"

MODEL_KPIS_SQL = f"""
WITH g AS ({_GATE}),
l AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY deployment, family ORDER BY finished_at DESC, run_id DESC) = 1),
r AS (SELECT deployment, family, NULL AS vendor, 'accuracy' AS bucket, accuracy AS value FROM l
      UNION ALL SELECT deployment, family, NULL, 'f1_macro', f1_macro FROM l
      UNION ALL SELECT deployment, family, NULL, 'train_test_gap', gap FROM l WHERE gap IS NOT NULL
      UNION ALL SELECT deployment, family, NULL, 'degraded_recall', degraded_recall FROM l
      UNION ALL SELECT deployment, family, NULL, 'trigger_retraining', CASE WHEN trigger_retraining THEN 1 ELSE 0 END FROM l
      UNION ALL SELECT deployment, family, NULL, 'gatekeeping',
        CASE WHEN coalesce(accuracy >= 0.80, false) AND coalesce(f1_macro >= 0.75, false) THEN 1 ELSE 0 END FROM l
      UNION ALL SELECT l.deployment, l.family, v.vendor, 'accuracy', v.accuracy FROM l JOIN {_VENDOR_ONLY_RUN} v USING (run_id) WHERE l.family = 'fibre'
      UNION ALL SELECT l.deployment, l.family, v.vendor, 'f1_macro', v.f1_macro FROM l JOIN {_VENDOR_ONLY_RUN} v USING (run_id) WHERE l.family = 'fibre')
SELECT deployment, family, vendor::VARCHAR AS vendor, NULL::VARCHAR AS city, bucket, value::DOUBLE AS value FROM r"""

_DECIDE = """CASE WHEN NOT x.gate_passed THEN 'keep' WHEN x.ca IS NULL THEN 'promote'
         WHEN coalesce(x.accuracy, 0) > x.ca THEN 'promote'
         WHEN coalesce(x.accuracy, 0) = x.ca AND coalesce(x.f1_macro, 0) > x.cf THEN 'promote' ELSE 'keep' END"""
_REASON = """CASE WHEN NOT x.gate_passed THEN 'gate_failed' WHEN x.ca IS NULL THEN 'initial'
         WHEN coalesce(x.accuracy, 0) > x.ca THEN 'accuracy'
         WHEN coalesce(x.accuracy, 0) = x.ca AND coalesce(x.f1_macro, 0) > x.cf THEN 'f1_tie' ELSE 'not_better' END"""

# Sequential replay, one run after the other, as a recursive query.
CHAMPION_PROMOTION_SQL = f"""
WITH RECURSIVE g AS (SELECT *, row_number() OVER (PARTITION BY deployment, family ORDER BY finished_at, run_id) AS seq FROM ({_GATE})),
walk AS (
  SELECT x.*, {_DECIDE} AS decision, {_REASON} AS reason FROM (
    SELECT deployment, family, seq, run_id, finished_at, accuracy, f1_macro, gate_passed, model_version,
           CAST(NULL AS BIGINT) AS champion_run_id, CAST(NULL AS DOUBLE) AS ca, CAST(NULL AS DOUBLE) AS cf
    FROM g WHERE seq = 1) x
  UNION ALL
  SELECT x.*, {_DECIDE}, {_REASON} FROM (
    SELECT n.deployment, n.family, n.seq, n.run_id, n.finished_at, n.accuracy, n.f1_macro, n.gate_passed, n.model_version,
           CASE WHEN w.decision = 'promote' THEN w.run_id ELSE w.champion_run_id END AS champion_run_id,
           CASE WHEN w.decision = 'promote' THEN coalesce(w.accuracy, 0) ELSE w.ca END AS ca,
           CASE WHEN w.decision = 'promote' THEN coalesce(w.f1_macro, 0) ELSE w.cf END AS cf
    FROM walk w JOIN g n ON n.deployment = w.deployment AND n.family = w.family AND n.seq = w.seq + 1) x
)
SELECT deployment, family, run_id, finished_at, accuracy, f1_macro, champion_run_id, decision, reason FROM walk"""

CURRENT_CHAMPIONS_SQL = f"""
WITH d AS ({CHAMPION_PROMOTION_SQL}), r AS ({_GATE}),
p AS (SELECT d.*, r.model_version FROM d JOIN r USING (run_id) WHERE decision = 'promote')
SELECT deployment, family, arg_max(run_id, (finished_at, run_id)) AS champion_run_id,
  arg_max(model_version, (finished_at, run_id)) AS model_version, arg_max(accuracy, (finished_at, run_id)) AS accuracy,
  arg_max(f1_macro, (finished_at, run_id)) AS f1_macro, max(finished_at) AS promoted_at, count(*) AS promotions
FROM p GROUP BY deployment, family"""

CHAMPION_REGISTRY_SQL = f"""
SELECT p.deployment, p.family, p.run_id, r.model_version, p.reason, p.accuracy, p.f1_macro, p.finished_at AS valid_from,
  lead(p.finished_at) OVER (PARTITION BY p.deployment, p.family ORDER BY p.finished_at, p.run_id) AS valid_to
FROM ({CHAMPION_PROMOTION_SQL}) p JOIN ({_RUNS}) r USING (run_id) WHERE p.decision = 'promote'"""

SOURCE_VERSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM dataset_polls)
SELECT deployment, dataset, max(modified_at) AS last_modified, count(DISTINCT modified_at) AS versions, count(DISTINCT poll_id) AS polls,
  count_if(modified_at IS NULL) AS missing_polls, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM p GROUP BY deployment, dataset"""

RETRAIN_SIGNALS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM dataset_polls),
f AS (SELECT *, max(modified_at) OVER (PARTITION BY deployment, dataset ORDER BY polled_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM p),
g AS ({_GATE})
SELECT f.poll_id, f.deployment, f.polled_at, f.dataset, f.modified_at, coalesce(f.modified_at > f.prev, false) AS new_data, g.accuracy,
  coalesce(g.accuracy < 0.80, false) OR coalesce(g.trigger_retraining, false) AS degraded
FROM f LEFT JOIN g ON g.run_id = f.metrics_run_id"""


def _class_weights() -> str:
    parts = []
    for spec in (FIBRE, DSL):
        parts.append(
            f"""SELECT '{spec.name}' AS family, health_score, n_class FROM (
                SELECT health_score, count(*) AS n_class FROM ({_snapshot(spec)}) WHERE health_score IN (0, 1, 2) GROUP BY health_score)"""
        )
    return f"""
WITH c AS ({' UNION ALL '.join(parts)}),
t AS (SELECT *, sum(n_class) OVER (PARTITION BY family) AS n FROM c),
u AS (SELECT *, CAST(ceil(n * 20 / 100.0) AS BIGINT) AS tt FROM t),
q AS (SELECT *, (tt * n_class) // n AS fl, (tt * n_class) % n AS rem FROM u),
r AS (SELECT *, tt - sum(fl) OVER (PARTITION BY family) AS lft,
        row_number() OVER (PARTITION BY family ORDER BY rem DESC, n_class ASC, health_score ASC) AS rk FROM q),
s AS (SELECT family, health_score, n_class - (fl + CASE WHEN rk <= lft THEN 1 ELSE 0 END) AS train_rows FROM r)
SELECT family, health_score, train_rows,
  sum(train_rows) OVER (PARTITION BY family) / (count(*) OVER (PARTITION BY family) * train_rows)::DOUBLE AS weight
FROM s WHERE train_rows > 0"""


CLASS_WEIGHTS_SQL = _class_weights()

def _wide(spec: FamilySpec) -> str:
    p = spec.prefix
    values = ", ".join(f"{p}_series[{i}] AS {p}_T{i}" for i in range(1, 11))
    times = ", ".join(f"max(CASE WHEN i = {i} THEN timestamp END) AS timestamp_T{i}" for i in range(1, 11))
    meta = ", ".join(spec.metadata)
    stats = ", ".join(f"{p}_{s}" for s in ("mean", "std", "min", "max", "last", "first"))
    order = f"timestamp, received_at, {_ties(spec)}"
    return f"""
WITH t AS ({_typed(spec)}),
n AS (SELECT device_id, timestamp, row_number() OVER (PARTITION BY device_id ORDER BY {order}) AS i FROM t),
ts AS (SELECT device_id, {times} FROM n GROUP BY device_id),
f AS ({_forecast(spec)})
SELECT f.device_id, {values}, {", ".join(f"ts.timestamp_T{i}" for i in range(1, 11))}, health_score, root_cause, {meta}, slope, {stats},
  ci_lower, ci_upper, {spec.threshold}::DOUBLE AS {p}_threshold, steps_to_threshold AS jours_avant_seuil, risk_level AS niveau_risque
FROM f JOIN ts USING (device_id)"""


FIBRE_WIDE_SERIES_SQL = _wide(FIBRE)
DSL_WIDE_SERIES_SQL = _wide(DSL)

FORECAST_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS family, count(*) AS devices, avg(slope) AS mean_slope, "
    + ", ".join(f"count_if(risk_level = '{lv}') AS {lv}" for lv in ("critique", "eleve", "modere", "faible", "stable"))
    + f" FROM ({_forecast(spec)})"
    for spec in (FIBRE, DSL)
)

FLEET_KPIS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS metric, deployment, family, vendor, city, bucket, value FROM ({sql})"
    for name, sql in (
        ("risk_counts", RISK_COUNTS_SQL), ("urgent_counts", URGENT_COUNTS_SQL), ("mean_slope", MEAN_SLOPE_SQL),
        ("health_state_counts", HEALTH_STATE_COUNTS_SQL), ("model_kpis", MODEL_KPIS_SQL),
    )
)

_STATES = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS family, device_id, timestamp, received_at, health_score, root_cause, city FROM {spec.table} WHERE timestamp IS NOT NULL"
    for spec in (FIBRE, DSL)
)

HEALTH_INCIDENTS_SQL = f"""
WITH input AS (SELECT * FROM ({_STATES}) WHERE health_score IN (0, 1, 2)),
moments AS (SELECT family, device_id, timestamp, max(health_score) AS score FROM input GROUP BY ALL),
numbered AS (
  SELECT *, sum(CASE WHEN score = 0 THEN 1 ELSE 0 END) OVER w AS run, lead(timestamp) OVER w AS following
  FROM moments WINDOW w AS (PARTITION BY family, device_id ORDER BY timestamp)
),
runs AS (
  SELECT family, device_id, run, min(timestamp) AS started_at, max(timestamp) AS last_at, last(following ORDER BY timestamp) AS ended_at,
    count(*) AS readings, CASE max(score) WHEN 2 THEN 'critical' ELSE 'degraded' END AS worst_state
  FROM numbered WHERE score > 0 GROUP BY ALL
)
SELECT family, device_id, started_at, ended_at, date_diff('microsecond', started_at, ended_at) / 3.6e9 AS hours, readings, worst_state,
  coalesce((
    SELECT list_sort(list(DISTINCT i.root_cause)) FROM input i WHERE i.family = r.family AND i.device_id = r.device_id
    AND i.timestamp BETWEEN r.started_at AND r.last_at AND i.root_cause <> 'NORMAL'
  ), []) AS root_causes
FROM runs r
"""

FLEET_HEALTH_HISTORY_SQL = f"""
WITH input AS ({_STATES}),
ends AS (
  SELECT family, date_trunc('hour', min(received_at) + INTERVAL '3599.999999 seconds') AS low,
    date_trunc('hour', max(received_at) + INTERVAL '3599.999999 seconds') AS high
  FROM input GROUP BY family
),
hours AS (SELECT family, unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS hour FROM ends),
known AS (
  SELECT family, hour, device_id, health_score, city FROM hours JOIN input USING (family) WHERE received_at <= hour
  QUALIFY row_number() OVER (
    PARTITION BY family, hour, device_id
    ORDER BY timestamp DESC, received_at DESC, health_score DESC NULLS LAST, city DESC NULLS LAST
  ) = 1
)
SELECT family, hour, coalesce(city, 'UNKNOWN') AS city,
  CASE health_score WHEN 0 THEN 'optimal' WHEN 1 THEN 'degraded' WHEN 2 THEN 'critical' ELSE 'unknown' END AS state, count(*) AS devices
FROM known GROUP BY ALL
"""

EXPECTED_SQL = {
    "fibre_ingest": FIBRE_INGEST_SQL,
    "dsl_ingest": DSL_INGEST_SQL,
    "fibre_mean_impute": FIBRE_MEAN_IMPUTE_SQL,
    "dsl_mean_impute": DSL_MEAN_IMPUTE_SQL,
    "fibre_snapshot": FIBRE_SNAPSHOT_SQL,
    "dsl_snapshot": DSL_SNAPSHOT_SQL,
    "vendor_counts": VENDOR_COUNTS_SQL,
    "fibre_telemetry_profile": FIBRE_TELEMETRY_PROFILE_SQL,
    "dsl_telemetry_profile": DSL_TELEMETRY_PROFILE_SQL,
    "fibre_class_distribution": FIBRE_CLASS_DISTRIBUTION_SQL,
    "dsl_class_distribution": DSL_CLASS_DISTRIBUTION_SQL,
    "root_cause_distribution": ROOT_CAUSE_DISTRIBUTION_SQL,
    "fibre_label_correlations": FIBRE_LABEL_CORRELATIONS_SQL,
    "dsl_label_correlations": DSL_LABEL_CORRELATIONS_SQL,
    "fibre_rule_labels": FIBRE_RULE_LABELS_SQL,
    "dsl_rule_labels": DSL_RULE_LABELS_SQL,
    "dsl_line_capacity": DSL_LINE_CAPACITY_SQL,
    "dsl_profile_labels": DSL_PROFILE_LABELS_SQL,
    "rule_label_agreement": RULE_LABEL_AGREEMENT_SQL,
    "fibre_forecast_job": FIBRE_FORECAST_SQL,
    "dsl_forecast_job": DSL_FORECAST_SQL,
    "fibre_critical_devices": FIBRE_CRITICAL_DEVICES_SQL,
    "dsl_critical_devices": DSL_CRITICAL_DEVICES_SQL,
    "forecast_lead_time": FORECAST_LEAD_TIME_SQL,
    "health_incidents": HEALTH_INCIDENTS_SQL,
    "fleet_health_history": FLEET_HEALTH_HISTORY_SQL,
    "risk_counts": RISK_COUNTS_SQL,
    "urgent_counts": URGENT_COUNTS_SQL,
    "mean_slope": MEAN_SLOPE_SQL,
    "health_state_counts": HEALTH_STATE_COUNTS_SQL,
    "cause_documents": CAUSE_DOCUMENTS_SQL,
    "run_summary_metrics": RUN_SUMMARY_METRICS_SQL,
    "run_classification_report": RUN_CLASSIFICATION_REPORT_SQL,
    "run_confusion_cells": RUN_CONFUSION_CELLS_SQL,
    "run_quality_gate": RUN_QUALITY_GATE_SQL,
    "run_vendor_metrics": RUN_VENDOR_METRICS_SQL,
    "model_kpis": MODEL_KPIS_SQL,
    "source_versions": SOURCE_VERSIONS_SQL,
    "retrain_signals": RETRAIN_SIGNALS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "champion_promotion": CHAMPION_PROMOTION_SQL,
    "champion_registry": CHAMPION_REGISTRY_SQL,
    "current_champions": CURRENT_CHAMPIONS_SQL,
    "fleet_kpis": FLEET_KPIS_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "fibre_wide_series": FIBRE_WIDE_SERIES_SQL,
    "dsl_wide_series": DSL_WIDE_SERIES_SQL,
}
