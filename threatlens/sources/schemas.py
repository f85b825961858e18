"""Declared schemas of the base tables, the raw feed and the derived sinks.

Schemas are explicit; nothing is inferred. All fields are nullable, and a value that
does not fit its declared type is read as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {"STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
           "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType()}

# Nested types used by the raw feed.
_NESTED = {
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
    "PAYLOADS": T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in
                                          ["md5_hash", "sha256_hash", "file_type", "signature"]])),
    "LOOKUPS": T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ["tool", "lookup_key"]])),
}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, name TYPE"`` with the flat types above, or a nested alias."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        type_name = type_name.strip()
        fields.append(T.StructField(name, _SIMPLE.get(type_name) or _NESTED[type_name], True))
    return T.StructType(fields)


BASE_SCHEMAS: dict[str, T.StructType] = {
    "threat_actors": _schema(
        "actor_id STRING, actor_name STRING, aliases STRING, sophistication STRING, motivation STRING, "
        "origin_region STRING, first_seen DATE, last_seen DATE, is_active BOOLEAN"),
    "campaigns": _schema(
        "campaign_id STRING, campaign_name STRING, actor_id STRING, target_sector STRING, "
        "mitre_ttps STRING, severity STRING, status STRING, start_date DATE, end_date DATE"),
    "indicators": _schema(
        "indicator_id STRING, indicator_type STRING, indicator_value STRING, campaign_id STRING, "
        "confidence INT, tlp STRING, source STRING, source_sensitivity STRING, first_seen DATE, "
        "last_seen DATE, is_active BOOLEAN"),
    "indicator_intel": _schema(
        "indicator_id STRING, indicator_value STRING, urlhaus_type STRING, host STRING, url_status STRING, "
        "threat STRING, tags STRING, family STRING, payload_file_type STRING, payload_md5 STRING, "
        "payload_sha256 STRING, urlhaus_reference STRING, date_added STRING"),
    "accounts": _schema(
        "account_id STRING, customer_name STRING, email STRING, segment STRING, plan_tier STRING, "
        "region STRING, country STRING, signup_date DATE, status STRING"),
    "risk_signals": _schema(
        "signal_id STRING, account_id STRING, signal_type STRING, signal_value DOUBLE, weight DOUBLE, "
        "observed_at TIMESTAMP"),
    "account_risk_scores": _schema(
        "score_id STRING, account_id STRING, score_date DATE, risk_score INT, risk_band STRING, "
        "model_version STRING, top_signal STRING"),
    "investigations": _schema(
        "investigation_id STRING, title STRING, analyst STRING, related_account_id STRING, status STRING, "
        "severity STRING, opened_at TIMESTAMP, closed_at TIMESTAMP, summary STRING, detailed_notes STRING, "
        "source_methods STRING"),
    "account_actions": _schema(
        "action_id STRING, account_id STRING, action_type STRING, reason_summary STRING, taken_by STRING, "
        "taken_at TIMESTAMP, related_investigation_id STRING"),
    "incidents": _schema(
        "incident_id STRING, created_at TIMESTAMP, narrative STRING, indicator_value STRING, "
        "indicator_type STRING, account_id STRING, status STRING, scenario_label STRING"),
}

BASE_TABLES = list(BASE_SCHEMAS)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "feed_urls": _schema(
        "id BIGINT, url STRING, host STRING, url_status STRING, threat STRING, tags ARRAY<STRING>, "
        "date_added STRING, reporter STRING, larted STRING, urlhaus_reference STRING, "
        "payloads PAYLOADS, "
        "position BIGINT"),
    "feed_payloads": _schema(
        "md5_hash STRING, sha256_hash STRING, file_type STRING, file_size BIGINT, signature STRING, "
        "firstseen STRING, imphash STRING, ssdeep STRING, virustotal STRING, urlhaus_download STRING, "
        "position BIGINT"),
}

SINK_SCHEMAS: dict[str, T.StructType] = {
    "enrichment_results": _schema(
        "enrichment_id STRING, indicator_id STRING, indicator_value STRING, query_status STRING, "
        "threat STRING, url_status STRING, tags STRING, payload_signature STRING, enriched_at TIMESTAMP, "
        "enriched_by STRING, source STRING"),
    "triage_recommendations": _schema(
        "recommendation_id STRING, incident_id STRING, account_id STRING, indicator_value STRING, "
        "matched_rule_id STRING, recommended_play STRING, rationale STRING, evidence_keys LOOKUPS, "
        "recommended_at TIMESTAMP, recommended_by STRING"),
    "runbook_rules": _schema(
        "rule_id STRING, name STRING, scenario_hint STRING, symptom_pattern STRING, action_plan STRING, "
        "rationale STRING, evidence_count INT, confidence DOUBLE, status STRING, created_by STRING, "
        "created_at TIMESTAMP, reviewed_by STRING, reviewed_at TIMESTAMP"),
}

# Classification tags: (table, column, classification). Only the first three carry masks.
CLASSIFIED_COLUMNS = [
    ("accounts", "customer_name", "confidential"),
    ("accounts", "email", "confidential"),
    ("account_risk_scores", "risk_score", "internal"),
    ("risk_signals", "signal_value", "internal"),
    ("indicators", "source", "internal"),
    ("investigations", "detailed_notes", "restricted"),
    ("investigations", "source_methods", "restricted"),
]
MASKED_COLUMNS = {("accounts", "customer_name"), ("accounts", "email"), ("account_risk_scores", "risk_score")}
