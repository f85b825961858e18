"""Closed vocabularies shared by the runbook, triage and feed operators.

These values must match the data the jobs receive, so they are written out plainly.
"""

from __future__ import annotations

# The 13 behavioural symptom tokens that appear in notes, narratives and signal types.
SYMPTOMS = [
    "impossible_travel", "mass_file_download", "credential_stuffing",
    "anomalous_share_external", "mfa_fatigue", "new_device_burst",
    "api_token_abuse", "geo_velocity", "bulk_account_creation",
    "suspicious_oauth_grant", "data_staging", "off_hours_admin",
    "malware_callback",
]

# The eight containment plays a recommendation may choose.
PLAYS = [
    "account_suspended", "rate_limited", "forced_password_reset", "mfa_enforced",
    "manual_review", "external_sharing_disabled", "session_revoked", "cleared_no_action",
]

# The five lookup tools; the first three take an indicator, the last two an account.
INDICATOR_TOOLS = ["enrich_indicator", "pivot_indicator", "blast_radius"]
ACCOUNT_TOOLS = ["get_account_risk", "get_account_actions"]
TOOLS = INDICATOR_TOOLS + ACCOUNT_TOOLS

# Plan step actions: the tools plus the terminal decision.
ACTIONS = TOOLS + ["recommend_action"]

# Order in which stored evidence is rendered.
EVIDENCE_TOOL_ORDER = ["enrich_indicator", "pivot_indicator", "blast_radius",
                       "get_account_risk", "get_account_actions"]

# Incident fields a plan may reference, and the short aliases repair expands.
INCIDENT_REFS = ["$incident.indicator_value", "$incident.account_id",
                 "$incident.indicator_type", "$incident.incident_id"]
REF_ALIASES = {"$incident.indicator": "$incident.indicator_value",
               "$incident.account": "$incident.account_id",
               "$incident.id": "$incident.incident_id"}

# The playbook: per scenario, its symptom set, the lookup steps its rule runs, and
# its containment actions with the play first.
PLAYBOOK = [
    ("account_takeover", ["impossible_travel", "mfa_fatigue"],
     ["get_account_risk", "blast_radius"],
     ["forced_password_reset", "session_revoked", "mfa_enforced"]),
    ("malware_delivery", ["malware_callback"],
     ["enrich_indicator", "pivot_indicator", "blast_radius"],
     ["account_suspended"]),
    ("data_exfiltration", ["mass_file_download", "anomalous_share_external"],
     ["get_account_risk", "blast_radius"],
     ["external_sharing_disabled", "account_suspended", "manual_review"]),
    ("credential_stuffing", ["credential_stuffing", "geo_velocity"],
     ["get_account_risk"],
     ["rate_limited", "forced_password_reset"]),
    ("phishing_wave", ["suspicious_oauth_grant"],
     ["get_account_risk"],
     ["session_revoked", "mfa_enforced", "manual_review"]),
    ("insider_activity", ["off_hours_admin", "data_staging"],
     ["get_account_risk", "blast_radius"],
     ["manual_review", "external_sharing_disabled"]),
    ("api_token_abuse", ["api_token_abuse", "bulk_account_creation"],
     ["get_account_risk"],
     ["rate_limited", "session_revoked"]),
    ("benign", ["new_device_burst", "geo_velocity"],
     ["get_account_risk"],
     ["cleared_no_action"]),
]


# The play each scenario is expected to end in (its first containment action).
EXPECTED_PLAY = {name: containment[0] for name, _, _, containment in PLAYBOOK}

# Malware family tags recognised in feed tag lists, keyed in lower case.
FAMILY_TAGS = {
    "mozi": "Mozi", "mirai": "Mirai", "gafgyt": "Gafgyt", "tsunami": "Tsunami",
    "hajime": "Hajime", "clearfake": "ClearFake", "remcosrat": "RemcosRAT",
    "guloader": "GuLoader", "formbook": "Formbook", "amadey": "Amadey",
    "phorpiex": "Phorpiex", "vidar": "Vidar", "stealc": "Stealc",
    "connectwise": "ConnectWise", "kongtuke": "KongTuke", "leethozer": "LeetHozer",
    "tofsee": "Tofsee", "rekoobe": "Rekoobe",
}

# Risk bands by clamped score: lower bound inclusive.
RISK_BANDS = [("low", 0), ("medium", 40), ("high", 70), ("critical", 90)]

FEED_TYPES = ["url", "host", "md5", "sha256"]

REDACTED = "***REDACTED***"
FEED_SOURCE = "Open Malware Feed"
FEED_SNAPSHOT_DATE = "2026-06-01"
