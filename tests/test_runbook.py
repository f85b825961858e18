"""Runbook mining: plan validation and repair, model JSON, acceptance and review.

The plans, notes and model replies below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threatlens.functions.expressions import model_json_text

GOOD = [{"action": "get_account_risk", "args": {"account_id": "$incident.account_id"}},
        {"action": "recommend_action", "args": {"play": "rate_limited", "rationale": "r"}}]
RADIUS = {"action": "blast_radius", "args": {"indicator": "$incident.indicator_value", "limit": 5, "since": {"days": [1, 2]}}}


@pytest.fixture(scope="module")
def plans(spark):
    """Plans by name, checked and repaired in one go each."""
    made = {
        "several": [{"action": "launch", "args": 3}, RADIUS | {"args": {"indicator": "$user", "also": "$incident.mood"}}, None,
                    {"action": "get_account_risk", "args": [1]}, {"action": "recommend_action", "args": {"play": 7}}],
        "repeated": [RADIUS] * 3 + GOOD, "long": GOOD[:1] * 2000 + [5], "typed": [RADIUS],
        "swapped": [{"action": "get_account_actions", "args": {"indicator": "$incident.indicator", "newest": True}}],
        "number": 12, "nothing": []}
    rows = [(name, json.dumps(plan)) for name, plan in made.items()] + [("cut off", '[{"action"'), ("null", None)]
    return spark.createDataFrame(rows, "rule_id STRING, action_plan STRING")


@pytest.mark.parametrize("text,expected", [
    ('{"play": "rate_limited"}', '{"play": "rate_limited"}'),
    ('Sure!\n```json\n{"a": {"b": 1}}\n```\nthanks {x}', '{"a": {"b": 1}}'),
    ("Here it is: {\"a\": 1} and more", '{"a": 1}'),
    ("no json here", None),
    ("[1, 2]", None),
    ("{broken", None),
    (None, None),
])
def test_model_json_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(model_json_text(F.col("t")).alias("j")).first()["j"] == expected


def candidates(spark, plans):
    rows = [(i + 1, json.dumps(p) if not isinstance(p, str) else p) for i, p in enumerate(plans)]
    return spark.createDataFrame(rows, "position INT, action_plan STRING")


def rules_frame(spark, rows):
    return spark.createDataFrame(rows, "rule_id STRING, status STRING, reviewed_by STRING, reviewed_at TIMESTAMP, "
                                       "confidence DOUBLE, created_at TIMESTAMP, action_plan STRING, "
                                       "scenario_hint STRING, name STRING, evidence_count INT")
