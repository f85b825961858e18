"""Jobs that ask a language model. All replies, chats and notes here are made up for the tests."""

import json

import pytest
from threatlens.operators.tools import ToolTables
from threatlens.plans import model_jobs

NOTES = "investigation_id STRING, related_account_id STRING, title STRING, severity STRING, summary STRING, detailed_notes STRING"


def test_replies_are_kept_and_asked_for_once(spark, tmp_path):
    def model(prompts):
        answers = {"good": '```json\n{"symptoms": ["geo_velocity"], "outcome": "x"}\n```', "bad": "no idea {", "list": "[1]"}
        return [answers[prompt.rsplit("\n", 1)[1].strip()] for prompt in prompts]

    def offline(prompts):
        assert not prompts, "the model was asked again"
        return []

    rows = spark.createDataFrame([(f"V{n}", None, "t", "low", text, None) for n, text in enumerate(["good", "bad", "list"])], NOTES)
    found = model_jobs.extract_features_with_model(rows, model, str(tmp_path), "run-1").orderBy("investigation_id").collect()
    assert [row.parsed for row in found] == [True, False, False]
    assert found[0].symptoms == ["geo_velocity"] and found[0].outcome == "x" and found[0].containment_actions is None
    assert found[1].raw_extract == "no idea {" and found[1].symptoms is None
    again = model_jobs.extract_features_with_model(rows, offline, str(tmp_path), "run-2")
    assert sorted(again.collect()) == sorted(found)
    assert sorted(model_jobs.features_of_replies(again).collect()) == sorted(found)


def notes(symptoms, response, count):
    return [(None, None, "t", "low", f"Observed {symptoms}.", f"Response: {response}.")] * count
