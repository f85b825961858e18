"""What rules contribute, and new rules for incidents that none covers."""

import pytest

from oracle import assert_same, duck
from threatlens.operators import coverage
from threatlens.plans import coverage_jobs
from threatlens.vocab import SYMPTOMS

INCIDENTS = "incident_id string, status string, narrative string, scenario_label string"


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_impact_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(coverage_jobs.rule_impact(spark, folder), duck(folder), coverage_jobs.RULE_IMPACT_SQL)


def test_cover_takes_the_most_frequent_set_first():
    counts = {("b",): 3, ("a", "b"): 3, ("c",): 2, ("a", "c"): 2, ("d",): 1}
    assert coverage.cover(counts) == [(1, ["a", "b"], 3, 8, 3), (2, ["c"], 2, 2, 1), (3, ["d"], 1, 1, 0)]
    assert coverage.cover({}) == []


def test_grown_runbook_keeps_approved_rules_and_covers_all(spark, sf_dir):
    grown = coverage_jobs.grow_runbook(spark, sf_dir).orderBy("round").collect()
    assert [row.round for row in grown] == list(range(1, len(grown) + 1)) and grown[-1].remaining == 0
    symptoms = [symptom for row in grown for symptom in row.symptom_key.split(",")]
    assert len(symptoms) == len(set(symptoms)) and set(symptoms) <= set(SYMPTOMS)
