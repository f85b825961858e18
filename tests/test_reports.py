"""Reports compared with their SQL statement, on a regular folder and on the odd one
(nulls, repeated rows, repeated keys)."""

import pytest

from oracle import assert_same, duck
from threatlens.plans import reports as r

CASES = [
    ("latest_risk", r.latest_risk, r.LATEST_RISK_SQL, False),
    ("top_risk_accounts", r.top_risk_accounts, r.TOP_RISK_ACCOUNTS_SQL, True),
    ("accounts_by_band", r.accounts_by_band, r.ACCOUNTS_BY_BAND_SQL, True),
    ("masked_accounts", r.masked_accounts, r.MASKED_ACCOUNTS_SQL, False),
    ("masked_risk_scores", r.masked_risk_scores, r.MASKED_RISK_SCORES_SQL, False),
    ("score_bands", r.score_bands, r.SCORE_BANDS_SQL, False),
    ("risk_trend_by_month", r.risk_trend_by_month, r.RISK_TREND_BY_MONTH_SQL, False),
    ("risk_band_changes", r.risk_band_changes, r.RISK_BAND_CHANGES_SQL, False),
    ("account_signal_summary", r.account_signal_summary, r.ACCOUNT_SIGNAL_SUMMARY_SQL, False),
    ("account_profile", r.account_profile, r.ACCOUNT_PROFILE_SQL, False),
    ("governed_tables", r.governed_tables, r.GOVERNED_TABLES_SQL, False),
    ("classify_columns", r.classify_columns, r.CLASSIFY_COLUMNS_SQL, False),
    ("threat_summary", r.threat_summary, r.THREAT_SUMMARY_SQL, False),
    ("investigation_summaries", r.investigation_summaries, r.INVESTIGATION_SUMMARIES_SQL, False),
    ("account_action_explanations", r.account_action_explanations, r.ACCOUNT_ACTION_EXPLANATIONS_SQL, False),
    ("active_severe_campaigns", r.active_severe_campaigns, r.ACTIVE_SEVERE_CAMPAIGNS_SQL, True),
    ("active_actors", r.active_actors, r.ACTIVE_ACTORS_SQL, False),
    ("actions_for_label", r.actions_for_label, r.ACTIONS_FOR_LABEL_SQL, True),
    ("actors_targeting_sector", r.actors_targeting_sector, r.ACTORS_TARGETING_SECTOR_SQL, False),
    ("indicator_lineage", r.indicator_lineage, r.INDICATOR_LINEAGE_SQL, False),
    ("action_type_counts", r.action_type_counts, r.ACTION_TYPE_COUNTS_SQL, True),
    ("severe_active_campaigns", r.severe_active_campaigns, r.SEVERE_ACTIVE_CAMPAIGNS_SQL, False),
    ("recent_investigations", r.recent_investigations, r.RECENT_INVESTIGATIONS_SQL, True),
    ("campaign_exposure", r.campaign_exposure, r.CAMPAIGN_EXPOSURE_SQL, False),
    ("shared_infrastructure_campaigns", r.shared_infrastructure_campaigns,
     r.SHARED_INFRASTRUCTURE_CAMPAIGNS_SQL, False),
    ("indicator_sightings", r.indicator_sightings, r.INDICATOR_SIGHTINGS_SQL, False),
    ("dedupe_incidents", r.dedupe_incidents, r.DEDUPE_INCIDENTS_SQL, False),
    ("analyst_workload", r.analyst_workload, r.ANALYST_WORKLOAD_SQL, False),
    ("get_account_risk", r.get_account_risk, r.GET_ACCOUNT_RISK_SQL, False),
    ("get_account_actions", r.get_account_actions, r.GET_ACCOUNT_ACTIONS_SQL, False),
    ("pivot_indicator", r.pivot_indicator, r.PIVOT_INDICATOR_SQL, False),
    ("blast_radius", r.blast_radius, r.BLAST_RADIUS_SQL, False),
    ("enrich_indicator", r.enrich_indicator, r.ENRICH_INDICATOR_SQL, False),
    ("indicator_verdict", r.indicator_verdict, r.INDICATOR_VERDICT_SQL, False),
    ("incidents_in_feed", r.incidents_in_feed, r.INCIDENTS_IN_FEED_SQL, False),
    ("lookup_incidents", r.lookup_incidents, r.LOOKUP_INCIDENTS_SQL, False),
    ("account_signals", r.account_signals, r.ACCOUNT_SIGNALS_SQL, False),
    ("call_tool", r.call_tool, r.CALL_TOOL_SQL, False),
]


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {sf_dir: duck(sf_dir), odd_dir: duck(odd_dir)}


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, cons, name, fn, sql, ordered, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(fn(spark, folder), cons[folder], sql, ordered=ordered)
