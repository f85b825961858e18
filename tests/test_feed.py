"""Feed normalization, attribution and export compared with their SQL statements."""

import pytest

from oracle import assert_same, duck
from threatlens.plans import feed_jobs as f

CASES = [
    ("normalize_feed", f.normalize_feed, f.NORMALIZE_FEED_SQL),
    ("feed_type_counts", f.feed_type_counts, f.FEED_TYPE_COUNTS_SQL),
    ("feed_ioc_overlap", f.feed_ioc_overlap, f.FEED_IOC_OVERLAP_SQL),
    ("feed_url_report", f.feed_url_report, f.FEED_URL_REPORT_SQL),
    ("family_campaigns", f.family_campaigns, f.FAMILY_CAMPAIGNS_SQL),
    ("ingest_feed_indicators", f.ingest_feed_indicators, f.INGEST_FEED_INDICATORS_SQL),
    ("export_feed_indicators", f.export_feed_indicators, f.EXPORT_FEED_INDICATORS_SQL),
]


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {sf_dir: duck(sf_dir), odd_dir: duck(odd_dir)}


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feed_matches_sql(spark, sf_dir, odd_dir, cons, name, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(fn(spark, folder), cons[folder], sql)
