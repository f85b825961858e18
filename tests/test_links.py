"""Declared links between tables: joins along them, and their profile against SQL."""

import pytest

from oracle import assert_same, duck
from threatlens.operators.analytics import RELATIONSHIPS, join_related, link_path
from threatlens.plans import ingest_jobs
from threatlens.session import run_folder
from threatlens.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ingest_jobs.table_links(spark, folder), duck(folder), ingest_jobs.TABLE_LINKS_SQL)


@pytest.mark.parametrize("child,parent", [link[:2] for link in RELATIONSHIPS] + [("indicators", "threat_actors")])
def test_joined_tables_keep_every_row_and_column(spark, small_dir, child, parent):
    tables = Tables(spark, small_dir)
    parents = {name: tables.get(name) for _, name, _, _ in link_path(child, parent)}
    joined = join_related(tables.get(child), parents, child, parent)
    assert joined.count() == tables.get(child).count()
    assert joined.columns[:len(tables.get(child).columns)] == tables.get(child).columns
    assert len(set(joined.columns)) == len(joined.columns) == sum(len(df.columns) for df in (tables.get(child), *parents.values()))


def test_columns_with_one_name_stay_apart(spark):
    campaigns = spark.createDataFrame([("C1", "A1", "active"), ("C2", None, "closed")], "campaign_id STRING, actor_id STRING, status STRING")
    actors = spark.createDataFrame([("A1", "gone")], "actor_id STRING, Status STRING")
    found = join_related(campaigns, {"threat_actors": actors}, "campaigns", "threat_actors").orderBy("campaign_id")
    assert found.columns == ["campaign_id", "actor_id", "status", "threat_actors_actor_id", "threat_actors_Status"]
    assert [tuple(row) for row in found.collect()] == [("C1", "A1", "active", "A1", "gone"), ("C2", None, "closed", None, None)]


def test_orphaned_rows_are_set_aside(spark, small_dir):
    target = run_folder(spark, "links")
    report = ingest_jobs.check_links(Tables(spark, small_dir), [("campaigns", "threat_actors")], target).first()
    orphans = spark.read.parquet(f"{target}/campaigns_without_threat_actors")
    assert orphans.count() == report.orphaned > 0
    assert spark.read.parquet(f"{target}/campaigns_with_threat_actors").count() == report.child_rows
    with pytest.raises(ValueError):
        link_path("accounts", "campaigns")
