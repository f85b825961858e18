"""Access decisions, audience tiers, masks as SQL functions and classification tags.
User names and memberships below are made up for the tests."""

import pytest
from pyspark.sql.utils import AnalysisException

from threatlens.functions.masks import register_masks
from threatlens.operators import governance
from threatlens.sources.tables import read_table
from threatlens.vocab import REDACTED


def test_unmask_access(spark):
    members = spark.createDataFrame([(" alice ", "intel"), ("bob", "support"), ("carol", "intel"),
                                     ("carol", "support")], "user STRING, group STRING")
    out = {r["user"]: r["privileged"] for r in governance.unmask_access(members, "intel", "dave, , erin ").collect()}
    assert out == {"alice": True, "bob": False, "carol": True, "dave": True, "erin": True}
    with pytest.raises(ValueError):
        governance.unmask_access(members, "  ")


def test_open_tier_reaches_only_safe_views_with_masks(spark, small_dir):
    session = governance.governed_session(spark, lambda s, n: read_table(s, small_dir, n), "open", privileged=False)
    assert session.sql("SELECT count(*) FROM threat_summary").first()[0] > 0
    with pytest.raises(AnalysisException):
        session.sql("SELECT * FROM accounts").collect()
    priv = governance.governed_session(spark, lambda s, n: read_table(s, small_dir, n), "privileged", privileged=False)
    names = {r[0] for r in priv.sql("SELECT DISTINCT customer_name FROM accounts").collect()}
    assert names == {REDACTED}
    assert priv.sql("SELECT count(*) FROM account_risk_scores WHERE risk_score IS NOT NULL").first()[0] == 0
    with pytest.raises(AnalysisException):
        priv.sql("SELECT * FROM incidents").collect()


def test_mask_functions_in_sql(spark):
    session = spark.newSession()
    register_masks(session, privileged=False)
    row = session.sql("SELECT mask_pii('Ann') AS a, mask_pii(CAST(NULL AS STRING)) AS b, mask_score(42) AS c").first()
    assert (row["a"], row["b"], row["c"]) == (REDACTED, REDACTED, None)
    register_masks(session, privileged=True)
    row = session.sql("SELECT mask_pii('Ann') AS a, mask_score(42) AS c").first()
    assert (row["a"], row["c"]) == ("Ann", 42)


def test_tags_survive_a_parquet_round_trip(spark, small_dir, tmp_path):
    tagged = governance.tag_columns(read_table(spark, small_dir, "accounts"), "accounts")
    tagged.write.parquet(str(tmp_path / "accounts"))
    back = spark.read.parquet(str(tmp_path / "accounts"))
    rows = governance.classify_columns({"accounts": back})
    assert sorted(rows) == [("accounts", "customer_name", "confidential", True),
                            ("accounts", "email", "confidential", True)]
