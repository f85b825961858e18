"""Who may see raw values, what each audience may query, and column classification.

A caller's privilege is decided once, as data (a membership table and an allow-list),
and then applied as projections. An audience's tables are registered as temporary
views in a session of their own, so a query in that session can reach nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.masks import mask_accounts, mask_scores, register_masks
from threatlens.functions.expressions import strip_ws
from threatlens.sources.schemas import CLASSIFIED_COLUMNS, MASKED_COLUMNS

OPEN_TIER_VIEWS = ["threat_summary", "investigation_summaries", "account_action_explanations"]
PRIVILEGED_TIER_TABLES = ["threat_actors", "campaigns", "indicators", "accounts", "risk_signals",
                          "account_risk_scores", "investigations", "account_actions"]
CLASSIFICATION_KEY = "classification"


def parse_allow_list(text: str | None) -> list[str]:
    """Comma-separated user names, each stripped; empty entries dropped."""
    return [u.strip() for u in (text or "").split(",") if u.strip()]


def unmask_access(members: DataFrame, group: str, allow_list: str | None = None,
                  users: DataFrame | None = None) -> DataFrame:
    """Per user: may they see raw values? Members of ``group`` or users on the allow-list.

    ``members`` has (user, group). ``users`` (one ``user`` column) adds users to decide
    for who have no membership rows; by default every member and allow-listed user is
    listed. A user with no membership row is not privileged unless allow-listed.
    """
    if not group or not group.strip():
        raise ValueError("the privileged group name must not be empty")
    allowed = parse_allow_list(allow_list)
    m = members.select(strip_ws(F.col("user")).alias("user"), F.col("group"))
    in_group = m.groupBy("user").agg(F.max(F.col("group") == F.lit(group)).alias("in_group"))
    everyone = m.select("user")
    if allowed:
        spark = members.sparkSession
        everyone = everyone.unionByName(spark.createDataFrame([(u,) for u in allowed], "user STRING"))
    if users is not None:
        everyone = everyone.unionByName(users.select(strip_ws(F.col("user")).alias("user")))
    everyone = everyone.where(F.col("user").isNotNull() & (F.col("user") != "")).distinct()
    return (everyone.join(in_group, "user", "left")
            .select("user", (F.coalesce(F.col("in_group"), F.lit(False))
                             | F.col("user").isin(allowed)).alias("privileged")))


def governed_session(spark: SparkSession, load: Callable[[SparkSession, str], DataFrame], tier: str,
                     privileged: bool) -> SparkSession:
    """A new session holding only the tier's tables as temporary views, masks applied.

    ``load(session, name)`` reads a base table in the given session; views are built
    from those reads, because a temporary view belongs to its DataFrame's session.
    """
    from threatlens.operators import analytics

    session = spark.newSession()
    register_masks(session, privileged)

    def masked(name: str) -> DataFrame:
        df = load(session, name)
        if name == "accounts":
            return mask_accounts(df, privileged)
        if name == "account_risk_scores":
            return mask_scores(df, privileged)
        return df

    if tier == "open":
        views = {
            "threat_summary": analytics.threat_summary(masked("campaigns"), masked("threat_actors")),
            "investigation_summaries": analytics.investigation_summaries(masked("investigations")),
            "account_action_explanations": analytics.account_action_explanations(
                masked("account_actions"), masked("account_risk_scores")),
        }
    elif tier == "privileged":
        views = {name: masked(name) for name in PRIVILEGED_TIER_TABLES}
    else:
        raise ValueError(f"unknown tier {tier!r}; expected 'open' or 'privileged'")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return session


def masked_columns_for(table: str, privileged: bool) -> list[str]:
    if privileged:
        return []
    return sorted(c for t, c in MASKED_COLUMNS if t == table)


def governed_tables(spark: SparkSession, load: Callable[[SparkSession, str], DataFrame], tiers: list[str],
                    privileged: bool) -> DataFrame:
    """Per tier and table the tier may query: rows visible under that name and the
    columns the caller cannot see there. Counts run inside each tier's own session."""
    parts = []
    for tier in tiers:
        session = governed_session(spark, load, tier, privileged)
        names = OPEN_TIER_VIEWS if tier == "open" else PRIVILEGED_TIER_TABLES
        for name in names:
            counted = session.sql(f"SELECT count(*) AS row_count FROM {name}")
            masked = masked_columns_for(name, privileged)
            parts.append(counted.select(
                F.lit(tier).alias("tier"), F.lit(name).alias("table_name"), F.col("row_count"),
                F.array(*[F.lit(c) for c in masked]).cast("array<string>").alias("masked_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    return spark.createDataFrame(rows, out.schema)


def tag_columns(df: DataFrame, table: str) -> DataFrame:
    """Attach classification tags as column metadata (kept by Parquet round trips)."""
    tags = {c: cls for t, c, cls in CLASSIFIED_COLUMNS if t == table and c in df.columns}
    for col, cls in tags.items():
        df = df.withMetadata(col, {**df.schema[col].metadata, CLASSIFICATION_KEY: cls})
    return df


def classify_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, bool]]:
    """(table, column, classification, masked) for every tagged column, read from metadata."""
    out = []
    for table, df in tables.items():
        for field in df.schema.fields:
            cls = (field.metadata or {}).get(CLASSIFICATION_KEY)
            if cls:
                out.append((table, field.name, cls, (table, field.name) in MASKED_COLUMNS))
    return out
