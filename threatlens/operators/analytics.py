"""Safe views, curated analytic queries and exposure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.risk import latest_risk


def technique_count(col: str = "mitre_ttps"):
    """Items in a ``;``-separated list; NULL stays NULL, an empty string counts 1."""
    return F.size(F.split(F.col(col), ";")).cast("int")


def threat_summary(campaigns: DataFrame, actors: DataFrame) -> DataFrame:
    """Campaigns inner-joined to their actor, with the number of listed techniques."""
    act = actors.select("actor_id", "actor_name", "motivation")
    return (campaigns.join(act, "actor_id", "inner")
            .select("campaign_id", "campaign_name", "actor_name", "motivation", "target_sector", "severity",
                    "status", "start_date", "end_date", F.when(F.col("mitre_ttps").isNotNull(), technique_count())
                    .alias("technique_count")))


def account_label(col: str = "account_id"):
    """Masked account label: ``Customer-`` and the id from its fifth character on."""
    return F.concat(F.lit("Customer-"), F.substr(F.col(col), F.lit(5)))


def account_action_explanations(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Actions with a masked account label and the account's current (not historical) band."""
    band = latest_risk(scores).select("account_id", "risk_band")
    return (actions.join(band, "account_id", "left")
            .select("action_id", account_label().alias("account_label"), "action_type", "reason_summary",
                    "taken_at", "risk_band"))


def investigation_summaries(investigations: DataFrame) -> DataFrame:
    """Investigations without analyst, account, notes or methods."""
    return investigations.select("investigation_id", "title", "status", "severity", "summary", "opened_at",
                                 "closed_at")


def recent_investigations(summaries: DataFrame, k: int = 20) -> DataFrame:
    return summaries.orderBy(F.col("opened_at").desc(), F.col("investigation_id").desc()).limit(k)


def active_severe_campaigns(summary: DataFrame) -> DataFrame:
    """Active high or critical campaigns, severity as text descending, then id."""
    return (summary.where((F.col("status") == "active") & F.col("severity").isin("high", "critical"))
            .select("campaign_id", "campaign_name", "actor_name", "target_sector", "severity", "technique_count")
            .orderBy(F.col("severity").desc(), "campaign_id"))


def active_actors(actors: DataFrame) -> DataFrame:
    return actors.where(F.col("is_active") == F.lit(True))


def actors_targeting_sector(campaigns: DataFrame, actors: DataFrame, sector: str) -> DataFrame:
    """Distinct active actors with the campaigns they run against ``sector``."""
    act = actors.where(F.col("is_active") == F.lit(True)).select("actor_id", "actor_name", "sophistication",
                                                                   "motivation")
    return (campaigns.where(F.col("target_sector") == F.lit(sector))
            .join(act, "actor_id", "inner")
            .select("actor_name", "sophistication", "motivation", "campaign_name", "severity")
            .distinct())


# Declared many-to-one links: (child table, parent table, child column, parent column).
RELATIONSHIPS = [
    ("indicators", "campaigns", "campaign_id", "campaign_id"),
    ("campaigns", "threat_actors", "actor_id", "actor_id"),
    ("account_risk_scores", "accounts", "account_id", "account_id"),
    ("risk_signals", "accounts", "account_id", "account_id"),
    ("account_actions", "accounts", "account_id", "account_id"),
    ("investigations", "accounts", "related_account_id", "account_id"),
]


def link_path(child: str, parent: str) -> list[tuple[str, str, str, str]]:
    """The declared links that lead from one table to another; the fewest, if there are several ways."""
    paths = [[link] for link in RELATIONSHIPS if link[0] == child]
    while paths:
        found = [path for path in paths if path[-1][1] == parent]
        if found:
            return found[0]
        paths = [[*path, link] for path in paths for link in RELATIONSHIPS if link[0] == path[-1][1] and link not in path]
    raise ValueError(f"no declared links lead from {child} to {parent}")


def _joined(child: DataFrame, parents: dict[str, DataFrame], path: list[tuple[str, str, str, str]]) -> DataFrame:
    """`child` left-joined along a path, with `_key<i>` and `_met<i>` for each link: the key that
    was looked for, and whether a parent has it."""
    key = F.col(path[0][2])
    for at, (_, name, _, parent_key) in enumerate(path):
        taken = {column.lower() for column in child.columns}
        names = {column: f"{name}_{column}" if column.lower() in taken else column for column in parents[name].columns}
        parent = parents[name].select(F.col(parent_key).alias(f"_parent{at}"), F.lit(True).alias(f"_met{at}"),
                                      *(F.col(column).alias(new) for column, new in names.items()))
        child = child.withColumn(f"_key{at}", key).join(parent, F.col(f"_key{at}") == F.col(f"_parent{at}"), "left").drop(f"_parent{at}")
        key = F.col(names[path[at + 1][2]]) if at + 1 < len(path) else None
    return child


def join_related(child: DataFrame, parents: dict[str, DataFrame], child_name: str, parent_name: str) -> DataFrame:
    """Left-join the tables that the declared links lead through from ``child_name`` to ``parent_name``.

    ``parents`` has them by name. No child row is dropped, and since parent keys are unique none
    is repeated. A column whose name is taken gets its table's name in front.
    """
    joined = _joined(child, parents, link_path(child_name, parent_name))
    return joined.select([name for name in joined.columns if not name.startswith(("_key", "_met"))])


def linked_rows(child: DataFrame, parents: dict[str, DataFrame], child_name: str, parent_name: str) -> DataFrame:
    """`join_related` with `link_state` (linked, no_key or orphaned) and `missing_key` (the key at
    which an orphaned row stops, with the column that holds it)."""
    path = link_path(child_name, parent_name)
    joined, state, missing = _joined(child, parents, path), F.lit("linked"), F.lit(None).cast("string")
    for at in reversed(range(len(path))):
        key, met = F.col(f"_key{at}"), F.col(f"_met{at}").isNotNull()
        state = F.when(key.isNull(), "no_key").when(~met, "orphaned").otherwise(state)
        missing = F.when(met, missing).when(key.isNotNull(), F.concat(F.lit(f"{path[at][2]}="), key))
    kept = [name for name in joined.columns if not name.startswith(("_key", "_met"))]
    return joined.select(*kept, state.alias("link_state"), missing.alias("missing_key"))


def indicator_lineage(indicators: DataFrame, campaigns: DataFrame, actors: DataFrame) -> DataFrame:
    """Indicators denormalized along indicator to campaign to actor."""
    ind = indicators.select("indicator_id", "indicator_type", "indicator_value", "campaign_id")
    parents = {"campaigns": campaigns.select("campaign_id", "campaign_name", "severity", "actor_id"),
               "threat_actors": actors.select("actor_id", "actor_name")}
    return join_related(ind, parents, "indicators", "threat_actors").select(
        "indicator_id", "indicator_type", "indicator_value", "campaign_id", "campaign_name", "severity", "actor_id", "actor_name")


def action_type_counts(actions: DataFrame) -> DataFrame:
    return (actions.groupBy("action_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("action_type").asc_nulls_first()))


def severe_active_campaigns(campaigns: DataFrame, by: str = "target_sector") -> DataFrame:
    """Per group: active high or critical campaigns (zeros kept) and all campaigns."""
    severe = (F.col("status") == "active") & F.col("severity").isin("high", "critical")
    return campaigns.groupBy(by).agg(
        F.sum(F.when(severe, 1).otherwise(0)).cast("long").alias("severe_active"),
        F.count(F.lit(1)).alias("total"))


def campaign_exposure(campaigns: DataFrame, indicators: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per campaign: exposed incidents, distinct accounts and latest time.

    Incidents are first reduced per (value, account): incident count, latest time and
    incident ids never leave that map-side aggregate except as counts. Each incident
    carries one value, so a campaign's incident count is the sum over its values;
    accounts are de-duplicated over the much smaller (campaign, account) pairs.
    """
    values = (indicators.where(F.col("campaign_id").isNotNull())
              .select("campaign_id", "indicator_value").distinct())
    inc = incidents.where(F.col("indicator_value").isNotNull())
    per_value = (inc.groupBy("indicator_value")
                 .agg(F.countDistinct("incident_id").alias("n_inc"), F.max("created_at").alias("last")))
    per_value_acct = (inc.where(F.col("account_id").isNotNull())
                      .select("indicator_value", "account_id").distinct())
    inc_side = (values.join(per_value, "indicator_value", "inner")
                .groupBy("campaign_id")
                .agg(F.sum("n_inc").cast("long").alias("n_incidents"), F.max("last").alias("last_seen")))
    acct_side = (values.join(per_value_acct, "indicator_value", "inner")
                 .groupBy("campaign_id").agg(F.countDistinct("account_id").alias("n_accounts")))
    return (campaigns.select("campaign_id", "campaign_name", "severity")
            .join(inc_side, "campaign_id", "left")
            .join(acct_side, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "severity",
                    F.coalesce("n_incidents", F.lit(0)).cast("long").alias("n_incidents"),
                    F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
                    "last_seen"))


def shared_infrastructure_campaigns(indicators: DataFrame) -> DataFrame:
    """Pairs of campaigns (a < b) sharing indicator values, with the shared count.

    Values are first grouped by the set of campaigns holding them, and pairs are
    expanded once per distinct campaign set with that set's value count as a weight.
    A value held by many campaigns therefore costs one set, not one pair list per
    copy, and the set size is bounded by the campaign table.
    """
    sets = (indicators.where(F.col("campaign_id").isNotNull() & F.col("indicator_value").isNotNull())
            .groupBy("indicator_value")
            .agg(F.array_sort(F.collect_set("campaign_id")).alias("camps"))
            .where(F.size("camps") >= 2)
            .groupBy("camps").agg(F.count(F.lit(1)).alias("w")))
    pos = sets.select("camps", "w", F.posexplode("camps").alias("i", "a"))
    pairs = pos.select("w", "a", F.explode(F.slice(F.col("camps"), F.col("i") + 2, F.size("camps"))).alias("b"))
    return pairs.groupBy(F.col("a").alias("campaign_a"), F.col("b").alias("campaign_b")).agg(
        F.sum("w").cast("long").alias("shared"))


def indicator_sightings(indicators: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per known indicator value seen on incidents: incidents, accounts, first and last
    time there, and the campaigns holding the value."""
    inc = (incidents.where(F.col("indicator_value").isNotNull())
           .groupBy("indicator_value")
           .agg(F.countDistinct("incident_id").alias("n_incidents"),
                F.countDistinct("account_id").alias("n_accounts"),
                F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")))
    known = indicators.groupBy("indicator_value").agg(F.countDistinct("campaign_id").alias("n_campaigns"))
    return (known.join(inc, "indicator_value", "inner")
            .select("indicator_value", "n_incidents", "n_accounts", "first_seen", "last_seen", "n_campaigns"))


def dedupe_incidents(incidents: DataFrame) -> DataFrame:
    """One row per incident id with the number of copies delivered."""
    cols = [c for c in incidents.columns if c != "incident_id"]
    return incidents.groupBy("incident_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def analyst_workload(investigations: DataFrame) -> DataFrame:
    hours = (F.unix_micros(F.col("closed_at")) - F.unix_micros(F.col("opened_at"))) / F.lit(3600.0 * 1e6)
    return investigations.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(F.col("closed_at").isNull(), 1)).alias("n_open"),
        F.avg(F.when(F.col("closed_at").isNotNull(), hours)).alias("mean_hours_to_close"),
        F.count(F.when(F.col("severity").isin("high", "critical"), 1)).alias("n_severe"))
