"""Triage: match incidents to approved rules, resolve plans, gather evidence, recommend.

The number of Spark jobs is constant in the number of incidents: every step is a
join or aggregation over the whole batch, for any number of rules.

Recommendations name the lookups of their plan; :mod:`threatlens.operators.evidence`
keeps what these find, once for each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.expressions import tokens_present, utc_day
from threatlens.operators.runbook import NoRulesError, repair_plan
from threatlens.operators.tools import ToolTables, call_tool
from threatlens.session import ensure_checkpoint_dir
from threatlens.sources.sinks import save_table
from threatlens.vocab import EXPECTED_PLAY, PLAYBOOK, SYMPTOMS, TOOLS

NO_MATCH = "NONE"
INCIDENT_FIELDS = ["incident_id", "created_at", "narrative", "indicator_value", "indicator_type", "account_id",
                   "status"]


def next_incident_batch(incidents: DataFrame, k: int | None = 40) -> DataFrame:
    """Oldest ``k`` new incidents by (created_at, incident_id), each id once, without the
    hidden label; ``k=None`` takes all."""
    batch = incidents.where(F.col("status") == "new").select(*INCIDENT_FIELDS).distinct()
    if k is None:
        return batch
    return batch.orderBy("created_at", "incident_id").limit(k)


def narrative_symptoms(col: str = "narrative") -> Column:
    return tokens_present(F.col(col), SYMPTOMS)


def rule_symptoms(rules: DataFrame) -> DataFrame:
    """(rule_id, symptoms) for rules: the playbook symptom set of the rule's scenario,
    else its comma-separated symptom pattern."""
    book = {name: syms for name, syms, _, _ in PLAYBOOK}
    mapping = F.create_map(*[x for name, syms in book.items() for x in (F.lit(name), F.array(*map(F.lit, syms)))])
    from_pattern = F.filter(F.split(F.coalesce(F.col("symptom_pattern"), F.lit("")), ","), lambda s: s != "")
    return rules.select("rule_id", F.coalesce(F.try_element_at(mapping, F.col("scenario_hint")), from_pattern)
                        .alias("symptoms"))


def rule_scores(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(symptoms, rule_id, score) for each distinct set of symptoms and each rule that shares one
    with it; the score is their Jaccard similarity."""
    wanted = rule_symptoms(rules).select("rule_id", F.array_distinct("symptoms").alias("wanted"))
    shared = (sets.withColumn("symptom", F.explode("symptoms"))
              .join(wanted.withColumn("symptom", F.explode("wanted")), "symptom")
              .groupBy("symptoms", "rule_id", F.size("wanted").alias("n_wanted")).agg(F.count("*").alias("n_shared")))
    score = F.col("n_shared") / (F.size("symptoms") + F.col("n_wanted") - F.col("n_shared"))
    return shared.select("symptoms", "rule_id", score.cast("double").alias("score"))


def match_incidents(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """Best rule per incident by Jaccard similarity of narrative symptoms and rule
    symptoms; ties to the lowest rule id; ``NONE`` with score 0 when nothing overlaps.
    Only the narrative is read, never the hidden label. ``batch`` holds each incident once.

    Incidents with the same symptoms get the same rule, and a closed vocabulary has few
    sets of symptoms, so the rules are matched to the distinct sets.
    """
    incidents = batch.select("incident_id", narrative_symptoms().alias("symptoms"))
    best = (rule_scores(incidents.select("symptoms").distinct(), rules).groupBy("symptoms")
            .agg(F.min_by(F.struct("rule_id", "score"), F.struct(-F.col("score"), "rule_id")).alias("best")))
    # At most 2 ** len(SYMPTOMS) sets, a few thousand rows, so they can go to where the incidents are.
    return (incidents.join(F.broadcast(best), "symptoms", "left")
            .select("incident_id", F.coalesce("best.rule_id", F.lit(NO_MATCH)).alias("matched_rule_id"),
                    F.coalesce("best.score", F.lit(0.0)).alias("score")))


def rule_steps(rules: DataFrame) -> DataFrame:
    """(rule_id, step, action, args, when) from each rule's repaired plan. Repair drops
    unknown actions, so steps are numbered from 0 over the known ones, in plan order."""
    plan = repair_plan(F.col("action_plan"))
    exploded = rules.select("rule_id", F.posexplode(plan).alias("step", "s"))
    args = F.transform_values("s.args", lambda k, v: F.try_variant_get(v, "$", "string"))
    return exploded.select("rule_id", F.col("step").cast("int").alias("step"), F.col("s.action").alias("action"),
                           args.alias("args"), F.col("s.when").alias("when"))


def resolve_args(args: Column, incident: Column) -> Column:
    """``$incident.x`` reads field x of the incident map, other ``$`` references are
    NULL, literals pass through."""
    return F.transform_values(args, lambda k, v: F.when(v.startswith("$incident."),
                                                        F.try_element_at(incident, F.substr(v, F.lit(11))))
                              .when(v.startswith("$"), F.lit(None).cast("string"))
                              .otherwise(v))


def resolve_steps(matches: DataFrame, batch: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (matched incident, plan step) with arguments resolved."""
    steps = rule_steps(rules)
    fields = batch.select("incident_id", F.create_map(
        F.lit("indicator_value"), F.col("indicator_value"), F.lit("account_id"), F.col("account_id"),
        F.lit("indicator_type"), F.col("indicator_type"), F.lit("incident_id"), F.col("incident_id"))
        .alias("incident"))
    matched = matches.where(F.col("matched_rule_id") != NO_MATCH).select("incident_id", "matched_rule_id")
    return (matched.join(fields, "incident_id")
            .join(steps, F.col("matched_rule_id") == steps.rule_id)
            .select("incident_id", "matched_rule_id", "step", "action",
                    resolve_args(F.col("args"), F.col("incident")).alias("args"), "when"))


def tool_arg(args: Column, action: Column) -> Column:
    return F.when(action.isin("enrich_indicator", "pivot_indicator", "blast_radius"),
                  F.try_element_at(args, F.lit("indicator"))).otherwise(F.try_element_at(args, F.lit("account_id")))


def planned_tools(steps: DataFrame) -> DataFrame:
    """(incident_id, tool, step, arg): the last planned step of each tool per incident."""
    tool_steps = steps.where(F.col("action").isin(*TOOLS)).select(
        "incident_id", F.col("action").alias("tool"), "step", tool_arg(F.col("args"), F.col("action")).alias("arg"))
    w = Window.partitionBy("incident_id", "tool").orderBy(F.col("step").desc())
    return tool_steps.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def count_evidence(steps: DataFrame, t: ToolTables) -> DataFrame:
    """Per (incident, planned tool): its argument and how many rows the tool has for it."""
    ensure_checkpoint_dir(steps.sparkSession)
    planned = planned_tools(steps).checkpoint()
    counts = None
    for tool in TOOLS:
        keys = planned.where((F.col("tool") == tool) & F.col("arg").isNotNull()).select("arg")
        part = (call_tool(tool, keys, t).groupBy(F.col("key").alias("arg")).agg(F.count("*").alias("found"))
                .withColumn("tool", F.lit(tool)))
        counts = part if counts is None else counts.unionByName(part)
    return (planned.join(counts, ["tool", "arg"], "left")
            .select("incident_id", "tool", "step", "arg", F.coalesce("found", F.lit(0)).cast("long").alias("n_rows")))


def evidence_keys(steps: DataFrame) -> DataFrame:
    """Per incident, the (tool, lookup_key) pairs of its plan in order, once for each tool."""
    entry = F.struct("step", "tool", F.col("arg").alias("lookup_key"))
    return (planned_tools(steps).groupBy("incident_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
            .select("incident_id", F.transform("entries", lambda e: F.struct(e["tool"].alias("tool"), e["lookup_key"].alias("lookup_key")))
                    .alias("evidence_keys")))


def recommended_plays(steps: DataFrame) -> DataFrame:
    """(incident_id, matched_rule_id, recommended_play, rationale) of each incident whose last
    ``recommend_action`` has a play."""
    decisions = steps.where(F.col("action") == "recommend_action")
    w = Window.partitionBy("incident_id").orderBy(F.col("step").desc())
    return (decisions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("incident_id", "matched_rule_id",
                    F.try_element_at("args", F.lit("play")).alias("recommended_play"),
                    F.coalesce(F.try_element_at("args", F.lit("rationale")), F.lit("")).alias("rationale"))
            .where(F.col("recommended_play").isNotNull() & (F.col("recommended_play") != "")))


def recommend(steps: DataFrame, run_id: str, recommended_by: str, recommended_at: Column) -> DataFrame:
    """One recommendation per incident whose last ``recommend_action`` has a play.
    The id is a digest of run, incident and rule, so a replayed run gives the same ids.
    ``evidence_keys`` are the plan's lookups; nothing is executed."""
    rec_id = F.sha2(F.concat_ws("|", F.lit(run_id), F.col("incident_id"), F.col("matched_rule_id")), 256)
    none = F.array().cast("array<struct<tool:string,lookup_key:string>>")
    return (recommended_plays(steps).join(evidence_keys(steps), "incident_id", "left")
            .withColumn("evidence_keys", F.coalesce("evidence_keys", none))
            .select(rec_id.alias("recommendation_id"), "incident_id", "matched_rule_id", "recommended_play",
                    "rationale", "evidence_keys", F.array_sort("evidence_keys.tool").alias("evidence_tools"),
                    recommended_at.alias("recommended_at"), F.lit(recommended_by).alias("recommended_by")))


def advance_incidents(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Per distinct incident id: triaged if matched, uncovered if NONE, else unchanged."""
    stored = incidents.groupBy("incident_id").agg(F.first("status").alias("stored"))
    joined = stored.join(matches.select("incident_id", "matched_rule_id"), "incident_id", "left")
    return joined.select("incident_id", F.when(F.col("matched_rule_id").isNull(), F.col("stored"))
                         .when(F.col("matched_rule_id") == NO_MATCH, F.lit("uncovered"))
                         .otherwise(F.lit("triaged")).alias("status"))


def requeue_incidents(incidents: DataFrame) -> DataFrame:
    """Triaged and uncovered incidents back to new; everything else unchanged."""
    return incidents.withColumn("status", F.when(F.col("status").isin("triaged", "uncovered"), F.lit("new"))
                                .otherwise(F.col("status")))


def apply_status(incidents: DataFrame, statuses: DataFrame) -> DataFrame:
    """The queue with each incident's status replaced by its new one (copies kept)."""
    new = statuses.select("incident_id", F.col("status").alias("_new"))
    return (incidents.join(new, "incident_id", "left")
            .withColumn("status", F.coalesce("_new", "status")).drop("_new")
            .select(*incidents.columns))


def triage_audit(matches: DataFrame, steps: DataFrame, evidence: DataFrame) -> DataFrame:
    """Ordered trace per incident: the match decision (seq 0), then each step with its
    argument and evidence row count (NULL for the decision step)."""
    head = matches.select("incident_id", F.lit(0).alias("seq"), F.lit("match").alias("kind"),
                          F.col("matched_rule_id").alias("name"), F.lit(None).cast("string").alias("arg"),
                          F.lit(None).cast("long").alias("n_rows"))
    counts = evidence.select("incident_id", F.col("tool").alias("action"), "arg", "n_rows")
    arg = F.when(F.col("action") == "recommend_action", F.try_element_at("args", F.lit("play"))) \
        .otherwise(tool_arg(F.col("args"), F.col("action")))
    body = (steps.select("incident_id", "step", "action", arg.alias("arg"))
            .join(counts, ["incident_id", "action", "arg"], "left")
            .select("incident_id", (F.col("step") + 1).cast("int").alias("seq"), F.lit("step").alias("kind"),
                    F.col("action").alias("name"), "arg",
                    F.when(F.col("action") == "recommend_action", F.lit(None).cast("long"))
                    .otherwise(F.coalesce("n_rows", F.lit(0)).cast("long")).alias("n_rows")))
    return head.unionByName(body)


def combine_single_rows(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row results with disjoint columns into one row (a union of the rows,
    each padded with NULLs, then a global ``first`` per column), without a join."""
    fields = [f for p in parts for f in p.schema.fields]
    padded = [p.select(*[F.col(f.name) if f.name in p.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in fields]) for p in parts]
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])


def triage_run_summary(batch: DataFrame, matches: DataFrame, recs: DataFrame, k: int = 5) -> DataFrame:
    """Batch size, triaged and uncovered counts, recommendations written, and the first
    ``k`` triaged incidents by (created_at, incident_id). Every part is a global
    aggregate or a top-k, so only single rows and ``k`` ids meet at the end."""
    m = matches.join(batch.select("incident_id", "created_at"), "incident_id")
    triaged = F.col("matched_rule_id") != NO_MATCH
    counts = m.agg(F.count(F.lit(1)).alias("n_batch"), F.count_if(triaged).alias("n_triaged"),
                   F.count_if(~triaged).alias("n_uncovered"))
    top = (m.where(triaged).orderBy("created_at", "incident_id").limit(k)
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("created_at", "incident_id"))),
                            lambda s: s["incident_id"]).alias("first_triaged")))
    n_recs = recs.agg(F.count(F.lit(1)).alias("n_recommended"))
    return combine_single_rows([counts, n_recs, top]).select(
        "n_batch", "n_triaged", "n_uncovered", "n_recommended", "first_triaged")


def expected_plays(spark) -> DataFrame:
    return spark.createDataFrame(list(EXPECTED_PLAY.items()), "scenario_label STRING, expected_play STRING")


def scored_recommendations(recs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Recommendations with the incident's hidden label and whether the play is the
    label's expected play (evaluation only)."""
    labels = incidents.select("incident_id", "scenario_label").distinct()
    exp = F.broadcast(expected_plays(recs.sparkSession))
    return (recs.join(labels, "incident_id", "inner").join(exp, "scenario_label", "left")
            .withColumn("correct", F.coalesce(F.col("recommended_play") == F.col("expected_play"), F.lit(False))))


def accuracy_by_scenario(recs: DataFrame, incidents: DataFrame) -> DataFrame:
    s = scored_recommendations(recs, incidents)
    return (s.groupBy("scenario_label")
            .agg(F.count(F.lit(1)).alias("triaged"), F.count_if("correct").alias("correct"))
            .withColumn("pct", F.round(F.lit(100.0) * F.col("correct") / F.col("triaged"), 1)))


def accuracy_gate(recs: DataFrame, incidents: DataFrame, threshold: float = 80.0,
                  exclude_by: str = "triage-agent") -> DataFrame:
    """Overall accuracy (0 with no rows) and whether it clears ``threshold``."""
    s = scored_recommendations(recs.where(F.col("recommended_by") != exclude_by), incidents)
    agg = s.agg(F.count(F.lit(1)).alias("triaged"), F.count_if("correct").alias("correct"))
    pct = F.coalesce(F.round(F.try_divide(F.lit(100.0) * F.col("correct"), F.col("triaged")), 1), F.lit(0.0))
    return agg.select("triaged", "correct", pct.alias("pct"), (pct >= F.lit(threshold)).alias("passed"))


def rule_drift(incidents: DataFrame, rules: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per rule and UTC month: its share of the incidents, how often its play was the expected
    one, both against the month before, and whether the accuracy fell below `threshold`.
    `rules` are playbook rules; each has a row in every month with incidents."""
    spark = incidents.sparkSession
    known = incidents.where("created_at is not null").select(*INCIDENT_FIELDS, "scenario_label").distinct()
    month = F.trunc(utc_day(F.col("created_at")), "month")
    matched = (match_incidents(known, rules).where(F.col("matched_rule_id") != NO_MATCH)
               .join(known.select("incident_id", "scenario_label", month.alias("month")), "incident_id")
               .join(expected_plays(spark), "scenario_label", "left")
               .join(rules.select(F.col("rule_id").alias("matched_rule_id"), F.col("scenario_hint").alias("_scenario")), "matched_rule_id")
               .join(expected_plays(spark).toDF("_scenario", "play"), "_scenario")
               .groupBy(F.col("matched_rule_id").alias("rule_id"), "month")
               .agg(F.count("*").alias("matched"), F.count_if(F.col("play") == F.col("expected_play")).alias("correct")))
    every = F.explode(F.array(*(F.lit(row.rule_id) for row in rules.select("rule_id").collect())))
    months = known.groupBy(month.alias("month")).agg(F.count("*").alias("incidents")).withColumn("rule_id", every)
    own = Window.partitionBy("rule_id").orderBy("month")
    follows = F.lag("month").over(own) == F.add_months("month", -1)
    before = lambda name: F.when(follows, F.lag(name).over(own))
    return (months.join(matched, ["rule_id", "month"], "left").na.fill(0, ["matched", "correct"])
            .withColumn("match_share", F.col("matched") / F.col("incidents"))
            .withColumn("accuracy", F.try_divide("correct", "matched"))
            .withColumns({"share_change": F.col("match_share") - before("match_share"),
                          "accuracy_change": F.col("accuracy") - before("accuracy")})
            .select("rule_id", "month", "incidents", "matched", "match_share", "correct", "accuracy", "share_change", "accuracy_change",
                    F.coalesce((F.col("accuracy") < threshold) & (F.col("accuracy_change") < 0), F.lit(False)).alias("drifting")))


def latest_recommendation(recs: DataFrame) -> DataFrame:
    """Newest recommendation per incident (NULL times last, ties by highest id);
    evidence that is missing or not a JSON object reads as ``{}``, if there is such a column."""
    w = Window.partitionBy("incident_id").orderBy(F.col("recommended_at").desc_nulls_last(),
                                                  F.col("recommendation_id").desc())
    newest = recs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return readable_evidence(newest) if "evidence" in recs.columns else newest


def readable_evidence(recs: DataFrame) -> DataFrame:
    """Evidence that is missing or not a JSON object as ``{}``."""
    v = F.try_parse_json(F.col("evidence"))
    is_obj = F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))
    return recs.withColumn("evidence", F.when(is_obj, F.col("evidence")).otherwise(F.lit("{}")))


def triage_feed(recs: DataFrame, k: int = 100) -> DataFrame:
    return (recs.orderBy(F.col("recommended_at").desc_nulls_last(), F.col("incident_id").desc()).limit(k)
            .select("incident_id", "matched_rule_id", "recommended_play", "rationale", "recommended_by"))


def require_rules(rules: DataFrame) -> DataFrame:
    if rules.limit(1).count() == 0:
        raise NoRulesError("no approved rule; approve rules before triage")
    return rules


MATCH_PROMPT = ("Pick the runbook rule that best fits the incident narrative. Answer with a JSON object "
                "{\"rule_id\": ...}.\nRules:\n")


def listed_rules(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """(symptoms, listed): for each set of symptoms in ``batch``, the rules that share one with it.

    ``rules`` has rule_id, symptoms and any columns that a rule's entry is to hold. Incidents with
    the same symptoms share one list, which no incident has to carry.
    """
    sets = batch.select(F.array_sort(narrative_symptoms()).alias("symptoms")).distinct()
    entry = F.struct("rule_id", *(name for name in rules.columns if name != "rule_id"))
    wanted = rules.select("rule_id", entry.alias("rule"), F.explode(F.array_distinct("symptoms")).alias("symptom"))
    return (sets.withColumn("symptom", F.explode("symptoms")).join(wanted, "symptom")
            .select("symptoms", "rule_id", "rule").groupBy("symptoms", "rule_id").agg(F.any_value("rule").alias("rule"))
            .groupBy("symptoms").agg(F.array_sort(F.collect_list("rule")).alias("listed")))


def match_incidents_with_model(batch: DataFrame, rules: DataFrame, model, target: str) -> DataFrame:
    """Matching by a model, which reads the narrative and the rules that share a symptom with it.

    ``rules`` has rule_id and symptoms. The model is asked once per incident that has such rules,
    and its replies are written to ``match_replies`` under ``target``. Returns incident_id, listed
    (how many rules it was shown), the columns of the rule that it named, and matched_rule_id:
    ``NONE``, with NULL columns, if none was listed, the reply is unreadable or names another rule.
    """
    from threatlens.functions.expressions import json_field_text, model_json_text
    from threatlens.operators.models import model_column

    spark = batch.sparkSession
    catalogue = spark.read.parquet(save_table(listed_rules(batch, rules), target, "listed_rules"))
    incidents = batch.select("incident_id", "narrative", "indicator_type", F.array_sort(narrative_symptoms()).alias("symptoms"))
    lines = F.transform("listed", lambda rule: F.concat(F.lit("- "), rule["rule_id"], F.lit(": "), F.array_join(rule["symptoms"], ", ")))
    prompt = F.concat(F.lit(MATCH_PROMPT), F.array_join(lines, "\n"), F.lit("\nNarrative:\n"), F.col("narrative"))
    replies = model_column(incidents.join(catalogue, "symptoms"), prompt, model, "reply", keep=["incident_id"])
    replies = spark.read.parquet(save_table(replies, target, "match_replies"))
    named = replies.select("incident_id", json_field_text(model_json_text(F.col("reply")), "rule_id").alias("rule_id"))
    shown = catalogue.select(F.col("symptoms").alias("_set"), F.inline("listed")).withColumnRenamed("symptoms", "rule_symptoms")
    sizes = catalogue.select(F.col("symptoms").alias("_set"), F.size("listed").cast("long").alias("listed"))
    asked = incidents.select("incident_id", "symptoms").join(named, "incident_id", "left")
    return (asked.join(sizes, F.col("symptoms") == F.col("_set"), "left").drop("_set")
            .join(shown.withColumnRenamed("rule_id", "matched_rule_id"),
                  (F.col("symptoms") == F.col("_set")) & (F.col("rule_id") == F.col("matched_rule_id")), "left")
            .drop("_set", "rule_id", "symptoms", "rule_symptoms")
            .withColumns({"matched_rule_id": F.coalesce("matched_rule_id", F.lit(NO_MATCH)),
                          "listed": F.coalesce("listed", F.lit(0)).cast("long")}))
