"""Jobs that ask a language model, and keep its replies as they came.

A reply is stored before anything is read from it, so a bad one can be traced, costs only its
own row, and is never paid for twice: a later run asks only about rows without a reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.expressions import model_json_text
from threatlens.operators import models, runbook
from threatlens.session import ensure_checkpoint_dir
from threatlens.sources.sinks import append_run, exists, replace_runbook, save_table, table_dir
from threatlens.vocab import PLAYBOOK

FEATURE_COLUMNS = ["investigation_id", "related_account_id", "title", "severity", "symptoms", "investigative_steps",
                   "containment_actions", "outcome", "raw_extract", "parsed"]
RULE_PROMPT = ("Write one triage rule for the scenario below from all its mined evidence: a JSON object with name, "
               "rationale and action_plan, a list of steps {action, args} that ends in recommend_action.\n")


def stored_replies(rows: DataFrame, key: str, prompt: Column, model: models.Model, target: str, run_id: str) -> DataFrame:
    """(``key``, reply) for all ``rows``: from ``model_replies`` under ``target`` where an earlier
    run has asked, else from the model. A replay of the run replaces its own replies."""
    spark, path = rows.sparkSession, table_dir(target, "model_replies")
    asked = rows.withColumn("_prompt", prompt)
    if exists(spark, path):
        asked = asked.join(spark.read.parquet(path).where(F.col("run_id") != run_id), key, "left_anti")
    append_run(models.model_column(asked, F.col("_prompt"), model, "reply", keep=[key]), target, "model_replies", run_id)
    return spark.read.parquet(path).select(key, "reply")


def features_of_replies(replied: DataFrame) -> DataFrame:
    """Investigations with ``raw_extract`` (a model's reply), and the features read from it: all
    NULL, and ``parsed`` false, if it holds no JSON object."""
    text = model_json_text(F.col("raw_extract"))
    read = F.from_json(text, models.FEATURE_SCHEMA)
    return replied.select(*FEATURE_COLUMNS[:4], *(read[name].alias(name) for name in models.FEATURE_SCHEMA.names),
                          "raw_extract", text.isNotNull().alias("parsed"))


def extract_features_with_model(investigations: DataFrame, model: models.Model, target: str, run_id: str = "run-1") -> DataFrame:
    """Ask the model once per investigation and write ``incident_features``, replies included."""
    prompt = F.concat(F.lit(models.FEATURE_PROMPT), runbook.notes_text(investigations))
    replies = stored_replies(investigations, "investigation_id", prompt, model, target, run_id)
    replied = investigations.join(replies.withColumnRenamed("reply", "raw_extract"), "investigation_id", "left")
    return investigations.sparkSession.read.parquet(save_table(features_of_replies(replied), target, "incident_features"))


def build_runbook_with_model(features: DataFrame, model: models.Model, target: str, created_at: Column | None = None) -> DataFrame:
    """Have the model write one rule per scenario from all its evidence; replace the runbook with
    the valid ones, as proposed, and report the others in ``dropped_rules`` with their problems.

    The model gets the summed support of every symptom and containment action of its scenario,
    not a selection of patterns. Returns a row per scenario: its evidence, the reply as it came,
    and whether a valid plan came out, with its actions and play. Raises
    :class:`~threatlens.operators.runbook.NoRulesError` if none did.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    evidence = runbook.scenario_evidence(runbook.pattern_support(features))
    prompt = F.concat(F.lit(RULE_PROMPT), F.to_json(F.struct("scenario_hint", "evidence_count", "symptom_counts", "containment_counts")))
    replied = models.model_column(evidence.repartition("scenario_hint"), prompt, model, "raw_reply", keep=evidence.columns).checkpoint()
    order = F.create_map(*(F.lit(x) for at, (name, *_) in enumerate(PLAYBOOK, 1) for x in (name, at)))
    rule = F.try_parse_json(model_json_text(F.col("raw_reply")))
    position = F.element_at(order, F.col("scenario_hint"))
    common = F.map_filter("symptom_counts", lambda _, n: n * 2 >= F.col("evidence_count"))
    candidates = replied.select(
        position.alias("position"), F.format_string("RB-%03d", position).alias("rule_id"), "scenario_hint",
        *(F.try_variant_get(rule, f"$.{name}", "string").alias(name) for name in ("name", "rationale")),
        F.array_join(F.array_sort(F.map_keys(common)), ",").alias("symptom_pattern"), "evidence_count",
        F.to_json(F.try_variant_get(rule, "$.action_plan", "variant")).alias("action_plan"))
    kept, dropped = runbook.accept_rules(candidates.checkpoint())
    names = candidates.select("rule_id", "scenario_hint")
    save_table(dropped.join(names, "rule_id"), target, "dropped_rules")
    replace_runbook(runbook.proposed_rules(kept, created_at if created_at is not None else F.current_timestamp()), target)
    plan = runbook.repair_plan(F.col("action_plan"))
    decision = F.element_at(F.filter(plan, lambda step: step["action"] == "recommend_action"), -1)
    plans = (spark.read.parquet(table_dir(target, "runbook_rules"))
             .select("scenario_hint", F.transform(plan, lambda step: step["action"]).alias("plan_actions"),
                     F.try_variant_get(decision["args"]["play"], "$", "string").alias("play")))
    return (replied.join(plans, "scenario_hint", "left")
            .select(*evidence.columns, "raw_reply", F.col("plan_actions").isNotNull().alias("accepted"), "plan_actions", "play"))
