"""Runbook jobs: mine the investigation history into proposed rules and review them.

``build_runbook_tables`` is the job a team schedules: features are written once (so
the notes are scanned once), patterns are grouped from the written features, and the
accepted rules replace the runbook table. The query functions below run it into a
fresh folder of the workspace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlens.functions.expressions import model_json_text
from threatlens.operators import models, runbook
from threatlens.session import ensure_checkpoint_dir, run_folder
from threatlens.sources.sinks import replace_runbook, save_table, table_dir
from threatlens.sources.tables import read_table
from threatlens.vocab import PLAYS, SYMPTOMS, TOOLS

REVIEWER = "analyst-x"
REVIEWED_AT = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def build_runbook_tables(investigations: DataFrame, target: str, created_at: Column | None = None,
                         features: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write ``incident_features`` and replace ``runbook_rules`` under ``target``.

    Returns the written tables read back, plus the rules dropped by validation. Raises
    :class:`~threatlens.operators.runbook.NoRulesError` if no rule survives.
    """
    spark = investigations.sparkSession
    feats = features if features is not None else runbook.extract_features(investigations)
    save_table(feats, target, "incident_features")
    feats = spark.read.parquet(table_dir(target, "incident_features"))
    patterns = runbook.pattern_support(feats)
    candidates = runbook.synthesize_rules(patterns)
    # At most one candidate per playbook scenario: number them on one partition and
    # pin the result, since acceptance reads it several times.
    ensure_checkpoint_dir(spark)
    ranked = (candidates.withColumn("position", F.row_number().over(Window.orderBy("scenario_idx")))
              .drop("rule_id").checkpoint())
    kept, dropped = runbook.accept_rules(ranked)
    rules = runbook.proposed_rules(kept, created_at if created_at is not None else F.current_timestamp())
    replace_runbook(rules, target)
    return {"incident_features": feats,
            "runbook_rules": spark.read.parquet(table_dir(target, "runbook_rules")),
            "dropped": dropped}


def _runbook(spark: SparkSession, tables_dir: str) -> tuple[str, dict[str, DataFrame]]:
    target = run_folder(spark, "runbook")
    return target, build_runbook_tables(read_table(spark, tables_dir, "investigations"), target)


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-vocabulary features of every investigation, written as incident_features."""
    target = run_folder(spark, "features")
    feats = runbook.extract_features(read_table(spark, tables_dir, "investigations"))
    save_table(feats, target, "incident_features")
    return spark.read.parquet(table_dir(target, "incident_features"))


def pattern_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigations grouped by symptom set and containment set."""
    return runbook.pattern_support(runbook.extract_features(read_table(spark, tables_dir, "investigations")))


def synthesize_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate rule per playbook scenario, generalized from the mined patterns."""
    feats = runbook.extract_features(read_table(spark, tables_dir, "investigations"))
    return runbook.synthesize_rules(runbook.pattern_support(feats)).select(
        "scenario_hint", "name", "symptom_pattern", "plan_actions", "play", "rationale", "evidence_count",
        "confidence")


RULE_COLUMNS = ["rule_id", "name", "scenario_hint", "symptom_pattern", "action_plan", "rationale", "evidence_count",
                "confidence", "status", "created_by", "reviewed_by", "reviewed_at"]


def build_runbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine the notes and write one proposed rule per playbook scenario."""
    _, out = _runbook(spark, tables_dir)
    return out["runbook_rules"].select(*RULE_COLUMNS)


def review_decisions(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Reviewer decisions used by the review job: reject the rule with the highest id
    and approve all other proposed rules, by one reviewer at one time."""
    top = rules.agg(F.max("rule_id").alias("rule_id"))
    reject = top.select("rule_id", F.lit("rejected").alias("status"), F.lit(REVIEWER).alias("reviewed_by"),
                        F.lit(REVIEWED_AT).cast("timestamp").alias("reviewed_at"))
    approve_all = spark.createDataFrame([(runbook.APPROVE_ALL_PROPOSED, "approved", REVIEWER, REVIEWED_AT)],
                                        "rule_id STRING, status STRING, reviewed_by STRING, reviewed_at TIMESTAMP")
    return reject.unionByName(approve_all)


def approve_all(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Every proposed rule approved by the reviewer (the rule table is small and is
    pinned, because triage reads it several times)."""
    decisions = spark.createDataFrame([(runbook.APPROVE_ALL_PROPOSED, "approved", REVIEWER, REVIEWED_AT)],
                                      "rule_id STRING, status STRING, reviewed_by STRING, reviewed_at TIMESTAMP")
    ensure_checkpoint_dir(spark)
    return runbook.review_rules(rules, decisions).checkpoint()


def reviewed_runbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, out = _runbook(spark, tables_dir)
    rules = out["runbook_rules"]
    reviewed = runbook.review_rules(rules, review_decisions(spark, rules))
    snapshot = f"{target}/runbook_rules_reviewed"
    reviewed.write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def review_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the review decisions to freshly built rules; written as a new snapshot."""
    return reviewed_runbook(spark, tables_dir).select("rule_id", "status", "reviewed_by", "reviewed_at")


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly built rules awaiting review, most confident first."""
    _, out = _runbook(spark, tables_dir)
    return runbook.review_queue(out["runbook_rules"])


def list_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved rules after review, with plan size and last action."""
    return runbook.list_rules(reviewed_runbook(spark, tables_dir)).select(
        "rule_id", "scenario_hint", "status", "n_steps", "last_action")


# ---------------------------------------------------------------- model text

def parse_model_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON object in each conversation message, or NULL."""
    conv = read_table(spark, tables_dir, "conversations")
    return conv.select("conv_id", "turn", model_json_text(F.col("text")).alias("json"))


def parse_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play and rationale from each assistant reply."""
    from threatlens.operators.agent import parse_decision
    conv = read_table(spark, tables_dir, "conversations").where(F.col("role") == "assistant")
    play, rationale = parse_decision(F.col("text"))
    return conv.select("conv_id", "turn", play.alias("play"), rationale.alias("rationale"))


def extract_incident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation, the incident the user asks about in their last message."""
    from threatlens.operators.agent import extract_incident_ids as extract
    return extract(read_table(spark, tables_dir, "conversations"))


def model_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model call per investigation with the feature prompt, answered by the
    vocabulary stand-in model; returns the raw response text."""
    inv = read_table(spark, tables_dir, "investigations")
    prompt = F.concat(F.lit(models.FEATURE_PROMPT), runbook.notes_text(inv))
    return models.model_column(inv, prompt, models.VocabularyModel(), keep=["investigation_id"])


# ---------------------------------------------------------------- reference SQL

def _vocab_list(words: list[str]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


_NON_WORD = "[^A-Za-z0-9_]"
_NOTES = "coalesce(summary, '') || ' ' || coalesce(detailed_notes, '')"
_WS_CLASS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"


def _phrase_filter(vocab: list[str], text: str) -> str:
    return (f"list_sort(list_filter({_vocab_list(vocab)}, lambda t: regexp_matches({text}, "
            f"'(?i)(' || t || '|' || replace(t, '_', ' ') || ')')))")


EXTRACT_FEATURES_SQL = f"""WITH n AS (SELECT *, {_NOTES} AS txt FROM investigations)
SELECT investigation_id, related_account_id, title, severity,
  list_sort(list_filter({_vocab_list(SYMPTOMS)},
    lambda t: regexp_matches(txt, '(?i)(^|{_NON_WORD})' || t || '({_NON_WORD}|$)'))) AS symptoms,
  {_phrase_filter(TOOLS, 'txt')} AS investigative_steps,
  {_phrase_filter(PLAYS, "regexp_extract(txt, 'Response:([^.]*)', 1)")} AS containment_actions,
  CASE WHEN position('Outcome:' IN txt) > 0 THEN regexp_replace(regexp_extract(txt, 'Outcome:([^.]*)', 1),
    '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') END AS outcome
FROM n"""

PATTERN_SUPPORT_SQL = f"""WITH f AS ({EXTRACT_FEATURES_SQL})
SELECT array_to_string(symptoms, ',') AS symptom_key, array_to_string(containment_actions, ',') AS containment_key,
  count(*) AS support, coalesce(list_sort(list_distinct(list(outcome) FILTER (WHERE outcome IS NOT NULL))),
  CAST([] AS VARCHAR[])) AS outcomes
FROM f GROUP BY 1, 2"""

def _model_json_sql(where: str = "TRUE") -> str:
    fence = r"(?s)```[A-Za-z0-9_+\-]*(.*?)```"
    return f"""WITH b AS (SELECT conv_id, turn, CASE WHEN regexp_matches(text, '{fence}')
    THEN regexp_extract(text, '{fence}', 1) ELSE text END AS block FROM conversations WHERE {where}),
  c AS (SELECT conv_id, turn, regexp_extract(block, '(?s)(\\{{.*\\}})', 1) AS cand FROM b)
SELECT conv_id, turn, CASE WHEN cand <> '' AND json_valid(cand) AND json_type(cand) = 'OBJECT' THEN cand END AS json
FROM c"""


PARSE_MODEL_JSON_SQL = _model_json_sql()

PARSE_DECISIONS_SQL = f"""WITH j AS ({_model_json_sql("role = 'assistant'")})
SELECT conv_id, turn,
  CASE WHEN json_extract_string(json, '$.play') IN ({", ".join(f"'{p}'" for p in PLAYS)})
    THEN json_extract_string(json, '$.play') END AS play,
  coalesce(json_extract_string(json, '$.rationale'), '') AS rationale
FROM j"""

EXTRACT_INCIDENT_IDS_SQL = f"""WITH u AS (SELECT conv_id, text, row_number() OVER (PARTITION BY conv_id
  ORDER BY turn DESC, text DESC NULLS LAST) AS rn FROM conversations WHERE role = 'user')
SELECT conv_id, CASE WHEN regexp_extract(coalesce(text, ''), 'INC-[0-9]+', 0) <> ''
  THEN regexp_extract(coalesce(text, ''), 'INC-[0-9]+', 0)
  ELSE coalesce(regexp_replace(text, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'), '') END AS incident_ref
FROM u WHERE rn = 1"""
