"""What the runbook's rules cover: the worth of each rule, and new rules for what none covers.

Triage depends on an incident's set of symptoms alone, and a closed vocabulary of 13 has at
most 8,191 sets. Incidents and investigations are therefore counted by set first; the rest
works on these counts, whose number does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.expressions import sorted_distinct, tokens_present
from threatlens.operators import runbook, triage
from threatlens.session import ensure_checkpoint_dir
from threatlens.vocab import SYMPTOMS

FIRST_LOOKUPS = ["enrich_indicator", "get_account_risk"]


def most_frequent(value: str, n: str) -> Column:
    """The non-null ``value`` with the highest ``n``, ties to the lowest value."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-F.col(n), F.col(value))))


def rule_impact(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Per playbook rule, what would happen to the new incidents it gets if it were left out.

    Without its best rule, an incident goes to the second best for its symptoms, or stays
    uncovered. A match is right if the rule's play is the one expected for the incident's label.
    """
    spark = incidents.sparkSession
    ensure_checkpoint_dir(spark)
    groups = (incidents.where(F.col("status") == "new")
              .select("incident_id", F.array_sort(triage.narrative_symptoms()).alias("symptoms"), "scenario_label").distinct()
              .groupBy("symptoms", "scenario_label").agg(F.count("*").alias("n")).checkpoint())
    ranked = Window.partitionBy("symptoms").orderBy(F.col("score").desc(), "rule_id")
    best = (triage.rule_scores(groups.select("symptoms").distinct(), rules)
            .withColumns({"place": F.row_number().over(ranked), "next_rule": F.lead("rule_id").over(ranked)})
            .where("place = 1").select("symptoms", "rule_id", "next_rule"))
    expected = triage.expected_plays(spark)
    plays = rules.join(expected, F.col("scenario_hint") == F.col("scenario_label")).select("rule_id", F.col("expected_play").alias("play"))
    right = lambda play: F.coalesce(F.sum(F.when(F.col(play) == F.col("expected_play"), F.col("n"))), F.lit(0))
    moves = (groups.join(best, "symptoms").join(expected, "scenario_label", "left").join(plays, "rule_id", "left")
             .join(plays.toDF("next_rule", "next_play"), "next_rule", "left")
             .groupBy("rule_id", "next_rule")
             .agg(F.sum("n").alias("n"), right("play").alias("correct"), right("next_play").alias("correct_without")))
    rerouted = F.sum(F.when(F.col("next_rule").isNotNull(), F.col("n")).otherwise(0))
    totals = moves.groupBy("rule_id").agg(
        F.sum("n").alias("matched"), F.sum("correct").alias("correct"), rerouted.alias("rerouted"),
        (F.sum("n") - rerouted).alias("uncovered"), F.sum("correct_without").alias("correct_without"),
        most_frequent("next_rule", "n").alias("next_rule"))
    return rules.select("rule_id").join(totals, "rule_id", "left").na.fill(0)


def uncovered_symptoms(incidents: DataFrame, approved: DataFrame) -> DataFrame:
    """(symptoms, n): the open incidents that show symptoms, but none of an approved rule, by
    their sorted set of symptoms."""
    sets = (incidents.where(F.col("status").isin("new", "uncovered"))
            .select("incident_id", F.array_sort(triage.narrative_symptoms()).alias("symptoms")).distinct()
            .where(F.size("symptoms") > 0).groupBy("symptoms").agg(F.count("*").alias("n")))
    known = triage.rule_symptoms(approved).select(F.explode("symptoms").alias("symptom")).distinct()
    covered = (sets.select("symptoms", F.explode("symptoms").alias("symptom"))
               .join(known, "symptom", "left_semi").select("symptoms").distinct())
    return sets.join(covered, "symptoms", "left_anti")


def cover(counts: dict[tuple[str, ...], int]) -> list[tuple[int, list[str], int, int, int]]:
    """Picks sets of symptoms until every set shares one with a picked set.

    Each round takes the most frequent set that is left, ties to the lowest comma-joined one.
    Returns (round, symptoms, support, covered, remaining), so at most one row per symptom.
    """
    rounds, left = [], dict(counts)
    while left:
        chosen = min(left, key=lambda symptoms: (-left[symptoms], ",".join(symptoms)))
        rest = {symptoms: n for symptoms, n in left.items() if not set(symptoms) & set(chosen)}
        remaining = sum(rest.values())
        rounds.append((len(rounds) + 1, list(chosen), left[chosen], sum(left.values()) - remaining, remaining))
        left = rest
    return rounds


def grow_runbook(incidents: DataFrame, investigations: DataFrame, approved: DataFrame) -> DataFrame:
    """New rules for the open incidents that no approved rule covers, one row per round.

    Besides the columns of :func:`cover`, ``evidence_count`` is the number of investigations that
    show all of the rule's symptoms, ``recommended_play`` the containment action that most of
    them name first (NULL if none names one), and ``with_play`` how many do.
    """
    spark = incidents.sparkSession
    counts = {tuple(row.symptoms): row.n for row in uncovered_symptoms(incidents, approved).collect()}  # 8,191 rows at most
    rounds = spark.createDataFrame(cover(counts), "round int, symptoms array<string>, support long, covered long, remaining long")
    text = runbook.notes_text(investigations)
    studied = (investigations.select(sorted_distinct(tokens_present(text, SYMPTOMS)).alias("symptoms"),
                                     F.get(runbook.response_plays(text), F.lit(0)).alias("play"))
               .groupBy("symptoms", "play").agg(F.count("*").alias("n")))
    wanted = rounds.select("round", F.size("symptoms").alias("wanted"), F.explode("symptoms").alias("symptom"))
    evidence = (studied.withColumn("symptom", F.explode("symptoms")).join(wanted, "symptom")
                .groupBy("round", "wanted", "symptoms", "play").agg(F.count("*").alias("shared"), F.first("n").alias("n"))
                .where("shared = wanted").groupBy("round", "play").agg(F.sum("n").alias("n"))
                .groupBy("round").agg(F.sum("n").alias("evidence_count"), most_frequent("play", "n").alias("recommended_play"),
                                      F.max(F.when(F.col("play").isNotNull(), F.col("n"))).alias("with_play")))
    return rounds.join(evidence, "round", "left").na.fill(0, ["evidence_count", "with_play"])


def as_proposals(grown: DataFrame, first_number: int, created_at: Column) -> DataFrame:
    """The rows of :func:`grow_runbook` as proposed rules, numbered from ``first_number``. A rule
    without a play has no plan yet: its reviewer has to write one."""
    steps = F.array(*map(F.lit, FIRST_LOOKUPS))
    rationale = F.format_string("%d open incidents show these symptoms and no approved rule covers them.", "covered")
    plan = runbook.plan_json(steps, F.col("recommended_play"), rationale)
    return runbook.proposed_rules(grown.select(
        F.format_string("RB-%03d", F.col("round") + first_number - 1).alias("rule_id"),
        F.initcap(F.regexp_replace(F.array_join("symptoms", ", "), "_", " ")).alias("name"), F.lit("").alias("scenario_hint"),
        F.array_join("symptoms", ",").alias("symptom_pattern"), F.when(F.col("recommended_play").isNotNull(), plan).alias("action_plan"),
        rationale.alias("rationale"), F.col("evidence_count").cast("int").alias("evidence_count"),
        F.coalesce(F.try_divide("with_play", "evidence_count"), F.lit(0.0)).alias("confidence")), created_at)
