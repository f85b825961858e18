"""Triage evidence, stored once for each tool and lookup key.

Recommendations name the keys that their plan looks up and hold no evidence themselves, so
what is stored grows with the lookups' results and not with the incidents that share a hot
indicator. Each run looks up only the keys that no earlier run has. A JSON view of an
incident's evidence can be built for those who want it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.sequence import dense_sequence
from threatlens.operators.tools import ToolTables, call_tool
from threatlens.operators.triage import planned_tools
from threatlens.session import ensure_checkpoint_dir, run_together
from threatlens.sources.sinks import append_run, exists, table_dir
from threatlens.vocab import TOOLS

DETAILS = {"account_id": "string", "campaign_id": "string", "family": "string", "risk_band": "string", "hits": "long"}

#: The tool whose answer for one key grows with the incidents that share this key.
WIDE_TOOL = "blast_radius"
#: An answer with more rows than LONG is copied to SHARES tasks, which divide its incidents.
LONG, SHARES = 1000, 32


def tool_order(tool: str) -> list[Column]:
    """How a tool orders the rows of one key, as two columns to sort by: the accounts with most
    hits first, the newest action first. The other tools have one row for a key."""
    if tool == "blast_radius":
        return [-F.col("hits"), F.concat(F.when(F.col("account_id").isNull(), "1").otherwise("0"), F.coalesce("account_id", F.lit("")))]
    if tool == "get_account_actions":
        return [-F.unix_micros("taken_at"), F.col("action_id")]
    return [F.lit(0).cast("long"), F.lit("")]


def answer_text(call: Column) -> Column:
    """What a call gave, as a JSON list: its rows, or the error that an unknown tool gives."""
    error = F.to_json(F.array(F.create_map(F.lit("error"), F.concat(F.lit("unknown tool "), call["tool"]))))
    return F.when(call["tool"].isin(*TOOLS), F.coalesce(call["answer"], F.lit("[]"))).otherwise(error)


def json_object(answers: Column) -> Column:
    """Answers as a JSON object keyed by tool."""
    return F.concat(F.lit("{"), F.array_join(F.transform(answers, lambda call: F.concat(F.lit('"'), call["tool"], F.lit('":'), answer_text(call))), ","), F.lit("}"))


def with_answers(rows: DataFrame, key: str, calls: str, found: DataFrame) -> DataFrame:
    """`rows`, one for each `key`, with `answers`: the tool and the answer of each of their `calls`
    (tool, lookup_key), in order. `found` has tool, lookup_key, n_rows and answer; a call that is
    not there has a NULL answer.

    Thousands of incidents can share an indicator that touched thousands of accounts. That answer
    is joined last, so it is never sorted, shuffled or stored once for each incident.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    found = found.checkpoint()
    last_wide = F.array_max(F.transform(calls, lambda call, at: F.when(call["tool"] == WIDE_TOOL, at)))
    placed = rows.withColumn("_at", last_wide).withColumn("_key", F.get(calls, F.col("_at"))["lookup_key"])
    others = (placed.select(key, "_at", F.posexplode(calls).alias("at", "call")).where(~F.col("at").eqNullSafe(F.col("_at")))
              .select(key, "at", "call.tool", "call.lookup_key").join(found, ["tool", "lookup_key"], "left")
              .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "tool", "answer"))).alias("_others")))
    wide, is_long = found.where(F.col("tool") == WIDE_TOOL), F.col("n_rows") > LONG
    long_keys = wide.where(is_long).select(F.col("lookup_key").alias("_key"), F.lit(True).alias("_long"))
    copies = F.explode(F.when(is_long, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0))))
    share = F.when(F.col("_long") | F.col("_key").isNull(), F.pmod(F.hash(key), F.lit(SHARES))).otherwise(0)
    joined = (placed.join(others, key, "left").join(F.broadcast(long_keys), "_key", "left").withColumn("_share", share)
              .join(wide.select(F.col("lookup_key").alias("_key"), copies.alias("_share"), F.col("answer").alias("_wide")), ["_key", "_share"], "left"))

    def part(keep: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter("_others", lambda call: keep(call["at"])), lambda call: F.struct(call["tool"].alias("tool"), call["answer"].alias("answer")))

    own = F.array(F.struct(F.lit(WIDE_TOOL).alias("tool"), F.col("_wide").alias("answer")))
    none = F.filter(own, lambda _: F.lit(False))
    answers = (F.when(F.col("_at").isNull(), F.coalesce(part(lambda at: F.lit(True)), none))
               .otherwise(F.concat(F.coalesce(part(lambda at: at < F.col("_at")), none), own, F.coalesce(part(lambda at: at > F.col("_at")), none))))
    return joined.select(*rows.columns, answers.alias("answers"))


class EvidenceStore:
    """The lookups made so far under a folder: `evidence_keys`, and a table for each tool with
    its whole rows and the key that each answers. Every run has its own part of them, which a
    replay of the run replaces."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def keys(self) -> DataFrame:
        """(tool, lookup_key) of everything looked up."""
        return self._read("evidence_keys").select("tool", "lookup_key")

    def rows(self, tool: str) -> DataFrame:
        """The tool's rows, each with its `lookup_key`."""
        return self._read(f"evidence_{tool}").drop("run_id")

    def tools(self) -> list[str]:
        return [tool for tool in TOOLS if exists(self.spark, table_dir(self.target, f"evidence_{tool}"))]

    def add(self, steps: DataFrame, tables: ToolTables, run_id: str) -> None:
        """Looks up what the steps plan and no other run has looked up."""
        self.look_up(planned_tools(steps).select("tool", F.col("arg").alias("lookup_key")), tables, run_id)

    def look_up(self, calls: DataFrame, tables: ToolTables, run_id: str) -> None:
        """Looks up those (tool, lookup_key) that no other run has looked up; NULL keys have no rows."""
        wanted = calls.where(F.col("tool").isin(*TOOLS) & F.col("lookup_key").isNotNull()).select("tool", "lookup_key").distinct()
        if exists(self.spark, table_dir(self.target, "evidence_keys")):
            known = self._read("evidence_keys").where(F.col("run_id") != run_id)
            wanted = wanted.join(known, ["tool", "lookup_key"], "left_anti")
        new = self.spark.read.parquet(append_run(wanted, self.target, "evidence_keys", run_id))
        asked = {row.tool for row in new.select("tool").distinct().collect()}  # five tools at most

        def call(tool: str) -> None:
            found = call_tool(tool, new.where(F.col("tool") == tool).select("lookup_key"), tables)
            append_run(found.withColumnRenamed("key", "lookup_key"), self.target, f"evidence_{tool}", run_id)

        run_together([lambda tool=tool: call(tool) for tool in TOOLS if tool in asked])

    def counts(self) -> DataFrame:
        """(tool, lookup_key, n_rows) of the keys that have rows."""
        counts = self.spark.createDataFrame([], "tool string, lookup_key string, n_rows long")
        for tool in self.tools():
            counts = counts.unionByName(self.rows(tool).groupBy(F.lit(tool).alias("tool"), "lookup_key").agg(F.count("*").alias("n_rows")))
        return counts

    def numbered(self) -> DataFrame:
        """A row for each stored row: tool, lookup_key, found, row_no (from 0 for each key, in the
        tool's order) and the columns of `DETAILS`, NULL where the tool has no such column. A key
        without rows has one row, with found false."""
        found = None
        for tool in self.tools():
            rows = self.rows(tool)
            first, second = tool_order(tool)
            part = rows.select(F.lit(tool).alias("tool"), "lookup_key", first.alias("first"), second.alias("second"), *(
                (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in DETAILS.items()))
            found = part if found is None else found.unionByName(part)
        if found is None:
            nothing = [F.lit(None).cast(kind).alias(name) for name, kind in {"row_no": "long", **DETAILS}.items()]
            return self.keys().select("tool", "lookup_key", F.lit(False).alias("found"), *nothing)
        # One key can have rows for a large share of all accounts, so they are not sorted in one task.
        placed = dense_sequence(found, ["tool", "lookup_key", "first", "second"], start=0, col="place")
        start = placed.groupBy("tool", "lookup_key").agg(F.min("place").alias("start"))
        rows = placed.join(start, ["tool", "lookup_key"]).withColumn("row_no", F.col("place") - F.col("start"))
        return (self.keys().join(rows, ["tool", "lookup_key"], "left")
                .select("tool", "lookup_key", F.col("row_no").isNotNull().alias("found"), "row_no", *DETAILS))

    def lists(self, order: Callable[[str], list[Column]] = tool_order) -> DataFrame:
        """(tool, lookup_key, n_rows, answer): the rows of each key that has any, as a JSON list
        in the tool's order."""
        lists = self.spark.createDataFrame([], "tool string, lookup_key string, n_rows long, answer string")
        for tool in self.tools():
            rows = self.rows(tool)
            row = F.to_json(F.struct(*(name for name in rows.columns if name != "lookup_key")), {"ignoreNullFields": "false"})
            by = [column.alias(f"by{at}") for at, column in enumerate(order(tool))]
            entries = F.array_sort(F.collect_list(F.struct(*by, row.alias("row"))))
            lists = lists.unionByName(rows.groupBy("lookup_key").agg(entries.alias("rows")).select(
                F.lit(tool).alias("tool"), "lookup_key", F.size("rows").cast("long").alias("n_rows"),
                F.concat(F.lit("["), F.array_join("rows.row", ","), F.lit("]")).alias("answer")))
        return lists

    def with_json(self, recommendations: DataFrame) -> DataFrame:
        """`recommendations` with `evidence`: a JSON object that holds, for each tool of the plan,
        its rows for the incident in the tool's order ([] if it found none)."""
        return (with_answers(recommendations, "recommendation_id", "evidence_keys", self.lists())
                .select(*recommendations.columns, json_object(F.col("answers")).alias("evidence")))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_dir(self.target, name))
