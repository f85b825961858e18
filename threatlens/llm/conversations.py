"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

Turns are read in order, nulls first; turns of one number go by role and text. A null role or
text counts as one space. A turn has at most one fault: blank (only white space), duplicate
(same role and text as an earlier turn) or truncated (does not end in ., ! or ?). The repair
deletes blank and duplicate turns and finds the cheapest further edits (see `edits`) after
which the conversation is empty or has an optional system turn, then user and assistant turns
in alternation. A conversation passes through one task in order; only turns whose edits are
still open are held there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.edits import EditSearch, apply_edits

SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@dataclass
class Conversation:
    """Faults and repair of one conversation, turn by turn."""

    conv_id: object
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    numbers: list[int] = field(default_factory=list)  # first, last and count of the turns' numbers
    before: str | None = None
    cost: int = 0

    def __post_init__(self):
        self.search, self.held, self.audit, self.last = EditSearch(), [], [], ""

    def add(self, turn: int | None, role: str, text: str, copy: int) -> Iterator[tuple[str, str, str]]:
        """Takes the next turn; yields what is settled of the repaired conversation."""
        if turn is not None:
            first, last, count = self.numbers or (turn, None, 0)
            self.numbers = [first, turn, count + (turn != last)]
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if copy > 1 else "truncated" if body[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in LEGAL:
            self.illegal += 1
        self.before = role[:1]
        goes = fault in ("blank", "duplicate")
        self.held.append(("", "") if goes else (role, text))
        self.search.add(role[:1], fault == "truncated", goes)
        yield from self._apply(self.search.settled())

    def finish(self) -> Iterator[tuple[str, str, str]]:
        self.cost, edits = self.search.finish()
        yield from self._apply(edits)

    def _apply(self, edits: str) -> Iterator[tuple[str, str, str]]:
        if edits:
            turns = iter(self.held)
            for edit, role, text in apply_edits(edits, turns, self.last):
                self.last = role
                yield edit, role, text
            self.held = list(turns)
            self.audit.append(edits)

    def report(self) -> tuple:
        first, last, count = self.numbers or (0, -1, 0)
        return last - first + 1 - count, *self.faults.values(), self.illegal, self.cost, "".join(self.audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition and in order, with the number of each copy of a turn."""
    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return (whole.repartition("conv_id").withColumn("copy", copy)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[tuple[str, str, str]], bool]]:
    """Each conversation with newly settled turns, and whether it is complete."""
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current, list(current.finish()), True
                current = Conversation(conv_id)
            settled = list(current.add(*turn))
            if settled:
                yield current, settled, False
    if current is not None:
        yield current, list(current.finish()), True


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in `turns` (conv_id, turn, role, text).

    Returns conv_id; gaps (turn numbers missing between the first and the last); how many
    turns are blank, duplicate and truncated; illegal (neighbours whose roles may not follow
    each other); cost and audit (letters) of the edits; and a hash of the repaired
    conversation, written as lines `role:text`. Other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [to_arrow_type(kind), *[pa.int64()] * 6, pa.string(), pa.string()]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, joint = [], sha256(), ""
        for conversation, settled, complete in _conversations(batches):
            for _, role, text in settled:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            if complete:
                rows.append((conversation.conv_id, *conversation.report(), digest.hexdigest()))
                digest, joint = sha256(), ""
            if len(rows) == 10_000:
                yield _batch(rows, names, types)
                rows = []
        yield _batch(rows, names, types)

    return _in_order(turns).mapInArrow(report, f"conv_id {kind.simpleString()}, {REPORT}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and the edit that made it
    (I inserted, K kept, R given another role)."""
    kind = turns.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    names = ["conv_id", "turn", "role", "text", "edit"]
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for conversation, settled, complete in _conversations(batches):
            yield _batch([(conversation.conv_id, at + i, role, text, edit) for i, (edit, role, text) in enumerate(settled)], names, types)
            at = 0 if complete else at + len(settled)

    return _in_order(turns).mapInArrow(repair, f"conv_id {kind.simpleString()}, turn long, role string, text string, edit string")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(list(column), kind) for column, kind in zip(columns, types, strict=True)], names=names)
