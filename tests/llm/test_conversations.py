"""Conversation repair against all possible edits, in the order that the rules state."""

import itertools
import random
import re

import pytest

from threatlens.llm import conversations, edits

COSTS = {"D": 2, "I": 5, "R": 1, "K": 0}
TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(turns, most_inserts):
    """(cost, audit) of every way to repair (initial, truncated, must go) turns."""
    for inserts in range(most_inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            for choice in itertools.product("DKR", repeat=len(turns)):
                if any(goes and edit != "D" for (_, _, goes), edit in zip(turns, choice)):
                    continue
                audit, rest = "", iter(zip(turns, choice))
                for at in range(len(turns) + 1):
                    audit += "I" * places.count(at)
                    audit += next(rest, (None, ""))[1]
                roles, edited, cost = "", iter(turns), 0
                for edit in audit:
                    initial, truncated, _ = ("", False, False) if edit == "I" else next(edited)
                    cost += COSTS[edit] + 5 * (truncated and edit != "D")
                    roles += {"D": "", "K": initial}.get(edit, "?")
                fits = ("".join(pair) for pair in itertools.product(*({"?": "ua"}.get(role, role) for role in roles)))
                if any(re.fullmatch("(s?(ua)+)?", made) for made in fits):
                    yield cost, audit


def searched(turns):
    search = edits.EditSearch()
    audit = ""
    for turn in turns:
        search.add(*turn)
        audit += search.settled()
    cost, rest = search.finish()
    return cost, audit + rest


@pytest.mark.parametrize("settle_after", [1, 4096])
def test_cheapest_edits_are_those_of_all_possible_ones(monkeypatch, settle_after):
    monkeypatch.setattr(edits, "SETTLE_AFTER", settle_after)
    rng = random.Random(7)
    for _ in range(150):
        turns = [(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.15) for _ in range(rng.randrange(6))]
        assert searched(turns) == min(all_repairs(turns, 2)), turns


def test_equal_hashes_do_not_make_strings_equal(monkeypatch):
    monkeypatch.setattr(edits, "HASH_PRIME", 1)  # all hashes are 0
    tree = edits.EditTree()
    nodes = {}
    for text in ("".join(letters) for n in range(5) for letters in itertools.product("DK", repeat=n)):
        nodes[text] = tree.add(nodes[text[:-1]], text[-1]) if text else 0
    for a, b in itertools.product(nodes, repeat=2):
        assert tree.before(nodes[a], nodes[b]) == (a < b)


def test_long_conversations_hold_only_open_turns():
    search, most = edits.EditSearch(), 0
    for at in range(30_000):
        search.add("ua"[at % 2], at % 7 == 0, at % 11 == 0)
        search.settled()
        most = max(most, len(search.tree.letters))
    assert most < 60_000


def test_reports_and_repaired_turns(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", "cut"),
            (2, None, None, None), (3, 5, "system", "Be kind."), (3, 6, "user", "Why?"), (3, 7, "user", "So.")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "0 AS audit", "1 AS Copy")
    found = {row.conv_id: row for row in conversations.repair_reports(turns).collect()}
    assert found[1][1:8] == (1, 0, 1, 1, 1, 4, "KKDD")
    assert found[2][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert found[3][1:8] == (0, 0, 0, 0, 1, 1, "KKR")
    repaired = [tuple(row) for row in conversations.repaired_turns(turns).orderBy("conv_id", "turn").collect()]
    assert repaired == [(1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Hello.", "K"), (3, 0, "system", "Be kind.", "K"),
                        (3, 1, "user", "Why?", "K"), (3, 2, "assistant", "So.", "R")]
    assert conversations.repair_reports(turns.limit(0)).count() == 0
