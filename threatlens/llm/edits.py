"""Cheapest edits that give a chat the order system?, then user and assistant in turn.

A dynamic program goes over the turns and keeps, for each state of the order, the cheapest
edits so far. Each kind of edit is a letter, and the edits of a state are a node of a tree:
states that agree on their first edits share these nodes. Ties go to the edits that come
first in text order. To compare two nodes, their longest common prefix is searched with
binary lifting on rolling hashes; equal hashes are checked letter by letter.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired chat ends with
#: The state that a turn with this initial leads to, by the state before it.
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
SETTLE_AFTER = 4096


class EditTree:
    """Strings of edits as nodes that share their prefixes; node 0 is the empty string."""

    def __init__(self):
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [()]

    def add(self, parent: int, letter: str) -> int:
        """A new node: the string of `parent` and one more letter."""
        above, level = [parent], 0
        while level < len(self.ancestors[above[level]]):
            above.append(self.ancestors[above[level]][level])
            level += 1
        self.letters.append(letter)
        self.depths.append(self.depths[parent] + 1)
        self.hashes.append((self.hashes[parent] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.ancestors.append(tuple(above))
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(found))

    def before(self, a: int, b: int) -> bool:
        """Whether the string of `a` comes before that of `b`."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lifted(a, depth), self._lifted(b, depth)
        if self._same(x, y):
            return self.depths[a] < self.depths[b]
        for level in reversed(range(len(self.ancestors[x]))):
            if level < len(self.ancestors[x]):
                up_x, up_y = self.ancestors[x][level], self.ancestors[y][level]
                if not self._same(up_x, up_y):
                    x, y = up_x, up_y
        return self.letters[x] < self.letters[y]

    def _lifted(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _same(self, x: int, y: int) -> bool:
        if self.hashes[x] != self.hashes[y]:
            return False
        while x != y and self.letters[x] == self.letters[y]:
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        return x == y


class EditSearch:
    """The cheapest edits of a chat whose turns come one by one."""

    def __init__(self):
        self.tree, self.taken = EditTree(), 0
        self.best = self._with_inserts({EMPTY: (0, 0)})

    def add(self, initial: str, truncated: bool, delete: bool) -> None:
        """The next turn: the first letter of its role, whether its text is cut off (dear to
        keep), and whether it has to go."""
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            if not delete:
                kept = cost + TRUNCATED_COST * truncated
                if state in FOLLOWS.get(initial, {}):
                    self._offer(found, FOLLOWS[initial][state], kept, node, KEEP)
                self._offer(found, ASSISTANT if state == USER else USER, kept + REROLE_COST, node, REROLE)
            self._offer(found, state, cost + DELETE_COST, node, DELETE)
        self.best = self._with_inserts(found)
        self.taken += 1

    def _offer(self, found: dict[int, tuple[int, int]], state: int, cost: int, parent: int, letter: str) -> None:
        if state not in found or cost < found[state][0]:
            found[state] = cost, self.tree.add(parent, letter)
        elif cost == found[state][0]:
            node = self.tree.add(parent, letter)
            if self.tree.before(node, found[state][1]):
                found[state] = cost, node

    def _with_inserts(self, found: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for state in (EMPTY, SYSTEM, ASSISTANT, USER):
            if state in found:
                cost, node = found[state]
                self._offer(found, ASSISTANT if state == USER else USER, cost + INSERT_COST, node, INSERT)
        # What a chat in turn can still become, at the cost of one deletion at most, an empty one needn't.
        settled = found[ASSISTANT][0]
        if EMPTY in found and found[EMPTY][0] > settled + DELETE_COST:
            del found[EMPTY]
        if SYSTEM in found and found[SYSTEM][0] > settled:
            del found[SYSTEM]
        return found

    def settled(self) -> str:
        """After every few thousand turns, the edits on which all states agree; they are
        forgotten here. Otherwise an empty string."""
        if self.taken < SETTLE_AFTER:
            return ""
        texts = {state: self.tree.text(node) for state, (_, node) in self.best.items()}
        agreed = os.path.commonprefix(list(texts.values()))
        self.tree, self.taken, nodes = EditTree(), 0, {}
        for state, text in texts.items():
            node = 0
            for letter in text[len(agreed):]:
                if (node, letter) not in nodes:
                    nodes[node, letter] = self.tree.add(node, letter)
                node = nodes[node, letter]
            self.best[state] = self.best[state][0], node
        return agreed

    def finish(self) -> tuple[int, str]:
        """Cost of the whole chat's edits, and those not yet settled."""
        cost, node = self.best[ASSISTANT]
        if EMPTY in self.best:
            other = self.best[EMPTY]
            if other[0] < cost or other[0] == cost and self.tree.before(other[1], node):
                cost, node = other
        return cost, self.tree.text(node)


def apply_edits(edits: str, turns: Iterator[tuple[str, str]], last: str = "") -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn of the repaired chat; `last` is the role before them."""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last[:1] == "u" else "user"
        last = role
        yield edit, role, text
