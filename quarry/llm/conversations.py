"""Repair of conversations that lost, repeated or mixed up turns, by the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in exchange,
or no turn at all. Rows may be kept, given another role or deleted, and empty turns may be
inserted; blank and repeated rows have to go. ``repairs`` finds the cheapest edits for every
conversation and returns them as a string of initials, its *audit*: ``K``, ``R``, ``D``, ``I``.

The search goes through a conversation's rows once. For each role that the repaired part may end
with it holds the cheapest audit so far, so audits share their beginnings: each is a chain of
linked nodes, and a new edit adds one node. Of equally cheap audits the one that comes first in
ASCII order wins; where two chains first differ is found by doubling steps over the hashes of
their beginnings, and the beginnings are then compared themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What the repaired part ends with: nothing, a system turn, a user's or an assistant's. The turn that may follow each.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
# Edits after which the beginning that all audits share is written down and its nodes are given up.
SETTLE_EVERY = 2048
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edits:
    """A chain of edits: its last one, and links 1, 2, 4, ... edits back."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, edit: str = "", before: Edits | None = None):
        self.edit, self.length, self.hash, self.back = edit, 0, 0, []
        if before is not None:
            self.length, self.hash = before.length + 1, (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME
            while before is not None:
                self.back.append(before)
                step = len(self.back) - 1
                before = before.back[step] if len(before.back) > step else None

    def start(self, length: int) -> Edits:
        """The chain of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def text(self, since: Edits | None = None) -> str:
        """The initials of all edits, or of those behind ``since``."""
        node, out = self, []
        while node.back and node is not since:
            out.append(node.edit)
            node = node.back[0]
        return "".join(reversed(out))


def same_edits(a: Edits, b: Edits) -> bool:
    """Whether two chains of one length hold the same edits, compared down to where they join."""
    while a is not b and a.back:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the edits of ``a`` precede those of ``b`` in ASCII order; a beginning precedes the whole."""
    shorter = a.length < b.length
    length = min(a.length, b.length)
    x, y = a.start(length), b.start(length)
    whole = x, y
    if x.hash == y.hash and same_edits(x, y):
        return shorter
    for step in range(len(x.back) - 1, -1, -1):
        if step < len(x.back) and x.back[step].hash != y.back[step].hash:
            x, y = x.back[step], y.back[step]
    if x.edit != y.edit and same_edits(x.back[0], y.back[0]):
        return x.edit < y.edit
    # Different beginnings had equal hashes, so all edits are compared.
    return whole[0].text() < whole[1].text()


class Repair:
    """The search through one conversation, row by row; ``result`` ends it."""

    def __init__(self) -> None:
        self.root, self.settled = Edits(), []
        # By what the repaired part ends with: cost, edits and the running hash of the part.
        self.best = {EMPTY: (0, self.root, hashlib.sha256())}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.least = self.last = None
        self.turns, self.next_settling = 0, SETTLE_EVERY
        self._insert()

    def _offer(self, found: dict, state: int, cost: int, before: tuple, edit: str, turn: str | None) -> bool:
        """Takes an edit after ``before`` into ``found`` if no cheaper or equally cheap earlier one is there."""
        if state in found and found[state][0] < cost:
            return False
        edits = Edits(edit, before[1])
        if state in found and found[state][0] == cost and not comes_first(edits, found[state][1]):
            return False
        content = before[2]
        if turn is not None:
            content = content.copy()
            content.update((turn if before is self.best.get(EMPTY) else "\n" + turn).encode("utf-8", "surrogatepass"))
        found[state] = cost, edits, content
        return True

    def _insert(self) -> None:
        """Inserts empty turns wherever that reaches a state more cheaply."""
        changed = True
        while changed:
            changed = False
            for state, before in list(self.best.items()):
                after = NEXT[state]
                changed |= before is self.best.get(state) and self._offer(self.best, after, before[0] + INSERT, before, "I", NAMES[after] + ":")

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """The next row; ``repeated`` tells that role and text stood in the conversation before."""
        if turn is not None and turn != self.last:
            self.least, self.last, self.turns = turn if self.least is None else self.least, turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in SOUND_PAIRS
        self.initial = initial
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        extra, found = TRUNCATED if fault == "truncated" else 0, {}
        for state, before in self.best.items():
            self._offer(found, state, before[0] + DELETE, before, "D", None)
            if fault in ("blank", "duplicate"):
                continue
            after = NEXT[state]
            if initial == "s" and state == EMPTY:
                self._offer(found, SYSTEM, before[0] + extra, before, "K", f"{role}:{text}")
            if initial == NAMES[after][0]:
                self._offer(found, after, before[0] + extra, before, "K", f"{role}:{text}")
            else:
                self._offer(found, after, before[0] + extra + REROLE, before, "R", f"{NAMES[after]}:{text}")
        self.best = found
        self._insert()
        if min(edits.length for _, edits, _ in found.values()) >= self.next_settling:
            self._settle()

    def _settle(self) -> None:
        """Writes down the edits that all audits begin with, so that memory holds only where they differ."""
        chains = [edits for _, edits, _ in self.best.values()]
        shared = min(chains, key=lambda chain: chain.length)
        while any(chain.start(shared.length) is not shared for chain in chains):
            shared = shared.back[0]
        self.settled.append(shared.text())
        copies = {id(shared): Edits()}

        def moved(chain: Edits) -> Edits:
            path = []
            while id(chain) not in copies:
                path.append(chain)
                chain = chain.back[0]
            for node in reversed(path):
                copies[id(node)] = Edits(node.edit, copies[id(node.back[0])])
            return copies[id(path[0] if path else chain)]

        self.best = {state: (cost, moved(edits), content) for state, (cost, edits, content) in self.best.items()}
        self.next_settling = SETTLE_EVERY + max(edits.length for _, edits, _ in self.best.values())

    def result(self) -> dict:
        ends = [self.best[state] for state in (EMPTY, ASSISTANT) if state in self.best]
        cost, edits, content = ends[0]
        if len(ends) > 1 and (ends[1][0] < cost or ends[1][0] == cost and comes_first(ends[1][1], edits)):
            cost, edits, content = ends[1]
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        audit = "".join(self.settled) + edits.text()
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit, "repaired_sha256": content.hexdigest()}


def repairs(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows``, one row for each.

    Rows are taken by turn, those without one first, rows of equal turn by role and text. Nulls
    in role and text count as one space. Other columns are left out. Columns returned: ``id``;
    ``gaps``, the turn numbers missing between the first and the last; rows that are ``blank``,
    else ``duplicate``, else ``truncated`` (no full stop, question or exclamation mark at the
    end); ``illegal``, neighbouring rows whose roles can't follow each other; ``cost`` and
    ``audit`` of the cheapest repair; ``repaired_sha256`` of its ``role:text`` lines.

    Spark deals the rows out by conversation and sorts them on disk where needed. A conversation
    is read as a stream, so one with a large share of all rows takes time but little memory: its
    checksum can only be worked out in order.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(" "))
    taken = rows.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    place = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    ordered = taken.repartition("id").withColumn("place", place).sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text", "place")
    kind = ordered.schema["id"].dataType.simpleString()
    names = ["id", *[part.split()[0] for part in RESULT.split(", ")]]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, repair, id_type = None, None, None
        batch_of = lambda done: pa.RecordBatch.from_arrays(
            [pa.array([row[name] for row in done], id_type if name == "id" else pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names], names
        )
        for batch in batches:
            done, id_type = [], batch.schema.field("id").type
            for ident, turn, role, content, number in zip(*[column.to_pylist() for column in batch.columns]):
                if repair is None or ident != at:
                    if repair is not None:
                        done.append({"id": at, **repair.result()})
                    at, repair = ident, Repair()
                repair.add(turn, role, content, number > 1)
            if done:
                yield batch_of(done)
        if repair is not None:
            yield batch_of([{"id": at, **repair.result()}])

    return ordered.mapInArrow(repaired, f"id {kind}, {RESULT}")
