"""Repairs compared with trying all edits on short conversations. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import conversations

ROLES = ["user", "assistant", "system", "user", "assistant", "tool", " "]
TEXTS = ["a.", "b?", "c", "", " \n", "d!  ", "e"]


def rows_in_order(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or " ").encode(), (row[2] or " ").encode()))


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Least (cost, audit) over all edits with up to two insertions in a place, and the repaired turns' checksum."""
    best = [(4 * len(turns) + 1, "~", [])]

    def edit(at: int, cost: int, audit: str, made: list, inserted: int) -> None:
        if cost > best[0][0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in made)):
            best[0] = min(best[0], (cost, audit, made))
        if inserted < 2:
            for role in ("user", "assistant"):
                edit(at, cost + 3, audit + "I", [*made, (role, "")], inserted + 1)
        if at == len(turns):
            return
        role, text = turns[at]
        edit(at + 1, cost + 4, audit + "D", made, 0)
        if text.strip() and turns[at] not in turns[:at]:
            more = 0 if text.strip()[-1] in ".!?" else 3
            edit(at + 1, cost + more, audit + "K", [*made, turns[at]], 0)
            for other in ("user", "assistant"):
                edit(at + 1, cost + more + 3, audit + "R", [*made, (other, text)], 0)

    edit(0, 0, "", [], 0)
    cost, audit, made = best[0]
    return cost, audit, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()


@pytest.mark.parametrize("settle_every", [2, 2048])
def test_repairs_are_the_cheapest(spark, monkeypatch, settle_every):
    pick, rows = random.Random(settle_every), []
    for conv in [*range(150), None]:
        for _ in range(pick.randint(1, 6)):
            rows.append((conv, pick.choice([None, 0, 1, 2, 3, 5, 9]), pick.choice([*ROLES, None]), pick.choice([*TEXTS, None]), "x", 1))
    if settle_every == 2:
        found = {}
        monkeypatch.setattr(conversations, "SETTLE_EVERY", settle_every)
        for conv in {row[0] for row in rows}:
            repair, seen = conversations.Repair(), set()
            for _, turn, role, text in [(0, *row) for row in rows_in_order([row[1:4] for row in rows if row[0] == conv])]:
                turn_of = role or " ", text or (" " if text is None else "")
                repair.add(turn, *turn_of, turn_of in seen)
                seen.add(turn_of)
            found[conv] = repair.result()
    else:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string, id long").repartition(5)
        found = {row["id"]: row.asDict() for row in conversations.repairs(table).collect()}
    assert len(found) == 151
    for conv, result in found.items():
        ordered = rows_in_order([row[1:4] for row in rows if row[0] == conv])
        turns = [(" " if role is None else role, " " if text is None else text) for _, role, text in ordered]
        assert (result["cost"], result["audit"], result["repaired_sha256"]) == cheapest(turns), turns
        numbers = {turn for turn, _, _ in ordered if turn is not None}
        assert result["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert result["blank"] == sum(not text.strip() for _, text in turns)
        assert result["duplicate"] == sum(bool(text.strip()) and turn in turns[:i] for i, turn in enumerate(turns) for text in turn[1:])
        assert result["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_long_conversation_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    long = [(1, i, ("user", "assistant")[i % 2], f"line {i}.") for i in range(9000)]
    found = conversations.repairs(spark.createDataFrame(long, schema).repartition(7)).collect()
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in long)
    assert [(r["audit"], r["cost"], r["repaired_sha256"]) for r in found] == [("K" * 9000, 0, hashlib.sha256(lines.encode()).hexdigest())]
    assert conversations.repairs(spark.createDataFrame([], schema)).collect() == []


def test_equal_hashes_of_different_edits_do_not_mislead(monkeypatch):
    monkeypatch.setattr(conversations, "HASH_PRIME", 1)
    chain = lambda text: __import__("functools").reduce(lambda node, edit: conversations.Edits(edit, node), text, conversations.Edits())
    for a in ("KDK", "KRK", "KD", "DK", "KDKI"):
        for b in ("KDK", "KRK", "KD", "DK", "KDKI"):
            assert conversations.comes_first(chain(a), chain(b)) == (a < b)
