"""Conversation repair against trying all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidepool.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def made_turns():
    """Made-up conversations with every fault, a long one, null columns and repeated rows."""
    rng = random.Random(5)
    said = ["Fine.", "Why?", "and then", "", " \t\n", "Done! \n", None, "long " * 500 + ".", "a.b"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9) if conv else 300):
            row = (conv or None, rng.choice([turn, turn, turn, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                   rng.choice(said) if conv % 2 else f"{rng.randint(0, 150)}{rng.choice(['.', ''])}", "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def cheapest(turns):
    """Cost, audit and repaired lines of the best of all edits, kept per last initial."""
    best, seen = {"": (0, "", ())}, set()

    def insert():
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if role[0] in FOLLOWS[last]:
                        way = (cost + 5, audit + "I", (*lines, f"{role}:"))
                        best[role[0]] = min(best.get(role[0], way), way)

    for role, text in turns:
        insert()
        bare = text.strip(conversation_repair.WHITE_SPACE)
        must_go, short = not bare or (role, text) in seen, not bare.endswith((".", "!", "?"))
        seen.add((role, text))
        ways = [(last, (cost + 2, audit + "D", lines)) for last, (cost, audit, lines) in best.items()]
        if not must_go:
            for last, (cost, audit, lines) in best.items():
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if new and new[0] in FOLLOWS[last]:
                        ways.append((new[0], (cost + 5 * short + (edit == "R"), audit + edit, (*lines, f"{new}:{text}"))))
        best = {last: min(way for to, way in ways if to == last) for last in {to for to, _ in ways}}
    insert()
    return min(best[last] for last in ("", "a") if last in best)


@pytest.mark.parametrize("chunk_rows", [20, 100_000])
def test_repairs_are_the_cheapest(spark, chunk_rows):
    rows = made_turns()
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).drop("edits"), chunk_rows)
    found = {r.conv_id: r for r in conversation_repair.summarise_repairs(repaired).collect()}
    left = {}
    for r in conversation_repair.repaired_turns(repaired).orderBy("place", "step").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(found) == 60
    for conv, summary in found.items():
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        cost, audit, lines = cheapest([turn[2:] for turn in turns])
        assert (summary.cost, summary.audit, tuple(left.get(conv, ()))) == (cost, audit, lines)
        assert summary.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_worked_case(spark):
    # Made up: the second turn is missing, the third repeats the first, and the last is cut short.
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 6, "user", "So")]
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    summary = conversation_repair.summarise_repairs(repaired).drop("repaired_sha256").first()
    assert tuple(summary) == (1, 3, 0, 1, 1, 1, 4, "KDKD")
    assert conversation_repair.summarise_repairs(repaired.limit(0)).count() == 0


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(empty).count() == 0


def test_guessed_costs_meet_the_true_ones():
    codes = "uaxUaua-s" * 20
    exact = conversation_repair.run_backwards(codes, conversation_repair._END)
    guessed = conversation_repair.run_backwards(codes, bytes(4))
    assert guessed != exact
    assert conversation_repair.run_backwards(codes, conversation_repair._END, guessed) == exact
