"""Repaired conversations against a plain search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from equiscan.llm.conversation_repair import conversation_report, repair_conversations

SPACE = "\x20\x09-\x0D"


def plain_repair(rows: list[tuple]) -> dict:
    """The report of one conversation's (turn, role, text) rows, by growing all best beginnings."""
    best = {"": (0, "", [])}  # role initials matter only by the last one; "" is the start

    def grow(states, edits):
        found = {}
        for last, old in states.items():
            for cost, letter, role, text in edits(last):
                now = (old[0] + cost, old[1] + letter, old[2] + ([f"{role}:{text}"] if role else []))
                key = (role or "")[:1] or last
                found[key] = min(found.get(key, now), now)
        return found

    def follower(last):
        return "assistant" if last == "u" else "user"

    def inserting(states):
        for _ in range(3):
            for key, own in grow(states, lambda last: [(3, "I", follower(last), "")]).items():
                states[key] = min(states.get(key, own), own)
        return states

    seen, faults, turns = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for turn, role, text in rows:
        text, fault = text or "", None
        if not re.search(f"[^{SPACE}]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not re.search(rf"[.!?][{SPACE}]*\Z", text):
            fault = "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        if turn is not None:
            turns.add(turn)

        def edits(last, role=role, text=text, fault=fault):
            yield 4, "D", None, None
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                yield 3 + more, "R", follower(last), text
                if (role or "")[:1] == follower(last)[0] or (role or "")[:1] == "s" and last == "":
                    yield more, "K", role, text

        best = grow(inserting(best), edits)
    cost, audit, lines = min(own for last, own in inserting(best).items() if last in ("", "a"))
    initials = [(role or "")[:1] for _, role, _ in rows]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "é.", "One.", "Two.", "Three.", "Four."]
    rows = [(conv, turn if draw.random() < 0.95 else None, draw.choice(roles), draw.choice(texts))
            for conv in [None, *range(60)] for turn in sorted(draw.choices(range(20), k=draw.randint(1, 9)))]
    rows += [(99, turn, draw.choice(roles[:5]), f"{draw.randrange(400)}{draw.choice(['.', '.', ''])}")
             for turn in range(700)]
    return rows


@pytest.mark.parametrize("block_bits", [16, 3, 0])
def test_repairs_equal_a_plain_search(spark, turns, block_bits):
    frame = (spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
             .withColumns({"_number": F.lit(1), "edit": F.lit("mine")}))
    edits = repair_conversations(frame, block_bits)
    found = {r.conv_id: r.asDict() for r in conversation_report(edits).collect()}
    order = {(r.conv_id, r.turn, r.role, r.text): (r.a, r.b) for r in frame.select(
        "conv_id", "turn", "role", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("a"),
        F.xxhash64(F.coalesce("text", F.lit("")), F.lit(1)).alias("b")).collect()}
    assert set(found) == {row[0] for row in turns}
    for conv, own in found.items():
        rows = sorted((row for row in turns if row[0] == conv),
                      key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", order[r]))
        want = plain_repair([row[1:] for row in rows])
        assert {k: own[k] for k in want} == want


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Again."), (1, 2, "assistant", "Hi."), (2, 0, "user", " ")]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert [(r.conv_id, r.edit, r.role, r.text) for r in edits.orderBy("conv_id").collect()] == [
        (1, "K", "user", "Hello."), (1, "I", "assistant", ""), (1, "K", "user", "Again."),
        (1, "K", "assistant", "Hi."), (2, "D", "user", " ")]
    assert conversation_report(repair_conversations(edits.select("conv_id", "turn", "role", "text").limit(0))
                               ).count() == 0
