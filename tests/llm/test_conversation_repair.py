"""Conversation repair against a search over all edits, on conversations made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from fleetflow.llm import conversation_repair as cr
from fleetflow.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, stretch int, plans string"  # the last two clash with working columns
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def cheapest_repair(turns, faults):
    """Cost, edits and lines of the cheapest repair, the first in order of its edits, by a search over whole edit sequences."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (place := (at, roles[-1:], roles == "s")) in seen:
            continue
        seen.add(place)
        steps = [(3, "I", 0, role[0], f"{role}:") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((4, "D", 1, "", None))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                steps.append((extra, "K", 1, role[:1] or "x", f"{role}:{text}"))
                steps += [(3 + extra, "R", 1, r[0], f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, taken, initial, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(queue, (cost + more, audit + edit, at + taken, roles + initial, lines if line is None else (*lines, line)))


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        faults = []
        for k, (_, role, text) in enumerate(turns):
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            again = (role, text) in [t[1:] for t in turns[:k]]
            faults.append("blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else "")
        numbers = {t[0] for t in turns} - {None}
        cost, audit, lines = cheapest_repair(turns, faults)
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def made_up(seed, conversations, most):
    rng = random.Random(seed)
    return [(conv, rng.choice([k, k, k, k - 1, None]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
             rng.choice([f"Line {k}.", f"Line {k}.", "Yes!", "cut of", "", " \t", None, "é?" * 50]), 1, "p")
            for conv in [*range(conversations), None] for k in range(rng.randint(1, most))]


@pytest.mark.parametrize("stretch", [4096, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    rows = made_up(3, 150, 12)
    rows += [(1000, k, ["user", "assistant"][k % 2], f"{k}.", 1, "p") for k in range(300)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r[c] for c in COUNTS) for r in repaired_conversations(turns, turns).collect()}
    assert got == expected(rows)


def test_conversations_without_turns_have_an_empty_repair(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repaired_conversations(none, none).count() == 0
    [row] = repaired_conversations(none, spark.createDataFrame([(7, 0, "user", "Hi.", 1, "p")], SCHEMA)).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_are_sound(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.", 1, "p"), (1, 1, "assistant", "Hello.", 1, "p"), (1, 2, "user", "Bye.", 1, "p")], SCHEMA)
    plans = cr.plan_repairs(turns)
    lines = [(r.role, r.text) for r in cr.repair_turns(turns, plans).orderBy("line").collect()]
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in lines))
    assert all(role in ("user", "assistant") for role, _ in lines)
