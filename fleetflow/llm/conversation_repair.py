"""Repair of conversations whose turns are missing, broken or out of order.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept, given another role, deleted or
inserted; the cheapest edits win, and of several the one whose initials (K, R, D,
I) come first in ASCII order.  Blank and repeated turns must go; a turn cut off
before its end costs extra unless it is deleted.

The edits depend on nothing but each turn's role and fault, so a conversation is a
short word over a small alphabet.  These words are sorted from their ends and built
into one suffix-shared automaton: words with a common suffix share its nodes, and
suffixes that leave the same cost differences and edits to every grammar state are
one node.  Each node holds, per grammar state, the cost to go and the best next
edit, so that a conversation's edits are read off by following its path once.

Turns are dealt to tasks in stretches of ``STRETCH`` turn numbers, so a huge
conversation is split.  Only a few bytes per turn, never its text, meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.shared import keep, map_rows

STRETCH = 4096
SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

FOLLOWS = {"su", "ua", "au"}

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
#: Only the first and the last may end a conversation.
EXPECTED = "uuau"      # the next role in each state, a system turn at the start aside
THEN = (2, 2, 3, 2)    # the state after it

Choices = list[tuple[float, str, str]]  # per grammar state: cost to go, initial of the next edit, its letter in a plan


def with_insertions(best: Choices) -> Choices:
    """The best choices when turns may be inserted first; three in a row reach every state."""
    for _ in range(3):
        best = [min(best[s], (INSERT + best[THEN[s]][0], "I", EXPECTED[s].upper())) for s in range(4)]
    return best


def choices_before(mark: str, costs: tuple[int, ...]) -> Choices:
    """The best choices at a turn, given the costs after it."""
    role, extra = mark.lower(), CUT_OFF * mark.isupper()
    best = []
    for state in range(4):
        options = [(DELETE + costs[state], "D", "d")]
        if mark != "-":
            options.append((REROLE + extra + costs[THEN[state]], "R", EXPECTED[state]))
            if role == EXPECTED[state]:
                options.append((extra + costs[THEN[state]], "K", "k"))
            if role == "s" and state == 0:
                options.append((extra + costs[1], "K", "k"))
        best.append(min(options))
    return with_insertions(best)


class SuffixAutomaton:
    """Nodes for the suffixes of words that arrive sorted from their ends."""

    def __init__(self) -> None:
        self.nodes: dict[tuple[str, tuple[int, ...]], tuple[tuple[int, ...], int, str]] = {}
        far = (float("inf"), "", "")
        costs, least, edits = self.node(with_insertions([(0, "", ""), far, far, (0, "", "")]))
        self.word = ""
        self.path = [(costs, edits)]   # the nodes of the last word's suffixes, shortest first
        self.least = [least]           # and the part of the cost that all grammar states share

    @staticmethod
    def node(best: Choices) -> tuple[tuple[int, ...], int, str]:
        least = min(cost for cost, _, _ in best)
        return tuple(cost - least for cost, _, _ in best), least, "".join(letter or "." for _, _, letter in best)

    def plan(self, word: str) -> tuple[int, str]:
        """Cost and plan for a word given back to front.

        A plan has a letter per edit: k keeps, d deletes, u and a give a turn the role
        user or assistant, and U and A insert such a turn.
        """
        shared = next((i for i, (a, b) in enumerate(zip(word, self.word)) if a != b), min(len(word), len(self.word)))
        del self.path[shared + 1:], self.least[shared + 1:]
        for mark in word[shared:]:
            costs = self.path[-1][0]
            if (mark, costs) not in self.nodes:
                self.nodes[mark, costs] = self.node(choices_before(mark, costs))
            costs, more, edits = self.nodes[mark, costs]
            self.path.append((costs, edits))
            self.least.append(self.least[-1] + more)
        self.word = word

        plan, state, at = [], 0, len(word)
        while (edit := self.path[at][1][state]) != ".":
            plan.append(edit)
            if edit == "k" and word[at - 1].lower() == "s":
                state = 1
            elif edit != "d":
                state = THEN[state]
            at -= edit.islower()
        return self.least[-1] + self.path[-1][0][0], "".join(plan)


def read_stretches(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Roles, last characters and identities of each stretch of turns, without their texts."""
    for (conv, stretch), own in groupby(turns, key=itemgetter(0, 1)):
        numbers, roles, ends, identities = zip(*(turn[2:] for turn in own))
        known = [n for n in numbers if n is not None]
        yield (conv, stretch, "".join(roles), "".join(ends), np.array(identities, np.int64).tobytes(),
               min(known, default=None), max(known, default=None), len(set(known)))


def find_faults(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """Fault counts of each conversation, and its turns as a word from its end."""
    for conv, stretches in conversations:
        stretches = sorted(stretches, key=lambda s: (s["stretch"] is not None, s["stretch"]))
        roles, ends = ("".join(s[name] for s in stretches) for name in ("roles", "ends"))
        identities = np.frombuffer(b"".join(s["identities"] for s in stretches), np.int64)
        repeated = np.ones(len(roles), dtype=bool)
        repeated[np.unique(identities, return_index=True)[1]] = False
        marks, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for role, end, again in zip(roles, ends, repeated.tolist()):
            fault = "blank" if end == " " else "duplicate" if again else "truncated" if end == "," else None
            if fault:
                counts[fault] += 1
            marks.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
        known = [s for s in stretches if s["low"] is not None]
        span = max(s["high"] for s in known) - min(s["low"] for s in known) + 1 if known else 0
        yield (conv, span - sum(s["numbers"] for s in known), *counts.values(), sum(a + b not in FOLLOWS for a, b in pairwise(roles)),
               [(s["stretch"], len(s["roles"])) for s in stretches], "".join(reversed(marks)))


def choose_edits(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """Cost, audit and plan of each conversation; they come sorted by their words."""
    automaton = SuffixAutomaton()
    for word, same in groupby(conversations, key=itemgetter(-1)):
        cost, plan = automaton.plan(word)
        audit = plan.translate(str.maketrans("kduaUA", "KDRRII"))
        turns_at = np.flatnonzero(np.frombuffer(plan.encode(), np.uint8) >= ord("a")) + 1
        for *found, sizes, _ in same:
            ends = [0, *turns_at[np.cumsum([s["n"] for s in sizes]) - 1].tolist()]
            ends[-1] = len(plan)
            yield (*found, cost, audit, [(s["stretch"], plan[a:b]) for s, (a, b) in zip(sizes, pairwise(ends))])


def apply_plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of each stretch, whose plan comes before its turns."""
    roles = {"u": "user", "a": "assistant"}
    for (conv, stretch), own in groupby(rows, key=itemgetter(0, 1)):
        line = 0
        for edit in next(own)[-1]:
            role, text = ("", "") if edit.isupper() else next(own)[-2:]
            if edit != "d":
                yield conv, stretch, line, roles.get(edit.lower(), role), text
                line += 1


def in_stretches(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(turns[name], F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", F.floor(turns["turn"] / STRETCH).alias("stretch"), "turn", role, text)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (turns by their first fault), illegal (neighbours whose roles
    can't follow each other), cost, audit (initials of the edits) and plans (per stretch
    of turns, see :meth:`SuffixAutomaton.plan`).

    Turns are ordered by number, unnumbered ones first, ties by role and text.  A null role
    or text counts as one space; a role that starts with none of s, u and a can't be kept.
    Turns without conv_id form one conversation.  Other columns play no part.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    rows = (in_stretches(turns).repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
            .select("conv_id", "stretch", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                    F.when(last == "", " ").when(last.isin(".", "!", "?"), ".").otherwise(",").alias("end"),
                    F.xxhash64("role", "text").alias("identity")))
    stretches = map_rows(rows, read_stretches, "conv_id long, stretch long, roles string, ends string, identities binary, low long, high long, numbers long")
    gathered = stretches.groupBy("conv_id").agg(F.collect_list(F.struct(*(c for c in stretches.columns if c != "conv_id"))).alias("stretches"))
    counts = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long"
    words = map_rows(gathered, find_faults, f"{counts}, sizes array<struct<stretch: long, n: long>>, word string")
    # The second key spreads conversations with the same word.
    ordered = words.repartitionByRange("word", "conv_id").sortWithinPartitions("word")
    return keep(map_rows(ordered, choose_edits, f"{counts}, cost long, audit string, plans array<struct<stretch: long, plan: string>>"), "repair-plans")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, stretch and line (which order them), role and text.

    ``plans`` is what :func:`plan_repairs` found for the same ``turns``.
    """
    plan_rows = plans.select("conv_id", F.explode("plans").alias("p")).select(
        "conv_id", "p.stretch", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("p.plan").alias("text"))
    rows = plan_rows.unionByName(in_stretches(turns).withColumn("is_turn", F.lit(1)))
    dealt = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "is_turn", "turn", "role", "text")
    return map_rows(dealt.select("conv_id", "stretch", "role", "text"), apply_plans,
                    "conv_id long, stretch long, line long, role string, text string")


def hash_lines(turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(turns, key=itemgetter(0)):
        digest, between = hashlib.sha256(), ""
        for _, role, text in own:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv, digest.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``; its turns pass by in order, whatever their number."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "line")
    return map_rows(ordered.select("conv_id", "role", "text"), hash_lines, "conv_id long, sha256 string")
