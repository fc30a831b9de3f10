"""Conversation repair against a plain cheapest-first search.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from crosswalk.llm import conversations

FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def plain_edits(turns, entry=0):
    """Every way in the order of its cost and letters; the first to reach a place is the best."""
    heap, seen = [(0, "", 0, entry)], {}
    while heap:
        cost, letters, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen[i, state] = (cost, letters)
        new = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, letters + "I", i, new))
        if i == len(turns):
            continue
        initial, fault, copies = turns[i]
        again, rest = 3 * (copies - 1), "D" * (copies - 1)
        heapq.heappush(heap, (cost + 3 + again, letters + "D" + rest, i + 1, state))
        if fault not in ("blank", "duplicate"):
            cost += again + (fault == "truncated")
            heapq.heappush(heap, (cost + 2, letters + "R" + rest, i + 1, new))
            if (state, initial) in FOLLOWS:
                heapq.heappush(heap, (cost, letters + "K" + rest, i + 1, FOLLOWS[state, initial]))
    return {state: best for (i, state), best in seen.items() if i == len(turns)}


@pytest.mark.parametrize("roles", ["suax", "ua", "u", "s"])
def test_search_finds_the_cheapest_edits_from_every_state(roles):
    rng = random.Random(roles)
    for _ in range(300):
        turns = [(rng.choice(roles), rng.choice([None, None, None, "blank", "duplicate", "truncated"]), rng.choice([1, 1, 2]))
                 for _ in range(rng.randrange(14))]
        for entry in range(4):
            assert conversations.cheapest_edits(turns, entry) == plain_edits(turns, entry)


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit) and the repaired turns of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda k: (k[0] is not None, k[0] or 0, k[1], k[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault, 1))
    numbers = [t for t, _, _ in rows if t is not None]
    ends = plain_edits(turns)
    cost, audit = min(ends[state] for state in (0, 3) if state in ends)
    left, rest = [], iter(rows)
    for edit in audit:
        new = "assistant" if left and left[-1][0][:1] == "u" else "user"
        _, role, text = (None, new, "") if edit == "I" else next(rest)
        if edit != "D":
            left.append((role if edit == "K" else new, text))
    faults = [sum(t[1] == name for t in turns) for name in ("blank", "duplicate", "truncated")]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *faults,
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit), left


@pytest.mark.parametrize("block", [128, 3])
def test_repair_equals_the_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng, given = random.Random(7), {}
    texts = ["Yes.", "No!", "cut of", "", " \n", None, "é?", "Why? \t"]
    for conv_id in range(60):
        given[conv_id] = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "", None, "tool"]),
                           rng.choice(texts) if rng.random() < .3 else f"Turn {rng.random()}.") for _ in range(rng.randrange(1, 25))]
    given[60] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(700)]    # spread over several tasks
    given[61] = [(4, "user", "Again.")] * 40
    df = spark.createDataFrame([(c, *row, "x") for c, rows in given.items() for row in rows],
                               "conv_id long, turn long, role string, text string, copies string")
    summary, turns = conversations.repair(df)
    want = {c: plain_repair(rows) for c, rows in given.items()}
    assert {r[0]: tuple(r[1:]) for r in summary.collect()} == {c: w[0] for c, w in want.items()}
    left = {}
    for r in turns.orderBy("at", "step").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left == {c: w[1] for c, w in want.items() if w[1]}
    digests = dict(conversations.text_digests(turns).collect())
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in rows).encode()).hexdigest() for c, rows in left.items()}


def test_no_conversations(spark):
    summary, turns = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == turns.count() == conversations.text_digests(turns).count() == 0
