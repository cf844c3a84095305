"""Conversation repair against a search of all edits, on turns made up and broken for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from carrack.llm import repair

NEXT = {("start", "s"): "system", ("start", "u"): "asked", ("system", "u"): "asked", ("asked", "a"): "done", ("done", "u"): "asked"}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Uniform-cost search over the edits, smaller audits first."""
    open_, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, at, state = heapq.heappop(open_)
        if at == len(turns) and state in ("start", "done"):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        for role in "ua":
            if (state, role) in NEXT:
                heapq.heappush(open_, (cost + 5, audit + "I", at, NEXT[state, role]))
        if at == len(turns):
            continue
        initial, fault = turns[at]
        heapq.heappush(open_, (cost + 2, audit + "D", at + 1, state))
        for letter, role, price in [("K", initial, 0), ("R", "u", 1), ("R", "a", 1)] if fault in ("", "t") else []:
            if (state, role) in NEXT:
                heapq.heappush(open_, (cost + price + 5 * (fault == "t"), audit + letter, at + 1, NEXT[state, role]))


@pytest.mark.parametrize("stretch", [2, 5, repair.STRETCH])
def test_plans_equal_a_search_of_all_edits(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rnd = random.Random(stretch)
    for _ in range(700):
        turns = [(rnd.choice(["s", "u", "a", "u", "a", "t", ""]), rnd.choice(["", "", "", "b", "d", "t"])) for _ in range(rnd.randint(0, 12))]
        assert repair.repair_plan(turns) == cheapest_edits(turns), turns


def test_long_conversation_is_planned_in_stretches():
    rnd = random.Random(0)
    turns = [("ua"[k % 2] if rnd.random() < 0.9 else "u", rnd.choice(["", "", "", "", "b", "t"])) for k in range(1500)]
    assert repair.repair_plan(turns) == cheapest_edits(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, None, "user", "Hi."), (2, 3, "user", "Hi."), (2, 5, "user", " \n"), (2, 5, "tool", "Yes!"), (2, 9, "assistant", "cut sh"),
        (3, 1, None, None), (4, 1, "assistant", "Only this."), (None, 1, "user", "Q."), (None, 2, "assistant", "A."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 3, 7, "KDRDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                      4: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in found[2].repaired] == [("user", "Hi."), ("assistant", "Yes!")]
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    report = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert len(report) == 6 and report[9].repaired_sha256.startswith("e3b0c442") and report[9].cost == 0 and report[9].audit == ""
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
