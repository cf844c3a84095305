"""Repairing conversations whose turns are broken or out of order.

A sound conversation has an optional system turn and then user and assistant turns in alternation, ending with the
assistant: its roles' initials read ``(s?(ua)+)?``.  Turns are kept, given another role, deleted, or inserted
without text, each at its cost.  They are aligned to every such string of initials whose length can still be the
cheapest, nearest length first.  The cheapest alignment so far bounds the next ones: it limits the lengths worth trying
and, within one alignment, how far the two sides may be apart.  Equally cheap alignments are told apart by
their audits, the edits' initials in order, of which the smallest counts.

Long conversations are aligned in stretches.  What may follow a stretch depends only on the role that is expected next, so
each stretch is aligned for every such state before and after it, and the results are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
CUT_SHORT = 5  # what a turn without its end costs when it stays
STRETCH = 48  # turns aligned at once

# What the conversation may go on with: nothing said yet, only the system turn, a user's turn, a whole exchange.
START, SYSTEM, ASKED, ANSWERED = range(4)
ENDS = (START, ANSWERED)
_BLANKS = " \t\n\x0b\f\r"
_NEVER = (1 << 60, "")


def targets(before: int, after: int, length: int) -> Iterator[str]:
    """The strings of ``length`` initials that lead from one state to another."""
    for first in ("s", "") if before == START else ("",):
        size = length - len(first)
        opening = "au" if before == ASKED else "ua"
        text = first + (opening * (size // 2 + 1))[: max(size, 0)]
        end = before if not text else {"s": SYSTEM, "u": ASKED, "a": ANSWERED}[text[-1]]
        if size >= 0 and end == after:
            yield text


def aligned(turns: tuple[tuple[str, str], ...], target: str, bound: int) -> tuple[int, str] | None:
    """Cost and smallest audit of the cheapest edits that turn ``turns`` into ``target``; None beyond ``bound``.

    ``turns`` are (initial, fault).  ``costs[i][j]`` is the way from turn i and initial j to the end.  It is only filled in
    where the turns deleted and inserted to get there and from there on do not alone exceed the bound."""
    n, m = len(turns), len(target)
    moved = lambda ahead: DELETE * ahead if ahead > 0 else -INSERT * ahead
    band = [d for d in range(-m, n + 1) if moved(d) + moved(n - m - d) <= bound]
    if not band:
        return None
    low, high = band[0], band[-1]
    width = m + 2
    costs = [[_NEVER[0]] * width for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below = costs[i], costs[i + 1]
        initial, fault = turns[i] if i < n else ("", "")
        stays = CUT_SHORT if fault == "t" else 0
        for j in range(min(m, i - low), max(-1, i - high - 1), -1):
            if i == n and j == m:
                row[j] = 0
                continue
            best = row[j + 1] + INSERT if j < m and target[j] != "s" else _NEVER[0]
            if i < n:
                best = min(best, below[j] + DELETE)
                if j < m and fault in ("", "t"):
                    if initial == target[j]:
                        best = min(best, below[j + 1] + stays + KEEP)
                    elif target[j] != "s":
                        best = min(best, below[j + 1] + stays + REROLE)
            row[j] = best
    if costs[0][0] > bound:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:  # letters in order: D, I, K, R
        here = costs[i][j]
        if i < n and here == costs[i + 1][j] + DELETE:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and here == costs[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(audit)


@lru_cache(maxsize=100_000)
def cheapest(turns: tuple[tuple[str, str], ...], before: int, after: int) -> tuple[int, str]:
    """Cost and audit of the cheapest way through ``turns`` from one state to another."""
    best, stays = _NEVER, len(turns)
    for apart in range(max(stays, 6) + 1 + len(turns)):
        for length in {stays - apart, stays + apart}:
            least = DELETE * apart if length < stays else INSERT * apart
            if length < 0 or least > best[0]:
                continue
            for target in targets(before, after, length):
                found = aligned(turns, target, min(best[0], DELETE * stays + INSERT * length + 1))
                if found:
                    best = min(best, found)
        if DELETE * apart > best[0]:
            break
    return best


def repair_plan(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation of (initial, fault)."""
    ways = {state: (0, "") if state in ENDS else _NEVER for state in range(4)}
    starts = range(0, len(turns), STRETCH) or [0]
    for at in reversed(starts):
        some = tuple(turns[at : at + STRETCH])
        ahead = {}
        for before in range(4) if at else (START,):
            options = []
            for after, (rest, audit) in ways.items():
                cost, own = cheapest(some, before, after)
                if rest < _NEVER[0] and cost < _NEVER[0]:
                    options.append((cost + rest, own + audit))
            ahead[before] = min(options, default=_NEVER)
        ways = ahead
    return ways[START]


def repaired(roles: list[str], texts: list[str], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that an audit leaves."""
    kept = [step for step in audit if step != "D"]
    odd = len(kept) % 2  # the system turn comes before the pairs
    turn, rows = 0, []
    for step in audit:
        named = ("user", "assistant")[(len(rows) - odd) % 2]
        if step == "I":
            rows.append((named, ""))
            continue
        if step != "D":
            rows.append((roles[turn] if step == "K" else named, texts[turn]))
        turn += 1
    return rows


def turn_faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each turn's first fault: b blank, d a repeated role and text, t cut short (no closing mark), or none."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in zip(roles, texts, strict=True):
        said = turn[1].rstrip(_BLANKS)
        faults.append("b" if not said else "d" if turn in seen else "" if said[-1] in ".!?" else "t")
        seen.add(turn)
    return faults


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for all_roles, all_texts in zip(batch["roles"], batch["texts"], strict=True):
            roles, texts = list(all_roles), list(all_texts)
            faults = turn_faults(roles, texts)
            initials = [role[:1] for role in roles]
            cost, audit = repair_plan(list(zip(initials, faults, strict=True)))
            after = repaired(roles, texts, audit)
            rows.append((*map(faults.count, "bdt"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                         cost, audit, [{"role": role, "text": text} for role, text in after]))
        yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]).assign(
            conv_id=batch["conv_id"].to_numpy(), gaps=batch["gaps"].to_numpy())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): what was wrong, and the repaired conversation.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbouring roles that may not follow each other), cost, audit, and ``repaired``,
    array<struct<role,text>>.

    Turns are taken in order of their number, null first, then role and text.  Blank and repeated turns are always
    deleted.  Null roles and texts count as one blank; a null conv_id is a conversation of its own.  A repaired
    conversation is one row, so it has to fit in a row.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    number = F.col("turn").cast("long")
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(number.alias("turn"), blank("role"), blank("text")))).alias("turns"),
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "gaps", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")).mapInPandas(
        _repair, "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        f"repaired array<struct<role:string,text:string>>, conv_id {kind}, gaps long")


def repair_report(turns: DataFrame, all_ids: DataFrame) -> DataFrame:
    """The counts, cost and audit of every repair, with a digest of the repaired turns, for every conv_id of ``all_ids``.

    Conversations without any turn left to repair get zeros, an empty audit and the digest of an empty text."""
    whole = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(turns).select("*", F.sha2(whole, 256).alias("repaired_sha256"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    wanted = all_ids.select(F.col("conv_id").alias("wanted")).distinct()
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
