"""Packing tokenised documents into training sequences as a cutting-stock problem.

A document gives full pieces of the sequence length and one remainder.  The remainders'
length histogram is all the planner sees.  Column generation solves the linear program over
patterns (which lengths share a sequence): a knapsack over the current prices proposes the next
pattern until none pays.  The patterns are rounded down and the few pieces left over are
placed by best fit.  Documents, ranked within their length class, then look up their place.

Only the histogram reaches the driver.  It has one row per length class, however many
documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.tokens import WordEncoder, tokenizer_file

SEQUENCE = 2048
UNIT = 8  # lengths are rounded up to whole units in the plan, so a piece wastes under 8 ids
END_ID = 1
TOLERANCE = 1e-3  # the plan's sequences exceed the linear program's optimum by at most this share

_PIECES = ("doc_id {id}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
           "task int, size int, rank long")


def _cut(definition: str, length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, task = WordEncoder.of(definition), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch[["doc_id", "text"]][at : at + 500].itertuples(index=False):
                    ids = encoder.ids(text, END_ID)
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        size = -(-len(piece) // UNIT)
                        rows.append((doc_id, start, len(piece), encoder.serialised(piece),
                                     zlib.crc32(piece.tobytes()), len(ids), task, size, seen[size]))
                        seen[size] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens",
                                                  "task", "size", "rank"])
    return run


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by knapsack dynamic programming."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fit = np.searchsorted(sizes, room, side="right")
        if fit:
            value = prices[:fit] + best[room - sizes[:fit]]
            top = int(value.argmax())
            if value[top] > best[room] + 1e-12:
                best[room], chosen[room] = value[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(best[capacity]), pattern


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern per size, filled largest first from the sizes still in demand, and how often each is used.

    Every pattern is used until one of its sizes runs out, so the patterns are independent."""
    patterns, times, left = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), demand.copy()
    open_sizes = list(range(len(sizes)))[::-1]
    while open_sizes:
        room, pattern = capacity, {}
        for i in open_sizes:
            if sizes[i] <= room:
                pattern[i] = room // sizes[i]
                room -= pattern[i] * sizes[i]
        last = min(pattern, key=lambda i: left[i] / pattern[i])
        times[last] = left[last] / pattern[last]
        for i, n in pattern.items():
            patterns[i, last] = n
            left[i] = max(0.0, left[i] - n * times[last])
        open_sizes.remove(last)
    return patterns, times


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination.  It needs no linear-algebra threads, which can block in a process that
    also runs Spark's driver."""
    size = len(matrix)
    both = np.hstack([matrix, np.eye(size)])
    for k in range(size):
        top = k + int(np.abs(both[k:, k]).argmax())
        both[[k, top]] = both[[top, k]]
        both[k] /= both[k, k]
        factors = both[:, k].copy()
        factors[k] = 0
        both -= factors[:, None] * both[k]
    return both[:, size:]


def cutting_plan(histogram: dict[int, int], capacity: int, max_patterns: int = 3000) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}, times) that together place every piece of the histogram.

    ``max_patterns`` bounds the search for better patterns; every piece is placed whatever it is.
    """
    sizes = np.array(sorted(histogram))
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes], dtype=float)
    patterns, times = _first_patterns(sizes, demand, capacity)
    inverse, costs = _inverse(patterns), np.ones(len(sizes))
    least = 0.0  # proven number of sequences that any plan needs
    for _ in range(max_patterns):
        prices = (costs[:, None] * inverse).sum(axis=0)
        cheapest = int(prices.argmin())
        if prices[cheapest] < -1e-9:  # it pays to leave places of this size empty
            pattern, cost = np.zeros(len(sizes)), 0.0
            pattern[cheapest] = -1
        else:
            value, pattern = _best_pattern(np.maximum(prices, 0), sizes, capacity)
            cost, least = 1.0, max(least, (prices * demand).sum() / value)
            if (costs * times).sum() <= least * (1 + TOLERANCE):
                break
        change = (inverse * pattern).sum(axis=1)
        up = change > 1e-9
        ratio = np.full(len(sizes), np.inf)
        ratio[up] = np.maximum(times[up], 0) / change[up]
        out = int(ratio.argmin())
        times = times - ratio[out] * change
        times[out] = ratio[out]
        patterns[:, out], costs[out] = pattern, cost
        row = inverse[out] / change[out]
        inverse -= change[:, None] * row
        inverse[out] = row
    whole = np.floor(np.maximum(times, 0) + 1e-6) * costs
    left = np.maximum(demand - (patterns * whole).sum(axis=1), 0).round().astype(int)
    plan = [({int(sizes[i]): int(patterns[i, p]) for i in np.flatnonzero(patterns[:, p])}, int(whole[p]))
            for p in np.flatnonzero(whole)]
    return plan + _best_fit({int(s): int(n) for s, n in zip(sizes, left, strict=True) if n}, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences filled one by one, always with the largest remaining size that fits."""
    plan: list[tuple[dict[int, int], int]] = []
    while left:
        room, pattern = capacity, Counter()
        for size in sorted(left, reverse=True):
            taken = min(left[size], room // size)
            if taken:
                pattern[size] += taken
                room -= taken * size
                left[size] -= taken
        left = {s: n for s, n in left.items() if n}
        repeats = min((left.get(s, 0) // n for s, n in pattern.items()), default=0)
        for size, taken in pattern.items():
            if repeats:
                left[size] -= repeats * taken
        left = {s: n for s, n in left.items() if n}
        plan.append((dict(pattern), 1 + repeats))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, pieces per sequence, first sequence) of every pattern's sizes."""
    used, sequence, slots = Counter(), 0, []
    for pattern, times in plan:
        for size, pieces in pattern.items():
            slots.append((size, used[size], used[size] + pieces * times, pieces, sequence))
            used[size] += pieces * times
        sequence += times
    return slots


def pack(docs: DataFrame, length: int = SEQUENCE, tokenizer: str | None = None) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in exactly one piece of one sequence.

    Returns per piece: doc_id, start (its document's ids before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (place in the sequence, without gaps from 0) and ids (little-endian unsigned
    integers, 16 bits each if the vocabulary allows, else 32).  A document ends with id 1;
    null and empty texts have that id alone.  Rows with equal doc_ids are packed separately.
    ``length`` is a multiple of 8.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = saved(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInPandas(_cut(tokenizer_file(tokenizer), length), _PIECES.format(id=kind)), "pieces")

    counts = saved(pieces.groupBy("size", "task").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}

    full = histogram.pop(length // UNIT, 0)
    plan = cutting_plan(histogram, length // UNIT) + [({length // UNIT: 1}, full)] * bool(full)
    slots = F.broadcast(spark.createDataFrame(
        _slots(plan), "size int, low long, high long, pieces long, first long"))  # a few rows per length class

    ranked = pieces.join(before, ["size", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(slots, "size").where("rank >= low and rank < high").withColumn(
        "sequence_id", F.expr("first + (rank - low) div pieces"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
        "ids")
