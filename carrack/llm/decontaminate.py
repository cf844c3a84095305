"""Finding benchmark questions and answers inside training documents.

The normalised word windows of the benchmark go into one Aho-Corasick automaton, and
every document is scanned once.  Words are runs of letters, digits and non-ASCII
characters with A-Z lower-cased; everything else only separates them.  Occurrences are reported
both as word positions and as character offsets of the original text.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carrack.llm.common import saved

WINDOW = 10
# Benchmark text held by one automaton.  A larger benchmark is scanned for in several
# blocks, one automaton each, so memory stays bounded and no item is left out.
BLOCK_CHARS = 8_000_000

_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = "array<struct<first_word:int,last_word:int,start:int,end:int,items:array<string>>>"


def normal_words(text: str | None) -> list[str]:
    """Normalised words; each character stands for one UTF-8 byte."""
    line = (text or "").encode("utf-8", "replace").translate(_BYTES)
    return b"\n".join(line.split()).decode("latin-1").split("\n") if line.strip() else []


def _automaton(items: list[tuple[str, str | None]], window: int):
    """Windows of the items, each mapped to its word count and the items that hold it."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        own = normal_words(text)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            key = " " + " ".join(own[at : at + size]) + " "
            owners.setdefault(key, (size, set()))[1].add(item_id)
    machine = ahocorasick.Automaton()
    for key, (size, ids) in owners.items():
        machine.add_word(key, (size, tuple(sorted(ids))))
    if owners:
        machine.make_automaton()
    return machine if owners else None


def _occurrences(text: str, own: list[str], machine) -> list[tuple]:
    line = " " + " ".join(own) + " "
    found = list(machine.iter(line))
    if not found:
        return []
    ends, at = [], 0
    for word in own:
        at += len(word) + 1
        ends.append(at)
    place = [m.span() for m in _WORD.finditer(text)]
    spans = []
    for end, (size, ids) in found:
        last = bisect.bisect_left(ends, end)
        first = last - size + 1
        spans.append((first, last, place[first][0], place[last][1], list(ids)))
    return spans


def _scan(items: list[tuple[str, str | None]], window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = _automaton(items, window)
        for batch in batches:
            counts, spans = [], []
            for text, before in zip(batch["text"], batch["spans"], strict=True):
                own = normal_words(text)
                counts.append(len(own))
                old = [tuple(s.values()) if isinstance(s, dict) else tuple(s) for s in before]
                spans.append(old + (_occurrences(text, own, machine) if machine and own else []))
            yield batch.assign(n_words=counts, spans=[
                [dict(zip(("first_word", "last_word", "start", "end", "items"), s, strict=True)) for s in found]
                for found in spans])
    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document row: doc_id, text, n_words and ``spans``, the occurrences of
    benchmark windows.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    Null and empty texts, and items without words, hold and match nothing.  Repeated items count once.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    result = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(0).alias("n_words"),
                         F.array().cast(SPANS).alias("spans"))
    for block in range(blocks):
        part: list[Row] = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words int, spans {SPANS}"
        result = result.mapInPandas(_scan([(r.item_id, r.text) for r in part], window), schema)
    return result


def hit_words(spans: str = "spans"):
    """Number of words inside at least one span, as a column expression."""
    covered = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["first_word"].alias("a"), s["last_word"].alias("b")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["upto"], s["a"] - 1))).alias("n"),
            F.greatest(acc["upto"], s["b"]).alias("upto")),
    )
    return covered["n"]


def decontamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: its words, the words inside benchmark windows, and a digest of the items found."""
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"]))))
    found = find_benchmark(docs, benchmark, window).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit_words().alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark window.

    Only the text decides, so a doc_id may be null or repeat.  Null and empty texts stay."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    report = decontamination_report(rows.select(F.col("text_key").alias("doc_id"), "row.text"), benchmark, window)
    found = saved(report.where("contaminated").select(F.col("doc_id").alias("text_key")).distinct(), "contaminated")
    return rows.join(found, "text_key", "left_anti").select("row.*")
