"""License statements in text: exact names, and short notices with small changes.

A notice that differs from its wording by at most ``k`` edits keeps at least one of ``k + 1`` parts unchanged.  The
parts of all notices and the exact names go into one automaton, which every text is scanned with once.  Where a part is
met, the stretch that the whole notice would take up is matched against its wording with a bounded number of
errors, and the best match there is reported with its edits and its place in the original text.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.llm.decontaminate import normal_words

# Names that tell the license wherever they stand, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings of short license notices, without marks and in lower case, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "released under the bsd license": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
}
CHARS_PER_EDIT = 12  # fewer would let one license's three-letter name pass for another's

PLACES = "array<struct<label:string,name:boolean,first_word:int,last_word:int,start:int,end:int,edits:int,similarity:double>>"
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Notice(NamedTuple):
    label: str
    length: int
    edits: int  # most allowed
    pattern: regex.Pattern


def split_parts(wording: str, count: int) -> list[tuple[int, str]]:
    """``wording`` cut into ``count`` parts of nearly equal length, each with its position."""
    cuts = [len(wording) * k // count for k in range(count + 1)]
    return [(a, wording[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class Scanner:
    """The automaton over names and parts of notices, and the matching of whole notices."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        found: dict[str, list[tuple]] = defaultdict(list)
        for name, label in names.items():
            found[f" {name} "].append((label, len(name)))
        self.notices = []
        for wording, label in notices.items():
            edits = len(wording) // CHARS_PER_EDIT
            pattern = regex.compile(f"(?<= )(?:{regex.escape(wording, special_only=True)}){{e<={edits}}}(?= )", regex.BESTMATCH)
            for place, part in split_parts(wording, edits + 1):
                found[part].append((len(self.notices), place + len(part)))
            self.notices.append(Notice(label, len(wording), edits, pattern))
        self.machine = ahocorasick.Automaton()
        for key, uses in found.items():
            self.machine.add_word(key, uses)
        self.machine.make_automaton()

    def places(self, line: str) -> list[tuple[str, bool, int, int, int]]:
        """(label, whether it is a name, start, end, edits) in a line of words with one blank around each."""
        found: list[tuple[str, bool, int, int, int]] = []
        starts: dict[int, list[int]] = defaultdict(list)
        for end, uses in self.machine.iter(line):
            for which, length in uses:
                if isinstance(which, str):
                    found.append((which, True, end - length, end, 0))
                else:
                    starts[which].append(end + 1 - length)
        for which, own in starts.items():
            found += self._matches(line, self.notices[which], sorted(own))
        return found

    def _matches(self, line: str, notice: Notice, starts: list[int]) -> Iterator[tuple[str, bool, int, int, int]]:
        """The notice's matches around the places where it would start; of overlapping ones the best."""
        matches: dict[tuple[int, int], int] = {}
        upto = -1
        for start in starts:
            if start <= upto:
                continue
            upto = start + notice.edits  # one stretch serves all starts up to here
            low = max(0, start - notice.edits - 1)
            match = notice.pattern.search(line, low, upto + notice.length + notice.edits + 1)
            if match:
                matches[match.span()] = sum(match.fuzzy_counts)
        taken: list[tuple[int, int]] = []  # in order, without overlap
        for (start, end), edits in sorted(matches.items(), key=lambda m: (m[1], m[0])):
            at = bisect.bisect_left(taken, (start, end))
            if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (start, end))
                yield notice.label, False, start, end, edits


def _scan(names: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(names, notices)
        for batch in batches:
            counts, places = [], []
            for text in batch["text"]:
                words = normal_words(text)
                found = scanner.places(f" {' '.join(words)} ") if words else []
                counts.append(len(words))
                places.append(_in_text(text, words, found) if found else [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "places": places})
    return run


def _in_text(text: str, words: list[str], found: list[tuple[str, bool, int, int, int]]) -> list[dict]:
    """Places of the normalised line as word numbers and character positions of the text."""
    ends, at = [], 0
    for word in words:
        at += len(word) + 1
        ends.append(at)  # where the blank after the word stands
    spans = [match.span() for match in _WORD.finditer(text)]
    rows = []
    for label, name, start, end, edits in sorted(found, key=lambda p: (p[2], p[3], p[0])):
        first, last = bisect.bisect_right(ends, start), bisect.bisect_left(ends, end)
        rows.append({"label": label, "name": name, "first_word": first, "last_word": last, "start": spans[first][0],
                     "end": spans[last][1], "edits": edits, "similarity": 1 - edits / (end - start)})
    return rows


def find_licenses(docs: DataFrame, names: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words and ``places``, where licenses are stated.

    A place has its label, whether it is an exact name or a notice, its first and last word, its start and end in the
    text (code points, end exclusive), its edits and its similarity.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case; marks between them don't matter.  Null and empty texts state nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        _scan(NAMES if names is None else names, NOTICES if notices is None else notices),
        f"doc_id {kind}, n_words long, places {PLACES}")


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of exact names with the first and last word they start at, their labels, all
    labels, and the similarity of the best place."""
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("names", lambda p: p["first_word"].cast("long"))
    found = find_licenses(docs).withColumn("names", F.filter("places", lambda p: p["name"]))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("names")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"))
