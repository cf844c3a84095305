"""Column expressions shared by the operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def match_spans(text: Column, pattern: str) -> Column:
    """All matches of a regular expression in ``text``, leftmost first and without overlap, as
    array<struct<start,end,match>>: code points from 0, end exclusive.

    The text between matches comes from splitting at the same pattern, so the positions are running
    sums of lengths.  The pattern must not match the empty string.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))
        return F.struct(F.concat(acc["found"], found).alias("found"), end.alias("at"))

    def spans(found: Column) -> Column:
        parts = F.zip_with(found["matches"], F.slice(found["gaps"], F.lit(1), F.size(found["matches"])),
                           lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        return F.aggregate(parts, F.struct(empty.alias("found"), F.lit(0).alias("at")), add)["found"]

    return F.when(text.rlike(pattern), let(F.struct(matches.alias("matches"), gaps.alias("gaps")), spans)).otherwise(empty)
