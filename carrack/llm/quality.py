"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Texts get counts of words, symbols, repeated lines and repeated passages.  Their shares form one
junk score between 0 and 1.  Labelled documents then decide, per language, from which score on a text is
rejected: cutoffs are tested from the mildest to the strictest, and one is certified only while the exact
binomial bound says that at most ``risk`` of the good documents lie above it.  Testing in a fixed order needs no
correction for the number of cutoffs; the confidence is divided by the number of languages (Bonferroni).
Each language is certified on its own labels only.  Where they are too few, or a language has none, every text
that passes the base rules stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.expressions import let

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
CUTOFFS = tuple(round(0.95 - 0.05 * k, 2) for k in range(18))  # 0.95 down to 0.1
RISK, ERROR = 0.02, 0.05


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five words that occurs twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    def repeated(ordered: Column) -> Column:
        twin = F.transform(ordered, lambda x, k: F.when(
            (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"]))
        return covered(F.sort_array(F.filter(twin, lambda i: i.isNotNull())))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, repeated)).otherwise(0)

    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, base_failed and junk_score of ``text``.

    Null and empty texts have no words; they fail the base rules, as does every text of under ten words
    or with more than a fifth of its words in repeated passages.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.filter(F.split(text, SPACE, -1), lambda word: word != "")
    shouted = lambda w: F.size(F.filter(w, lambda x: (x == F.upper(x)) & (x != F.lower(x)) & (F.length(x) > 1)))
    marked = lambda w: F.size(F.filter(w, lambda x: F.translate(x, SYMBOLS, "") != x))
    from_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"),
        shouted(w).alias("shouted"), marked(w).alias("marked")))
    from_lines = let(lines, lambda rows: F.struct(
        F.size(rows).alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines")))
    counts = F.struct(
        "words.*", "lines.*",
        _without(text, " \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"))
    share = lambda part, whole: F.col(f"quality.{part}") / F.greatest(F.col(f"quality.{whole}"), F.lit(1))
    return (
        docs.withColumn("words", from_words).withColumn("lines", from_lines)
        .withColumn("quality", counts).drop("words", "lines")
        .withColumn("quality", F.col("quality").withField(
            "base_failed", F.expr("quality.n_words < 10 or 100 * quality.n_repeat_words > 20 * quality.n_words"))
            .withField("junk_score", F.greatest(
                share("shouted", "n_words"), share("marked", "n_words"),
                share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"))))
    )


def within_risk(wrong: int, good: int, risk: float, error: float) -> bool:
    """Whether ``wrong`` rejections among ``good`` documents show, with confidence 1 - error, a rate
    of at most ``risk``: the exact binomial chance of so few at that rate is at most ``error``."""
    if wrong >= good * risk:
        return False
    log_choose = lambda k: math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
    return math.fsum(math.exp(log_choose(k) + k * math.log(risk) + (good - k) * math.log1p(-risk))
                     for k in range(wrong + 1)) <= error


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[str, float]:
    """Cutoff of the junk score per language, from labels (doc_id, quality 1 good / 0 bad).

    Among the certified cutoffs the one that best separates bad from good is taken, the milder at a tie.
    Documents with contradicting or null labels are left out.
    """
    agreed = (labels.where("quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most"))
    above = [F.sum((F.col("score") >= c).cast("long")).alias(f"c{k}") for k, c in enumerate(CUTOFFS)]
    counts = (
        measured.where("not quality.base_failed")
        .select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.col("quality.junk_score").alias("score"))
        .join(agreed.select("doc_id", "good"), "doc_id")
        .groupBy("lang", "good").agg(F.count("*").alias("n"), *above).collect()
    )
    labelled = {r["lang"]: r["n"] for r in counts if r["good"] == 1}
    error /= max(1, len(labelled))
    cutoffs = {}
    for lang, good in sorted(labelled.items()):
        rows = {r["good"]: r for r in counts if r["lang"] == lang}
        best = 0.0
        for k, cutoff in enumerate(CUTOFFS):
            wrong = rows[1][f"c{k}"]
            if not within_risk(wrong, good, risk, error):
                break
            gain = (rows[0][f"c{k}"] / rows[0]["n"] if 0 in rows else 0) - wrong / good
            if gain > best:
                best, cutoffs[lang] = gain, cutoff
    return cutoffs


def kept(cutoffs: dict[str, float]) -> Column:
    """Whether a measured document stays."""
    lang, junk = F.coalesce("lang", F.lit("")), F.lit(False)
    for name, cutoff in sorted(cutoffs.items()):
        junk = junk | ((lang == name) & (F.col("quality.junk_score") >= cutoff))
    return ~(F.col("quality.base_failed") | junk)


def drop_junk(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, any others) that pass the rules, with cutoffs certified on ``labels``.

    Rows are judged one by one, so a doc_id may be null or repeat.  Null and empty texts fail the base rules."""
    measured = saved(measure(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang")).drop("text"), "measured")
    return measured.where(kept(certified_cutoffs(measured, labels))).select("row.*")
