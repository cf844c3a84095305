"""Personal data in text: exact patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers follow fixed
patterns and are always reported.  Looser candidates (written-out addresses, national phone and identity
numbers, account numbers, names after a title) are put before several labelers: their shape, a gazetteer and
the words before them.  Each votes personal, harmless or nothing.  Expectation-maximisation estimates how reliable every
labeler is from their agreement alone, and a logistic regression trained on the resulting probabilities
makes the final decision.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.expressions import match_spans

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Possessive repeats and the look-behinds find the same matches as the plain patterns, in linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": rf"(?<!{_LOCAL}){_LOCAL}{{2,64}}+ ?[\[(]at[\])] ?{_HOST}{{2,64}}+(?: ?(?:\.|[\[(]dot[\])]) ?{_HOST}{{2,64}}+)+",
    "number": r"(?<![0-9.+-])\(?[0-9]{2,5}\)?(?:[ /-][0-9]{2,8}){1,4}(?![0-9.-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
CUES = ("phone|tel|mobile|fax|call|e-?mail|contact|reach|ssn|social security|passport|iban|account|konto|"
        "telefon|courriel|correo|born|patient|name")
GAZETTEER = (
    "james mary john robert linda michael susan david maria anna peter paul laura thomas sophie marie jean pierre luc "
    "hans klaus ursula petra jose carmen juan ana luis gmail yahoo outlook hotmail gmx icloud proton").split()
HARMLESS = "isbn|page|pages|version|chapter|no\\.|order|invoice|vol|table|figure|p\\.|pp\\.|score|ratio"
LABELERS = ("shape", "gazetteer", "context", "harmless")
FIT_ROWS = 20_000


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(digits), "")

    def value(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * (1 + place % 2)
        return number - F.when(number > 9, 9).otherwise(0)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3)
                        & (F.coalesce(F.substring(part(p), 1, 3).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(F.substring(digits, 1, 19))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _typed(text: Column, kind: str, pattern: str, check: Column) -> Column:
    """Valid matches of a kind; texts that fail the cheap ``check`` are not searched."""
    found = F.filter(match_spans(text, pattern), lambda s: _valid(kind, s["match"]))
    named = F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), s["match"].alias("match")))
    return F.when(check, named).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>"))


def exact_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by kind and then by start."""
    digits = text.rlike("[0-9]")
    checks = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits, "phone": F.contains(text, F.lit("+"))}
    return F.concat(*[_typed(text, kind, pattern, checks[kind]) for kind, pattern in PATTERNS.items()])


def loose_spans(text: Column) -> Column:
    digits = text.rlike("[0-9]{2}")
    checks = {"address": text.rlike(r"[\[(]at[\])]"), "number": digits, "account": digits, "name": F.lit(True)}
    return F.concat(*[_typed(text, kind, pattern, checks[kind]) for kind, pattern in LOOSE.items()])


def with_votes(spans: DataFrame) -> DataFrame:
    """Each labeler's vote on a candidate: 1 personal, -1 harmless, 0 no opinion."""
    before, match = F.lower("before"), F.lower("match")
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    shape = (F.when(F.col("kind").isin("address", "account", "name", *PATTERNS), 1)
             .when(digits.between(9, 15), 1).when(digits < 7, -1).otherwise(0))
    known = F.exists(F.split(match, r"[^\p{L}]+"), lambda w: w.isin(GAZETTEER))
    return spans.withColumns({
        "shape": shape, "gazetteer": F.when(known, 1).otherwise(0),
        "context": F.when(before.rlike(rf"(?<!\p{{L}})(?:{CUES})[^\n]{{0,12}}$"), 1).otherwise(-1),
        "harmless": F.when(before.rlike(rf"(?<!\p{{L}})(?:{HARMLESS})\s*$"), -1).otherwise(0)})


def labeler_reliability(votes: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability of personal data per combination of votes, by expectation-maximisation.

    ``votes`` counts each combination, so the work does not depend on the number of spans."""
    belief = {v: min(0.95, max(0.05, 0.5 + 0.25 * sum(v))) for v in votes}
    for _ in range(rounds):
        prior = (1 + sum(n * belief[v] for v, n in votes.items())) / (2 + sum(votes.values()))
        score = {v: math.log(prior / (1 - prior)) for v in votes}
        for place in range(len(next(iter(votes), ()))):
            for vote in {v[place] for v in votes}:
                own = [v for v in votes if v[place] == vote]
                yes = (1 + sum(votes[v] * belief[v] for v in own)) / (3 + sum(n * belief[v] for v, n in votes.items()))
                no = (1 + sum(votes[v] * (1 - belief[v]) for v in own)) / (
                    3 + sum(n * (1 - belief[v]) for v, n in votes.items()))
                for v in own:
                    score[v] += math.log(yes / no)
        belief = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for v, s in score.items()}
    return belief


def _classified(spans: DataFrame) -> DataFrame:
    """Candidates with ``personal``, the final classifier's verdict."""
    names = list(LABELERS)
    counts = {tuple(r[n] for n in names): r["count"] for r in spans.groupBy(*names).count().collect()}
    belief = labeler_reliability(counts)
    chance = F.lit(0.0)
    for votes, value in belief.items():
        same = F.lit(True)
        for name, vote in zip(names, votes, strict=True):
            same = same & (F.col(name) == vote)
        chance = F.when(same, value).otherwise(chance)
    share = min(1.0, FIT_ROWS / max(1, sum(counts.values())))
    rows = spans.withColumns({
        "chance": chance, "size": F.length("match").cast("double"),
        "digits": F.length(F.regexp_replace("match", "[^0-9]", "")) / F.length("match")})
    if max(belief.values(), default=0) < 0.5 or min(belief.values(), default=1) >= 0.5:
        return rows.withColumn("personal", F.col("chance") >= 0.5)
    sample = rows.where(F.pmod(F.xxhash64("match", "before"), F.lit(1_000_000)) < int(share * 1_000_000))
    fit = sample.select("*", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))).alias("soft")).select("*", "soft.*")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*names, "size", "digits"], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30)]).fit(fit)
    return model.transform(rows).withColumn("personal", vector_to_array("probability")[1] >= 0.5)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, exact and further, both arrays of
    struct<kind,start,end,match> with code-point positions, end exclusive.

    Null and empty texts have no spans.  A further span never overlaps an exact one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    free = F.filter("loose", lambda s: ~F.exists("exact", lambda e: (s["start"] < e["end"]) & (e["start"] < s["end"])))
    around = lambda s: s.withField("before", F.substring(
        F.col("text"), F.greatest(s["start"] - 30, F.lit(0)) + 1, F.least(s["start"], F.lit(30))))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", exact_spans(F.col("text")).alias("exact"), loose_spans(F.col("text")).alias("loose"))
    found = saved(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.transform("exact", around).alias("exact"),
        F.transform(free, around).alias("loose")), "personal")
    voted = with_votes(found.select("row", F.explode(F.concat("exact", "loose")).alias("s")).select("row", "s.*"))
    further = (_classified(voted).where(F.col("personal") & F.col("kind").isin(*LOOSE)).groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "match"))).alias("further")))
    bare = F.transform("exact", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end"), s["match"].alias("match")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    return found.join(further, "row", "left").select("doc_id", bare.alias("exact"), F.coalesce("further", none).alias("further"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per exact kind, a digest of the exact spans, and all spans as kind:start:end."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(written("exact"), 256).alias("base_sha256"),
        written(F.concat("exact", "further")).alias("spans"))
