"""Secrets in text: candidate strings, and a random forest that drops the false positives.

Candidates are long runs of key-like characters, dotted ones as a whole, and shorter strings that are assigned to a
credential's name.  Each gets features of its own (length, changes
between kinds of characters, how much of it common word parts cover) and of its surroundings (words before
it, the path or source it comes from).  A forest trained on labelled findings decides which are secrets.
Everything runs as DataFrame operations on the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.expressions import match_spans

CONTEXT = 40  # characters before and after a candidate

# Frequent words and word parts of English, German, French and Spanish prose.
WORD_PARTS = (
    "the", "and", "ing", "tion", "that", "with", "for", "ent", "ous", "able", "ness", "ment", "pre", "con", "com",
    "der", "die", "und", "ein", "sch", "ung", "keit", "heit", "lich", "ver", "ich", "que", "eau", "eux", "les", "des",
    "elle", "pour", "aux", "oir", "los", "las", "ado", "ido", "mente", "para", "est", "ers", "her", "ere", "ate",
    "ter", "all", "ive", "ion", "ance", "ence", "ight", "ough", "th", "er", "on", "an", "re", "he", "in", "ed", "nd",
    "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "it", "st", "io", "le", "is", "ou", "ar", "as", "de", "rt",
)
# Words that announce a credential, and places where examples rather than live keys are found.
KEY_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|signature"
# What a credential's name is given: any string from 6 characters on, up to a quote, blank or separator.
ASSIGNED = (r"(?<=[:=]\s{0,2}[\"']?)(?<=(?i:" + KEY_WORDS + r")[A-Za-z0-9_]{0,12}[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
            r"[^\s\"'<>,;:=]{6,}+={0,2}")
LONG = r"(?<![A-Za-z0-9_+/-])(?<![A-Za-z0-9_+/-]\.)(?!\.)[A-Za-z0-9_+/.-]{16,}(?<!\.)(?:={1,2}(?![A-Za-z0-9_+/.=-]))?"
CANDIDATE = f"{ASSIGNED}|{LONG}"
EXAMPLE_PLACES = "test|example|sample|fixture|mock|docs?/"

FEATURES = ("length", "kinds", "changes", "distinct_share", "digit_share", "word_cover", "hex", "key_word_near",
            "assigned", "quoted", "prose_near", "example_path")
FIT_ROWS = 20_000  # labelled findings the forest is trained on, chosen by hash


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidate strings of every whole text, with position (code points) and surroundings.

    Null and empty texts have none; a null path counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.coalesce(F.col(path).cast("string"), F.lit("")) if path in docs.columns else F.lit("")
    around = F.transform(match_spans(text, CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("candidate"),
        F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), place.alias("path"), F.explode(around).alias("found")).select(
        "doc_id", "text_key", "path", "found.*")


def _features() -> dict[str, Column]:
    text, size = F.col("candidate"), F.length("candidate")
    rest = lambda pattern: F.length(F.regexp_replace(F.lower(text), pattern, ""))
    runs = F.size(F.regexp_extract_all(text, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"), F.lit(0)))
    has = lambda pattern: text.rlike(pattern).cast("double")
    return {
        "length": F.least(size, F.lit(200)),
        "kinds": has("[0-9]") + has("[a-z]") + has("[A-Z]") + has("[^0-9a-zA-Z]"),
        "changes": (runs - 1) / size,
        "distinct_share": F.size(F.array_distinct(F.split(F.substring(text, 1, 64), ""))) / F.least(size, F.lit(64)),
        "digit_share": 1 - rest("[0-9]") / size,
        "word_cover": 1 - rest("|".join(WORD_PARTS)) / size,
        "hex": has("^[0-9a-fA-F]+$"),
        "key_word_near": F.lower("before").rlike(KEY_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
        "prose_near": F.size(F.split(F.col("before"), r"[a-z]{2,}[,.]?\s")) - 1,
        "example_path": F.lower("path").rlike(EXAMPLE_PLACES).cast("double"),
    }


def with_features(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns({name: value.cast("double") for name, value in _features().items()})


def unmistakable(candidates: DataFrame) -> DataFrame:
    """Findings that label themselves, for use where no reviewed ones exist: a mixed string assigned to
    a credential's name is a secret; a short word of letters alone, a longer one that is not assigned, or anything in
    an example path, is not."""
    secret = ((F.col("key_word_near") == 1) & (F.col("assigned") == 1) & (F.col("kinds") >= 2)
              & ((F.col("digit_share") > 0) | (F.col("length") >= 16)) & (F.col("example_path") == 0))
    harmless = ((F.col("digit_share") == 0) & ((F.col("assigned") == 0) | (F.col("length") < 16))
                | (F.col("example_path") == 1))
    return candidates.where(secret | harmless).withColumn("is_secret", secret.cast("double"))


def train_forest(labelled: DataFrame) -> PipelineModel | None:
    """A random forest on at most about ``FIT_ROWS`` labelled findings (features and is_secret 0/1); None
    when either kind is missing."""
    counts = {r["is_secret"]: r["count"] for r in labelled.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return None
    shares = F.lit(0.0)
    for kind, n in counts.items():
        shares = F.when(F.col("is_secret") == kind, min(1.0, FIT_ROWS / 2 / n)).otherwise(shares)
    chosen = F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) < shares * 1_000_000
    balance = F.when(F.col("is_secret") == 1, max(1.0, min(counts[0.0], FIT_ROWS / 2) / min(counts[1.0], FIT_ROWS / 2)))
    rows = labelled.where(chosen).withColumn("weight", balance.otherwise(1.0))
    forest = RandomForestClassifier(labelCol="is_secret", weightCol="weight", numTrees=24, maxDepth=5, seed=11,
                                    featureSubsetStrategy="onethird", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, text_key (xxhash64 of its text), start, end, candidate, probability, is_secret.

    ``labelled`` holds reviewed findings (path, candidate, before, after, is_secret); by default the unmistakable
    candidates of ``docs`` stand in for them.  Without examples of both kinds, a candidate
    announced by a credential's name is taken as a secret.
    """
    found = saved(with_features(find_candidates(docs, path)), "candidates")
    model = train_forest(unmistakable(found) if labelled is None else with_features(labelled))
    if model is None:
        scored = found.withColumn("chance", F.col("key_word_near") * F.col("assigned"))
    else:
        scored = model.transform(found).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("doc_id", "text_key", "start", "end", "candidate", F.col("chance").alias("probability"),
                         (F.col("chance") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret cut out of its text by position, and n_chars, where present, brought up to date.

    Overlapping secrets are cut as one.  A doc_id may be null or repeat: secrets belong to a doc_id and text."""
    spans = secrets.where("is_secret").groupBy(F.col("doc_id").alias("secret_doc"), "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    text = F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["upto"]
        before = F.substring(text, done["upto"] + 1, span["start"] - done["upto"])
        return F.struct(F.when(apart, F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"]).alias("text"),
                        F.greatest(span["end"], done["upto"]).alias("upto"))

    cleaned = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("upto")), cut,
                          lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text))))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_key"))
    joined = rows.join(spans, F.col("row.doc_id").eqNullSafe(F.col("secret_doc")) & (F.col("own_key") == F.col("text_key")), "left")
    clean = joined.select("row", F.when(F.col("spans").isNotNull(), cleaned).otherwise(text).alias("clean"), "spans")
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        size = F.length("clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("spans").isNotNull(), size).otherwise(F.col("row.n_chars"))
    return clean.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
