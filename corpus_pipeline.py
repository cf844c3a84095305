"""From raw documents to packed training sequences.

Quality rules, near-duplicate removal, benchmark decontamination, secret redaction and packing run one after
the other.  Each stage reads what its predecessor wrote and, but for the last, returns the columns it was given.
Document ids may be null or repeat, and tables may be empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carrack.llm import decontaminate, findings, neardup, packing, quality
from carrack.llm.common import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    return quality.drop_junk(docs, table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8."""
    return neardup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark window."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets blanked out."""
    return findings.redact_secrets(docs, findings.find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of fixed length."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
