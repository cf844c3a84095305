"""The corpus operators run over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.llm import (
    decontaminate, findings, licenses, neardup, packing, passages, personal, quality, tokenfiles, tokenlinks, webtext,
)
from carrack.llm.common import saved, table
from carrack.session import scratch_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates: 3-word shingles, similarity 0.85."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), width=3, similarity=0.85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontaminate.decontamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate secrets in all documents with the forest's verdict."""
    return findings.find_secrets(table(spark, data_dir, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.pack(table(spark, data_dir, "documents")).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe them as read back."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_tokens(table(spark, data_dir, "documents"), path)
    return tokenfiles.read_tokens(spark, path).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it stays."""
    measured = saved(quality.measure(table(spark, data_dir, "documents")).select("doc_id", "lang", "quality"), "quality")
    cutoffs = quality.certified_cutoffs(measured, table(spark, data_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return measured.select("doc_id", *[f"quality.{n}" for n in names], quality.kept(cutoffs).alias("kept"),
                           "quality.junk_score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that documents share."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal.personal_data_report(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return webtext.extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer stand for each other in every document."""
    return tokenlinks.alignment_report(table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return licenses.license_report(table(spark, data_dir, "documents"))
