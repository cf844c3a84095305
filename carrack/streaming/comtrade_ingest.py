"""Merge statistics-office files continuously as their lines land.

A file's encoding and column names depend on all of its lines and on its
header, which may arrive in any micro-batch.  Each batch therefore

1. appends its raw lines to a staging table (under ``batch_id=<n>``,
   replaced if the batch is replayed after a restart),
2. brings the description of every file it touched up to date: whether all
   lines so far are UTF-8, and the header, and
3. parses its own lines by these descriptions, with the same merge as the
   batch job, and appends them to the result log.  Only when a file's
   description has changed are its earlier lines parsed (again) too; the file
   then starts anew with this batch.

So a line is parsed when its file's header is known, and once more at most,
when a later line shows that the file is not UTF-8.  ``read_merged`` keeps,
per file, the rows since the batch it last started with, each line once.
Derived and unaccepted files produce no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carrack.operators import comtrade
from carrack.operators.joins import small_side
from carrack.session import path_exists, shared_dir
from carrack.sources.tables import COMTRADE_LINES

STAGED_LINES = T.StructType(COMTRADE_LINES.fields + [T.StructField("batch_id", T.LongType())])
VERSIONS = "file_name string, since bigint, utf8 boolean, header_raw binary, batch_id bigint"
MERGED_COLUMNS = ["file_name", "line_no", *[n for n, _ in comtrade.MERGE_COLUMNS]]


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def _latest_versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """For every file its latest description (of the batches ``before`` one): ``since`` is the batch from which its
    merged rows count, ``until`` the last batch that touched it."""
    if not path_exists(spark, path):  # no batch has been merged yet
        return spark.createDataFrame([], "file_name string, since bigint, utf8 boolean, header_raw binary, until bigint")
    versions = spark.read.schema(VERSIONS).parquet(path)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    latest = F.max_by(F.struct("since", "utf8", "header_raw"), "batch_id")
    return (versions.groupBy("file_name").agg(latest.alias("latest"), F.max("batch_id").alias("until"))
            .select("file_name", "latest.*", "until"))


def _touched_files(lines: DataFrame, known: DataFrame, batch_id: int) -> DataFrame:
    """The files of a batch's ``lines``, described by these and by what was ``known`` before."""
    before = known.select("file_name", "since", F.col("utf8").alias("old_utf8"), F.col("header_raw").alias("old_header"))
    files = comtrade.raw_headers(lines).join(before, "file_name", "left").select(
        "file_name", "since", "old_utf8", "old_header",
        (F.col("utf8") & F.coalesce("old_utf8", F.lit(True))).alias("utf8"),
        F.coalesce("old_header", "header_raw").alias("header_raw"))
    same = F.col("utf8").eqNullSafe(F.col("old_utf8")) & F.col("header_raw").eqNullSafe(F.col("old_header"))
    return files.select("file_name", F.when(same, F.col("since")).otherwise(F.lit(batch_id)).cast("long").alias("since"),
                        "utf8", "header_raw", (~same & F.col("since").isNotNull()).alias("anew"))


def _process_batch(spark: SparkSession, staging_dir: str, result_dir: str, reporters, years):
    versions_dir = result_dir + "_versions"

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, staging_dir)
        staged = spark.read.schema(STAGED_LINES).parquet(staging_dir).where(F.col("batch_id") <= batch_id)
        lines = staged.where(F.col("batch_id") == batch_id)
        shared_dir(spark)
        files = _touched_files(lines, _latest_versions(spark, versions_dir, batch_id), batch_id).checkpoint()
        anew = files.where("anew")
        if not anew.isEmpty():
            earlier = staged.where(F.col("batch_id") < batch_id).join(small_side(anew.select("file_name")), "file_name", "left_semi")
            lines = lines.unionByName(earlier)
        wanted = comtrade.select_monthly_files(comtrade.describe(files), reporters, years)
        _write_batch(comtrade.merge_files(lines.drop("batch_id"), wanted), batch_id, result_dir)
        # Written last: rows of a batch that stopped before this do not count until it is replayed.
        _write_batch(files.drop("anew"), batch_id, versions_dir)
    return process


def start_ingest_stream(spark: SparkSession, landing_glob: str, checkpoint_dir: str, out_dir: str,
                        reporters=("USA", "CHN"), years=(2021, 2022, 2025),
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    lines = (spark.readStream.schema(COMTRADE_LINES)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_glob))
    process = _process_batch(spark, os.path.join(out_dir, "staged_lines"),
                             os.path.join(out_dir, "merged"), reporters, years)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current merged rows: for each file, the rows since it last started anew, each line once."""
    merged_dir = os.path.join(out_dir, "merged")
    schema = ", ".join(
        ["file_name string", "line_no int"]
        + [f"{n} {t}" for n, t in comtrade.MERGE_COLUMNS] + ["batch_id bigint"])
    if not path_exists(spark, merged_dir + "_versions"):  # no batch has been merged yet
        return spark.createDataFrame([], schema).drop("batch_id")
    versions = _latest_versions(spark, merged_dir + "_versions").select("file_name", "since", "until")
    rows = spark.read.schema(schema).parquet(merged_dir).join(small_side(versions), "file_name")
    return (rows.where(F.col("batch_id").between(F.col("since"), F.col("until")))
            .dropDuplicates(["file_name", "line_no"]).select(*MERGED_COLUMNS))
