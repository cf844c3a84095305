"""Writers for job outputs.

Partitioned outputs use dynamic partition overwrite: a run replaces exactly
the partitions it produces and leaves the others, so re-running a job, or
running it again after it stopped part-way, gives the same table and never
appends duplicates.  Spark's commit protocol stages files per task and only
moves them into place when the job commits, so a lost executor's partial
output never becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      fmt: str = "parquet", whole: bool = False, order: tuple[str, ...] = ()) -> str:
    """Replace the partitions that ``df`` has rows for, or with ``whole`` the table: partitions that only an earlier
    run filled then go too.

    With ``order`` every partition's files, read by name, are sorted by these columns, and readers skip files by
    them.  Finding the ranges reads ``df`` a second time, so it should be a saved table then."""
    if order:
        df = df.repartitionByRange(*partition_by, *order)
    # Rows are sorted by the partition columns inside each task so a task keeps
    # one output file open at a time; no shuffle, so a hot partition value is
    # written by many tasks in parallel rather than by one.
    (df.sortWithinPartitions(*partition_by, *order)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy(*partition_by)
       .format(fmt)
       .save(path))
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def saved_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table and read back."""
    return read_back(df.sparkSession, write_table(df, path), df.schema)


def write_csv(df: DataFrame, path: str, quote_all: bool = False, single_file: bool = True) -> str:
    """UTF-8 CSV with a header line; every field quoted when ``quote_all``."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", quote_all)
        .option("encoding", "UTF-8")
        .csv(path))
    return path


def read_back(spark, path: str, schema) -> "DataFrame":
    """Read a written table with the schema it was written with, so an empty
    output (no data files) still reads as an empty table of the right shape."""
    return spark.read.schema(schema).parquet(path)
