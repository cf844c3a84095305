"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carrack.session import scratch_path

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation
    of every earlier step.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_turn(spark: SparkSession, parts: Iterable[DataFrame], name: str) -> DataFrame:
    """The rows of ``parts``, at least one, written one after the other into one table and read back.

    Each part's shuffle files are deleted when it is written, so the disk holds those of one part at a time.
    """
    path, before = scratch_path(spark, name), spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(part.schema).parquet(path)
