"""Keeping the HS4 value table current by rebuilding only the months that further customs lines change.

Every run counts and fingerprints the clean lines of each reporter and month.  A fingerprint is a sum of line hashes, so
it doesn't depend on the lines' order, and lines that were re-sent or are not clean leave it as it was.  Months
whose fingerprint is new or different are rolled up again and replace their partition.  The fingerprints are noted
after the table is written: a run that stops in between is repeated in full by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.operators import trade
from carrack.operators.joins import join_small
from carrack.session import path_exists, scratch_path
from carrack.sources.sinks import read_back, saved_table, write_partitioned

MONTH = ["reporter", "month_id"]
NOTED = "reporter string, month_id int, n_lines bigint, fingerprint decimal(38,0), run bigint"
TABLE = ("trade_flow_name string, country_id string, product_id_hs4 string, trade_value double, n_lines bigint, "
         "reporter string, month_id int")


def noted_months(spark, out_dir: str) -> DataFrame:
    """The latest note on every month: n_lines, fingerprint and the run that wrote it."""
    path = os.path.join(out_dir, "months")
    if not path_exists(spark, path):
        return spark.createDataFrame([], NOTED)
    latest = F.max_by(F.struct("n_lines", "fingerprint", "run"), "run")
    return spark.read.schema(NOTED).parquet(path).groupBy(*MONTH).agg(latest.alias("note")).select(*MONTH, "note.*")


def refresh_value_table(trade_rows: DataFrame, out_dir: str) -> DataFrame:
    """Bring the table in ``out_dir`` up to date with all of ``trade_rows``.

    Returns one row per reporter and month: status (new, changed or unchanged), n_new_lines (clean lines that the
    last run did not have), and the month's n_rows and trade_value."""
    spark = trade_rows.sparkSession
    lines = saved_table(trade.clean_trade_lines(trade_rows), scratch_path(spark, "clean-lines"))
    mark = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in sorted(lines.columns)])
    months = lines.groupBy(*MONTH).agg(F.count("*").alias("n_lines"), F.sum(mark.cast("decimal(20,0)")).cast("decimal(38,0)").alias("fingerprint"))
    before = noted_months(spark, out_dir).withColumnsRenamed({"n_lines": "old_lines", "fingerprint": "old"})
    status = (F.when(F.col("old").isNull(), "new").when(F.col("old") != F.col("fingerprint"), "changed").otherwise("unchanged"))
    checked = saved_table(join_small(months, before, MONTH).withColumn("status", status), scratch_path(spark, "checked-months"))
    stale = checked.where("status != 'unchanged'")
    if not stale.isEmpty():
        rolled = trade.hs4_value_rollup(join_small(lines, stale.select(*MONTH), MONTH, "left_semi")).drop("country_name")
        write_partitioned(rolled, os.path.join(out_dir, "values"), MONTH)
        run = (checked.agg(F.max("run")).first()[0] or 0) + 1
        write_partitioned(stale.select(*MONTH, "n_lines", "fingerprint", F.lit(run).cast("long").alias("run")),
                          os.path.join(out_dir, "months"), ["run"])
    totals = value_table(spark, out_dir).groupBy(*MONTH).agg(F.count("*").alias("n_rows"), F.sum("trade_value").alias("trade_value"))
    return join_small(checked, totals, MONTH).select(
        *MONTH, "status", (F.col("n_lines") - F.coalesce("old_lines", F.lit(0))).alias("n_new_lines"), "n_rows", "trade_value")


def value_table(spark, out_dir: str) -> DataFrame:
    """The table as the last run left it, with the columns of the HS4 value roll-up."""
    path = os.path.join(out_dir, "values")
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE).select(*trade.ROLLUP_KEYS, "trade_value", "n_lines")
    return read_back(spark, path, TABLE).select(*trade.ROLLUP_KEYS, "trade_value", "n_lines")
