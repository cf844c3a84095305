"""Stage one: customs extracts to the gated HS4 table, and its reports.

Each public function takes a session and the folder holding the landed
tables and returns a DataFrame; jobs that write take an output folder too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.operators import trade, trade_checks
from carrack.session import scratch_path, shared_dir
from carrack.sources.sinks import read_back, saved_table, write_partitioned, write_table
from carrack.sources.tables import Tables


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.clean_trade_lines(Tables(spark, data_dir).trade_rows)


def value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.hs4_value_rollup(clean_lines(spark, data_dir))


def hs4_rollup(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    t = Tables(spark, data_dir)
    return trade.hs4_rollup(trade.clean_trade_lines(t.trade_rows), t.hs4_names, min_products)


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.partner_name_variants(clean_lines(spark, data_dir))


def hs4_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_rollup(spark, data_dir).select(
        "reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4",
        "trade_value", "n_lines")


def product_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts are insensitive to re-sent copies, so the line-level
    # de-duplication shuffle is skipped: only distinct (partner, flow, code)
    # tuples, combined map-side, are shuffled.
    t = Tables(spark, data_dir)
    codes = (trade.clean_trade_lines(t.trade_rows, dedupe=False)
             .select("reporter", "month_id", "country_id", "trade_flow_name", "product_id_hs4")
             .distinct())
    return trade.product_diversity(codes)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.product_dimension(Tables(spark, data_dir).hs4_names)


def stage_audit(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return trade.stage_audit(trade.with_product_diversity(value_rollup(spark, data_dir)), min_products)


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.trade_balance(value_rollup(spark, data_dir))


def partner_top20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return trade.partner_ranking(value_rollup(spark, data_dir), n)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.monthly_totals(value_rollup(spark, data_dir))


def submission_scope(spark: SparkSession, data_dir: str, month: int = 202412, n: int = 20,
                     min_products: int = 200) -> DataFrame:
    return trade.submission_scope(value_rollup(spark, data_dir), month, n, min_products)


def trade_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reporters' figures for the trade between them."""
    return trade_checks.mirrored_flows(value_rollup(spark, data_dir))


def trade_value_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.5, min_lines: int = 10) -> DataFrame:
    """Customs lines with values unusual for their product."""
    shared_dir(spark)
    return trade_checks.value_outliers(clean_lines(spark, data_dir), threshold, min_lines)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each month's customs lines arrive."""
    return trade_checks.reporting_delay(trade.clean_trade_lines(Tables(spark, data_dir).trade_rows, further=("loaded_at",)))


def ingest_trade_extracts(spark: SparkSession, data_dir: str, out_dir: str,
                          min_products: int = 200) -> DataFrame:
    """Whole stage one: read the extracts with their declared schema, build
    the gated HS4 table with names, write it partitioned by reporter and
    year, and read it back.  A run replaces the whole table."""
    table = hs4_rollup(spark, data_dir, min_products).withColumn("year", (F.col("month_id") / 100).cast("int"))
    path = os.path.join(out_dir, "hs4_trade")
    write_partitioned(table, path, ["reporter", "year"], whole=True)
    back = read_back(spark, path, table.schema)
    return back.select("reporter", "year", "month_id",
                       "trade_flow_name", "country_id", "country_name", "product_id_hs4",
                       "trade_value", "nb_product", "product_name_hs4")


def trade_extract_ingest(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return ingest_trade_extracts(spark, data_dir, scratch_path(spark, "trade_extract_ingest"),
                                 min_products)


def validate_trade_extracts(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check every raw line in one pass.  Accepted lines go to ``clean`` with every
    column the roll-up reads, rejected ones with their reason to ``quarantine``,
    counts per reason to ``reasons``.  Returns (checked lines, counts)."""
    checked = saved_table(trade.trade_line_checks(Tables(spark, data_dir).trade_rows), os.path.join(out_dir, "checked"))
    write_table(checked.where("accepted").drop("reason", "accepted"), os.path.join(out_dir, "clean"))
    write_table(checked.where("not accepted").drop("accepted"), os.path.join(out_dir, "quarantine"))
    return checked, saved_table(checked.groupBy("reason").count(), os.path.join(out_dir, "reasons"))


def trade_extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    checked, _ = validate_trade_extracts(spark, data_dir, scratch_path(spark, "trade_extract_validation"))
    return checked.select("line_id", "accepted", "reason")
