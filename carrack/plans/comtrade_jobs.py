"""Stage three: statistics-office CSV files to canonical trade rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.operators import comtrade
from carrack.session import scratch_path
from carrack.sources.line_files import read_lines
from carrack.sources.sinks import read_back, saved_table, write_partitioned
from carrack.sources.tables import Tables, spread

DEFAULT_YEARS = (2021, 2022, 2025)
REPORTERS = ("USA", "CHN")


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    # Tokenising lines is the CPU-heavy step of this stage.
    return spread(Tables(spark, data_dir).comtrade_lines)


def comtrade_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return comtrade.inventory_report(comtrade.file_inventory(lines_of(spark, data_dir)))


def ragged_header_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    return comtrade.ragged_headers(comtrade.file_inventory(lines_of(spark, data_dir)))


def merged_lines(spark: SparkSession, data_dir: str, reporters=("USA",),
                 years=DEFAULT_YEARS) -> DataFrame:
    return comtrade.merge_monthly(lines_of(spark, data_dir), reporters, years)


def merge_comtrade_files(spark: SparkSession, data_dir: str, out_dir: str, reporter: str = "USA",
                         years=DEFAULT_YEARS) -> tuple[DataFrame, DataFrame]:
    """Whole stage-three read for one reporter: probe encodings, name fields
    from each file's header, merge, and write one output per reporter, year
    and flow.  Returns the merged table read back and the files skipped for
    lacking a ``qty`` column, which are also listed in ``skipped_files``."""
    lines = lines_of(spark, data_dir)
    merged = comtrade.merge_monthly(lines, (reporter,), years)
    parts = merged.select(
        "*",
        F.substring("file_name", 1, 3).alias("reporter"),
        F.substring("file_name", 7, 4).cast("int").alias("year"),
        F.substring("file_name", 5, 1).alias("flow"))
    path = os.path.join(out_dir, "comtrade_merged")
    write_partitioned(parts, path, ["reporter", "year", "flow"])
    back = (read_back(spark, path, parts.schema)
            .where((F.col("reporter") == reporter) & F.col("year").isin(list(years)))
            .select("file_name", "line_no", *[n for n, _ in comtrade.MERGE_COLUMNS]))
    skipped = comtrade.skipped_monthly_files(lines, (reporter,), years)
    return back, saved_table(skipped, os.path.join(out_dir, "skipped_files"))


def comtrade_merge(spark: SparkSession, data_dir: str, reporter: str = "USA",
                   years=DEFAULT_YEARS) -> DataFrame:
    merged, _ = merge_comtrade_files(spark, data_dir, scratch_path(spark, "comtrade_merge"),
                                     reporter, years)
    return merged


def ingest_folder(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of statistics-office CSV files of any encoding, layout and size into one typed table.

    Files are read in splits, so a large one is parsed by many tasks.  The merged table keeps every known column and is
    written by reporter, year and flow; files that are skipped are listed with the reason in ``skipped_files``.
    The folder stays as it is.  Returns (merged table, skipped files)."""
    lines = read_lines(spark, folder)
    files = saved_table(comtrade.file_headers(lines), os.path.join(out_dir, "files"))
    parts = comtrade.merge_files(lines, files, comtrade.ALL_COLUMNS).select(
        "*", F.substring("file_name", 1, 3).alias("reporter"), F.substring("file_name", 7, 4).cast("int").alias("year"),
        F.substring("file_name", 5, 1).alias("flow"))
    path = os.path.join(out_dir, "comtrade_files")
    write_partitioned(parts, path, ["reporter", "year", "flow"])
    skipped = saved_table(comtrade.skipped_files(files), os.path.join(out_dir, "skipped_files"))
    return read_back(spark, path, parts.schema).drop("reporter", "year", "flow"), skipped


def normalized_rows(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    """Canonical rows of both reporters.  The files are described once, for the
    header check and for parsing.  The merged lines are saved as a table: the
    diversity count and the rows it gates both read them, each only its own
    columns, and parsing the files is the costly step.  A file without one of
    the needed columns is an error."""
    lines = lines_of(spark, data_dir).where(comtrade.monthly_name_filter(REPORTERS, DEFAULT_YEARS))
    # Files are chosen among the saved descriptions, so that no name is matched again for every line.
    files = comtrade.select_monthly_files(saved_table(comtrade.file_headers(lines), scratch_path(spark, "monthly-files")),
                                          REPORTERS, DEFAULT_YEARS)
    comtrade.check_headers(files)
    merged = saved_table(comtrade.merge_files(lines, files, comtrade.NORMALIZE_COLUMNS),
                         scratch_path(spark, "merged-lines"))
    return comtrade.normalize_merged(merged, min_products)


def normalize_comtrade(spark: SparkSession, data_dir: str, out_dir: str,
                       min_products: int = 200) -> DataFrame:
    """Canonical rows of both reporters with the per-flow diversity gate,
    written partitioned by reporter, year and flow, and read back."""
    rows = normalized_rows(spark, data_dir, min_products).withColumn(
        "year", (F.col("month_id") / 100).cast("int"))
    path = os.path.join(out_dir, "comtrade_canonical")
    rows = rows.withColumn("flow", F.col("trade_flow_name"))
    write_partitioned(rows, path, ["reporter", "year", "flow"])
    return read_back(spark, path, rows.schema).select(
        "file_name", "line_no", "reporter", "month_id", "trade_flow_name", "country_id",
        "country_name", "product_id_hs4", "trade_value", "quantity", "nb_product")


def comtrade_normalize(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return normalize_comtrade(spark, data_dir, scratch_path(spark, "comtrade_normalize"), min_products)


def repair_combined_extract(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Repair shifted-header combined extracts, keep large-quantity lines and
    write one output per year and flow (flow lower-cased in the name)."""
    lines = lines_of(spark, data_dir)
    comtrade.check_combined_names(lines)
    repaired = comtrade.repair_combined(lines)
    path = os.path.join(out_dir, "combined_by_year_flow")
    parts = repaired.withColumn("year", F.col("refYear")).withColumn("flow", F.lower("flowDesc"))
    write_partitioned(parts, path, ["year", "flow"])
    return read_back(spark, path, parts.schema).select(
        "file_name", "line_no", *[n for n, _ in comtrade.COMBINED_COLUMNS])


def combined_extract_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_combined_extract(spark, data_dir, scratch_path(spark, "combined_extract_repair"))


def value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return comtrade.value_inventory(merged_lines(spark, data_dir, REPORTERS, DEFAULT_YEARS))


def validate_comtrade_lines(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate every monthly data line.  ``checked`` holds all verdicts,
    ``quarantine`` the lines with a reason and ``reasons`` the counts per file and
    reason.  Returns (verdicts, counts)."""
    checked = saved_table(comtrade.validate_monthly_lines(lines_of(spark, data_dir)), os.path.join(out_dir, "checked"))
    saved_table(checked.where(F.col("reason").isNotNull()), os.path.join(out_dir, "quarantine"))
    return checked, saved_table(checked.groupBy("file_name", "reason").count(), os.path.join(out_dir, "reasons"))


def comtrade_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_comtrade_lines(spark, data_dir, scratch_path(spark, "comtrade_line_validation"))[0]
