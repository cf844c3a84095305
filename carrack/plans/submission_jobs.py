"""Submission files: export of next-month forecasts, validation, scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carrack.operators import comtrade
from carrack.operators import submissions as sub
from carrack.plans import comtrade_jobs
from carrack.plans.model_jobs import forecast_next
from carrack.session import scratch_path
from carrack.sources.sinks import saved_table, write_csv
from carrack.sources.tables import Tables


def export_submission(spark: SparkSession, data_dir: str, out_dir: str, reporter: str = "USA",
                      **panel_args) -> DataFrame:
    """Write one reporter's next-month forecasts as a CSV file with a header
    line and every field quoted; return the exported rows."""
    rows = sub.export_rows(forecast_next(spark, data_dir, None, **panel_args), reporter).checkpoint()
    write_csv(rows, os.path.join(out_dir, f"submission_{reporter}"), quote_all=True)
    return rows


def submission_export(spark: SparkSession, data_dir: str, reporter: str = "USA", **panel_args) -> DataFrame:
    return export_submission(spark, data_dir, scratch_path(spark, "submission_export"), reporter, **panel_args)


def checked_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub.validate_lines(Tables(spark, data_dir).forecast_submissions)


def validate_submissions(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check every submitted line and write the report of lines and broken
    rules per file.  Returns (checked lines, report)."""
    checked = checked_submissions(spark, data_dir)
    return checked, saved_table(sub.validation_report(checked), os.path.join(out_dir, "submission_report"))


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    checked, _ = validate_submissions(spark, data_dir, scratch_path(spark, "submission_validation"))
    return checked.select("entry_file", "line_no", "valid", "reason")


def submission_scoring(spark: SparkSession, data_dir: str, month: int = 202510) -> DataFrame:
    truth = sub.truth_values(comtrade.monthly_lines(comtrade_jobs.lines_of(spark, data_dir)), month)
    return sub.score(checked_submissions(spark, data_dir), truth)
