"""What jobs write beside the table they return: clean and quarantined lines, counts and reports."""

from __future__ import annotations

import random

import pytest

from carrack.operators import comtrade, model
from carrack.plans import baseline_jobs, comtrade_jobs, covariate_jobs, submission_jobs, trade_jobs


def test_clean_customs_lines_can_feed_the_rollup(spark, data_root, tmp_path):
    checked, counts = trade_jobs.validate_trade_extracts(spark, f"{data_root}/odd", str(tmp_path))
    clean, rejected = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine"))
    assert {"reporter", "month_id", "country_id", "product_id", "trade_flow_name", "trade_value"} <= set(clean.columns)
    assert clean.count() + rejected.count() == checked.count() == sum(r["count"] for r in counts.collect())
    assert rejected.where("reason is null").isEmpty()


def test_statistics_lines_are_quarantined_and_counted(spark, data_root, tmp_path):
    checked, counts = comtrade_jobs.validate_comtrade_lines(spark, f"{data_root}/odd", str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == checked.where("reason is not null").count()
    assert sum(r["count"] for r in counts.collect()) == checked.count() > 0


def test_merge_lists_skipped_files(spark, data_root, tmp_path):
    _, skipped = comtrade_jobs.merge_comtrade_files(spark, f"{data_root}/sf0.01", str(tmp_path), "CHN")
    listed = spark.read.parquet(f"{tmp_path}/skipped_files")
    assert sorted(r.file_name for r in listed.collect()) == sorted(r.file_name for r in skipped.collect())


def test_submission_report_counts_lines_per_file(spark, sf001, tmp_path):
    checked, report = submission_jobs.validate_submissions(spark, sf001, str(tmp_path))
    expected = {r.entry_file: r["count"] for r in checked.groupBy("entry_file").count().collect()}
    assert {r.entry_file: r.n_lines for r in report.collect()} == expected


def test_indicators_attach_to_statistics_office_rows(spark, sf001, tmp_path):
    rows = comtrade_jobs.normalized_rows(spark, sf001, min_products=5)
    table, coverage = covariate_jobs.add_indicators(spark, sf001, str(tmp_path), trade=rows)
    assert {"quantity", "REER"} <= set(table.columns) and table.count() >= rows.count() > 0
    assert not coverage.isEmpty()


def test_saved_merged_lines_are_read_by_column(spark, sf001):
    rows = comtrade_jobs.normalized_rows(spark, sf001, min_products=5).select("country_id", "trade_value")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "primaryValue" in plan and "partnerDesc" not in plan


def test_missing_columns_are_named_with_their_file(spark):
    # A made-up monthly file without partnerISO.
    header = b"reporterISO,period,flowDesc,partnerDesc,cmdCode,primaryValue,qty"
    lines = spark.createDataFrame([("USA_M_202101_HS4.csv", 0, bytearray(header)),
                                   ("USA_M_202101_HS4.csv", 1, bytearray(b"USA,202101,Import,Canada,0101,5,1"))],
                                  "file_name string, line_no int, raw binary")
    with pytest.raises(ValueError, match="partnerISO in USA_M_202101_HS4.csv"):
        comtrade.check_monthly_headers(lines, ("USA",), (2021,))


def test_unconverged_fits_are_an_error():
    model.require_converged({"USA": {"status": "converged"}, "FRA": {"status": "too_few_rows"}})
    with pytest.raises(ValueError, match="CHN .iteration_limit."):
        model.require_converged({"USA": {"status": "converged"}, "CHN": {"status": "iteration_limit"}})


def test_forecast_files_in_name_order_are_sorted(spark, tmp_path):
    keys = [(m, f"{p:04d}", c, f) for m in (202511, 202512) for p in range(150) for c in ("CAN", "DEU") for f in ("Export", "Import")]
    rows = random.Random(1).sample(keys, len(keys))
    table = spark.createDataFrame(rows, "month_id int, product_id_hs4 string, country_id string, trade_flow_name string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    back = baseline_jobs.write_forecasts(spark, table, str(tmp_path), "forecasts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(r) for r in back.collect()) == keys
    files = sorted((tmp_path / "forecasts").glob("month_id=*/*.parquet"))
    found = [(int(f.parent.name[9:]), *r) for f in files for r in
             spark.read.parquet(str(f)).select("product_id_hs4", "country_id", "trade_flow_name").collect()]
    assert len(files) > 2 and found == keys
