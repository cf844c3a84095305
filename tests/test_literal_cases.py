"""Small literal inputs with hand-worked answers."""

from __future__ import annotations

from carrack.functions.codes import customs_flow, hs4_of_product, partner_id
from carrack.functions.csvtext import csv_fields, raw_tokens
from carrack.operators import baseline
from carrack.operators.comtrade import normalize_merged
from carrack.operators.panel import last_observation
from carrack.operators.trade import product_dimension, trade_line_checks
from carrack.plans import trade_jobs
from carrack.session import path_exists


def test_quoted_field_of_any_length_is_one_field(spark):
    long = '"' + 'a,""b' * 200_000 + '"'
    row = spark.createDataFrame([(f"x,{long},y",)], "line string").select(raw_tokens("line").alias("f")).first()
    assert [len(f) for f in row.f] == [1, len(long), 1]


def test_quotes_are_removed_and_empty_fields_are_null(spark):
    row = spark.createDataFrame([('"","a ""b"", c",,",x, ',)], "line string").select(csv_fields("line").alias("f")).first()
    assert row.f == [None, 'a "b", c', None, '"', "x", " "]


def test_blank_product_codes_are_dropped(spark):
    names = spark.createDataFrame([("  ", "blank", 1), ("101", " live animals ", 2)],
                                  "product_id_hs4 string, product_name_hs4 string, sheet_row int")
    assert [tuple(r) for r in product_dimension(names).collect()] == [("0101", "live animals")]


def test_last_observation_of_an_all_null_history_is_null(spark):
    rows = spark.createDataFrame([("USA", "0101", "DEU", "Export", [None, None], [202501, 202502])],
                                 "reporter string, product_id_hs4 string, country_id string, trade_flow_name string, "
                                 "values array<double>, months array<int>")
    row = last_observation(rows).first()
    assert (row.last_obs_value, row.last_obs_month) == (None, 202502)


def test_rollup_returns_only_this_runs_rows(spark, sf001, tmp_path):
    assert trade_jobs.ingest_trade_extracts(spark, sf001, str(tmp_path), min_products=15).count() > 0
    assert trade_jobs.ingest_trade_extracts(spark, sf001, str(tmp_path), min_products=100_000).count() == 0


def test_path_exists_takes_uris(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and path_exists(spark, f"file:{tmp_path}")
    assert not path_exists(spark, f"file:{tmp_path}/none")


def test_table_holds_only_the_last_runs_partitions(spark, sf001, tmp_path):
    trade_jobs.ingest_trade_extracts(spark, sf001, str(tmp_path), min_products=15)
    trade_jobs.ingest_trade_extracts(spark, sf001, str(tmp_path), min_products=100_000)
    assert not list((tmp_path / "hs4_trade").glob("reporter=*"))


def test_normalised_lines_may_lack_flow_month_and_reporter(spark):
    lines = [("f", 1, "USA", 202101, "Import", "deu ", "Germany", "101", 1.0, 1.0), ("f", 2, None, None, None, "DEU", None, "0102", 2.0, 1.0),
             ("f", 3, None, None, None, "DEU", None, "0103", 2.0, 1.0), ("f", 4, "USA", 202101, "Import", None, "x", "0101", 1.0, 1.0)]
    merged = spark.createDataFrame(lines, "file_name string, line_no int, reporterISO string, period int, flowDesc string, partnerISO string, "
                                   "partnerDesc string, cmdCode string, primaryValue double, qty double")
    rows = normalize_merged(merged, min_products=0).collect()
    assert {r.line_no: r.nb_product for r in rows} == {1: 1, 2: 2, 3: 2}


def test_backtest_base_of_a_short_negative_history_is_positive(spark):
    months = list(range(202101, 202107))
    rows = [([-5.0] * 6, months, 6, 7), ([-5.0] * 5 + [None], months, 6, 7), ([3.0] * 6, months, 6, 7)]
    histories = spark.createDataFrame(rows, "values array<double>, months array<int>, n int, tm int")
    found = baseline.baseline(histories).select(baseline.backtest_base().alias("b")).collect()
    assert [r.b for r in found] == [1e-8, 1e-8, 3.0]


def test_any_white_space_around_customs_values_is_ignored(spark):
    rows = [(1, "USA", 202301, "\tcan\n", "Canada", " 010121\r", "\texports ", 1.0), (2, "USA", 202301, "C N", "x", "0101", "import", 1.0)]
    lines = spark.createDataFrame(rows, "line_id long, reporter string, month_id int, country_id string, country_name string, "
                                  "product_id string, trade_flow_name string, trade_value double")
    assert {r.line_id: r.reason for r in trade_line_checks(lines).collect()} == {1: None, 2: "no_partner"}
    clean = lines.select(partner_id("country_id"), hs4_of_product("product_id"), customs_flow("trade_flow_name")).first()
    assert tuple(clean) == ("CAN", "0101", "Exports")
