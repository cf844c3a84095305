"""Stage-one trade queries against their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from carrack.plans import sql, trade_jobs
from oracle import assert_same, duck

ROLLUP_KEY = ["reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4"]

CASES = [
    ("hs4_value_rollup", trade_jobs.hs4_value_rollup, ROLLUP_KEY),
    ("product_diversity", trade_jobs.product_diversity, ["reporter", "month_id", "country_id"]),
    ("product_dimension", trade_jobs.product_dimension, ["product_id_hs4"]),
    ("stage_audit", trade_jobs.stage_audit, ["reporter"]),
    ("trade_balance", trade_jobs.trade_balance, ["reporter", "month_id", "country_id"]),
    ("partner_top20", trade_jobs.partner_top20, ["reporter", "rank"]),
    ("monthly_totals", trade_jobs.monthly_totals, ["reporter", "month_id", "trade_flow_name"]),
    ("trade_extract_validation", trade_jobs.trade_extract_validation, ["line_id"]),
    ("trade_mirror_check", trade_jobs.trade_mirror_check, ["month_id", "exporter", "importer", "product_id_hs4"]),
    ("trade_value_outliers", trade_jobs.trade_value_outliers, ["line_id"]),
    ("reporting_delay", trade_jobs.reporting_delay, ["reporter", "month_id", "delay"]),
    ("partner_name_variants", trade_jobs.partner_name_variants, ["reporter", "country_id", "country_name"]),
]


@pytest.mark.parametrize("name,fn,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, fn, keys):
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql.load(name)), keys)


@pytest.mark.parametrize("gate", [15, 40])
def test_gated_rollup_with_lower_gate(spark, sf001, gate):
    # The default gate of 200 products leaves no partner-month at this scale,
    # so the gate is lowered on both sides to exercise it.
    expected = duck(sf001, sql.load("hs4_rollup").replace("> 200", f"> {gate}"))
    assert len(expected) > 0
    assert_same(trade_jobs.hs4_rollup(spark, sf001, min_products=gate), expected, ROLLUP_KEY)


def test_ingest_round_trip_keeps_codes_and_replaces_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    first = trade_jobs.ingest_trade_extracts(spark, sf001, out, min_products=15).toPandas()
    again = trade_jobs.ingest_trade_extracts(spark, sf001, out, min_products=15).toPandas()
    assert len(first) == len(again) > 0
    assert first["product_id_hs4"].str.len().eq(4).all()
    assert (first["year"] == first["month_id"] // 100).all()
    expected = duck(sf001, sql.load("trade_extract_ingest").replace("> 200", "> 15"))
    assert_same(trade_jobs.ingest_trade_extracts(spark, sf001, out, min_products=15), expected, ROLLUP_KEY)


def test_submission_scope_inclusive_gate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = duck(data_dir, sql.load("submission_scope").replace(">= 200", ">= 100"))
    assert len(expected) > 0
    got = trade_jobs.submission_scope(spark, data_dir, min_products=100)
    assert_same(got, expected, ["reporter", "trade_flow_name", "rank"])


def test_rollup_conserves_value(spark, sf001):
    lines = trade_jobs.clean_lines(spark, sf001)
    rolled = trade_jobs.value_rollup(spark, sf001)
    total_lines = lines.agg({"trade_value": "sum"}).first()[0]
    total_rolled = rolled.agg({"trade_value": "sum"}).first()[0]
    assert total_rolled == pytest.approx(total_lines, rel=1e-12)
