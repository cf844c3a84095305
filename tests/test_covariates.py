"""Exchange rates, commodity prices, national accounts and REER against
reference SQL, on the regular and the deliberately dirty tables."""

from __future__ import annotations

import pytest

from carrack.plans import covariate_jobs as cj
from carrack.plans import sql
from oracle import assert_same, duck

CASES = [
    ("fx_monthly_rates", cj.fx_monthly_rates, ["month_id_join", "currency"]),
    ("fx_response_audit", cj.fx_response_audit, ["requested_date"]),
    ("commodity_monthly_prices", cj.commodity_monthly_prices, ["series_code", "month_id_join"]),
    ("indicators_prepare", cj.indicators_prepare, ["country_id", "month_id"]),
    ("reer_prepare", cj.reer_prepare, ["country_id", "indicator", "month_id"]),
    ("reer_fanout_report", cj.reer_fanout_report, ["country_id", "month_id"]),
    ("commodity_wide", cj.commodity_wide, ["month_id_join"]),
    ("indicator_name_collisions", cj.indicator_name_collisions, ["country_id", "month_id", "name"]),
]

ENRICH_KEY = ["reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4", "reer_indicator"]


@pytest.mark.parametrize("gate", [15])
def test_indicator_enrichment_and_coverage(spark, sf001, gate):
    # Lowered gate on both sides: no partner-month reaches 200 products here.
    enriched = duck(sf001, sql.load("indicator_enrichment").replace("> 200", f"> {gate}"))
    assert len(enriched) > 0
    assert_same(cj.enrich_indicators(spark, sf001, gate), enriched, ENRICH_KEY)
    coverage = duck(sf001, sql.load("enrichment_coverage").replace("> 200", f"> {gate}"))
    from carrack.operators import covariates as cov
    assert_same(cov.enrichment_coverage(cj.enrich_indicators(spark, sf001, gate)), coverage, ["reporter"])


@pytest.mark.parametrize("name,fn,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, fn, keys):
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql.load(name)), keys)


def test_commodity_wide_has_every_catalogue_column(spark, sf001):
    wide = cj.commodity_wide(spark, sf001)
    monthly = cj.commodity_monthly_prices(spark, sf001).toPandas()
    assert wide.columns[0] == "month_id_join" and len(wide.columns) == 19
    pdf = wide.toPandas().set_index("month_id_join")
    assert set(pdf.index) == set(monthly["month_id_join"])
    for row in monthly.itertuples():
        cell = pdf.loc[row.month_id_join, row.series_code]
        assert (cell != cell and row.value != row.value) or cell == pytest.approx(row.value)


def test_december_is_joined_to_january(spark, sf001):
    rates = cj.fx_monthly_rates(spark, sf001).toPandas()
    dec = rates[rates["snapshot_date"].astype(str).str.startswith("2021-12")]
    assert (dec["month_id_join"] == 202201).all() and len(dec) > 0
