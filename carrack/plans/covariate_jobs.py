"""Stages two and four: external covariates and their enrichment of trade."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.operators import covariates as cov
from carrack.plans import trade_jobs
from carrack.session import scratch_path
from carrack.sources.sinks import saved_table, write_table
from carrack.sources.tables import Tables


def fx_monthly_rates(spark: SparkSession, data_dir: str, start_month: int | None = None,
                     end_month: int | None = None) -> DataFrame:
    return cov.fx_monthly_rates(Tables(spark, data_dir).fx_responses, start_month, end_month)


def fx_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.fx_response_audit(Tables(spark, data_dir).fx_responses)


def commodity_monthly_prices(spark: SparkSession, data_dir: str, start: str = "2020-12-01",
                             end: str = "2025-10-31") -> DataFrame:
    t = Tables(spark, data_dir)
    return cov.commodity_monthly_prices(t.commodity_obs, t.commodity_series, start, end)


def commodity_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    codes = cov.commodity_codes(t.commodity_series)
    return cov.commodity_wide(commodity_monthly_prices(spark, data_dir), codes)


def enrich_external(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    min_products: int = 200, trade: DataFrame | None = None) -> DataFrame:
    """Whole stage two: attach last month's exchange rates and commodity
    prices to every row of ``trade``, by default the HS4 roll-up.  With ``out_dir`` the rate and price tables and
    the enriched table are written as separate outputs."""
    t = Tables(spark, data_dir)
    if trade is None:
        trade = trade_jobs.hs4_rollup(spark, data_dir, min_products)
    rates = cov.fx_monthly_rates(t.fx_responses)
    codes = cov.commodity_codes(t.commodity_series)
    prices = cov.commodity_wide(cov.commodity_monthly_prices(t.commodity_obs, t.commodity_series), codes)
    enriched = cov.attach_external(trade, cov.fx_rate_maps(rates), prices, codes)
    if out_dir is not None:
        write_table(rates, os.path.join(out_dir, "fx_monthly_rates"))
        write_table(prices, os.path.join(out_dir, "commodity_wide"))
        write_table(enriched, os.path.join(out_dir, "hs4_external"))
        return spark.read.schema(enriched.schema).parquet(os.path.join(out_dir, "hs4_external"))
    return enriched


def external_enrichment(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return enrich_external(spark, data_dir, scratch_path(spark, "external_enrichment"), min_products)


def national_accounts(spark: SparkSession, data_dir: str, price_type: str = "Constant prices",
                      adjustment: str = "Seasonally adjusted (SA)") -> DataFrame:
    return cov.national_accounts_rows(Tables(spark, data_dir).macro_indicators, price_type, adjustment)


def indicators_prepare(spark: SparkSession, data_dir: str, price_type: str = "Constant prices",
                       adjustment: str = "Seasonally adjusted (SA)") -> DataFrame:
    rows = national_accounts(spark, data_dir, price_type, adjustment)
    return cov.indicators_wide(rows, cov.indicator_columns(rows))


def indicator_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.indicator_name_collisions(national_accounts(spark, data_dir))


def reer_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.reer_long(Tables(spark, data_dir).reer_wide).select(
        "country_id", "indicator", "month_id", "REER")


def reer_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.reer_fanout(cov.reer_long(Tables(spark, data_dir).reer_wide))


def enrich_indicators(spark: SparkSession, data_dir: str, min_products: int = 200,
                      trade: DataFrame | None = None) -> DataFrame:
    """Same-month indicators and exchange rates on every row of ``trade``, any table
    with ``country_id`` and ``month_id``; by default the HS4 roll-up."""
    if trade is None:
        trade = trade_jobs.hs4_rollup(spark, data_dir, min_products)
    rows = national_accounts(spark, data_dir)
    indicators = cov.indicators_wide(rows, cov.INDICATOR_COLUMNS)
    return cov.attach_indicators(trade, indicators, cov.reer_long(Tables(spark, data_dir).reer_wide))


def add_indicators(spark: SparkSession, data_dir: str, out_dir: str,
                   min_products: int = 200, trade: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Whole stage four: write the enriched table and, as ``enrichment_coverage``, the
    counts of rows with any indicator value and of rows with REER."""
    back = saved_table(enrich_indicators(spark, data_dir, min_products, trade), os.path.join(out_dir, "with_indicators"))
    return back, saved_table(cov.enrichment_coverage(back), os.path.join(out_dir, "enrichment_coverage"))


def indicator_enrichment(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    back, _ = add_indicators(spark, data_dir, scratch_path(spark, "indicator_enrichment"), min_products)
    return back


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.enrichment_coverage(enrich_indicators(spark, data_dir))
