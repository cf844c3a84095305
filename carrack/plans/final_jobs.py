"""Finished trade tables: all covariates on every row, and forecasts evaluated over several months.

The evaluation handles its test months together.  A row of the panel is copied for every test month
it can teach or test, and the copy's reporter names that month too.  All that is computed per
reporter (aligned series, encodings, covariate choice, fit) is thereby computed per test month, in
the same number of jobs for any number of months.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrack.functions.codes import customs_flow, pad_hs4, partner_id
from carrack.functions.metrics import smape, smape_pairs
from carrack.operators import covariates as cov
from carrack.operators import panel as pn
from carrack.operators import trade_checks
from carrack.operators.joins import join_small, small_side
from carrack.operators.settings import DEFAULTS, ForecastSettings
from carrack.operators.trade import product_dimension
from carrack.plans.baseline_jobs import write_forecasts
from carrack.plans.covariate_jobs import enrich_external, enrich_indicators, national_accounts
from carrack.plans.model_jobs import ForecastContext, SeriesStatistics, fit_together, holdout_scores
from carrack.plans.panel_jobs import SeriesViews, commodity_prices, harmonised_sources
from carrack.session import scratch_path
from carrack.sources.sinks import read_back, saved_table, write_partitioned
from carrack.sources.tables import Tables

TEST_MONTHS = (202508, 202509, 202510)
SETTINGS = {
    "default": DEFAULTS,
    "no_covariates": replace(DEFAULTS, covariates=()),
    "eps_base_0": replace(DEFAULTS, eps_base=0.0),
    "backtest_6": replace(DEFAULTS, backtest_depth=6),
    "short_12": replace(DEFAULTS, short_series=12),
    "as_published": replace(DEFAULTS, lags_from_full_history=True, zero_repeated_covariates=True),
}


def final_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the finished tables with its reporter and with ids, codes and flow names in one form."""
    return Tables(spark, data_dir).final_tables.withColumns({
        "reporter": F.substring("file_name", 1, 3), "country_id": partner_id("country_id"),
        "product_id_hs4": pad_hs4("product_id_hs4"),
        "trade_flow_name": F.when(F.col("trade_flow_name").isin("Export", "Import"), customs_flow("trade_flow_name"))
                            .otherwise(F.col("trade_flow_name"))})


def enrich_trade(spark: SparkSession, data_dir: str, trade: DataFrame) -> DataFrame:
    """``trade``, any table with country_id and month_id, with last month's exchange rates and commodity prices and
    the same month's indicators and real effective exchange rates (one copy of a row for each of several)."""
    if missing := {"country_id", "month_id"} - set(trade.columns):
        raise ValueError(f"the trade table lacks {', '.join(sorted(missing))}")
    return enrich_indicators(spark, data_dir, trade=enrich_external(spark, data_dir, trade=trade))


def build_final_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the enriched finished tables, one folder per input file, and per file the number of rows with any
    indicator and with an effective exchange rate.  Returns both."""
    columns = ["file_name", "row_no", "reporter", "month_id", "trade_flow_name", "country_id", "country_name",
               "product_id_hs4", "product_name_hs4", "trade_value", "quantity", "nb_product"]
    named = join_small(final_rows(spark, data_dir), product_dimension(Tables(spark, data_dir).hs4_names), "product_id_hs4")
    enriched = enrich_trade(spark, data_dir, named.select(*columns))
    path = write_partitioned(enriched, os.path.join(out_dir, "final_dataset"), ["file_name"], whole=True)
    written = read_back(spark, path, enriched.schema).select(*enriched.columns)
    any_indicator = F.coalesce(*cov.INDICATOR_COLUMNS).isNotNull()
    coverage = written.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(any_indicator).alias("n_with_indicators"),
        F.count("REER").alias("n_with_reer"))
    return written, saved_table(coverage, os.path.join(out_dir, "coverage"))


def final_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_final_dataset(spark, data_dir, scratch_path(spark, "final_dataset_build"))[0]


def final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values of the finished tables' series, of all partners."""
    rows = final_rows(spark, data_dir).where("country_id is not null and product_id_hs4 is not null")
    return pn.summed_panel(pn.harmonised_sources(rows))


def market_share_shift(spark: SparkSession, data_dir: str, before: tuple[int, int] = (202401, 202410),
                       after: tuple[int, int] = (202501, 202510)) -> DataFrame:
    """Which partners gained and lost market share between two periods."""
    return trade_checks.market_share_shift(final_values(spark, data_dir), before, after)


def check_finished_tables(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Compare the finished tables with what the raw data gives today.  Writes and returns the comparison per partner,
    month and flow, and the finished files to rebuild with the number of differing partner months each holds."""
    raw = pn.summed_panel(harmonised_sources(spark, data_dir, 0))
    compared = saved_table(trade_checks.table_differences(final_values(spark, data_dir), raw), os.path.join(out_dir, "compared"))
    keys = trade_checks.PARTNER_FLOW
    held = pn.harmonised_sources(final_rows(spark, data_dir), further=("file_name",)).select("file_name", *keys).distinct()
    files = held.join(compared.where("n_differ > 0").select(*keys), keys, "left_semi").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_partner_months"))
    return compared, saved_table(files, os.path.join(out_dir, "files_to_rebuild"))


def finished_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_finished_tables(spark, data_dir, scratch_path(spark, "finished_table_check"))[0]


def final_panel(spark: SparkSession, data_dir: str, top_n: int = 30) -> tuple[DataFrame, list[str]]:
    """Monthly values of the finished tables' series, cut to each month's top partners, with the names of their
    covariates.  Covariates depend on month and partner only, so they are attached after the rows are summed."""
    summed = final_values(spark, data_dir).checkpoint()
    keys = ["reporter", "month_id", "trade_flow_name", "country_id"]
    kept = summed.join(small_side(pn.partner_ranks(summed, top_n).select(*keys)), keys, "left_semi")
    prices, codes = commodity_prices(spark, data_dir)
    priced = join_small(kept, prices.withColumnRenamed("month_id_join", "month_id"), "month_id")
    rates = cov.reer_long(Tables(spark, data_dir).reer_wide).groupBy("country_id", "month_id").agg(
        F.min_by("REER", "indicator").alias("REER"), F.min("indicator").alias("indicator"))
    indicators = cov.indicators_wide(national_accounts(spark, data_dir), cov.INDICATOR_COLUMNS)
    panel = cov.attach_indicators(priced, indicators, rates).drop("reer_indicator")
    return panel, [*codes, *cov.INDICATOR_COLUMNS, "REER"]


def windowed_views(panel: DataFrame, codes: list[str], test_months: tuple[int, ...], train_start: int) -> SeriesViews:
    """One view of ``panel`` for all test months, each trained on the months before it.  Its reporters read
    ``202510:USA``.  A training window or test month without rows is an error."""
    months = {r.month_id for r in panel.select("month_id").distinct().collect()}  # bounded by the calendar
    for month in test_months:
        if month not in months:
            raise ValueError(f"no panel rows in the test month {month}")
        if not any(train_start <= m < month for m in months):
            raise ValueError(f"no panel rows in the training window from {train_start} to before {month}")
    copies = panel.withColumn("test_month", F.explode(F.array(*map(F.lit, test_months)))).where(
        (F.col("month_id") >= train_start) & (F.col("month_id") <= F.col("test_month")))
    keyed = copies.withColumn("reporter", F.concat_ws(":", "test_month", "reporter")).drop("test_month")
    test_month = F.substring("reporter", 1, 6).cast("int")
    return SeriesViews(keyed, codes, train_start, test_month - 1, test_month)


def plain_reporter(df: DataFrame) -> DataFrame:
    return df.withColumn("reporter", F.expr("substring(reporter, 8)"))


def walk_forward(spark: SparkSession, data_dir: str, out_dir: str, settings: dict[str, ForecastSettings],
                 test_months: tuple[int, ...] = TEST_MONTHS, train_start: int = 202101,
                 top_n: int = 20) -> tuple[dict[str, DataFrame], DataFrame]:
    """Forecast every test month from the months before it under each of the named settings.

    Writes the forecasts of each setting by test month, sorted by product, partner and flow, and the scores per
    setting, reporter and test month: over all series, over each product's top partners, and of the last observed
    value as forecast.  Returns the forecasts by setting, and the scores."""
    views = windowed_views(*final_panel(spark, data_dir), test_months, train_start)
    statistics = SeriesStatistics(views, max(s.backtest_depth for s in settings.values()))
    contexts = [ForecastContext(views, s, statistics) for s in settings.values()]
    top = pn.top_partners_per_product(views.aligned, top_n).select(*pn.SERIES).checkpoint()
    forecasts, scores = {}, None
    for name, ctx, coefficients in zip(settings, contexts, fit_together(contexts)):
        found = ctx.forecasts(coefficients).checkpoint()
        part = holdout_scores(plain_reporter(found), plain_reporter(found.join(top, pn.SERIES, "left_semi")),
                              ["reporter", "month_id"]).withColumn("setting", F.lit(name))
        scores = part if scores is None else scores.unionByName(part)
        forecasts[name] = write_forecasts(spark, plain_reporter(found), out_dir, f"forecasts-{name}")
    return forecasts, saved_table(scores, os.path.join(out_dir, "scores"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS, **args) -> DataFrame:
    """Forecasts of every series for several test months, each made from the months before it."""
    out_dir = scratch_path(spark, "walk_forward_evaluation")
    return walk_forward(spark, data_dir, out_dir, {"default": settings}, **args)[0]["default"]


def compare_settings(forecasts: dict[str, DataFrame]) -> DataFrame:
    """Each reporter's settings, ranked by sMAPE over all their forecasts; a setting without scored pairs has no rank."""
    scores = None
    for name, rows in forecasts.items():
        part = rows.groupBy("reporter").agg(smape("y_true", "y_pred").alias("smape"),
                                            smape_pairs("y_true", "y_pred").alias("n_scored"))
        part = part.select("reporter", F.lit(name).alias("setting"), "smape", "n_scored")
        scores = part if scores is None else scores.union(part)
    order = Window.partitionBy("reporter").orderBy(F.asc_nulls_last("smape"), "setting")
    return scores.withColumn("rank", F.when(F.col("smape").isNotNull(), F.row_number().over(order)))


def forecast_settings_comparison(spark: SparkSession, data_dir: str,
                                 further: dict[str, ForecastSettings] | None = None, **args) -> DataFrame:
    """Which forecast settings predict each reporter's trade best over several test months."""
    out_dir = scratch_path(spark, "forecast_settings_comparison")
    return compare_settings(walk_forward(spark, data_dir, out_dir, SETTINGS | (further or {}), **args)[0])
