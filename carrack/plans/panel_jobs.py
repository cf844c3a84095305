"""The model panel and the per-series views every forecast starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.operators import covariates as cov
from carrack.operators import panel as pn
from carrack.plans import comtrade_jobs, trade_jobs
from carrack.session import scratch_path
from carrack.sources.sinks import read_back, saved_table, write_partitioned, write_table
from carrack.sources.tables import Tables

PANEL_DEFAULTS = dict(min_products=200, top_n=30, target_month=202511)
WINDOW_DEFAULTS = dict(train_start=202101, train_end=202509, test_month=202510)


def harmonised_sources(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return pn.harmonised_sources(trade_jobs.hs4_rollup(spark, data_dir, min_products),
                                 comtrade_jobs.normalized_rows(spark, data_dir, min_products))


def commodity_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    t = Tables(spark, data_dir)
    codes = cov.commodity_codes(t.commodity_series)
    return cov.commodity_wide(cov.commodity_monthly_prices(t.commodity_obs, t.commodity_series), codes), codes


def panel_and_members(spark: SparkSession, data_dir: str, min_products: int = 200, top_n: int = 30,
                      target_month: int = 202511) -> tuple[DataFrame, DataFrame, list[str]]:
    prices, codes = commodity_prices(spark, data_dir)
    panel, members = pn.model_panel(harmonised_sources(spark, data_dir, min_products), prices, codes,
                                    top_n, target_month)
    return panel, members, codes


def build_model_panel(spark: SparkSession, data_dir: str, out_dir: str, min_products: int = 200,
                      top_n: int = 30, target_month: int = 202511) -> DataFrame:
    """Whole panel job: write the panel partitioned by reporter and the
    per-month top-partner membership beside it; return the panel read back."""
    panel, members, _ = panel_and_members(spark, data_dir, min_products, top_n, target_month)
    path = os.path.join(out_dir, "model_panel")
    write_partitioned(panel, path, ["reporter"])
    write_table(members, os.path.join(out_dir, "top_partner_membership"))
    return read_back(spark, path, panel.schema).select(*panel.columns)


def model_panel_build(spark: SparkSession, data_dir: str, min_products: int = 200, top_n: int = 30,
                      target_month: int = 202511) -> DataFrame:
    return build_model_panel(spark, data_dir, scratch_path(spark, "model_panel_build"),
                             min_products, top_n, target_month)


def model_panel(spark: SparkSession, data_dir: str, min_products: int = 200, top_n: int = 30,
                target_month: int = 202511) -> DataFrame:
    return panel_and_members(spark, data_dir, min_products, top_n, target_month)[0]


def duplicate_key_report(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return pn.duplicate_keys(harmonised_sources(spark, data_dir, min_products))


def top_partners_monthly(spark: SparkSession, data_dir: str, top_n: int = 30,
                         min_products: int = 200) -> DataFrame:
    return pn.partner_ranks(pn.summed_panel(harmonised_sources(spark, data_dir, min_products)), top_n)


def series_gap_report(spark: SparkSession, data_dir: str, target_month: int = 202511,
                      **panel_args) -> DataFrame:
    panel = model_panel(spark, data_dir, target_month=target_month, **panel_args)
    return pn.series_gaps(panel, target_month)


class SeriesViews:
    """Aligned series and their histories on one panel, computed once.

    The panel, the aligned series and their training rows are saved as tables in
    the shared folder, so the several actions of a forecasting job read the columns
    they need back instead of recomputing the trade roll-up, the file parsing and the
    alignment, and a lost executor does not send the job back to the raw lines.
    """

    def __init__(self, panel: DataFrame, codes: list[str], train_start: int = 202101,
                 train_end: int = 202509, test_month: int = 202510, materialize: bool = True):
        self.codes = codes
        self.train_start, self.train_end, self.test_month = train_start, train_end, test_month
        saved = (lambda df, name: saved_table(df, scratch_path(panel.sparkSession, name))) if materialize else lambda df, _: df
        self.panel = saved(panel, "panel")
        self.aligned = saved(pn.aligned_series(self.panel, train_start, train_end, test_month), "aligned-series")
        self.rows = saved(pn.training_rows(self.panel, self.aligned, train_start, train_end), "training-rows")

    def histories(self, with_covariates: bool = False) -> DataFrame:
        extra = self.codes if with_covariates else []
        hist = pn.series_histories(self.rows, extra)
        return hist.join(self.aligned.select(*pn.SERIES, "y_true"), pn.SERIES)


def series_views(spark: SparkSession, data_dir: str, train_start: int = 202101, train_end: int = 202509,
                 test_month: int = 202510, materialize: bool = True, **panel_args) -> SeriesViews:
    panel, _, codes = panel_and_members(spark, data_dir, **panel_args)
    return SeriesViews(panel, codes, train_start, train_end, test_month, materialize)


def series_alignment(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return series_views(spark, data_dir, materialize=False, **args).aligned


def series_history(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    h = series_views(spark, data_dir, materialize=False, **args).histories()
    return h.select(*pn.SERIES, "months", "values", "n")


def series_lags(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return pn.series_lags(series_views(spark, data_dir, materialize=False, **args).rows)


def last_observation(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return pn.last_observation(series_views(spark, data_dir, materialize=False, **args).histories())


def target_mean_encoding(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return pn.target_mean_encoding(series_views(spark, data_dir, materialize=False, **args).rows)


def top_partners_per_product(spark: SparkSession, data_dir: str, n: int = 20, **args) -> DataFrame:
    return pn.top_partners_per_product(series_views(spark, data_dir, materialize=False, **args).aligned, n)
