"""Per-series forecasting statistics and the uncorrected baseline forecast.

Each query builds the model panel with its defaults (or the given panel and
window arguments), takes the aligned series' histories and evaluates the
statistics as column expressions, one row per series.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.functions.metrics import smape, smape_pairs
from carrack.operators import baseline as bl
from carrack.operators import panel as pn
from carrack.operators.settings import DEFAULTS, ForecastSettings
from carrack.plans.panel_jobs import SeriesViews, series_views
from carrack.session import scratch_path
from carrack.sources.sinks import read_back, saved_table, write_partitioned

S = pn.SERIES


def stats_frame(views: SeriesViews) -> DataFrame:
    """Histories of the aligned series with every baseline statistic for the
    test month."""
    hist = views.histories().withColumn("tm", F.lit(views.test_month % 100))
    # Saved once: the statistics are deep array expressions, and every query
    # built on them would otherwise re-analyse and re-evaluate the trees.
    return bl.baseline(hist).checkpoint()


def _stats(spark, data_dir, materialize=False, **args) -> DataFrame:
    return stats_frame(series_views(spark, data_dir, materialize=materialize, **args))


def trend_slope(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "slope_raw", "slope_log6")


def sparse_series_flag(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "share_positive", "is_rare")


def recent_nonzero_level(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "level_median", "level_mean")


def seasonal_factors(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    st = _stats(spark, data_dir, **args)
    return st.select(*S, F.posexplode("factors").alias("pos", "factor"), "g").select(
        *S, (F.col("pos") + 1).cast("int").alias("month_num"), "factor", "g")


def same_month_median(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "same_month_med3")


def seasonal_trend_forecast(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "seasonal_st")


def naive_candidates(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, *bl.CANDIDATES)


def base_forecast(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return _stats(spark, data_dir, **args).select(*S, "n", "base", "base_adj")


def forecast_rows(stats: DataFrame, test_month: int | F.Column, delta: F.Column | None = None,
                  settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Forecast table rows: series keys, month, actual, forecast and the last
    observation reported beside it."""
    last_value = F.element_at(F.filter("values", lambda v: v.isNotNull()), -1)
    return stats.select(
        *S, F.lit(test_month).cast("int").alias("month_id"), "y_true",
        bl.guarded_blend(delta, settings).alias("y_pred"),
        F.when(F.size(F.filter("values", lambda v: v.isNotNull())) > 0, last_value).alias("last_obs_value"),
        F.element_at("months", -1).alias("last_obs_month"))


def baseline_forecast_table(views: SeriesViews) -> DataFrame:
    return forecast_rows(stats_frame(views), views.test_month)


def write_forecasts(spark: SparkSession, forecasts: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write forecasts partitioned by month and sorted by product, partner and flow, and return this run's rows;
    months of earlier runs stay in the folder."""
    path, run = os.path.join(out_dir, name), uuid.uuid4().hex
    stamped = saved_table(forecasts.withColumn("run_id", F.lit(run)), scratch_path(spark, "forecast-rows"))
    write_partitioned(stamped, path, ["month_id"], order=("product_id_hs4", "country_id", "trade_flow_name"))
    return read_back(spark, path, stamped.schema).where(F.col("run_id") == run).select(*forecasts.columns)


def baseline_forecast(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    """Baseline forecast of every aligned series, written partitioned by
    month and read back."""
    views = series_views(spark, data_dir, **args)
    return write_forecasts(spark, baseline_forecast_table(views),
                           scratch_path(spark, "baseline_forecast"), "forecasts")


def backtest_baseline_smape(spark: SparkSession, data_dir: str, ks=(1, 2, 3), **args) -> DataFrame:
    """Rolling-origin sMAPE of the baseline per reporter and origin k."""
    views = series_views(spark, data_dir, **args)
    hist = views.histories()
    cut = bl.origins(hist, ks)
    st = bl.baseline(cut).checkpoint()
    pred = st.select("reporter", "k", "actual", bl.guarded_blend().alias("forecast"))
    return (pred.groupBy("reporter", "k")
            .agg(smape("actual", "forecast").alias("smape"), smape_pairs("actual", "forecast").alias("n_pairs"))
            .select("reporter", F.col("k").cast("int").alias("k"), "smape", "n_pairs"))


def last_value_benchmark(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    fc = baseline_forecast_table(series_views(spark, data_dir, **args))
    out = (fc.groupBy("reporter")
           .agg(smape("y_true", "y_pred").alias("smape_forecast"),
                smape("y_true", "last_obs_value").alias("smape_last"),
                smape_pairs("y_true", "y_pred").alias("n_forecast"),
                smape_pairs("y_true", "last_obs_value").alias("n_last")))
    beats = F.when(F.col("smape_forecast").isNull() | F.col("smape_last").isNull(), F.lit(None)) \
             .otherwise(F.col("smape_forecast") < F.col("smape_last"))
    return out.select("reporter", "smape_forecast", "smape_last", "n_forecast", "n_last",
                      beats.cast("boolean").alias("beats"))
