"""The corrected forecast: covariate selection, features, the Huber
correction per reporter, hold-out evaluation and the next-month forecast."""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrack.functions.metrics import smape, smape_pairs
from carrack.operators import baseline as bl
from carrack.operators import features as ft
from carrack.operators import model as md
from carrack.operators import panel as pn
from carrack.operators.joins import join_small
from carrack.operators.settings import DEFAULTS, ForecastSettings
from carrack.plans.baseline_jobs import forecast_rows, write_forecasts
from carrack.plans.panel_jobs import SeriesViews, series_views
from carrack.session import scratch_path
from carrack.sources.sinks import write_table

S = pn.SERIES


class SeriesStatistics:
    """What forecasts read from one panel whatever their settings: the histories with covariate arrays and target
    encodings, their baseline statistics for the test month and for every rolling origin, and covariate selections.
    Each is computed when first asked for and saved, so several settings share them."""

    def __init__(self, views: SeriesViews, backtest_depth: int = DEFAULTS.backtest_depth):
        self.views, self.backtest_depth = views, backtest_depth
        self.numeric = [r.column_name for r in ft.covariate_detection(views.panel).select("column_name").collect()]
        encoding = pn.target_mean_encoding(views.rows).checkpoint()
        hist = ft.with_encodings(views.histories(with_covariates=True), encoding)
        self.hist = hist.withColumn("full_lags", ft.target_lags()).checkpoint()
        self._selections: dict[tuple, DataFrame] = {}

    # The baseline columns are deep array expressions; saving them keeps
    # later filters from being pushed into (and copying) those trees.
    @cached_property
    def target(self) -> DataFrame:
        return bl.baseline(self.hist.withColumn("tm", F.lit(self.views.test_month % 100))).checkpoint()

    @cached_property
    def backtests(self) -> DataFrame:
        cut = bl.origins(self.hist, range(1, self.backtest_depth + 1), aligned_arrays=tuple(self.views.codes))
        return bl.baseline(cut).withColumn("base_k", bl.backtest_base()).checkpoint()

    def selection(self, settings: ForecastSettings) -> DataFrame:
        wanted = self.numeric if settings.covariates is None else settings.covariates
        if unknown := set(wanted) - set(self.views.codes):
            raise ValueError(f"not covariates of the panel: {sorted(unknown)}")
        key = (tuple(c for c in self.numeric if c in wanted), settings.covariate_lags, settings.top_k)
        if key not in self._selections:
            self._selections[key] = ft.spearman_selection(self.views.rows, list(key[0]), *key[1:]).checkpoint()
        return self._selections[key]


class ForecastContext:
    """The correction model under one choice of settings: the selected (column, lag) pairs, the features of the
    test month and of the rolling origins, the fit and the forecasts."""

    def __init__(self, views: SeriesViews, settings: ForecastSettings = DEFAULTS,
                 statistics: SeriesStatistics | None = None):
        self.views, self.settings = views, settings
        self.statistics = statistics or SeriesStatistics(views, settings.backtest_depth)
        if settings.backtest_depth > self.statistics.backtest_depth:
            raise ValueError("the shared statistics hold fewer rolling origins than the settings ask for")
        self.selection = self.statistics.selection(settings)
        self.pairs = ft.selected_pairs(self.selection)

    def exog_names(self) -> DataFrame:
        """(reporter, names): each reporter's exog feature names in selection
        rank order; one short row per reporter."""
        named = self.selection.select(
            "reporter", "rank",
            F.concat(F.lit("exog_lag_"), "column_name", F.lit("_L"), F.col("lag").cast("string")).alias("name"))
        return (named.groupBy("reporter")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("ranked"))
                .select("reporter", F.col("ranked.name").alias("names")))

    def _features(self, stats: DataFrame, lags: F.Column) -> DataFrame:
        st = ft.covariate_values(ft.base_feature_columns(stats, lags), self.pairs)
        return ft.exog_map(st, self.selection, self.settings.zero_repeated_covariates)

    def target_frame(self) -> DataFrame:
        """Every aligned series with baseline statistics and features for the
        test month."""
        return self._features(self.statistics.target, ft.target_lags())

    def feature_vectors(self) -> DataFrame:
        return (self.target_frame().where(F.col("n") > self.settings.short_series)
                .select(*S, *[F.col(c).cast("double").alias(c) for c in ft.BASE_FEATURES], "exog"))

    def training_set(self) -> DataFrame:
        """Rolling-origin rows of series longer than the short-series bound:
        features from the first n-k rows with the held-out row's month as
        target; label = the actual less the backtest base of the truncated
        history, both on the log scale; rows without a label are dropped."""
        cut = self.statistics.backtests.where((F.col("full_n") > self.settings.short_series)
                                              & (F.col("k") <= self.settings.backtest_depth))
        lags = F.col("full_lags") if self.settings.lags_from_full_history else ft.target_lags()
        label = bl.log_scale(F.col("actual"), self.settings) - bl.log_scale(F.col("base_k"), self.settings)
        # Only the result's columns are saved, without the histories they come from.
        rows = self._features(cut, lags).select(
            *S, F.col("k").cast("int").alias("k"), label.alias("label"), "base_k",
            *[F.col(c).cast("double").alias(c) for c in ft.BASE_FEATURES], "exog").checkpoint()
        return rows.where(F.col("label").isNotNull() & ~F.isnan("label"))

    def fit(self) -> DataFrame:
        """One Huber model per reporter, all fitted together; reporters below
        the row minimum get none, and a fit that does not converge is an error.
        Returns (reporter, term, value)."""
        return fit_together([self])[0]

    def fit_diagnostics(self) -> DataFrame:
        """Per reporter: training rows, feature count, accepted Newton steps,
        final objective, the largest gradient-to-rounding ratio and how the fit
        ended, so convergence can be checked without refitting."""
        _, terms, diagnostics = _fit_all([self])[0]
        rows = [(rep, d["n_rows"], len(terms.get(rep, ft.BASE_FEATURES)), d["iterations"],
                 d["objective"], d["gradient_ratio"], d["status"]) for rep, d in sorted(diagnostics.items())]
        return self.views.panel.sparkSession.createDataFrame(
            rows, "reporter string, n_rows bigint, n_features int, iterations int, objective double, "
                  "gradient_ratio double, status string")

    def forecasts(self, coefficients: DataFrame | None) -> DataFrame:
        frame = self.target_frame()
        if coefficients is None:
            frame = frame.withColumn("coef", F.lit(None).cast("map<string,double>"))
        else:
            frame = join_small(frame, md.coefficient_maps(coefficients), "reporter", "left")
        # The forecast reads the correction several times; as a column it is computed once.
        frame = frame.withColumn("delta", md.correction(ft.BASE_FEATURES))
        return forecast_rows(frame, self.views.test_month, F.col("delta"), self.settings)


def _fit_all(contexts: list[ForecastContext]) -> list[tuple[dict, dict, dict]]:
    """(fits, feature names, diagnostics) by reporter for each context.  The training rows of all contexts go through
    the same passes, so their number does not grow with the contexts."""
    parts, found = [], []
    for number, ctx in enumerate(contexts):
        names = ctx.exog_names().checkpoint()
        vectors = md.design_vectors(ctx.training_set(), ft.BASE_FEATURES, names)
        parts.append(vectors.withColumn("reporter", F.concat(F.lit(f"{number}:"), "reporter")))
        # One short name list per reporter: reporters × top-k strings.
        found.append(({}, {r.reporter: ft.BASE_FEATURES + list(r.names) for r in names.collect()}, {}))
    diagnostics: dict = {}
    fitted = md.fit_huber_grouped(reduce(DataFrame.unionByName, parts), diagnostics=diagnostics)
    for position, results in ((0, fitted), (2, diagnostics)):
        for key, value in results.items():
            number, _, reporter = key.partition(":")
            found[int(number)][position][reporter] = value
    return found


def fit_together(contexts: list[ForecastContext]) -> list[DataFrame]:
    """The coefficients (reporter, term, value) of each context; see ``ForecastContext.fit``."""
    coefficients = []
    for ctx, (fitted, terms, diagnostics) in zip(contexts, _fit_all(contexts)):
        md.require_converged(diagnostics)
        fits = {reporter: (dict(zip(terms.get(reporter, ft.BASE_FEATURES), map(float, theta[:-1]))),
                           float(theta[-1]), float(scale)) for reporter, (theta, scale) in fitted.items()}
        coefficients.append(md.coefficient_rows(ctx.views.panel.sparkSession, fits))
    return coefficients


def context(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS, **args) -> ForecastContext:
    return ForecastContext(series_views(spark, data_dir, **args), settings)


def covariate_detection(spark: SparkSession, data_dir: str, **panel_args) -> DataFrame:
    from carrack.plans.panel_jobs import model_panel
    return ft.covariate_detection(model_panel(spark, data_dir, **panel_args))


def lagged_spearman_selection(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return context(spark, data_dir, **args).selection


def covariate_features(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    ctx = context(spark, data_dir, **args)
    frame = ctx.target_frame()
    return frame.select(*S, F.explode(F.map_entries("exog")).alias("e")).select(
        *S, F.col("e.key").alias("feature_name"), F.col("e.value").alias("value"))


def feature_vectors(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return context(spark, data_dir, **args).feature_vectors()


def backtest_training_set(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return context(spark, data_dir, **args).training_set()


def huber_fit(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return context(spark, data_dir, **args).fit()


def huber_fit_diagnostics(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    return context(spark, data_dir, **args).fit_diagnostics()


def coefficients_frame(spark: SparkSession, coefficients) -> DataFrame | None:
    """Accept coefficients as a (reporter, term, value) DataFrame or as a
    dict reporter -> {term: value} (``intercept`` among the terms)."""
    if coefficients is None or isinstance(coefficients, DataFrame):
        return coefficients
    rows = [(rep, term, float(v)) for rep, terms in coefficients.items() for term, v in terms.items()]
    return spark.createDataFrame(rows, "reporter string, term string, value double")


def fixed_coefficient_forecast(spark: SparkSession, data_dir: str, coefficients=None, **args) -> DataFrame:
    ctx = context(spark, data_dir, **args)
    return ctx.forecasts(coefficients_frame(spark, coefficients))


def require_rows(views: SeriesViews) -> None:
    panel = views.panel
    if panel.where(F.col("month_id").between(views.train_start, views.train_end)).isEmpty():
        raise ValueError(f"no panel rows in the training window {views.train_start}..{views.train_end}")
    if panel.where(F.col("month_id") == views.test_month).isEmpty():
        raise ValueError(f"no panel rows in the test month {views.test_month}")


def evaluate_holdout(spark: SparkSession, data_dir: str, out_dir: str, top_n: int = 20,
                     settings: ForecastSettings = DEFAULTS, **args) -> tuple[DataFrame, DataFrame]:
    """Whole evaluation job: fit per reporter, forecast the held-out month,
    score overall and on each product's top partners, write all predictions
    and the top subset partitioned by month.  Returns (predictions, scores)."""
    views = series_views(spark, data_dir, **args)
    require_rows(views)
    ctx = ForecastContext(views, settings)
    preds = ctx.forecasts(ctx.fit()).checkpoint()
    top_preds = preds.join(pn.top_partners_per_product(views.aligned, top_n).select(*S), S, "left_semi")
    scores = holdout_scores(preds, top_preds, ["reporter"])
    written = write_forecasts(spark, preds, out_dir, "predictions")
    write_forecasts(spark, top_preds, out_dir, "predictions_top20")
    write_table(scores, os.path.join(out_dir, "scores"))
    return written, scores


def holdout_scores(preds: DataFrame, top_preds: DataFrame, by: list[str]) -> DataFrame:
    """sMAPE and pair counts over all forecasts, over the top partners' and of the last observed value as forecast."""
    all_scores = preds.groupBy(*by).agg(
        smape("y_true", "y_pred").alias("smape_all"), smape_pairs("y_true", "y_pred").alias("n_all"),
        smape("y_true", "last_obs_value").alias("smape_last"), smape_pairs("y_true", "last_obs_value").alias("n_last"))
    top_scores = top_preds.groupBy(*by).agg(smape("y_true", "y_pred").alias("smape_top20"),
                                            smape_pairs("y_true", "y_pred").alias("n_top20"))
    return all_scores.join(top_scores, by, "left")


def forecast_holdout_evaluation(spark: SparkSession, data_dir: str, **args) -> DataFrame:
    preds, _ = evaluate_holdout(spark, data_dir, scratch_path(spark, "forecast_holdout_evaluation"), **args)
    return preds


def next_month_views(spark: SparkSession, data_dir: str, train_start: int = 202101,
                     **panel_args) -> SeriesViews:
    """Train on every month before the panel's scaffold month and forecast it."""
    target = panel_args.get("target_month", 202511)
    train_end = target - 89 if target % 100 == 1 else target - 1
    return series_views(spark, data_dir, train_start=train_start, train_end=train_end,
                        test_month=target, **panel_args)


def forecast_next(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  settings: ForecastSettings = DEFAULTS, **panel_args) -> DataFrame:
    """Whole forecasting job: one model per reporter fitted on all history,
    forecasts of the scaffold month for every series, written partitioned by
    month when ``out_dir`` is given."""
    ctx = ForecastContext(next_month_views(spark, data_dir, **panel_args), settings)
    preds = ctx.forecasts(ctx.fit()).select(*S, "month_id", "y_pred", "last_obs_value", "last_obs_month")
    if out_dir is None:
        return preds
    return write_forecasts(spark, preds, out_dir, "next_month")


def forecast_next_month(spark: SparkSession, data_dir: str, **panel_args) -> DataFrame:
    return forecast_next(spark, data_dir, scratch_path(spark, "forecast_next_month"), **panel_args)
