"""Spearman selection, the Huber correction fit and coefficient application."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carrack.operators import features as ft
from carrack.operators import model as md
from carrack.operators.settings import DEFAULTS


def test_average_ranks_share_ties(spark):
    counted = spark.createDataFrame([("A", "c", 1, float(x), n) for x, n in [(1, 1), (2, 1), (2, 1), (3, 1), (9, 1000)]],
                                    "reporter string, column_name string, lag int, x double, c long")
    ranks = ft.average_ranks(counted, ["reporter", "column_name", "lag"], "x").orderBy("x").collect()
    assert [r.r_x for r in ranks] == [1.0, 2.5, 4.0, 504.5]


def test_ranks_are_added_to_counted_rows_without_joining_them_back(spark):
    counted = spark.createDataFrame([("A", 1, 0.0, 4), ("A", 2, 0.0, 1), ("A", 1, -7.5, 2), ("A", 2, 1e9, 3), ("B", 1, 0.0, 1)],
                                    "reporter string, combo int, y double, c long")
    ranked = ft.with_average_rank(counted, ["reporter"], "y")
    assert {(r.reporter, r.combo, r.y): r.r_y for r in ranked.collect()} == {
        ("A", 1, -7.5): 1.5, ("A", 1, 0.0): 5.0, ("A", 2, 0.0): 5.0, ("A", 2, 1e9): 9.0, ("B", 1, 0.0): 1.0}
    # the only join is with the few totals of the value ranges
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_targets_are_ranked_for_several_sets_of_months_in_one_sort(spark):
    counted = spark.createDataFrame([("A", 1, 7, 5.0, 1, 2), ("A", 1, 8, 3.0, 3, 0), ("A", 1, 8, 9.0, 1, 0)],
                                    "reporter string, lag int, combo long, y double, c0 long, c1 long")
    found = {(r.combo, r.shared): (r.c, r.sum_y, r.least_y, r.most_y) for r in ft.ranks_by_combination(counted, [40, 41]).collect()}
    assert found == {(7, 40): (1, 4.0, 4.0, 4.0), (8, 40): (4, 11.0, 2.0, 5.0), (7, 41): (2, 3.0, 1.5, 1.5)}


def test_spearman_matches_pandas_ranks(spark):
    """Prices that all series of a month share, one covariate of each row's own, nulls, ties and a common zero."""
    rng = np.random.default_rng(3)
    months = [202101 + m for m in range(12)]
    prices = {m: (float(rng.integers(1, 6)), None if m in months[:4] else float(rng.normal()), 5.0) for m in months}
    rows = []
    for series in range(60):
        for m in sorted(rng.choice(months, int(rng.integers(1, 13)), replace=False)):
            y = [None, float("nan"), 0.0, -0.0, 0.0, float(rng.integers(1, 9))][rng.integers(0, 6)]
            own = [None, float("inf"), float(rng.integers(0, 4)), 1.5][rng.integers(0, 4)]
            rows.append(("AB"[series % 2], f"p{series}", "c", "f", int(m), y, *prices[m], own))
    names = ["month_price", "late_price", "const", "own"]
    df = spark.createDataFrame(rows, "reporter string, product_id_hs4 string, country_id string, trade_flow_name string, "
                               "month_id int, trade_value double, " + ", ".join(f"{n} double" for n in names))
    pdf = pd.DataFrame(rows, columns=df.columns).sort_values("month_id")
    exp = []
    for lag in DEFAULTS.covariate_lags:
        for name in names:
            x = pdf.groupby("product_id_hs4")[name].shift(lag)
            for reporter, g in pdf.assign(x=x).replace([np.inf], np.nan).dropna(subset=["x", "trade_value"]).groupby("reporter"):
                if len(g) >= 10 and g["x"].nunique() > 1 and g["trade_value"].nunique() > 1:
                    rho = np.corrcoef(g["x"].rank(), g["trade_value"].rank())[0, 1]
                    exp.append((reporter, -round(abs(rho), 12), name, lag, rho, len(g)))
    exp.sort()
    got = ft.spearman_selection(df, names, top_k=20).orderBy("reporter", "rank").collect()
    assert len(exp) == 16 and [(r.reporter, r.column_name, r.lag, r.n_pairs) for r in got] == [(e[0], e[2], e[3], e[5]) for e in exp]
    assert [r.rho for r in got] == pytest.approx([e[4] for e in exp], abs=1e-9)


def _objective_gradient(X, y, w, b, s, eps=md.HUBER_EPSILON, alpha=md.HUBER_ALPHA):
    z = (y - X @ w - b) / s
    dh = np.where(np.abs(z) <= eps, 2 * z, 2 * eps * np.sign(z))
    gw = -(dh @ X) + 2 * alpha * w
    gb = -dh.sum()
    gs = np.where(np.abs(z) <= eps, 1 - z ** 2, 1 - eps ** 2).sum()
    return gw, gb, gs


def test_huber_recovers_planted_model_and_is_stationary(spark):
    # Made-up regression data with a known model and 10% gross outliers.
    rng = np.random.default_rng(11)
    n = 400
    X = np.column_stack([rng.normal(0, 1, n), rng.normal(5, 2, n), rng.uniform(0, 1e3, n)])
    w_true, b_true = np.array([1.5, -0.7, 0.002]), 0.3
    y = X @ w_true + b_true + rng.normal(0, 0.1, n)
    out = rng.random(n) < 0.1
    y[out] += rng.normal(0, 20, out.sum())
    names = ["f0", "f1", "f2"]
    df = spark.createDataFrame([("R", float(yy), *map(float, xx)) for yy, xx in zip(y, X)],
                               "reporter string, label double, f0 double, f1 double, f2 double")
    coefs, intercept, scale = md.fit_huber(df, names)
    w = np.array([coefs[c] for c in names])
    assert np.allclose(w, w_true, atol=0.03) and abs(intercept - b_true) < 0.05 and scale > 0
    gw, gb, gs = _objective_gradient(X, y, w, intercept, scale)
    # Gradient per unit change of each feature's spread, relative to n.
    assert np.all(np.abs(gw * X.std(axis=0)) / n < 1e-6)
    assert abs(gb) / n < 1e-6 and abs(gs) / n < 1e-6


def test_grouped_fit_solves_each_reporter_on_its_own_features(spark):
    # Made-up data: two reporters with different feature counts fitted in one
    # pass, a third below the row minimum; rows of all three are interleaved.
    rng = np.random.default_rng(5)
    data, truth = [], {}
    for rep, k, n in [("A", 2, 300), ("B", 4, 150), ("C", 3, 19)]:
        X = rng.normal(0, 1, (n, k)) * np.arange(1, k + 1)
        y = X @ np.linspace(1, -1, k) + 0.5 + rng.standard_t(2, n) * 0.2
        truth[rep] = (X, y)
        data += [(rep, float(yy), [float(v) for v in xx]) for yy, xx in zip(y, X)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "reporter string, label double, x array<double>").repartition(4)
    diagnostics = {}
    fits = md.fit_huber_grouped(df, diagnostics=diagnostics)
    assert set(fits) == {"A", "B"}
    assert {r: (d["n_rows"], d["status"]) for r, d in diagnostics.items()} == {
        "A": (300, "converged"), "B": (150, "converged"), "C": (19, "too_few_rows")}
    assert all(diagnostics[r]["iterations"] > 0 and diagnostics[r]["gradient_ratio"] <= 1.0 for r in fits)
    for rep, (theta, scale) in fits.items():
        X, y = truth[rep]
        assert len(theta) == X.shape[1] + 1 and scale > 0
        gw, gb, gs = _objective_gradient(X, y, theta[:-1], theta[-1], scale)
        assert np.all(np.abs(gw * X.std(axis=0)) / len(y) < 1e-6)
        assert abs(gb) / len(y) < 1e-6 and abs(gs) / len(y) < 1e-6


def test_too_few_rows_give_no_model(spark):
    df = spark.createDataFrame([("R", float(i), float(i)) for i in range(19)], "reporter string, label double, f0 double")
    assert md.fit_huber(df, ["f0"]) is None


def test_correction_uses_coefficients_and_exog(spark):
    df = spark.createDataFrame(
        [("R", 2.0, {"exog_lag_X_L1": 3.0}, {"intercept": 0.5, "month": 0.1, "exog_lag_X_L1": 0.2})],
        "reporter string, month double, exog map<string,double>, coef map<string,double>")
    for c in ft.BASE_FEATURES:
        if c != "month":
            df = df.withColumn(c, F.lit(1.0))
    delta = df.select(md.correction(ft.BASE_FEATURES).alias("d")).first().d
    assert delta == pytest.approx(0.5 + 0.1 * 2.0 + 0.2 * 3.0)
    none = df.withColumn("coef", F.lit(None).cast("map<string,double>"))
    assert none.select(md.correction(ft.BASE_FEATURES).alias("d")).first().d == 0.0


def test_no_coefficients_reproduce_the_baseline(spark, sf001):
    from carrack.plans import baseline_jobs, model_jobs, panel_jobs
    views = panel_jobs.series_views(spark, sf001, min_products=5)
    ctx = model_jobs.ForecastContext(views)
    fixed = {tuple(r[:4]): r.y_pred for r in ctx.forecasts(None).collect()}
    base = {tuple(r[:4]): r.y_pred for r in baseline_jobs.baseline_forecast_table(views).collect()}
    assert fixed.keys() == base.keys() and len(base) > 0
    assert all(fixed[k] == pytest.approx(base[k], rel=1e-12) for k in base)
    corrected = ctx.forecasts(model_jobs.coefficients_frame(spark, {"USA": {"intercept": 0.1}}))
    assert corrected._jdf.queryExecution().optimizedPlan().toString().count("map_entries(") == 1  # one correction per row
    training = ctx.training_set()
    assert "months#" not in training._jdf.queryExecution().executedPlan().toString()  # histories are not saved with it
    train = training.toPandas()
    assert len(train) > 0 and train["k"].isin([1, 2, 3]).all()


def test_fit_diagnostics_cover_every_fitted_reporter(spark, sf001):
    from carrack.plans import model_jobs, panel_jobs
    ctx = model_jobs.ForecastContext(panel_jobs.series_views(spark, sf001, min_products=5))
    diagnostics = ctx.fit_diagnostics().toPandas()
    fitted = set(ctx.fit().toPandas()["reporter"])
    assert set(diagnostics["status"]) <= {"converged", "stalled", "iteration_limit", "non_finite", "too_few_rows"}
    modelled = diagnostics[diagnostics["status"] != "too_few_rows"]
    assert fitted and set(modelled["reporter"]) == fitted
    assert (diagnostics.loc[diagnostics["status"] == "too_few_rows", "n_rows"] < md.MIN_TRAINING_ROWS).all()
    assert (modelled["n_rows"] >= md.MIN_TRAINING_ROWS).all()
