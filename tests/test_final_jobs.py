"""Finished trade tables: several test months at once, and the comparison of forecast settings."""

from __future__ import annotations

import pytest

from carrack.operators import baseline
from carrack.operators.settings import ForecastSettings
from carrack.plans import final_jobs
from carrack.plans.panel_jobs import SeriesViews

PANEL = ("reporter string, product_id_hs4 string, country_id string, trade_flow_name string, month_id int, "
         "trade_value double, price double")


def small_panel(spark):
    rows = [("USA", "0101", "DEU", "Export", m, float(m % 100), 1.0) for m in (202412, 202501, 202502, 202503)]
    rows += [("USA", "0102", "DEU", "Export", m, 5.0, None) for m in (202502, 202503)]
    rows += [("CHN", "0101", "USA", "Import", m, None, 2.0) for m in (202501, 202502)]
    return spark.createDataFrame(rows, PANEL)


def test_joint_windows_equal_single_ones(spark):
    panel = small_panel(spark)
    joint = final_jobs.windowed_views(panel, ["price"], (202502, 202503), 202501)
    columns = ["reporter", "product_id_hs4", "months", "values", "price", "n", "y_true"]
    found = {tuple(map(str, r)) for r in joint.histories(with_covariates=True).select(columns).collect()}
    expected = set()
    for month in (202502, 202503):
        views = SeriesViews(panel, ["price"], 202501, month - 1, month)
        for row in views.histories(with_covariates=True).select(columns).collect():
            expected.add((f"{month}:{row.reporter}", *map(str, row[1:])))
    assert found == expected and len(found) == 4


def test_months_without_rows_are_errors(spark):
    with pytest.raises(ValueError, match="test month 202504"):
        final_jobs.windowed_views(small_panel(spark), ["price"], (202503, 202504), 202501)
    with pytest.raises(ValueError, match="training window"):
        final_jobs.windowed_views(small_panel(spark), ["price"], (202502,), 202502)


def test_settings_are_ranked_per_reporter(spark):
    forecasts = lambda rows: spark.createDataFrame(rows, "reporter string, y_true double, y_pred double")
    near, far = forecasts([("USA", 10.0, 10.0), ("CHN", None, 1.0)]), forecasts([("USA", 10.0, 30.0), ("CHN", 0.0, 0.0)])
    found = {(r.reporter, r.setting): (r.smape and round(r.smape, 6), r.n_scored, r["rank"])
             for r in final_jobs.compare_settings({"far": far, "tie": near, "near": near}).collect()}
    assert found == {("USA", "near"): (0.0, 1, 1), ("USA", "tie"): (0.0, 1, 2), ("USA", "far"): (100.0, 1, 3),
                     ("CHN", "near"): (None, 0, None), ("CHN", "tie"): (None, 0, None), ("CHN", "far"): (None, 0, None)}


def test_settings_change_the_forecast(spark):
    row = spark.createDataFrame([(8, 10.0, 10.0, 1.0, 4.0)],
                                "n int, base double, y_last double, share_positive double, level_median double")
    forecast = lambda **changes: row.select(baseline.guarded_blend(baseline.F.lit(0.0), ForecastSettings(**changes))).first()[0]
    assert forecast() == pytest.approx(0.6 * 11 + 0.4 * 10)
    assert forecast(eps_base=0.0) == pytest.approx(10.0)
    assert forecast(short_series=12) == 10.0
    assert forecast(sparse_share=1.5, sparse_cap=0.5) == pytest.approx(0.6 * 5 + 0.4 * 10)


def test_a_table_without_partner_or_month_is_named(spark, sf0001):
    with pytest.raises(ValueError, match="lacks country_id, month_id"):
        final_jobs.enrich_trade(spark, sf0001, spark.createDataFrame([("x",)], "reporter string"))
