"""Panel operators on small literal inputs with hand-worked answers."""

from __future__ import annotations

import pytest

from carrack.operators import panel as pn
from carrack.plans.panel_jobs import SeriesViews

ROW = "reporter string, product_id_hs4 string, country_id string, trade_flow_name string, month_id int, trade_value double"


def _rows(spark, *rows):
    """Rows of reporter USA and flow Export from (product, partner, month, value)."""
    return spark.createDataFrame([("USA", p, c, "Export", m, v) for p, c, m, v in rows], ROW)


def test_partner_cut_breaks_ties_by_partner_id(spark):
    rows = _rows(spark, ("0101", "MEX", 202501, 5.0), ("0101", "CAN", 202501, 2.0), ("0102", "CAN", 202501, 3.0),
                 ("0101", "DEU", 202501, 4.0), ("0101", "FRA", 202501, None))
    ranks = pn.partner_ranks(rows, 2).collect()
    assert sorted((r["rank"], r.country_id, r.total_value) for r in ranks) == [(1, "CAN", 5.0), (2, "MEX", 5.0)]


def test_panel_adds_one_scaffold_row_per_series_without_target_month(spark):
    rows = _rows(spark, ("0101", "CAN", 202509, 1.0), ("0101", "CAN", 202510, 2.0),
                 ("0102", "CAN", 202510, 3.0), ("0102", "CAN", 202511, 4.0))
    prices = spark.createDataFrame([(202510, 70.0)], "month_id_join int, OIL double")
    panel, _ = pn.model_panel(rows, prices, ["OIL"], top_n=30, target_month=202511)
    assert sorted((r.product_id_hs4, r.month_id, r.trade_value, r.OIL) for r in panel.collect()) == [
        ("0101", 202509, 1.0, None), ("0101", 202510, 2.0, 70.0), ("0101", 202511, None, None),
        ("0102", 202510, 3.0, 70.0), ("0102", 202511, 4.0, None)]


def test_alignment_needs_a_training_and_a_test_row(spark):
    rows = _rows(spark, ("0101", "CAN", 202508, 1.0), ("0101", "CAN", 202510, None),
                 ("0102", "CAN", 202508, 1.0), ("0103", "CAN", 202510, 9.0))
    aligned = pn.aligned_series(rows, 202501, 202509, 202510)
    assert [(r.product_id_hs4, r.n_train_rows, r.y_true) for r in aligned.collect()] == [("0101", 1, None)]
    assert [r.month_id for r in pn.training_rows(rows, aligned, 202501, 202509).collect()] == [202508]


def test_views_read_saved_training_rows(spark):
    rows = _rows(spark, ("0101", "CAN", 202508, 1.0), ("0101", "CAN", 202510, 2.0), ("0102", "CAN", 202508, 1.0))
    views = SeriesViews(rows, [], 202501, 202509, 202510)
    assert [(r.product_id_hs4, r.month_id) for r in views.rows.collect()] == [("0101", 202508)]
    assert "Join" not in views.rows._jdf.queryExecution().optimizedPlan().toString()


def test_histories_and_lags_follow_rows_not_calendar_months(spark):
    rows = _rows(spark, ("0101", "CAN", 202503, 3.0), ("0101", "CAN", 202501, 1.0), ("0101", "CAN", 202502, None))
    history = pn.series_histories(rows).first()
    assert (history.months, history["values"], history.n) == ([202501, 202502, 202503], [1.0, None, 3.0], 3)
    lags = {r.month_id: (r.y, r.lag_1, r.lag_2) for r in pn.series_lags(rows).collect()}
    assert lags == {202501: (1.0, None, None), 202502: (None, 1.0, None), 202503: (3.0, None, 1.0)}


def test_encodings_average_non_null_values(spark):
    rows = _rows(spark, ("0101", "CAN", 202501, 2.0), ("0101", "MEX", 202501, 4.0), ("0102", "CAN", 202501, 9.0),
                 ("0102", "MEX", 202501, None))
    got = {(r.level, r.level_value): (r.mean_value, r.n_values) for r in pn.target_mean_encoding(rows).collect()}
    assert got == {("product", "0101"): (3.0, 2), ("product", "0102"): (9.0, 1), ("country", "CAN"): (5.5, 2),
                   ("country", "MEX"): (4.0, 1), ("flow", "Export"): (5.0, 3), ("global", None): (5.0, 3)}


def test_gaps_count_missing_months_over_a_year_end(spark):
    rows = _rows(spark, ("0101", "CAN", 202411, 1.0), ("0101", "CAN", 202502, 1.0), ("0101", "CAN", 202503, 1.0),
                 ("0101", "CAN", 202511, None))
    row = pn.series_gaps(rows, 202511).first()
    assert (row.first_month, row.last_month, row.n_rows, row.n_missing, row.longest_gap) == (202411, 202503, 3, 2, 2)


def test_repeated_keys_are_reported_and_summed(spark):
    rows = _rows(spark, ("0101", "CAN", 202501, 1.0), ("0101", "CAN", 202501, 2.0), ("0102", "CAN", 202501, 7.0))
    assert [(r.product_id_hs4, r.n_rows, r.total_value) for r in pn.duplicate_keys(rows).collect()] == [("0101", 2, 3.0)]
    assert {r.product_id_hs4: r.trade_value for r in pn.summed_panel(rows).collect()} == {
        "0101": pytest.approx(3.0), "0102": pytest.approx(7.0)}
