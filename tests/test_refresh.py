"""Refreshing changed months, and figures as known at an origin, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from carrack.operators import covariates, trade
from carrack.plans import refresh_jobs
from carrack.sources.tables import Tables

LINES = "line_id long, reporter string, month_id int, trade_flow_name string, country_id string, country_name string, product_id string, trade_value double"


def test_only_changed_months_are_rewritten(spark, tmp_path):
    line = lambda i, month, value, product="010121": (i, "USA", month, "Imports", "CAN", "Canada", product, value)
    first = [line(1, 202301, 1.0), line(2, 202302, 2.0), line(3, 202303, 3.0)]
    later = [line(1, 202301, 1.0), line(4, 202301, 9.0, None), line(5, 202302, 0.0), line(6, 202304, None)]
    out = str(tmp_path / "t")
    run = lambda rows: {r.month_id: tuple(r)[2:] for r in refresh_jobs.refresh_value_table(spark.createDataFrame(rows, LINES), out).collect()}
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "t" / "values").glob("*/*/*.parquet")}
    assert run(first) == {m: ("new", 1, 1, float(m - 202300)) for m in (202301, 202302, 202303)}
    old = files()
    assert run(first + later) == {202301: ("unchanged", 0, 1, 1.0), 202302: ("changed", 1, 1, 2.0),
                                  202303: ("unchanged", 0, 1, 3.0), 202304: ("new", 1, 1, 0.0)}
    new = files()
    assert {m for m in new if new[m] != old.get(m)} == {"month_id=202302", "month_id=202304"}
    assert {s for s, *_ in run(first + later).values()} == {"unchanged"} and files() == new
    full = trade.hs4_value_rollup(trade.clean_trade_lines(spark.createDataFrame(first + later, LINES))).drop("country_name")
    table = refresh_jobs.value_table(spark, out)
    assert table.count() == full.count() and table.exceptAll(full).isEmpty()


def test_origins_see_only_what_was_published_before(spark, sf0001):
    day = dt.date.fromisoformat
    rows = [("A", "2021-01-05", 1.0, "2021-01-20"), ("A", "2021-01-05", 1.5, "2021-03-01"), ("A", "2021-01-09", 2.0, "2021-02-10"),
            ("A", "2021-01-05", 1.0, "2021-01-20"), ("B", "2021-02-01", 7.0, "2021-03-01")]
    figures = spark.createDataFrame([(s, day(o), v, day(p)) for s, o, v, p in rows],
                                    "series_code string, obs_date date, value double, published_on date")
    found = {(r.series_code, r.origin): (r.month_id_obs, r.obs_date.day, r.value) for r in
             covariates.figures_as_known(figures, [202101, 202102, 202103, 202104]).collect()}
    assert found == {("A", 202102): (202101, 5, 1.0), ("A", 202103): (202101, 9, 2.0), ("A", 202104): (202101, 9, 2.0),
                     ("B", 202104): (202102, 1, 7.0)}
    t = Tables(spark, sf0001)
    figures = covariates.latest_figures(t.commodity_obs, t.commodity_series)
    assert figures.count() == figures.select("series_code", "obs_date").distinct().count() > 0
