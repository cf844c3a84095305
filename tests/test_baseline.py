"""Baseline statistics: hand-worked series, and random histories checked
against the plain-Python statement in ``reference_forecast``."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from carrack.operators import baseline as bl
import reference_forecast as ref

SCHEMA = "sid int, months array<int>, values array<double>, tm int"


def months_from(start: int, n: int) -> list[int]:
    y, m = divmod(start, 100)
    out = []
    for _ in range(n):
        out.append(y * 100 + m)
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def run(spark, histories):
    rows = [(i, m, v, tm) for i, (m, v, tm) in enumerate(histories)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.size("values"))
    st = bl.baseline(df)
    st = st.withColumn("y_pred", bl.guarded_blend())
    return {r.sid: r for r in st.collect()}


HAND_WORKED = [
    # (history, target month, expected base, expected forecast)
    ([10.0, 30.0], 202103, 25.0, 25.0),
    ([10.0, 20.0, 30.0], 202104, 20.0, 20.0),
    ([100.0] * 12, 202201, 100.0, 100.6),
    ([0.0] * 9 + [50.0], 202111, 50.0, 50.6),
    ([0.0] * 8 + [50.0, 0.0], 202111, 1e-8, 4e-9),
]


def test_hand_worked_series(spark):
    hist = [(months_from(202101, len(v)), v, target % 100) for v, target, _, _ in HAND_WORKED]
    got = run(spark, hist)
    for i, (_, _, base, pred) in enumerate(HAND_WORKED):
        assert got[i].base_adj == pytest.approx(base, rel=1e-9, abs=1e-12)
        assert got[i].y_pred == pytest.approx(pred, rel=1e-6, abs=1e-12)


def test_slope_and_factor_cases(spark):
    from carrack.functions import arrays as A
    df = spark.createDataFrame([([1.0, 3.0, 5.0],), ([4.0],), ([1.0, None, 5.0],)], "a array<double>")
    assert [r[0] for r in df.select(A.slope("a")).collect()] == [2.0, 0.0, 0.0]
    f = spark.createDataFrame([([202101, 202102, 202103], [1.0, 10.0, 100.0])], "months array<int>, values array<double>")
    factors, g = bl.seasonal_factor_array("values", "months")
    row = f.select(factors.alias("f"), g.alias("g")).first()
    assert row.g == 10.0 and row.f[:3] == [0.2, 1.0, 5.0] and row.f[3:] == [1.0] * 9


def _random_history(rng: random.Random):
    n = rng.choice([1, 2, 3, 5, 6, 7, 11, 12, 13, 23, 24, 25, 40])
    start = rng.choice([202101, 202105, 202111])
    months = months_from(start, n + rng.randint(0, 6))
    months = sorted(rng.sample(months, n))
    style = rng.random()
    values = []
    for _ in range(n):
        r = rng.random()
        if r < 0.1:
            values.append(None)
        elif style < 0.3 and r < 0.8:
            values.append(0.0)
        elif r < 0.85:
            values.append(-rng.uniform(0, 50))
        else:
            values.append(round(rng.lognormvariate(8, 2), 2))
    return months, values, rng.randint(1, 12)


def test_random_histories_match_plain_python(spark):
    rng = random.Random(7)
    hist = [_random_history(rng) for _ in range(300)]
    got = run(spark, hist)
    for i, (months, values, tm) in enumerate(hist):
        exp = ref.forecast(values, months, tm)
        row = got[i]
        for key in ("last", "seas12", "ma3", "ma6", "drift_last", "seasonal_st", "same_month_med3",
                    "base", "base_adj", "y_pred"):
            a, b = getattr(row, key), exp[key]
            assert (a is None) == (b is None), (i, key, a, b, values, months, tm)
            if a is not None:
                assert a == pytest.approx(b, rel=1e-7, abs=1e-9), (i, key, a, b, values, months, tm)


def test_forecast_ignores_test_month_actuals(spark, sf001):
    from carrack.plans import baseline_jobs, panel_jobs
    views = panel_jobs.series_views(spark, sf001, min_products=5)
    table = baseline_jobs.baseline_forecast_table(views)
    assert table.count() > 0
    assert table.where(F.col("y_pred") < 0).count() == 0
    shifted = baseline_jobs.forecast_rows(
        baseline_jobs.stats_frame(views).withColumn("y_true", F.col("y_true") * 10 + 1), views.test_month)
    a = {tuple(r[:4]): r.y_pred for r in table.collect()}
    b = {tuple(r[:4]): r.y_pred for r in shifted.collect()}
    assert a == b


@pytest.mark.parametrize("statistic", ["median", "mean", "slope"])
def test_statistics_evaluate_their_array_once(spark, statistic):
    from carrack.functions import arrays as A
    column = getattr(A, statistic)(F.col("history_values"))
    assert str(column).count("history_values") == 1
    nested = getattr(A, statistic)(A.tail(A.log2p_floor0("history_values"), 6))
    assert str(nested).count("history_values") == 1
