"""Seasonal baseline forecast of every series, and its guards and blend.

Input rows carry one series history each (``values`` with nulls kept,
``months``, ``n``) and a target calendar month ``tm``.  Every statistic is a
column expression over those arrays, so the same code serves the real
forecast (full history, the test month) and the rolling-origin backtests
(truncated history, the month of the held-out row): a backtest row is just a
sliced history with its own ``tm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.functions import arrays as A
from carrack.operators.settings import DEFAULTS, ForecastSettings

TINY = 1e-8

CANDIDATES = ["last", "seas12", "ma3", "ma6", "drift_last", "seasonal_st", "same_month_med3"]


def seasonality(values, months) -> F.Column:
    """Twelve calendar-month ``factors`` and the overall level ``g``, as one struct.

    ``g`` is the median of positive values; factor j is the median of the
    positive values in month j divided by ``g``, clipped to [0.2, 5], and 1
    when month j has none (all ones, and ``g`` null, without positives)."""
    def of_level(pairs, g):
        factors = F.transform(
            F.sequence(F.lit(1), F.lit(12)),
            lambda j: F.coalesce(A.clip(A.median(A.values_in_month(pairs, j)) / g, 0.2, 5.0), F.lit(1.0)))
        return F.struct(factors.alias("factors"), g.alias("g"))
    positive = F.filter(A.zip_months(months, values), lambda e: e["v"] > 0)
    return A.bound(positive, lambda pairs: A.bound(A.median(F.transform(pairs, lambda e: e["v"])),
                                                   lambda g: of_level(pairs, g)))


def seasonal_factor_array(values, months) -> tuple[F.Column, F.Column]:
    """``factors`` and ``g`` of ``seasonality`` as two columns."""
    season = seasonality(values, months)
    return season["factors"], season["g"]


def with_history_stats(df: DataFrame) -> DataFrame:
    """Add the per-series statistics the baseline uses (columns ``values``,
    ``months``, ``n``, ``tm`` in; several statistic columns out)."""
    positives = F.filter("values", lambda v: v > 0)
    recent = A.tail(positives, 5)
    out = df.select("*", seasonality("values", "months").alias("_season")).select(
        *df.columns,
        F.col("_season.factors").alias("factors"), F.col("_season.g").alias("g"),
        A.last("values").alias("y_last"),
        (F.size(positives) / F.col("n")).alias("share_positive"),
        F.coalesce(A.median(recent), F.lit(0.0)).alias("level_median"),
        F.coalesce(A.mean(recent), F.lit(0.0)).alias("level_mean"),
        A.slope("values").alias("slope_raw"),
        A.slope(A.log2p_floor0(A.tail("values", 6))).alias("slope_log6"),
        A.median(A.tail(A.values_in_month(A.zip_months("months", "values"), F.col("tm")), 3))
         .alias("same_month_med3"))
    return out.withColumn("is_rare", F.col("share_positive") < DEFAULTS.sparse_share)


def with_seasonal_trend(df: DataFrame) -> DataFrame:
    """Seasonally adjusted level times a log-scale trend, re-seasonalised to
    the target month and pulled toward recent same-month values."""
    z = F.transform("values", lambda v: F.coalesce(v, F.lit(0.0)))
    staged = df.select("*", z.alias("_z"))
    d = F.zip_with("_z", "months", lambda v, m: v / F.element_at(F.col("factors"), m % 100))
    n = F.col("n")
    w = F.when(n >= 24, 24).when(n >= 12, 12).when(n >= 6, 6).otherwise(n)
    staged = staged.select("*", d.alias("_d"), w.alias("_w"))
    trend_tail = F.filter(A.tail("_d", F.col("_w")), lambda x: x != 0)
    beta = A.slope(A.log2p(trend_tail))
    f = A.last("_d") * F.exp(beta) * F.element_at(F.col("factors"), F.col("tm"))
    q = A.median(A.tail(A.values_in_month(A.zip_months("months", "_z"), F.col("tm")), 3))
    pulled = A.bound(F.struct(f.alias("f"), q.alias("q")), lambda e: F.when(
        e["q"].isNotNull(), A.median3(e["f"], e["q"], A.last("_z"))).otherwise(e["f"]))
    st = F.when(n == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), pulled))
    return staged.withColumn("seasonal_st", st).drop("_z", "_d", "_w")


def with_candidates(df: DataFrame) -> DataFrame:
    """The seven naive candidates (null when not computable)."""
    n = F.col("n")
    last = F.col("y_last")
    drift_beta = A.slope(A.log2p_floor0(A.tail("values", 6)))
    return df.select(
        "*",
        last.alias("last"),
        F.when(n >= 12, A.from_end("values", 12)).alias("seas12"),
        F.when(n >= 3, A.mean(A.tail("values", 3))).alias("ma3"),
        F.when(n >= 6, A.mean(A.tail("values", 6))).alias("ma6"),
        F.when((n >= 6) & last.isNotNull(), last * F.exp(drift_beta)).alias("drift_last"))


def with_base(df: DataFrame) -> DataFrame:
    """``base``: median of the available candidates (0 when none), and
    ``base_adj`` (see ``adjusted_base``)."""
    base = F.coalesce(A.median(F.array(*[F.col(c) for c in CANDIDATES])), F.lit(0.0))
    return df.withColumn("base", base).withColumn("base_adj", adjusted_base())


def adjusted_base(settings: ForecastSettings = DEFAULTS) -> F.Column:
    """For long series a non-positive base becomes the last value, floored at 1e-8."""
    return F.when(F.col("n") > settings.short_series, backtest_base()).otherwise(F.col("base"))


def backtest_base() -> F.Column:
    """The base that backtest labels are measured from: never zero or negative, however short the history."""
    return F.when(F.col("base") <= 0, F.greatest(F.lit(TINY), F.col("y_last"))).otherwise(F.col("base"))


def baseline(df: DataFrame) -> DataFrame:
    """All statistics, candidates and the base for histories with ``tm``."""
    return with_base(with_candidates(with_seasonal_trend(with_history_stats(df))))


def log_scale(value, settings: ForecastSettings = DEFAULTS) -> F.Column:
    """The scale on which forecasts are corrected."""
    return F.ln(value + settings.eps_base + 1.0)


def guarded_blend(delta: F.Column | None = None, settings: ForecastSettings = DEFAULTS) -> F.Column:
    """Final forecast: short series take ``max(0, base)``; long ones correct
    the adjusted base by ``delta`` on the log scale, apply the sparse-series floor
    then cap, and blend with the base."""
    b = adjusted_base(settings)
    if delta is None:
        y_corr = b + settings.eps_base
    else:
        y_corr = F.exp(log_scale(b, settings) + F.coalesce(delta, F.lit(0.0))) - 1.0
    floor = F.greatest(F.lit(TINY), settings.sparse_floor * F.col("level_median"))
    floored = F.greatest(y_corr, floor)
    capped = F.when(F.col("y_last").isNotNull(),
                    F.least(floored, settings.sparse_cap * F.col("y_last"))).otherwise(floored)
    guarded = F.when(F.col("share_positive") < settings.sparse_share, capped).otherwise(y_corr)
    long_pred = F.greatest(F.lit(0.0), settings.blend_weight * guarded + (1.0 - settings.blend_weight) * b)
    short_pred = F.greatest(F.lit(0.0), F.col("base"))
    return F.when(F.col("n") <= settings.short_series, short_pred).otherwise(long_pred)


def origins(histories: DataFrame, ks=(1, 2, 3), min_rows: int = 0,
            aligned_arrays: tuple[str, ...] = ()) -> DataFrame:
    """Rolling origins: for each k and series with n > max(k, min_rows), the
    first n-k rows as history, the row n-k+1 as the held-out actual and its
    calendar month as target.  Columns ``values``, ``months``, ``n``, ``tm``
    and any ``aligned_arrays`` (covariate histories) are replaced by the
    truncated ones; ``actual`` and ``label_month`` are added, so nothing
    derived from the result can read the held-out row or later ones."""
    exploded = histories.select("*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    exploded = exploded.where((F.col("n") > F.col("k")) & (F.col("n") > min_rows))
    cut = F.col("n") - F.col("k")
    return (exploded
            .withColumn("actual", F.element_at("values", cut + 1))
            .withColumn("label_month", F.element_at("months", cut + 1))
            .withColumns({c: A.head(c, cut) for c in ("values", "months", *aligned_arrays)})
            .withColumn("tm", F.col("label_month") % 100)
            .withColumn("full_n", F.col("n"))
            .withColumn("n", cut.cast("int")))
