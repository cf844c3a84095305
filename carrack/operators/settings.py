"""The choices a forecast is made with, in one object that every forecasting job takes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastSettings:
    short_series: int = 6        # histories this long or shorter skip the correction
    eps_base: float = 1.0        # the log scale of labels and corrections is ln(1 + eps_base + value)
    sparse_share: float = 0.30   # positive share below which a series is sparse
    sparse_floor: float = 0.2    # a sparse forecast is at least this fraction of the recent level
    sparse_cap: float = 3.0      # and at most this multiple of the last value
    blend_weight: float = 0.6    # weight of the corrected forecast against the base
    backtest_depth: int = 3      # held-out rows at the end of each history that the correction learns from
    covariate_lags: tuple[int, ...] = (1, 3, 6)
    top_k: int = 8               # (covariate, lag) pairs chosen per reporter
    covariates: tuple[str, ...] | None = None  # candidates; None takes every numeric column of the panel
    lags_from_full_history: bool = False       # training rows read the target's lags at the end of the whole history
    zero_repeated_covariates: bool = False     # a covariate chosen at several lags counts 0 at each of them


DEFAULTS = ForecastSettings()
