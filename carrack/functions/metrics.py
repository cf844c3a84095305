"""Forecast accuracy as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMAPE_EPS = 1e-8


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def smape_pair_ok(actual, forecast) -> Column:
    a, p = _c(actual), _c(forecast)
    return a.isNotNull() & p.isNotNull() & ((F.abs(a) + F.abs(p)) > 0)


def smape(actual, forecast) -> Column:
    """Micro sMAPE in percent, 0..200, over pairs with both sides present and
    a non-zero denominator; null when no pair qualifies."""
    a, p = _c(actual), _c(forecast)
    term = 2.0 * F.abs(p - a) / (F.abs(a) + F.abs(p) + SMAPE_EPS)
    return 100.0 * F.avg(F.when(smape_pair_ok(a, p), term))


def smape_pairs(actual, forecast) -> Column:
    return F.count_if(smape_pair_ok(actual, forecast))
