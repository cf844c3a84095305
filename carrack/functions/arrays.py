"""Array-column statistics over per-series histories.

A history is a pair of aligned arrays (``months``, ``values``) holding one
element per month, so every expression here works on a bounded array inside
one row.  All are built-in higher-order functions evaluated in the JVM; no
Python runs per series.  Offsets count array positions (rows), not months.

A column expression that is used several times is also evaluated several times,
and inside a function over an array once per element.  Intermediate results are
therefore bound with ``bound`` before they are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def non_null(arr) -> Column:
    return F.filter(_c(arr), lambda v: v.isNotNull())


def median(arr) -> Column:
    """Median of the non-null elements (mean of the middle two for an even
    count); null when there is none."""
    def middle(s: Column) -> Column:
        n = F.size(s)
        lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
        hi = F.get(s, F.floor(n / 2).cast("int"))
        return F.when(n > 0, (lo + hi) / 2.0)
    return bound(F.sort_array(non_null(arr)), middle)


def total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def mean(arr) -> Column:
    """Mean of the non-null elements; null when there is none."""
    return bound(non_null(arr), lambda s: F.when(F.size(s) > 0, total(s) / F.size(s)))


def tail(arr, k) -> Column:
    """The last ``k`` elements (all of them when there are fewer)."""
    k = F.lit(k) if isinstance(k, int) else k
    return bound(_c(arr), lambda a: F.slice(a, F.greatest(F.size(a) - k + 1, F.lit(1)), k))


def head(arr, k) -> Column:
    arr = _c(arr)
    k = F.lit(k) if isinstance(k, int) else k
    return F.slice(arr, F.lit(1), F.greatest(k, F.lit(0)))


def last(arr) -> Column:
    return F.try_element_at(_c(arr), F.lit(-1))


def from_end(arr, offset: int) -> Column:
    """Element ``offset`` positions from the end (1 is the last); null when
    the array is shorter."""
    return F.try_element_at(_c(arr), F.lit(-offset))


def slope(arr) -> Column:
    """Least-squares slope of the elements against positions 0..k-1; 0 when
    there are fewer than two elements or any element is null."""
    def fitted(a: Column) -> Column:
        k = F.size(a)
        xbar = (k - 1) / 2.0
        num = bound(total(a) / k, lambda ybar: total(F.transform(a, lambda v, i: (i - xbar) * (v - ybar))))
        den = k * (k * k - 1) / 12.0
        has_null = F.exists(a, lambda v: v.isNull())
        return F.when((k < 2) | has_null, F.lit(0.0)).otherwise(F.coalesce(num / den, F.lit(0.0)))
    return bound(_c(arr), fitted)


def log2p(arr) -> Column:
    """ln(v + 2) of each element; null stays null (and so does a value at or
    below -2, which has no logarithm)."""
    return F.transform(_c(arr), lambda v: F.ln(v + 2.0))


def log2p_floor0(arr) -> Column:
    """ln(max(v, 0) + 2) of each element, null kept null."""
    return F.transform(_c(arr), lambda v: F.when(v.isNotNull(), F.ln(F.greatest(v, F.lit(0.0)) + 2.0)))


def zip_months(months, values) -> Column:
    """Array of (m, v) structs: calendar month number and value per row."""
    return F.zip_with(_c(months), _c(values),
                      lambda m, v: F.struct((m % 100).alias("m"), v.alias("v")))


def values_in_month(pairs, month) -> Column:
    """Values of rows whose calendar month equals ``month`` (a column)."""
    return F.transform(F.filter(_c(pairs), lambda e: e["m"] == month), lambda e: e["v"])


def median3(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip a non-null value to [lo, hi]; null stays null (``greatest`` and
    ``least`` alone would turn null into a bound)."""
    return bound(x, lambda v: F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi))))
