"""A plain-Python statement of the baseline forecast, row by row, used to
check the column-expression implementation on the same histories."""

from __future__ import annotations

import math


def median(xs):
    xs = sorted(x for x in xs if x is not None)
    if not xs:
        return None
    n = len(xs)
    return (xs[(n - 1) // 2] + xs[n // 2]) / 2.0


def slope(vs):
    k = len(vs)
    if k < 2 or any(v is None for v in vs):
        return 0.0
    xbar = (k - 1) / 2.0
    ybar = sum(vs) / k
    num = sum((i - xbar) * (v - ybar) for i, v in enumerate(vs))
    den = sum((i - xbar) ** 2 for i in range(k))
    return num / den


def factors(values, months):
    pos = [(m % 100, v) for m, v in zip(months, values) if v is not None and v > 0]
    g = median([v for _, v in pos])
    out = []
    for j in range(1, 13):
        mj = median([v for m, v in pos if m == j])
        out.append(1.0 if mj is None or g is None else min(max(mj / g, 0.2), 5.0))
    return out, g


def same_month_med3(values, months, tm):
    vals = [v for m, v in zip(months, values) if m % 100 == tm and v is not None]
    return median(vals[-3:])


def seasonal_st(values, months, tm):
    n = len(values)
    if n == 0:
        return 0.0
    z = [0.0 if v is None else v for v in values]
    S, _ = factors(values, months)
    d = [zi / S[m % 100 - 1] for zi, m in zip(z, months)]
    w = 24 if n >= 24 else 12 if n >= 12 else 6 if n >= 6 else n
    tail = [x for x in d[-w:] if x != 0]
    logs = [math.log(x + 2) if x > -2 else None for x in tail]
    beta = slope(logs) if len(tail) >= 2 else 0.0
    f = d[-1] * math.exp(beta) * S[tm - 1]
    zm = [zi for zi, m in zip(z, months) if m % 100 == tm]
    if zm:
        f = median([f, median(zm[-3:]), z[-1]])
    return max(0.0, f)


def candidates(values, months, tm):
    n = len(values)
    last = values[-1] if n else None
    mean = lambda xs: (sum(x for x in xs if x is not None) / len([x for x in xs if x is not None])
                       if any(x is not None for x in xs) else None)
    drift = None
    if n >= 6 and last is not None:
        logs = [None if v is None else math.log(max(v, 0.0) + 2) for v in values[-6:]]
        drift = last * math.exp(slope(logs))
    return {
        "last": last,
        "seas12": values[-12] if n >= 12 else None,
        "ma3": mean(values[-3:]) if n >= 3 else None,
        "ma6": mean(values[-6:]) if n >= 6 else None,
        "drift_last": drift,
        "seasonal_st": seasonal_st(values, months, tm),
        "same_month_med3": same_month_med3(values, months, tm),
    }


def forecast(values, months, tm):
    n = len(values)
    c = candidates(values, months, tm)
    base = median(list(c.values()))
    base = 0.0 if base is None else base
    if n <= 6:
        return {"base": base, "base_adj": base, "y_pred": max(0.0, base), **c}
    last = values[-1]
    b = max(1e-8, last if last is not None else 1e-8) if base <= 0 else base
    y_corr = b + 1.0
    pos = [v for v in values if v is not None and v > 0]
    rare = len(pos) / n < 0.30
    if rare:
        level = median(pos[-5:]) or 0.0
        y_corr = max(y_corr, max(1e-8, 0.2 * level))
        if last is not None:
            y_corr = min(y_corr, 3.0 * last)
    return {"base": base, "base_adj": b, "y_pred": max(0.0, 0.6 * y_corr + 0.4 * b), **c}
