"""The global correction model: one robust (Huber) linear regression per
reporter on the rolling-origin training rows, and its application.

All reporters are fitted together by a damped Newton method on the joint
(coefficients, intercept, scale) objective

    Σ_i [s + s·H((y_i - x_i·w - b)/s)] + alpha·‖w‖²,

which is convex for s > 0.  Every iteration is one pass over the training
rows: each Arrow batch reduces its rows to per-reporter partial sums (the
objective, gradient and Hessian; (p+2)² numbers), Spark adds the partials up
per reporter in a shuffle of those small vectors, and the driver solves one
(p+2)-sized system per reporter.  A second pass tries a ladder of step sizes
for every reporter at once.  The number of Spark jobs thus depends on the
iterations, never on the number of reporters, and no reporter's rows gather
in one task: a reporter holding a third of all rows is spread over every
task like any other.  Only coefficients and partial sums reach the driver,
so its share grows with reporters × features², not with rows.

The start is the ridge least-squares solution with the residual root mean
square as scale, both from one pass of normal-equation sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.operators.joins import join_small

HUBER_EPSILON = 1.35
HUBER_ALPHA = 1e-3
MIN_TRAINING_ROWS = 20

# Step sizes tried per line search: 1, 1/2, ..., 1/2^(LINE_STEPS-1).
LINE_STEPS = 30
ROUNDING_STEPS = 5


def design_vectors(rows: DataFrame, base_features: list[str], names: DataFrame) -> DataFrame:
    """(reporter, label, x): x holds the base features, then the reporter's
    exog values in the order of its ``names`` array (absent ones count 0).
    ``names`` is one small row per reporter: (reporter, names)."""
    joined = join_small(rows, names, "reporter", "left")
    exog = F.coalesce("exog", F.create_map().cast("map<string,double>"))
    extra = F.transform(F.coalesce("names", F.array().cast("array<string>")),
                        lambda n: F.coalesce(F.element_at(exog, n), F.lit(0.0)))
    base = F.array(*[F.col(c).cast("double") for c in base_features])
    return joined.select("reporter", F.col("label").cast("double").alias("label"),
                         F.concat(base, extra).alias("x"))


def _residual_terms(X, y, theta, scale):
    r = y - X @ theta
    quad = np.abs(r / scale) <= HUBER_EPSILON
    return r, quad


def _row_objective(r, quad, scale):
    eps = HUBER_EPSILON
    return np.sum(scale + np.where(quad, r * r / scale, 2 * eps * np.abs(r) - eps * eps * scale))


def _partials(mode: str, state: dict):
    """Per-batch, per-reporter partial sums.  ``normal``: n, XᵀX, Xᵀy, yᵀy.
    ``newton``: objective, gradient and Hessian at state[rep] = (theta,
    scale).  ``line``: objectives at the step ladder along state[rep] =
    (theta, scale, step)."""
    eps = HUBER_EPSILON

    def run(batches):
        for pdf in batches:
            reps, vals = [], []
            for rep, g in pdf.groupby("reporter", sort=False):
                if mode != "normal" and rep not in state:
                    continue
                X = np.column_stack([np.vstack(g["x"].to_numpy()).astype(float), np.ones(len(g))])
                y = g["label"].to_numpy(dtype=float)
                if mode == "normal":
                    v = np.concatenate([[len(g)], (X.T @ X).ravel(), X.T @ y, [y @ y]])
                elif mode == "newton":
                    theta, scale = state[rep]
                    r, quad = _residual_terms(X, y, theta, scale)
                    g_s = np.sum(np.where(quad, 1 - (r / scale) ** 2, 1 - eps * eps))
                    Xq, rq = X[quad], r[quad]
                    dh = np.where(quad, 2 * r / scale, 2 * eps * np.sign(r))
                    g_theta = -(dh @ X)
                    # Magnitude of the terms each gradient entry sums: its rounding scale.
                    z2 = np.minimum((r / scale) ** 2, eps * eps)
                    mass = np.append(np.abs(dh) @ np.abs(X), np.sum(1 + z2))
                    v = np.concatenate([[_row_objective(r, quad, scale)], g_theta, [g_s],
                                        ((Xq.T @ Xq) * (2 / scale)).ravel(),
                                        Xq.T @ (2 * rq / scale ** 2), [np.sum(2 * rq ** 2 / scale ** 3)],
                                        mass, [len(g)]])
                else:
                    theta, scale, step = state[rep]
                    objs = []
                    for k in range(LINE_STEPS):
                        t = 0.5 ** k
                        s_k = scale + t * step[-1]
                        if s_k <= 0:
                            objs.append(np.inf)
                            continue
                        r, quad = _residual_terms(X, y, theta + t * step[:-1], s_k)
                        objs.append(_row_objective(r, quad, s_k))
                    v = np.array(objs)
                reps.append(rep)
                vals.append(v.tolist())
            if reps:
                yield pd.DataFrame({"reporter": reps, "v": vals})
    return run


def _reduce(rows: DataFrame, mode: str, state: dict) -> dict[str, np.ndarray]:
    """Partial sums added up per reporter by Spark; one vector per reporter
    reaches the driver."""
    if mode != "normal":
        rows = rows.where(F.col("reporter").isin(list(state)))
    parts = rows.mapInPandas(_partials(mode, state), "reporter string, v array<double>")
    summed = (parts.select("reporter", F.posexplode("v").alias("i", "v"))
              .groupBy("reporter", "i").agg(F.sum("v").alias("v"))
              .groupBy("reporter")
              .agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("v")))
    return {r.reporter: np.array([e.v for e in r.v]) for r in summed.collect()}


def _ridge(k: int) -> np.ndarray:
    """The penalty's diagonal over (w, b): alpha on coefficients, 0 on the
    intercept."""
    return np.append(np.full(k - 1, HUBER_ALPHA), 0.0)


def _start(total: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge least squares and its residual root mean square."""
    n = total[0]
    k = int(round((np.sqrt(1 + 4 * (len(total) - 2)) - 1) / 2))
    xtx = total[1:1 + k * k].reshape(k, k)
    xty = total[1 + k * k:1 + k * k + k]
    yty = total[-1]
    A = xtx + np.diag(_ridge(k))
    try:
        theta = np.linalg.solve(A, xty)
    except np.linalg.LinAlgError:
        theta = np.linalg.lstsq(A, xty, rcond=None)[0]
    rss = yty - 2 * theta @ xty + theta @ xtx @ theta
    scale = float(np.sqrt(max(rss, 0.0) / n))
    return theta, (scale if scale > 1e-8 else 1.0)


def _newton_system(total: np.ndarray, theta: np.ndarray):
    """Objective, gradient and Hessian of the penalised objective, and the
    gradient entries' rounding bound."""
    k = len(theta)
    ridge = _ridge(k)
    obj = total[0] + float(ridge @ (theta * theta))
    g = total[1:k + 2].copy()
    g[:k] += 2 * ridge * theta
    off = k + 2
    H = np.zeros((k + 1, k + 1))
    H[:k, :k] = total[off:off + k * k].reshape(k, k) + np.diag(2 * ridge)
    H[:k, k] = H[k, :k] = total[off + k * k:off + k * k + k]
    H[k, k] = total[off + k * k + k]
    mass, n = total[off + k * k + k + 1:-1], total[-1]
    mass = mass + np.append(np.abs(2 * ridge * theta), 0.0)
    # A feature that is always 0 has no gradient and no terms; the least float keeps its ratio 0.
    noise = np.maximum(max(1e-12, 10 * np.sqrt(n) * np.finfo(float).eps) * mass, np.finfo(float).tiny)
    return obj, g, H, noise


def _newton_step(g: np.ndarray, H: np.ndarray) -> np.ndarray:
    """Newton direction solved on the diagonally rescaled system, so that
    features of very different magnitude (counts next to trade values) do
    not drown one another in the damping."""
    d = np.sqrt(np.where(np.diag(H) > 0, np.diag(H), 1.0))
    Hs = H / np.outer(d, d)
    try:
        step = -np.linalg.solve(Hs + 1e-12 * np.eye(len(g)), g / d) / d
    except np.linalg.LinAlgError:
        step = -np.linalg.lstsq(Hs, g / d, rcond=None)[0] / d
    return step if np.all(np.isfinite(step)) and step @ g < 0 else -g / d ** 2


def fit_huber_grouped(rows: DataFrame, max_iter: int = 100, gtol: float = 1e-10,
                      diagnostics: dict | None = None) -> dict[str, tuple[np.ndarray, float]]:
    """Fit every reporter of ``rows`` (reporter, label, x array<double>);
    returns reporter -> (theta = [w..., b], scale).  Reporters below the row
    minimum are left out.

    When ``diagnostics`` is a dict it receives, per reporter, the training
    row count, accepted steps, the objective and the largest ratio of a
    gradient entry to its rounding bound at the last evaluated point, and how
    the fit ended: ``converged``, ``stalled`` (no step lowered the
    objective), ``iteration_limit``, ``non_finite`` or ``too_few_rows``."""
    rows = rows.select("reporter", "label", "x").checkpoint()
    diag = {} if diagnostics is None else diagnostics
    fits = {}
    for rep, total in _reduce(rows, "normal", {}).items():
        diag[rep] = {"n_rows": int(total[0]), "iterations": 0, "objective": None,
                     "gradient_ratio": None, "status": "too_few_rows"}
        if total[0] >= MIN_TRAINING_ROWS:
            fits[rep] = _start(total)
            diag[rep]["status"] = "iteration_limit"
    active = set(fits)
    # Near the minimum a Newton step changes the objective by less than its
    # rounding; such a full step is still taken while it shrinks the
    # gradient, at most ROUNDING_STEPS times in a row.
    flat = {rep: 0 for rep in fits}
    before_flat: dict[str, tuple[tuple[np.ndarray, float], float, float]] = {}
    for _ in range(max_iter):
        if not active:
            break
        systems = _reduce(rows, "newton", {r: fits[r] for r in active})
        trial = {}
        for rep in active:
            theta, scale = fits[rep]
            obj, g, H, noise = _newton_system(systems[rep], theta)
            gmax = np.max(np.abs(g)) if np.all(np.isfinite(g)) else np.inf
            diag[rep].update(objective=float(obj), gradient_ratio=float(np.max(np.abs(g) / noise)))
            if not np.isfinite(gmax):
                diag[rep]["status"] = "non_finite"
                continue
            if gmax <= gtol * max(1.0, abs(obj)) or np.all(np.abs(g) <= noise):
                diag[rep]["status"] = "converged"
                continue
            if flat[rep] and gmax >= before_flat[rep][1]:
                # Rounding-level steps stopped helping: back to the point
                # before them, which is as good as the arithmetic allows.
                fits[rep], diag[rep]["gradient_ratio"] = before_flat[rep][0], before_flat[rep][2]
                diag[rep]["status"] = "converged"
                continue
            trial[rep] = (theta, scale, _newton_step(g, H), obj, gmax, diag[rep]["gradient_ratio"])
        if not trial:
            break
        ladders = _reduce(rows, "line", {r: t[:3] for r, t in trial.items()})
        active = set()
        for rep, (theta, scale, step, obj, gmax, ratio) in trial.items():
            k = len(theta)
            values = [v + float(_ridge(k) @ ((theta + 0.5 ** j * step[:-1]) ** 2))
                      for j, v in enumerate(ladders[rep])]
            better = [j for j, v in enumerate(values) if np.isfinite(v) and v < obj]
            if better:
                j = better[0]
                flat[rep] = 0
            elif (flat[rep] < ROUNDING_STEPS and np.isfinite(values[0])
                  and values[0] - obj <= 1e-12 * max(1.0, abs(obj))):
                j = 0
                if not flat[rep]:
                    before_flat[rep] = (fits[rep], gmax, ratio)
                flat[rep] += 1
            else:
                diag[rep]["status"] = "stalled"
                continue
            t = 0.5 ** j
            fits[rep] = (theta + t * step[:-1], scale + t * step[-1])
            diag[rep]["iterations"] += 1
            active.add(rep)
    return fits


def require_converged(diagnostics: dict) -> None:
    """Fail when a fit ended anywhere but at its minimum, naming the reporters."""
    bad = {rep: d["status"] for rep, d in diagnostics.items() if d["status"] not in ("converged", "too_few_rows")}
    if bad:
        raise ValueError("the correction fit did not converge: "
                         + ", ".join(f"{rep} ({status})" for rep, status in sorted(bad.items())))


def fit_huber(rows: DataFrame, feature_names: list[str], max_iter: int = 100
              ) -> tuple[dict[str, float], float, float] | None:
    """Fit one model on ``rows`` (columns ``label`` and ``feature_names``);
    None below the minimum row count."""
    vec = rows.select(F.lit("_").alias("reporter"), F.col("label").cast("double").alias("label"),
                      F.array(*[F.col(c).cast("double") for c in feature_names]).alias("x"))
    fits = fit_huber_grouped(vec, max_iter=max_iter)
    if "_" not in fits:
        return None
    theta, scale = fits["_"]
    return {n: float(v) for n, v in zip(feature_names, theta[:-1])}, float(theta[-1]), float(scale)


def coefficient_rows(spark, fits: dict[str, tuple[dict[str, float], float, float]]) -> DataFrame:
    """(reporter, term, value) rows: feature terms, ``intercept`` and ``scale``."""
    data = []
    for reporter, (coefs, intercept, scale) in fits.items():
        data += [(reporter, name, value) for name, value in coefs.items()]
        data += [(reporter, "intercept", intercept), (reporter, "scale", scale)]
    return spark.createDataFrame(data, "reporter string, term string, value double")


def coefficient_maps(coefficients: DataFrame) -> DataFrame:
    """One ``term -> value`` map per reporter."""
    return (coefficients.groupBy("reporter")
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "value"))).alias("coef")))


def correction(base_features: list[str]) -> F.Column:
    """δ = intercept + Σ coefficient · feature over the fixed features and the
    exog map; absent coefficients count as 0, and no model gives δ = 0."""
    coef = F.col("coef")
    term = lambda name: F.coalesce(F.element_at(coef, F.lit(name)), F.lit(0.0))
    delta = term("intercept")
    for f in base_features:
        delta = delta + term(f) * F.coalesce(F.col(f).cast("double"), F.lit(0.0))
    exog = F.aggregate(F.map_entries(F.coalesce("exog", F.create_map().cast("map<string,double>"))),
                       F.lit(0.0), lambda acc, e: acc + term(e["key"]) * F.coalesce(e["value"], F.lit(0.0)))
    return F.when(coef.isNull(), F.lit(0.0)).otherwise(delta + exog)
