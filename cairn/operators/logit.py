"""Logistic regression by distributed Newton steps (IRLS), many models at once.

Each step is one pass over the rows: every row adds its weighted outer product
w·x·xᵀ, its gradient (y - p)·x and its log-likelihood to the sums of its models,
first within its task and then with ``Summarizer`` by model. Only k × k
matrices per model reach the driver, where the Newton update is solved.

One pass fits many models, such as the k training sets of a cross-validation
(each model leaves out one fold; rows are not copied) or several feature subsets
(a mask per model zeroes the dropped features).

The penalised form minimises ½·λ·‖w‖² + Σ log-loss with an unpenalised
intercept (λ = 1 / C); ``penalty=0`` is the maximum-likelihood fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.names import col

ROWS_AT_ONCE = 2048


class FitError(ValueError):
    """The design is singular or the classes are separated, so no finite optimum exists."""


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    log_likelihood: float
    iterations: int

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))


def design_array(features: Sequence[str]) -> Column:
    """Array [1.0, x1, ..., xk] of doubles."""
    return F.array(F.lit(1.0), *[col(f).cast("double") for f in features])


def linear_predictor(features: Sequence[str], coef: Sequence[float]) -> Column:
    eta = F.lit(float(coef[0]))
    for f, b in zip(features, coef[1:]):
        eta = eta + F.lit(float(b)) * col(f).cast("double")
    return eta


def probability(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _newton_sums(x: np.ndarray, y: np.ndarray, used: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Per model (a column of ``used`` and ``coef``): sums of w·xᵢ·xⱼ for i ≤ j, (y - p)·x, log-likelihood and rows."""
    eta = x @ coef
    p = 1 / (1 + np.exp(-eta))
    first, second = np.triu_indices(x.shape[1])
    signed = np.where(y[:, None] > 0.5, -eta, eta)
    return np.column_stack([(used * p * (1 - p)).T @ (x[:, first] * x[:, second]), (used * (y[:, None] - p)).T @ x,
                            -(used * np.logaddexp(0, signed)).sum(axis=0), used.sum(axis=0)])


def fit_logit_models(rows: DataFrame, features: Sequence[str], label: str, model_col: str | None = None,
                     penalty: float = 0.0, masks: dict | None = None, max_iter: int = 50, tol: float = 1e-10,
                     max_coef: float = 30.0, left_out: dict | None = None, start: np.ndarray | None = None) -> dict:
    """Fit one logistic model per value of ``model_col`` (or one model); returns {model_id: LogitFit}.

    ``left_out`` maps model ids to a value of ``model_col``, such as a fold: each model
    then learns from all rows but those. ``masks`` maps a model id to the 0/1 list of
    features it uses (dropped features keep coefficient 0). ``start`` holds coefficients
    to begin with. ``rows`` should be cached by the caller when it
    is expensive, since every Newton step reads it once.
    """
    k = len(features) + 1
    pairs = _pairs(k)
    gid = F.col(model_col) if model_col else F.lit(0)
    staged = rows.select(gid.alias("_m"), col(label).cast("double").alias("_y"),
                         *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    ids = sorted(left_out or (r["_m"] for r in staged.select("_m").distinct().collect()))
    coef = {m: np.zeros(k) if start is None else np.array(start, float) for m in ids}
    mask = {m: np.array([1.0] + list(masks[m]) if masks else [1.0] * k) for m in ids}
    pen = np.diag([0.0] + [penalty] * (k - 1))
    done: dict = {}
    stats = {}
    for it in range(1, max_iter + 1):
        active = [m for m in ids if m not in done]
        if not active:
            break
        betas = np.column_stack([coef[m] * mask[m] for m in active])
        groups = np.array([left_out[m] if left_out else m for m in active])

        def add_up(batches: Iterator[pd.DataFrame], betas=betas, groups=groups) -> Iterator[pd.DataFrame]:
            total = 0.0
            for batch in batches:
                for begin in range(0, len(batch), ROWS_AT_ONCE):
                    part = batch.iloc[begin:begin + ROWS_AT_ONCE]
                    same = part["_m"].to_numpy()[:, None] == groups
                    x = np.column_stack([np.ones(len(part)), part.iloc[:, 2:].to_numpy(float)])
                    total = total + _newton_sums(x, part["_y"].to_numpy(float), ~same if left_out else same, betas)
            if np.ndim(total):
                yield pd.DataFrame({"_i": np.arange(len(groups)), "_v": list(total)})

        sums = [{"_m": active[r["_i"]], "_s": r["_s"]} for r in
                staged.mapInPandas(add_up, "_i int, _v array<double>").groupBy("_i")
                .agg(Summarizer.sum(array_to_vector("_v")).alias("_s")).select("_i", vector_to_array("_s").alias("_s"))
                .collect()]
        for r in sums:
            m, s = r["_m"], np.array(r["_s"])
            xwx = np.zeros((k, k))
            for v, (i, j) in zip(s[:len(pairs)], pairs):
                xwx[i, j] = xwx[j, i] = v
            grad = s[len(pairs):len(pairs) + k]
            loglik, n = s[-2], int(round(s[-1]))
            keep = mask[m] > 0
            b = coef[m]
            hess = xwx + pen
            g = grad - pen @ b
            h_sub = hess[np.ix_(keep, keep)]
            if np.linalg.cond(h_sub) > 1e13:
                raise FitError(f"model {m}: the design matrix is singular")
            step = np.zeros(k)
            step[keep] = np.linalg.solve(h_sub, g[keep])
            coef[m] = b + step
            cov = np.zeros((k, k))
            cov[np.ix_(keep, keep)] = np.linalg.inv(h_sub)
            stats[m] = LogitFit(["const", *features], b.copy(), cov, n, float(loglik), it)
            if np.max(np.abs(coef[m])) > max_coef:
                raise FitError(f"model {m}: coefficients diverge (the classes are separated)")
            if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(b))):
                stats[m] = LogitFit(["const", *features], coef[m].copy(), cov, n, float(loglik), it)
                done[m] = stats[m]
    missing = [m for m in ids if m not in done]
    if missing:
        raise FitError(f"models {missing} did not converge in {max_iter} Newton steps")
    return done


def fit_logit(rows: DataFrame, features: Sequence[str], label: str, penalty: float = 0.0, **kw) -> LogitFit:
    """One logistic model; see ``fit_logit_models``."""
    return fit_logit_models(rows, features, label, penalty=penalty, **kw)[0]


def null_log_likelihood(rows: DataFrame, label: str) -> tuple[float, int]:
    r = rows.agg(F.avg(col(label).cast("double")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    m, n = r["m"], r["n"]
    if m in (0.0, 1.0):
        return 0.0, n
    return n * (m * math.log(m) + (1 - m) * math.log(1 - m)), n


def normal_p_value(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def leverage(features: Sequence[str], fit: LogitFit, p: Column) -> Column:
    """h = w · xᵀ (XᵀWX)⁻¹ x with w = p(1 - p), as one expression."""
    xs = [F.lit(1.0)] + [col(f).cast("double") for f in features]
    cov = fit.cov
    quad = F.lit(0.0)
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            c = cov[i, j] * (1.0 if i == j else 2.0)
            if c != 0.0:
                quad = quad + F.lit(float(c)) * xs[i] * xs[j]
    return p * (F.lit(1.0) - p) * quad
