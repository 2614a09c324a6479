"""Sufficient statistics: moments aggregated on executors, solved on the driver.

Only matrices whose size depends on the number of features (never on the
number of rows) are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.names import col


def all_present(columns: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull()
    return cond


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance matrix, means and row count of complete rows, in one pass.

    ``covar_pop`` updates co-moments incrementally, which stays accurate for
    columns with a large mean and a small spread.
    """
    k = len(columns)
    rows = df.where(all_present(columns))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(col(a), col(b)).alias(f"c{i}_{j}") for i, a in enumerate(columns)
             for j, b in enumerate(columns) if j >= i]
    r = rows.agg(*aggs).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    means = np.array([np.nan if r[f"m{i}"] is None else r[f"m{i}"] for i in range(k)])
    return cov, means, int(r["n"])


def variance_inflation(cov: np.ndarray, tol: float = 1e-10) -> list[float | None]:
    """1 / (1 - R²_j) for each column from the covariance matrix; exact collinearity gives None."""
    sd = np.sqrt(np.diag(cov))
    out: list[float | None] = []
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(sd, sd)
    k = cov.shape[0]
    for j in range(k):
        if not np.isfinite(sd[j]) or sd[j] == 0:
            out.append(None)
            continue
        others = [i for i in range(k) if i != j and sd[i] > 0]
        if not others:
            out.append(1.0)
            continue
        rxx = corr[np.ix_(others, others)]
        rxy = corr[others, j]
        beta, *_ = np.linalg.lstsq(rxx, rxy, rcond=None)
        r2 = float(rxy @ beta)
        out.append(None if 1.0 - r2 <= tol else 1.0 / (1.0 - r2))
    return out


def gaussian_nb_fit(df: DataFrame, label: str, features: Sequence[str], var_smoothing: float = 1e-9):
    """Class priors, per-class means and population variances (plus a small share of the largest variance).

    Returns (labels, log_priors, means[c, j], variances[c, j]); one grouped pass
    plus one global pass, both tiny results.
    """
    g = (df.groupBy(col(label).alias("_c"))
         .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(col(f)).alias(f"m{j}") for j, f in enumerate(features)],
              *[F.var_pop(col(f)).alias(f"v{j}") for j, f in enumerate(features)])
         .orderBy("_c").collect())
    overall = df.agg(*[F.var_pop(col(f)).alias(f"v{j}") for j, f in enumerate(features)]).first()
    epsilon = var_smoothing * max(overall[f"v{j}"] or 0.0 for j in range(len(features)))
    total = sum(r["_n"] for r in g)
    labels = [r["_c"] for r in g]
    log_priors = np.log(np.array([r["_n"] / total for r in g]))
    means = np.array([[r[f"m{j}"] for j in range(len(features))] for r in g])
    variances = np.array([[r[f"v{j}"] for j in range(len(features))] for r in g]) + epsilon
    return labels, log_priors, means, variances


def gaussian_nb_predict(features: Sequence[str], model) -> Column:
    """Most likely class as a column expression; ties go to the earlier (smaller) label."""
    labels, log_priors, means, variances = model
    scores = []
    for c, lab in enumerate(labels):
        const = float(log_priors[c] - 0.5 * np.sum(np.log(2.0 * np.pi * variances[c])))
        s = F.lit(const)
        for j, f in enumerate(features):
            s = s - F.pow(col(f) - F.lit(float(means[c, j])), 2) / F.lit(float(2.0 * variances[c, j]))
        scores.append((s, lab))
    best = scores[0][0]
    choice = F.lit(scores[0][1])
    for s, lab in scores[1:]:
        choice = F.when(s > best, F.lit(lab)).otherwise(choice)
        best = F.greatest(best, s)
    return choice
