"""Gaussian classifiers: naive Bayes, linear and quadratic discriminant analysis.

Class priors, means and covariances come from one ``groupBy(label)`` aggregation; the fitted
decision functions are then plain column expressions (no Python per row), so scoring is
whole-stage code generated. Exact ties go to the smaller class.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import col


def class_stats(df: DataFrame, features: list[str], label: str, divisor: str = "sample"):
    """Per class: count, means and covariance matrix (sample or population divisor)."""
    p = len(features)
    x = [col(c).cast("double") for c in features]
    cov = F.covar_samp if divisor == "sample" else F.covar_pop
    aggs = [F.count("*").alias("n")] + [F.avg(x[i]).alias(f"m{i}") for i in range(p)]
    aggs += [cov(x[i], x[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in df.groupBy(col(label).alias("cls")).agg(*aggs).collect():
        s = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                s[i, j] = s[j, i] = r[f"c{i}_{j}"] if r[f"c{i}_{j}"] is not None else 0.0
        out[r["cls"]] = (int(r["n"]), np.array([r[f"m{i}"] for i in range(p)]), s)
    return dict(sorted(out.items()))


def argmax_class(scores: dict):
    """The class with the largest score expression; the smaller class wins an exact tie."""
    best = F.greatest(*scores.values()) if len(scores) > 1 else list(scores.values())[0]
    expr = None
    for cls, s in scores.items():
        expr = F.when(s >= best, F.lit(cls)) if expr is None else expr.when(s >= best, F.lit(cls))
    return expr


def naive_bayes_params(df: DataFrame, features: list[str], label: str, var_smoothing: float = 1e-9):
    """``[(class, feature, prior, mean, variance)]``: population variances per class plus
    ``var_smoothing`` times the largest population variance of any feature over all rows."""
    stats = class_stats(df, features, label, "population")
    total = sum(n for n, _, _ in stats.values())
    overall = df.agg(*[F.var_pop(col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(features)]).first()
    eps = var_smoothing * max((overall[f"v{i}"] or 0.0) for i in range(len(features)))
    rows = []
    for cls, (n, m, s) in stats.items():
        for i, c in enumerate(features):
            rows.append((cls, c, n / total, float(m[i]), float(s[i, i]) + eps))
    return rows


def naive_bayes_prediction(params, features: list[str]):
    scores = {}
    for cls in sorted({r[0] for r in params}):
        s = None
        for r in params:
            if r[0] != cls:
                continue
            _, c, prior, mean, var = r
            term = F.lit(-0.5 * math.log(2 * math.pi * var)) - F.pow(col(c).cast("double") - F.lit(mean), 2) / F.lit(2 * var)
            s = (F.lit(math.log(prior)) + term) if s is None else s + term
        scores[cls] = s
    return argmax_class(scores)


def lda_prediction(df: DataFrame, features: list[str], label: str):
    """LDA decision: shared covariance pooled within classes with divisor n - K."""
    stats = class_stats(df, features, label, "sample")
    n = sum(v[0] for v in stats.values())
    k = len(stats)
    pooled = sum((v[0] - 1) * v[2] for v in stats.values()) / (n - k)
    inv = np.linalg.inv(pooled)
    scores = {}
    for cls, (nk, m, _) in stats.items():
        w = inv @ m
        const = -0.5 * float(m @ w) + math.log(nk / n)
        s = F.lit(const)
        for c, wi in zip(features, w):
            s = s + col(c).cast("double") * F.lit(float(wi))
        scores[cls] = s
    return argmax_class(scores)


def qda_prediction(df: DataFrame, features: list[str], label: str):
    """QDA decision: each class with its own sample covariance (divisor n_k - 1)."""
    stats = class_stats(df, features, label, "sample")
    n = sum(v[0] for v in stats.values())
    scores = {}
    for cls, (nk, m, s_k) in stats.items():
        inv = np.linalg.inv(s_k)
        _, logdet = np.linalg.slogdet(s_k)
        d = [col(c).cast("double") - F.lit(float(mi)) for c, mi in zip(features, m)]
        quad = None
        for i in range(len(features)):
            for j in range(len(features)):
                t = d[i] * d[j] * F.lit(float(inv[i, j]))
                quad = t if quad is None else quad + t
        scores[cls] = F.lit(-0.5 * logdet + math.log(nk / n)) - 0.5 * quad
    return argmax_class(scores)
