"""Linear models fitted from aggregated statistics.

Least squares, ridge, lasso, elastic net and the ridge classifier need only the column means and
the centred cross-product matrix, which one Spark aggregation computes (numerically stable
co-moments). Logistic regression and the squared-hinge linear SVM are fitted by Newton's method:
every iteration is one aggregation of the gradient and Hessian over all rows. Only these small
matrices (features x features) reach the driver, where the little systems are solved exactly.

The intercept is never penalised, and coefficients refer to the unscaled features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import col


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present (not null, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        v = col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return df.where(cond)


def centred_stats(df: DataFrame, features: list[str], label: str):
    """``(n, x_mean, y_mean, Sxx, Sxy, Syy)`` with centred sums of squares and cross products."""
    p = len(features)
    x = [col(c).cast("double") for c in features]
    y = col(label).cast("double")
    aggs = [F.count("*").alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(p)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.covar_pop(x[i], y).alias(f"cy{i}") for i in range(p)]
    r = df.agg(*aggs).first()
    n = int(r["n"])
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = (r[f"c{i}_{j}"] or 0.0) * n
    sxy = np.array([(r[f"cy{i}"] or 0.0) * n for i in range(p)])
    xm = np.array([r[f"m{i}"] or 0.0 for i in range(p)])
    return n, xm, r["my"], sxx, sxy, (r["vy"] or 0.0) * n


def ridge_from_stats(stats, alpha: float):
    """Minimiser of ``sum (y - b0 - x.b)^2 + alpha |b|^2``; ``alpha = 0`` is least squares."""
    n, xm, ym, sxx, sxy, _ = stats
    a = sxx + alpha * np.eye(len(xm))
    if alpha == 0 and np.linalg.matrix_rank(a) < len(xm):
        raise ValueError("features are collinear: least squares has no unique solution")
    b = np.linalg.solve(a, sxy)
    return float(ym - xm @ b), b


def elastic_net_from_stats(stats, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-14,
                           max_iter: int = 1_000_000):
    """Coordinate descent for ``(1/2n) |y - b0 - Xb|^2 + alpha (l1 |b|_1 + (1 - l1)/2 |b|^2)``."""
    n, xm, ym, sxx, sxy, _ = stats
    p = len(xm)
    b = np.zeros(p)
    l1 = n * alpha * l1_ratio
    l2 = n * alpha * (1.0 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if sxx[j, j] == 0:
                continue
            rho = sxy[j] - sxx[j] @ b + sxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sxx[j, j] + l2)
            biggest = max(biggest, abs(new - b[j]) * np.sqrt(sxx[j, j]))
            b[j] = new
        if biggest <= tol * max(1.0, np.sqrt(abs(stats[5]))):
            break
    return float(ym - xm @ b), b


def _linear_term(features: list[str], beta: np.ndarray):
    eta = F.lit(float(beta[0]))
    for c, w in zip(features, beta[1:]):
        eta = eta + col(c).cast("double") * F.lit(float(w))
    return eta


def _pass(df: DataFrame, features: list[str], beta: np.ndarray, kind: str, y):
    """One aggregation at ``beta``: total loss, ``sum w x x^T`` and ``sum g x`` with x = [1, features]."""
    eta = _linear_term(features, beta)
    if kind == "logistic":
        s = 1.0 / (1.0 + F.exp(-eta))
        loss = F.when(eta > 0, eta + F.log1p(F.exp(-eta))).otherwise(F.log1p(F.exp(eta))) - y * eta
        weight, grad = s * (1 - s), s - y
    else:
        margin = 1 - y * eta
        active = F.when(margin > 0, 1.0).otherwise(0.0)
        loss = active * margin * margin
        weight, grad = 2.0 * active, -2.0 * active * margin * y
    xs = [F.lit(1.0)] + [col(c).cast("double") for c in features]
    p = len(xs)
    aggs = [F.sum(loss).alias("loss")]
    aggs += [F.sum(weight * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(grad * xs[i]).alias(f"g{i}") for i in range(p)]
    r = df.agg(*aggs).first()
    h = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
    g = np.array([r[f"g{i}"] or 0.0 for i in range(p)])
    return float(r["loss"] or 0.0), h, g


def newton_fit(df: DataFrame, features: list[str], label, kind: str, C: float = 1.0, tol: float = 1e-10,
               max_iter: int = 60) -> np.ndarray:
    """Newton's method for L2-penalised logistic regression (labels 0/1) or the squared-hinge SVM
    (labels -1/+1); returns ``[intercept, weights...]``.

    Each pass evaluates the objective, gradient and Hessian at one point. Steps are halved until
    the objective falls; once the Newton decrement is below ``tol`` relative to the objective, one
    last full step (quadratic convergence) finishes the fit.
    """
    p = len(features) + 1
    pen = np.eye(p)
    pen[0, 0] = 0.0
    beta = np.zeros(p)
    loss, h, g = _pass(df, features, beta, kind, label)
    current = 0.5 * float(beta[1:] @ beta[1:]) + C * loss
    for _ in range(max_iter):
        grad = pen @ beta + C * g
        step = np.linalg.solve(pen + C * h, grad)
        decrement = float(grad @ step)
        if decrement <= tol * max(1.0, abs(current)):
            return beta - step
        t, accepted = 1.0, False
        for _ in range(40):
            cand = beta - t * step
            loss, h2, g2 = _pass(df, features, cand, kind, label)
            value = 0.5 * float(cand[1:] @ cand[1:]) + C * loss
            if value <= current:
                accepted = True
                break
            t *= 0.5
        if not accepted:
            return beta
        beta, current, h, g = cand, value, h2, g2
    return beta


def coefficient_rows(features: list[str], intercept: float, coefs) -> list[tuple[str, float]]:
    return [("intercept", float(intercept))] + [(c, float(w)) for c, w in zip(features, coefs)]


def fit_linear(df: DataFrame, features: list[str], label: str, kind: str = "least_squares",
               alpha: float = 1.0, C: float = 1.0, l1_ratio: float = 0.5) -> list[tuple[str, float]]:
    """Coefficients ``[(term, value)]`` of a linear model on complete rows.

    ``kind``: least_squares, ridge, lasso, elastic_net, ridge_classifier (labels 0/1 coded -1/+1),
    logistic (labels 0/1, penalty 0.5|w|^2 + C * log-loss) or svm (squared hinge, labels 0/1).
    """
    rows = complete_rows(df, features + [label])
    if kind in ("least_squares", "ridge"):
        b0, b = ridge_from_stats(centred_stats(rows, features, label), 0.0 if kind == "least_squares" else alpha)
    elif kind == "lasso":
        b0, b = elastic_net_from_stats(centred_stats(rows, features, label), alpha, 1.0)
    elif kind == "elastic_net":
        b0, b = elastic_net_from_stats(centred_stats(rows, features, label), alpha, l1_ratio)
    elif kind == "ridge_classifier":
        coded = rows.withColumn("_y", F.when(col(label) > 0, 1.0).otherwise(-1.0))
        b0, b = ridge_from_stats(centred_stats(coded, features, "_y"), alpha)
    elif kind == "logistic":
        beta = newton_fit(rows, features, col(label).cast("double"), "logistic", C)
        b0, b = beta[0], beta[1:]
    elif kind == "svm":
        beta = newton_fit(rows, features, F.when(col(label) > 0, 1.0).otherwise(-1.0), "svm", C)
        b0, b = beta[0], beta[1:]
    else:
        raise ValueError(f"unknown linear model {kind!r}")
    return coefficient_rows(features, b0, b)


def linear_prediction(coefs: list[tuple[str, float]]):
    """The column expression ``b0 + sum b_j x_j`` for fitted coefficients."""
    terms = dict(coefs)
    eta = F.lit(terms.pop("intercept"))
    for c, w in terms.items():
        eta = eta + col(c).cast("double") * F.lit(w)
    return eta


# --------------------------------------------------------------------------------------------
# wide feature sets: per-partition NumPy partial sums
# --------------------------------------------------------------------------------------------

_PARTIAL_SCHEMA = "v array<double>"


def partition_sums(df: DataFrame, columns: list[str], fn) -> np.ndarray:
    """Sum ``fn(x)`` over all rows, where ``x`` is a batch of ``columns`` as a NumPy matrix.

    Each task folds its batches into one vector and emits it (one row per partition), so the
    driver receives ``partitions x len(result)`` numbers however many rows there are, as with
    MLlib's tree aggregation. Used when the number of features makes per-cell SQL aggregates
    (quadratic in the feature count) too large to compile."""
    from mercato.session import ship_code

    ship_code(df.sparkSession)

    def run(batches):
        import pandas as pd
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64)
            out = fn(x)
            acc = out if acc is None else acc + out
        if acc is not None:
            yield pd.DataFrame({"v": [acc.tolist()]})

    rows = df.select(*[col(c).cast("double") for c in columns]).mapInPandas(run, _PARTIAL_SCHEMA).collect()
    return np.sum([np.asarray(r["v"]) for r in rows], axis=0)


def _numpy_pass(df: DataFrame, features: list[str], label_col: str, beta: np.ndarray, kind: str):
    p = len(features) + 1
    b = beta.copy()

    def fn(x):
        y = x[:, 0]
        xa = np.column_stack([np.ones(len(x)), x[:, 1:]])
        eta = xa @ b
        if kind == "logistic":
            s = 1.0 / (1.0 + np.exp(-eta))
            loss = np.where(eta > 0, eta + np.log1p(np.exp(-eta)), np.log1p(np.exp(eta))) - y * eta
            w, g = s * (1 - s), s - y
        else:
            ys = np.where(y > 0, 1.0, -1.0)
            m = 1 - ys * eta
            act = (m > 0).astype(float)
            loss, w, g = act * m * m, 2.0 * act, -2.0 * act * m * ys
        h = (xa * w[:, None]).T @ xa
        return np.concatenate([[loss.sum()], h.ravel(), xa.T @ g])

    out = partition_sums(df, [label_col] + features, fn)
    return float(out[0]), out[1:1 + p * p].reshape(p, p), out[1 + p * p:]


def newton_fit_wide(df: DataFrame, features: list[str], label_col: str, kind: str, C: float = 1.0,
                    tol: float = 1e-10, max_iter: int = 60) -> np.ndarray:
    """:func:`newton_fit` for many features: each pass is one per-partition NumPy aggregation.
    ``label_col`` holds 0/1 labels (the SVM maps them to -1/+1)."""
    p = len(features) + 1
    pen = np.eye(p)
    pen[0, 0] = 0.0
    beta = np.zeros(p)
    loss, h, g = _numpy_pass(df, features, label_col, beta, kind)
    current = C * loss
    for _ in range(max_iter):
        grad = pen @ beta + C * g
        step = np.linalg.lstsq(pen + C * h, grad, rcond=None)[0]
        decrement = float(grad @ step)
        if decrement <= tol * max(1.0, abs(current)):
            return beta - step
        t, accepted = 1.0, False
        for _ in range(40):
            cand = beta - t * step
            loss, h2, g2 = _numpy_pass(df, features, label_col, cand, kind)
            value = 0.5 * float(cand[1:] @ cand[1:]) + C * loss
            if value <= current:
                accepted = True
                break
            t *= 0.5
        if not accepted:
            return beta
        beta, current, h, g = cand, value, h2, g2
    return beta


def class_moments(df: DataFrame, features: list[str], label_col: str, classes: list[float]):
    """Per class: count, mean vector and scatter matrix, from one per-partition NumPy pass."""
    p = len(features)
    k = len(classes)
    cls = np.asarray(classes, dtype=np.float64)

    def fn(x):
        y, xs = x[:, 0], x[:, 1:]
        out = []
        for c in cls:
            sel = xs[y == c]
            out.append(np.concatenate([[len(sel)], sel.sum(axis=0), (sel.T @ sel).ravel()]))
        return np.concatenate(out)

    flat = partition_sums(df, [label_col] + features, fn)
    size = 1 + p + p * p
    stats = {}
    for i, c in enumerate(classes):
        part = flat[i * size:(i + 1) * size]
        n = part[0]
        if n == 0:
            continue
        mean = part[1:1 + p] / n
        scatter = part[1 + p:].reshape(p, p) - n * np.outer(mean, mean)
        stats[c] = (int(n), mean, scatter)
    del k
    return stats


def wide_stats(df: DataFrame, features: list[str], label: str):
    """What :func:`centred_stats` returns, for many columns without nulls, from one NumPy pass.

    Sums are taken about one row's values, so that large means cost no precision."""
    columns = [*features, label]
    row = df.select(*[col(c).cast("double") for c in columns]).first()
    p = len(features)
    if row is None:
        return 0, np.zeros(p), None, np.zeros((p, p)), np.zeros(p), 0.0
    origin = np.array(row, dtype=np.float64)

    def fn(x):
        x = x - origin
        return np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])

    flat = partition_sums(df, columns, fn)
    n, mean = flat[0], flat[1:p + 2] / flat[0]
    scatter = flat[p + 2:].reshape(p + 1, p + 1) - n * np.outer(mean, mean)
    mean = mean + origin
    return int(n), mean[:p], float(mean[p]), scatter[:p, :p], scatter[:p, p], float(scatter[p, p])
