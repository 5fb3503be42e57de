"""Models: closed forms and optimality conditions checked with NumPy, brute-force neighbours,
planted structure, and the laws the model jobs promise."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercato.operators import gaussian, linear, models
from mercato.plans import model_jobs

FOUR = model_jobs.FOUR


def _xy(spark, folder, label):
    rows = linear.complete_rows(model_jobs.churn(spark, folder), FOUR + [label]).select(*FOUR, label).collect()
    a = np.array([[float(v) for v in r] for r in rows])
    return a[:, :4], a[:, 4]


def _coef(rows):
    d = dict(rows)
    return d["intercept"], np.array([d[c] for c in FOUR])


def test_least_squares_and_ridge_match_numpy(spark, sf01):
    x, y = _xy(spark, sf01, "annual_spend")
    xa = np.column_stack([np.ones(len(x)), x])
    want = np.linalg.lstsq(xa, y, rcond=None)[0]
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "annual_spend", "least_squares"))
    assert np.allclose(np.r_[b0, b], want, rtol=1e-7, atol=1e-9)
    pen = np.eye(5)
    pen[0, 0] = 0
    ridge = np.linalg.solve(xa.T @ xa + pen, xa.T @ y)
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "annual_spend", "ridge", alpha=1.0))
    assert np.allclose(np.r_[b0, b], ridge, rtol=1e-7, atol=1e-9)


def test_lasso_meets_optimality_conditions(spark, sf01):
    x, y = _xy(spark, sf01, "annual_spend")
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "annual_spend", "lasso", alpha=1.0))
    r = y - b0 - x @ b
    grad = x.T @ r / len(y)
    for j in range(4):
        if b[j] != 0:
            assert abs(grad[j] - np.sign(b[j])) < 1e-6
        else:
            assert abs(grad[j]) <= 1 + 1e-6
    assert abs(r.mean()) < 1e-8


def test_logistic_and_svm_gradients_vanish(spark, sf01):
    x, y = _xy(spark, sf01, "churned")
    xa = np.column_stack([np.ones(len(x)), x])
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "churned", "logistic"))
    beta = np.r_[b0, b]
    p = 1 / (1 + np.exp(-(xa @ beta)))
    g = np.r_[0, beta[1:]] + xa.T @ (p - y)
    assert np.max(np.abs(g) / (1 + np.abs(xa.T @ np.abs(p - y)))) < 1e-6
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "churned", "svm"))
    ys = np.where(y > 0, 1.0, -1.0)
    m = np.maximum(0, 1 - ys * (b0 + x @ b))
    g = np.r_[0, b] - 2 * xa.T @ (m * ys)
    assert np.max(np.abs(g) / (1 + np.abs(xa).T @ m)) < 1e-6


def test_ridge_classifier_matches_numpy(spark, sf01):
    x, y = _xy(spark, sf01, "churned")
    xa = np.column_stack([np.ones(len(x)), x])
    pen = np.eye(5)
    pen[0, 0] = 0
    want = np.linalg.solve(xa.T @ xa + pen, xa.T @ np.where(y > 0, 1.0, -1.0))
    b0, b = _coef(linear.fit_linear(model_jobs.churn(spark, sf01), FOUR, "churned", "ridge_classifier"))
    assert np.allclose(np.r_[b0, b], want, rtol=1e-7, atol=1e-9)


def test_gaussian_classifiers_match_numpy(spark, sf01):
    x, y = _xy(spark, sf01, "churned")
    rows = linear.complete_rows(model_jobs.churn(spark, sf01), FOUR + ["churned"])
    params = gaussian.naive_bayes_params(rows, FOUR, "churned")
    eps = 1e-9 * x.var(axis=0).max()
    for cls, feat, prior, mean, var in params:
        j = FOUR.index(feat)
        xs = x[y == cls][:, j]
        assert math.isclose(prior, (y == cls).mean(), rel_tol=1e-12)
        assert math.isclose(mean, xs.mean(), rel_tol=1e-9)
        assert math.isclose(var, xs.var() + eps, rel_tol=1e-9)
    lda = model_jobs.fit_linear_discriminant(spark, sf01).collect()
    classes = [0, 1]
    mus = [x[y == c].mean(axis=0) for c in classes]
    pooled = sum(np.cov(x[y == c].T) * ((y == c).sum() - 1) for c in classes) / (len(y) - 2)
    inv = np.linalg.inv(pooled)
    def lda_pred(v):
        s = [v @ inv @ m - 0.5 * m @ inv @ m + math.log((y == c).mean()) for c, m in zip(classes, mus)]
        return int(np.argmax(s))
    got = [r["prediction"] for r in lda]
    want = [lda_pred(np.array([float(r[c]) for c in FOUR])) for r in lda]
    assert np.mean(np.array(got) == np.array(want)) > 0.999
    qda = model_jobs.fit_quadratic_discriminant(spark, sf01).collect()
    covs = [np.cov(x[y == c].T) for c in classes]
    def qda_pred(v):
        s = [-0.5 * np.linalg.slogdet(S)[1] - 0.5 * (v - m) @ np.linalg.inv(S) @ (v - m) + math.log((y == c).mean())
             for c, m, S in zip(classes, mus, covs)]
        return int(np.argmax(s))
    got = [r["prediction"] for r in qda]
    want = [qda_pred(np.array([float(r[c]) for c in FOUR])) for r in qda]
    assert np.mean(np.array(got) == np.array(want)) > 0.999


def test_knn_equals_brute_force_with_ties(spark):
    import random
    rnd = random.Random(3)
    pts = [(float(rnd.randint(0, 5)), float(rnd.randint(0, 5)), float(rnd.randint(0, 100))) for _ in range(300)]
    df = models.with_row_ids(spark.createDataFrame(pts, "a double, b double, y double"))
    got = {r["_rid"]: r["prediction"] for r in models.knn_predict(df, df, ["a", "b"], "y", k=5, block_size=64).collect()}
    rows = df.collect()
    x = np.array([[r["a"], r["b"]] for r in rows])
    ys = np.array([r["y"] for r in rows])
    for i, r in enumerate(rows):
        d2 = ((x - x[i]) ** 2).sum(axis=1)
        kth = np.sort(d2)[4]
        closer = d2 < kth
        tie = d2 == kth
        want = (ys[closer].sum() + (5 - closer.sum()) * ys[tie].mean()) / 5
        assert math.isclose(got[r["_rid"]], want, rel_tol=1e-12)


@pytest.mark.parametrize("predict", [models.knn_predict, models.knn_predict_approx])
def test_knn_shares_slots_among_many_equal_rows(spark, predict):
    rows = [(1.0, 2.0, float(i % 10)) for i in range(3000)] + [(9.0, 9.0, 50.0), (9.0, 9.0, 70.0)]
    df = models.with_row_ids(spark.createDataFrame(rows, "a double, b double, y double"))
    got = predict(df, df, ["a", "b"], "y", k=5).join(df, "_rid").groupBy("a").agg({"prediction": "avg", "*": "count"}).collect()
    assert {r["a"]: (round(r["avg(prediction)"], 9), r["count(1)"]) for r in got} == {1.0: (4.5, 3000), 9.0: (26.7, 2)}


def test_knn_tile_returns_few_candidates_for_equal_rows():
    tile = pd.DataFrame({"_rid": range(200), "_label": 1.0, "_n": 1, "a": 3.0})
    found = models._knn_tile(["a"], 5)(tile, tile)
    assert len(found) == 200 and (found["n"] == 200).all()


def test_kmeans_recovers_blobs_and_centroid_law(spark):
    import random
    rnd = random.Random(5)
    centres = [(0, 0), (50, 0), (0, 50), (50, 50)]
    pts = [(cx + rnd.gauss(0, 1), cy + rnd.gauss(0, 1), i) for i, (cx, cy) in enumerate(centres) for _ in range(100)]
    df = spark.createDataFrame(pts, "x double, y double, blob int")
    out, _ = models.kmeans(df, ["x", "y"], k=4, seed=42)
    pairs = out.groupBy("blob").agg(F.count_distinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert out.select("cluster").distinct().count() == 4


def test_cluster_metrics_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    pts = [(rnd.gauss(c * 5, 1), rnd.gauss(0, 1), c) for c in range(3) for _ in range(40)]
    df = spark.createDataFrame(pts, "x double, y double, cluster int")
    got = models.cluster_metrics(df, ["x", "y"], "cluster", block_size=32).first()
    x = np.array([[p[0], p[1]] for p in pts])
    lab = np.array([p[2] for p in pts])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    sil = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        sil.append((b - a) / max(a, b))
    assert math.isclose(got["silhouette"], float(np.mean(sil)), rel_tol=1e-9)
    cents = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    mean = x.mean(axis=0)
    between = sum((lab == c).sum() * ((cents[c] - mean) ** 2).sum() for c in cents)
    within = sum(((x[lab == c] - cents[c]) ** 2).sum() for c in cents)
    assert math.isclose(got["calinski_harabasz"], (between / 2) / (within / (len(x) - 3)), rel_tol=1e-9)


def test_silhouette_exchanges_one_row_of_sums_for_a_block_that_meets_many():
    """What crosses between tasks doesn't grow with the pairs of rows that are compared."""
    rows = pd.DataFrame({"_rid": range(1000), "_cluster": [i % 3 for i in range(1000)], "x": [float(i % 89) for i in range(1000)]})
    blocks = pd.concat(models._pack_rows(["x"], 20)(iter([rows])))
    met = blocks.iloc[:1].merge(blocks[["x", "clusters"]].add_prefix("other_"), how="cross")
    found = list(models._add_distances(1, {0: 0, 1: 1, 2: 2})(iter([met[:30], met[30:]])))
    assert len(met) == 50 and len(found) == 1 and len(found[0]) == 1
    first = rows[:20].sort_values("_cluster")
    plain = [[(rows["x"][rows["_cluster"] == c] - x).abs().sum() for c in range(3)] for x in first["x"]]
    np.testing.assert_allclose(found[0]["sums"][0].reshape(-1, 3), plain)


def test_tree_jobs_beat_baselines(spark, sf01):
    out = model_jobs.fit_decision_tree(spark, sf01)
    reg = out.where("task = 'regression'").select("annual_spend", "prediction").toPandas()
    sse = ((reg.annual_spend - reg.prediction) ** 2).sum()
    sst = ((reg.annual_spend - reg.annual_spend.mean()) ** 2).sum()
    assert 1 - sse / sst > 0
    cls = out.where("task = 'classification'").select("churned", "prediction").toPandas()
    acc = (cls.churned == cls.prediction).mean()
    assert acc >= max(cls.churned.mean(), 1 - cls.churned.mean()) - 0.02


def test_boosting_error_never_rises(spark, sf01):
    rows = linear.complete_rows(model_jobs.churn(spark, sf01), FOUR + ["annual_spend"])
    err = models.boosting_training_error(rows, FOUR, "annual_spend", iterations=25)
    assert len(err) == 25
    assert all(b <= a * (1 + 1e-9) for a, b in zip(err, err[1:]))
    assert err[-1] < err[0]


def test_rows_in_one_piece_are_dealt_over_the_cores(spark):
    pieces = models.spread(spark.range(0, 90_000, 1, 1)).groupBy(F.spark_partition_id()).count().collect()
    assert len(pieces) == 4 and all(r["count"] == 22_500 for r in pieces)
    assert models.spread(spark.range(0, 500, 1, 3)).rdd.getNumPartitions() == 1


def test_infer_task(spark, sf01):
    got = {r["column"]: r["task"] for r in model_jobs.infer_task(spark, sf01).collect()}
    assert got["churned"] == "classification" and got["annual_spend"] == "regression"
    assert got[None] == "clustering" and got["preferred_channel"] == "classification"


def test_knn_approx_agrees_with_exact(spark, sf01):
    exact = sorted(map(tuple, model_jobs.knn_predict(spark, sf01).collect()))
    approx = sorted(map(tuple, model_jobs.knn_predict_approx(spark, sf01).collect()))
    assert len(exact) == len(approx)
    same = sum(1 for a, b in zip(exact, approx) if a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9))
    assert same >= 0.9 * len(exact)
    lo, hi = min(r[3] for r in exact), max(r[3] for r in exact)
    assert all(lo - 1e-9 <= r[4] <= hi + 1e-9 for r in approx)
