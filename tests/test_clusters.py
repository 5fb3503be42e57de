"""K-means side by side: quality against brute force, and models that are saved and loaded."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from mercato.operators import clusters
from mercato.plans import model_jobs, selection_jobs
from mercato.session import warehouse_dir


def squared_silhouette(x, own):
    total = 0.0
    for i, row in enumerate(x):
        apart = ((x - row) ** 2).sum(axis=1)
        mean = {c: apart[own == c].sum() / max((own == c).sum() - (c == own[i]), 1) for c in set(own.tolist())}
        a, b = mean[own[i]], min(v for c, v in mean.items() if c != own[i])
        total += 0.0 if (own == own[i]).sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b)
    return total / len(x)


def test_quality_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(c, 1, (60, 2)) for c in ((1e6, 0), (1e6 + 9, 3), (1e6, 12))] + [[[1e6 + 500, 500]], np.full((20, 2), 1e6)])
    rows = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double").repartition(3)
    for k, found in clusters.fit_centroids(rows, ["a", "b"], [2, 4, 5]).items():
        apart = ((x[:, None] - found["centroids"]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        within, total = apart.min(axis=1).sum(), ((x - x.mean(axis=0)) ** 2).sum()
        assert np.allclose(found["centroids"], [x[own == c].mean(axis=0) for c in range(k)])
        assert (found["n_rows"], found["smallest_cluster"]) == (len(x), np.bincount(own).min())
        assert found["within_ss"] == pytest.approx(within, rel=1e-6)
        assert found["silhouette_squared"] == pytest.approx(squared_silhouette(x, own), rel=1e-6)
        assert found["calinski_harabasz"] == pytest.approx((total - within) / within * (len(x) - k) / (k - 1), rel=1e-6)


def test_cluster_counts_of_the_segment_upload(spark, sf01):
    rows = selection_jobs.cluster_count_comparison(spark, sf01).collect()
    assert [r.k for r in rows] == list(range(2, 11)) and [r.best for r in rows].count(True) == 1
    assert next(r for r in rows if r.best).silhouette_squared == max(r.silhouette_squared for r in rows)
    assert all(r.smallest_cluster >= 1 for r in rows)
    table = model_jobs.segments(spark, sf01)
    assert 0.94 * table.count() <= rows[0].n_rows <= 0.96 * table.count()
    base = f"{warehouse_dir(spark)}/modelling/cluster_counts/model"
    scored = PipelineModel.load(f"{base}/clusters").transform(PipelineModel.load(f"{base}/preparation").transform(table))
    assert scored.where("cluster IS NULL").isEmpty() and scored.count() == table.count()
    assert scored.select("cluster").distinct().count() == next(r.k for r in rows if r.best)
