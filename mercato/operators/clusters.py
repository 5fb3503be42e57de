"""K-means with many starts and cluster counts side by side, and the quality of each clustering.

A start is a set of centroids. Every pass over the data moves the centroids of all starts that still
change, so trying ten starts of nine cluster counts takes as many passes as the slowest of them, not
the sum of all. Quality is computed from each cluster's count, sums and sums of squares, so it takes
one more pass however many rows there are; no two rows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import col, q
from mercato.session import ship_code

#: Rows from which the starts are drawn; all passes after that read every row.
START_ROWS = 5_000


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the first of equally near ones) and the squared distance to it."""
    distances = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(x)), best]


def _start(sample: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 50) -> np.ndarray:
    """Centroids drawn far from each other (k-means++) and moved until they rest on the sample."""
    centroids = sample[draw.integers(len(sample))][None]
    while len(centroids) < k:
        away = _nearest(sample, centroids)[1]
        chance = away / away.sum() if away.sum() > 0 else None
        centroids = np.vstack([centroids, sample[draw.choice(len(sample), p=chance)]])
    for _ in range(rounds):
        own = _nearest(sample, centroids)[0]
        moved = np.stack([sample[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(k)])
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def _cluster_sums(data: DataFrame, features: list[str], sets: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per set of centroids, a row per cluster: its number of rows and, of their differences from its centroid, the sum of squares and each feature's sum."""
    names = ["n", "squares", *[f"s{i}" for i in range(len(features))]]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {number: np.zeros((len(centroids), len(names))) for number, centroids in sets.items()}
        for batch in batches:
            x = batch.to_numpy(np.float64)
            for number, centroids in sets.items():
                own, apart = _nearest(x, centroids)
                columns = np.column_stack([np.ones(len(x)), apart, x - centroids[own]])
                totals[number] += np.stack([np.bincount(own, column, len(centroids)) for column in columns.T], axis=1)
        for number, total in totals.items():
            yield pd.DataFrame({"number": number, "cluster": np.arange(len(total)), **dict(zip(names, total.T))})

    found = data.mapInPandas(add_up, "number int, cluster int, " + ", ".join(f"{x} double" for x in names))
    sums = {number: np.zeros((len(centroids), len(names))) for number, centroids in sets.items()}
    for row in found.groupBy("number", "cluster").agg(*[F.sum(x).alias(x) for x in names]).collect():
        sums[row["number"]][row["cluster"]] = row[2:]
    return sums


def _means(centroids: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The clusters' means by their ``_cluster_sums``; an empty cluster stays where it was."""
    return centroids + own[:, 2:] / np.maximum(own[:, :1], 1)


def _silhouettes(data: DataFrame, sets: dict[int, np.ndarray], sums: dict[int, np.ndarray]) -> dict[int, float]:
    """Sum over all rows of the squared silhouette, per set of centroids."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = dict.fromkeys(sets, 0.0)
        for batch in batches:
            x = batch.to_numpy(np.float64)
            for number, centroids in sets.items():
                n, rows = sums[number][:, 0], np.arange(len(x))
                apart = np.full((len(x), len(n)), np.inf)  # mean squared distances to the clusters' rows
                for c in np.flatnonzero(n):
                    off = x - centroids[c]
                    apart[:, c] = np.maximum((off ** 2).sum(axis=1) - 2 * off @ (sums[number][c, 2:] / n[c]) + sums[number][c, 1] / n[c], 0.0)
                own = _nearest(x, centroids)[0]
                a = apart[rows, own] * n[own] / np.maximum(n[own] - 1, 1)  # a row is no neighbour of itself
                apart[rows, own] = np.inf
                b = apart.min(axis=1)
                larger = np.maximum(a, b)
                totals[number] += float(np.where((n[own] > 1) & (larger > 0) & np.isfinite(b), (b - a) / np.where(larger > 0, larger, 1.0), 0.0).sum())
        yield pd.DataFrame({"number": list(totals), "total": list(totals.values())})

    return {row[0]: row[1] for row in data.mapInPandas(score, "number int, total double").groupBy("number").agg(F.sum("total")).collect()}


def fit_centroids(df: DataFrame, features: list[str], counts: list[int], runs: int = 10, seed: int = 42, max_passes: int = 200) -> dict[int, dict]:
    """For each number of clusters in ``counts``, the best of ``runs`` k-means clusterings of all rows, unscaled.

    ``features`` are numbers without nulls. Returns per count: ``centroids`` (each the mean of its
    rows), ``n_rows``, ``within_ss``, ``silhouette_squared``, ``calinski_harabasz`` (null for
    clusters without spread) and ``smallest_cluster``. Needs at least as many rows as clusters."""
    ship_code(df.sparkSession)
    data = df.select(*[col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    middle = np.array(data.agg(*[F.avg(c) for c in data.columns]).first(), np.float64)  # squares of centred numbers keep their digits
    data = data.select(*[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip(data.columns, middle)]).persist()
    sample = data.orderBy(F.rand(seed)).limit(START_ROWS).toPandas().to_numpy(np.float64)
    draw = np.random.default_rng(seed)
    starts = [(k, _start(sample, k, draw)) for k in counts for _ in range(runs)]
    sets, moving, sums = {i: c for i, (_, c) in enumerate(starts)}, set(range(len(starts))), {}
    for _ in range(max_passes):
        for i, own in sums.items():
            if i in moving:
                sets[i] = _means(sets[i], own)
        sums |= _cluster_sums(data, features, {i: sets[i] for i in moving})
        moving = {i for i in moving if np.abs(_means(sets[i], sums[i]) - sets[i]).max() > 1e-12 * max(1.0, np.abs(sets[i]).max())}
        if not moving:
            break
    within = {i: float((own[:, 1] - (own[:, 2:] ** 2).sum(axis=1) / np.maximum(own[:, 0], 1)).sum()) for i, own in sums.items()}
    best = {k: min((i for i, (own, _) in enumerate(starts) if own == k), key=lambda i: ((sums[i][:, 0] == 0).any(), within[i])) for k in counts}
    silhouettes = _silhouettes(data, {i: sets[i] for i in best.values()}, sums)
    data.unpersist()
    found = {}
    for k, i in best.items():
        sizes, means = sums[i][:, 0], _means(sets[i], sums[i])
        n, between = float(sizes.sum()), float((sizes * ((means - sizes @ means / sizes.sum()) ** 2).sum(axis=1)).sum())
        found[k] = {"centroids": means + middle, "n_rows": int(n), "within_ss": within[i], "silhouette_squared": silhouettes[i] / n,
                    "calinski_harabasz": between / within[i] * (n - k) / (k - 1) if within[i] > 0 and k > 1 else None,
                    "smallest_cluster": int(sizes.min())}
    return found


def nearest_centroid_model(centroids: np.ndarray, features: list[str], output: str = "cluster") -> PipelineModel:
    """A pipeline that adds the number of the nearest centroid; it is saved and loaded like any other."""
    distances = ", ".join(" + ".join(f"pow(CAST({q(c)} AS DOUBLE) - CAST('{float(v)!r}' AS DOUBLE), 2)" for c, v in zip(features, centroid)) for centroid in centroids)
    return PipelineModel(stages=[SQLTransformer(statement=(
        f"SELECT * EXCEPT (_apart), CAST(array_position(_apart, array_min(_apart)) - 1 AS INT) AS {q(output)} FROM (SELECT *, array({distances}) AS _apart FROM __THIS__)"))])
