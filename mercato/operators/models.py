"""Model families on Spark: baselines, trees, forests, boosting, k-means and nearest neighbours,
plus task inference and cluster quality.

Tree models are MLlib estimators in a ``Pipeline`` (assembler, estimator), so a fitted model
saves and loads with its feature preparation. Nearest neighbours are found exactly through the cells of
:mod:`mercato.operators.cells`; the silhouette compares every pair of rows, a block with a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import INTEGRAL_TYPES, NUMERIC_TYPES, col
from mercato.operators.cells import search_cells, squared_distances
from mercato.session import checkpoint_dir, fresh_subdir, ship_code

# --------------------------------------------------------------------------------------------
# task inference and baselines
# --------------------------------------------------------------------------------------------


def infer_task(df: DataFrame, max_class_levels: int = 20) -> DataFrame:
    """For each column taken as the target, the task it makes; a null column means no target.

    Text or boolean targets, and integers with at most ``max_class_levels`` distinct values, make
    classification; other numbers make regression; no target makes clustering."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES)]
    levels = {}
    if ints:
        r = df.agg(*[F.count_distinct(col(c)).alias(f"d{i}") for i, c in enumerate(ints)]).first()
        levels = {c: r[f"d{i}"] for i, c in enumerate(ints)}
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, INTEGRAL_TYPES):
            task = "classification" if levels[f.name] <= max_class_levels else "regression"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            task = "regression"
        else:
            task = "classification"
        rows.append((f.name, task))
    rows.append((None, "clustering"))
    return df.sparkSession.createDataFrame(rows, "column string, task string")


def fit_baseline(train: DataFrame, target: str, task: str) -> float | None:
    """The constant a baseline predicts: the mean (regression) or the most frequent value, the
    smaller on a tie (classification)."""
    if task == "regression":
        return train.agg(F.avg(col(target).cast("double"))).first()[0]
    row = (train.where(col(target).isNotNull()).groupBy(col(target).alias("v")).count()
           .orderBy(F.col("count").desc(), F.col("v")).first())
    return None if row is None else float(row["v"])


# --------------------------------------------------------------------------------------------
# trees
# --------------------------------------------------------------------------------------------

TREE_FAMILIES = ("decision_tree", "random_forest", "boosted_trees")


def tree_estimator(family: str, task: str, label: str, seed: int = 42, **params):
    common = dict(featuresCol="features", labelCol=label, predictionCol="prediction", seed=seed)
    if family == "decision_tree":
        cls = DecisionTreeRegressor if task == "regression" else DecisionTreeClassifier
        return cls(maxDepth=params.get("max_depth", 3), minInstancesPerNode=params.get("min_rows", 50), **common)
    if family == "random_forest":
        cls = RandomForestRegressor if task == "regression" else RandomForestClassifier
        return cls(numTrees=params.get("trees", 100), maxDepth=params.get("max_depth", 8),
                   minInstancesPerNode=params.get("min_rows", 5), featureSubsetStrategy="auto",
                   bootstrap=True, **common)
    if family == "boosted_trees":
        cls = GBTRegressor if task == "regression" else GBTClassifier
        return cls(maxIter=params.get("iterations", 100), maxDepth=params.get("max_depth", 2),
                   stepSize=params.get("step", 0.1), subsamplingRate=params.get("subsample", 1.0),
                   minInstancesPerNode=params.get("min_rows", 20), **common)
    raise ValueError(f"unknown tree family {family!r}")


#: Fewest rows worth a task of their own in a fit that passes over its rows many times, and most rows for one task.
ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, count: int | None = None, at_once: int = 1) -> DataFrame:
    """``rows`` dealt evenly over the cores, for fits that pass over them hundreds of times.

    A table of a million rows can be a few megabytes in one piece, which a single task would read in every pass.
    When as many as ``at_once`` fits run side by side they share the cores, and each has fewer tasks: a pass
    costs little more than its tasks do."""
    count = rows.count() if count is None else count
    cores = rows.sparkSession.sparkContext.defaultParallelism
    share = cores if at_once <= 1 else min(cores, -(-2 * cores // at_once))
    return rows.repartition(max(1, min(-(-count // ROWS_PER_TASK), max(share, -(-count // MOST_ROWS_PER_TASK)))))


def fit_tree_model(train: DataFrame, features: list[str], label: str, task: str, family: str,
                   seed: int = 42, **params) -> PipelineModel:
    """Assemble the (present) features and fit one MLlib tree model; labels as double."""
    data = train.withColumn(label, col(label).cast("double"))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, tree_estimator(family, task, label, seed, **params)]).fit(data)


def boosting_training_error(train: DataFrame, features: list[str], label: str, iterations: int = 1000,
                            seed: int = 42, max_depth: int = 3) -> list[float]:
    """Training RMSE after each boosting iteration of a squared-loss gradient-boosted regressor."""
    train = spread(train.select(*[col(c) for c in [*features, label]]))
    model = fit_tree_model(train, features, label, "regression", "boosted_trees", seed,
                           iterations=iterations, max_depth=max_depth, subsample=1.0)
    gbt = model.stages[-1]
    data = model.stages[0].transform(train.withColumn(label, col(label).cast("double")))
    return [float(np.sqrt(v)) for v in gbt.evaluateEachIteration(data, "squared")]


# --------------------------------------------------------------------------------------------
# k-means
# --------------------------------------------------------------------------------------------


def kmeans(df: DataFrame, features: list[str], k: int = 4, seed: int = 42, runs: int = 3,
           max_iter: int = 300) -> tuple[DataFrame, PipelineModel]:
    """Unscaled k-means (k-means|| start, Lloyd iterations to convergence), best of ``runs`` seeds
    by within-cluster sum of squares. Adds ``cluster`` (int); every row is kept."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    best, best_cost = None, None
    data = df
    for r in range(runs):
        est = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=0.0, featuresCol="features",
                     predictionCol="cluster", initMode="k-means||")
        model = Pipeline(stages=[assembler, est]).fit(data)
        cost = model.stages[-1].summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    out = best.transform(data).drop("features").withColumn("cluster", F.col("cluster").cast("int"))
    return out, best


# --------------------------------------------------------------------------------------------
# exact nearest neighbours and silhouette (tiled)
# --------------------------------------------------------------------------------------------


def with_row_ids(df: DataFrame, name: str = "_rid") -> DataFrame:
    """Give every row a fixed id. The ids depend on partition layout, so the frame is checkpointed
    to the shared checkpoint folder to keep them stable if a task is re-run."""
    checkpoint_dir(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def _numbered(name: str, count: int) -> list[str]:
    """``name``, ``name1``, ``name2`` and so on: a column for each of ``count`` labels."""
    return [name, *[f"{name}{i}" for i in range(1, count)]][:count]


def _knn_schema(labels: int = 1) -> T.StructType:
    return T.StructType([T.StructField("qid", T.LongType()), T.StructField("d2", T.DoubleType()),
                         *[T.StructField(y, T.DoubleType()) for y in _numbered("y", labels)], T.StructField("n", T.LongType())])


def _points(rows: DataFrame, features: list[str], labels: tuple[Column, ...] = ()) -> DataFrame:
    """Distinct feature rows with the smallest ``_rid``, the sum of each label (``_label``, ``_label1``...) and the number of copies ``_n``."""
    names = _numbered("_label", len(labels))
    rows = rows.select("_rid", *[y.cast("double").alias(n) for y, n in zip(labels, names)], *[col(c).cast("double").alias(c) for c in features])
    for name in names:
        rows = rows.where(F.col(name).isNotNull())
    return (rows.groupBy(*[col(c) for c in features])
            .agg(F.min("_rid").alias("_rid"), *[F.sum(n).alias(n) for n in names], F.count("*").alias("_n"))
            .select("_rid", *names, "_n", *[col(c) for c in features]))


def _knn_tile(features: list[str], k: int, labels: int = 1):
    """Per query row of a tile at most ``k`` candidates: the closer points, and all ties at the k-th
    distance as one (label sums ``y``, ``y1``... of ``n`` rows)."""
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({name: [] for name in _knn_schema(labels).names})
        ids, copies = left["_rid"].to_numpy(np.int64), right["_n"].to_numpy(np.int64)
        d2 = squared_distances(left[features].to_numpy(np.float64), right[features].to_numpy(np.float64))
        kk = min(k, d2.shape[1])
        kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1]
        rows, cols = np.nonzero(d2 < kth[:, None])
        tied = d2 == kth[:, None]
        return pd.DataFrame({"qid": np.concatenate([ids[rows], ids]), "d2": np.concatenate([d2[rows, cols], kth]),
                             **{name: np.concatenate([y[cols], np.where(tied, y, 0.0).sum(axis=1)])
                                for name, y in zip(_numbered("y", labels), right[_numbered("_label", labels)].to_numpy(np.float64).T)},
                             "n": np.concatenate([copies[cols], np.where(tied, copies, 0).sum(axis=1)])})
    return run


def _mean_of_nearest(candidates: DataFrame, k: int, predictions: list[str]) -> DataFrame:
    """Mean of each label over the ``k`` nearest rows; rows tied at the last distance share the slots that are left."""
    sums = _numbered("y", len(predictions))
    distances = candidates.where("n > 0").groupBy("qid", "d2").agg(*[F.sum(y).alias(y) for y in sums], F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("qid").orderBy("d2")) - F.col("n")
    used = F.least(F.col("n"), F.lit(k) - F.col("before"))
    return (distances.withColumn("before", before).where(F.col("before") < k).groupBy(F.col("qid").alias("_rid"))
            .agg(*[(F.sum(F.col(y) * used / F.col("n")) / F.sum(used)).alias(name) for y, name in zip(sums, predictions)]))


def knn_predict(train: DataFrame, query: DataFrame, features: list[str], label: str, k: int = 5,
                block_size: int = 1024) -> DataFrame:
    """Mean label of the ``k`` nearest training rows (Euclidean, unscaled) for every query row.

    When rows tie at the k-th distance, the tied group fills the remaining slots with its mean
    label. The search is exact and goes through cells of about ``block_size`` points (see
    :mod:`mercato.operators.cells`); equal rows are searched once. ``query`` must carry a unique
    ``_rid``; returns ``(_rid, prediction)``."""
    return knn_means(train, query, features, {"prediction": col(label)}, k, block_size)


def knn_means(train: DataFrame, query: DataFrame, features: list[str], labels: dict[str, Column], k: int = 5,
              block_size: int = 1024) -> DataFrame:
    """:func:`knn_predict` for several labels of the same rows, which are searched once; returns ``_rid`` and a mean for each."""
    asked, names = _points(query, features), list(labels)
    cands = search_cells(_points(train, features, tuple(labels.values())), asked, features, k, _knn_tile(features, k, len(names)),
                         _knn_schema(len(names)), block_size)
    return _for_equal_rows(query, asked, _mean_of_nearest(cands, k, names), features)


def _for_equal_rows(query: DataFrame, asked: DataFrame, predicted: DataFrame, features: list[str]) -> DataFrame:
    """The predictions for ``asked``, the distinct points of ``query``, given to every query row."""
    found = asked.join(predicted, "_rid").drop("_rid", "_n")
    return (query.select("_rid", *[col(c).cast("double").alias(c) for c in features])
            .join(found, features).select("_rid", *[c for c in predicted.columns if c != "_rid"]))


def _pack_rows(features: list[str], block_size: int):
    """Blocks of up to ``block_size`` rows, each as one row: their coordinates, feature by feature, and clusters."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                part = batch.iloc[start:start + block_size].sort_values("_cluster")
                yield pd.DataFrame({"block": [int(part["_rid"].iloc[0])], "x": [part[features].to_numpy(np.float64).T.ravel()],
                                    "clusters": [part["_cluster"].to_numpy(np.int32)]})
    return pack


def _add_distances(n_features: int, places: dict[int, int]):
    """Per left block and task: the sum of each row's distances to the rows of every cluster among the right blocks met."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, x, clusters, other_x, other_clusters in zip(*[batch[c] for c in ("block", "x", "clusters", "other_x", "other_clusters")]):
                left, right = x.reshape(n_features, -1), other_x.reshape(n_features, -1)
                if block not in sums:
                    sums[block], own[block] = np.zeros((left.shape[1], len(places))), clusters
                met, first = np.unique(other_clusters, return_index=True)  # a block's rows lie cluster by cluster
                runs = [(places[int(c)], slice(a, b)) for c, a, b in zip(met, first, [*first[1:], right.shape[1]])]
                space = np.empty((2, _ROWS_AT_ONCE, right.shape[1]))
                for start in range(0, left.shape[1], _ROWS_AT_ONCE):
                    part = left[:, start:start + _ROWS_AT_ONCE, None]
                    d, square = space[:, :part.shape[1]]
                    d[:] = 0.0
                    for mine, others in zip(part, right):
                        np.subtract(mine, others, out=square)
                        np.multiply(square, square, out=square)
                        np.add(d, square, out=d)
                    np.sqrt(d, out=d)
                    for column, run in runs:
                        sums[block][start:start + _ROWS_AT_ONCE, column] += d[:, run].sum(axis=1)
        for block, total in sums.items():
            yield pd.DataFrame({"block": [block], "clusters": [own[block]], "sums": [total.ravel()]})
    return add_up


def _silhouettes(places: dict[int, int], sizes: np.ndarray):
    """The sum of the silhouettes of a block's rows, from the distance sums of all tasks."""
    def score(parts: pd.DataFrame) -> pd.DataFrame:
        sums = np.sum(list(parts["sums"]), axis=0).reshape(-1, len(sizes))
        own, rows = np.array([places[int(c)] for c in parts["clusters"].iloc[0]]), np.arange(len(sums))
        a = sums[rows, own] / np.maximum(sizes[own] - 1, 1)
        means = sums / sizes
        means[rows, own] = np.inf
        b = means.min(axis=1)
        larger = np.maximum(a, b)
        fits = (sizes[own] > 1) & (larger > 0)
        return pd.DataFrame({"total": [float(np.where(fits, (b - a) / np.where(fits, larger, 1.0), 0.0).sum())]})
    return score


#: Rows whose distances to a block are held at once: few enough for a processor's cache.
_ROWS_AT_ONCE = 32


def silhouette(data: DataFrame, features: list[str], sizes: dict[int, int], block_size: int = 2048) -> float:
    """Mean silhouette (Euclidean, exact over all pairs) of rows with a unique ``_rid`` and a ``_cluster`` of known size.

    The rows are packed into blocks, and every block meets every other in a cross join. Tasks read the
    blocks where they lie and keep only sums, so what is exchanged grows with the rows, not with the pairs."""
    spark = data.sparkSession
    ship_code(spark)
    path = fresh_subdir(checkpoint_dir(spark), "blocks")
    data.select("_rid", "_cluster", *features).mapInPandas(_pack_rows(features, block_size), "block long, x array<double>, clusters array<int>").write.parquet(path)
    blocks = spark.read.schema("block long, x array<double>, clusters array<int>").parquet(path)
    places = {c: i for i, c in enumerate(sizes)}
    others = blocks.select(F.col("x").alias("other_x"), F.col("clusters").alias("other_clusters")).repartition(4)
    tasks = max(1, min(blocks.count() // 4, 1000), min(blocks.count(), spark.sparkContext.defaultParallelism))
    met = blocks.repartition(tasks).join(others.hint("shuffle_replicate_nl"))
    sums = met.mapInPandas(_add_distances(len(features), places), "block long, clusters array<int>, sums array<double>")
    totals = sums.groupBy("block").applyInPandas(_silhouettes(places, np.array(list(sizes.values()), np.float64)), "total double")
    return totals.agg(F.sum("total")).first()[0] / sum(sizes.values())


def cluster_metrics(assigned: DataFrame, features: list[str], cluster: str = "cluster",
                    block_size: int = 2048) -> DataFrame:
    """Silhouette (Euclidean, exact over all pairs), Calinski-Harabasz and Davies-Bouldin."""
    spark = assigned.sparkSession
    data = with_row_ids(assigned.select(*[col(c).cast("double").alias(c) for c in features],
                                        col(cluster).cast("int").alias("_cluster")))
    stats = data.groupBy("_cluster").agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in features]).collect()
    schema = "silhouette double, calinski_harabasz double, davies_bouldin double"
    if len(stats) < 2:
        return spark.createDataFrame([(None, None, None)], schema)
    cent = {r["_cluster"]: np.array([r[c] for c in features]) for r in stats}
    size = {r["_cluster"]: r["n"] for r in stats}
    n, k = sum(size.values()), len(cent)
    overall = sum(size[c] * cent[c] for c in cent) / n
    cexpr = F.create_map(*[x for c in cent for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in cent[c]]))])
    cvec = cexpr[F.col("_cluster")]
    sq = sum([F.pow(F.col(c) - cvec[i], 2) for i, c in enumerate(features)], F.lit(0.0))
    per = data.groupBy("_cluster").agg(F.sum(sq).alias("ss"), F.avg(F.sqrt(sq)).alias("s")).collect()
    within = sum(r["ss"] for r in per)
    between = sum(size[c] * float(np.sum((cent[c] - overall) ** 2)) for c in cent)
    ch = (between / (k - 1)) / (within / (n - k)) if within > 0 and n > k else None
    spread = {r["_cluster"]: r["s"] for r in per}
    db_terms = []
    for a in cent:
        db_terms.append(max((spread[a] + spread[b]) / float(np.linalg.norm(cent[a] - cent[b]))
                            for b in cent if b != a))
    db = float(np.mean(db_terms))
    sil = silhouette(data, features, size, block_size)
    return spark.createDataFrame([(sil, ch, db)], schema)


# --------------------------------------------------------------------------------------------
# approximate nearest neighbours (sorted neighbourhood)
# --------------------------------------------------------------------------------------------


def knn_predict_approx(train: DataFrame, query: DataFrame, features: list[str], label: str, k: int = 5,
                       block_size: int = 2048, reach: int = 1) -> DataFrame:
    """Like :func:`knn_predict`, but each query row is compared only with training rows whose
    projection on the data's first principal direction falls in the same block or ``reach``
    neighbouring blocks (blocks cut at approximate quantiles of the projection).

    Work is linear in the rows (``2 * reach + 1`` blocks per row) instead of quadratic; rows whose
    true neighbours lie farther along the projection get approximate neighbours. ``query`` carries
    a unique ``_rid``; returns ``(_rid, prediction)``."""
    from pyspark.ml.feature import Bucketizer

    from mercato.operators.linear import centred_stats

    ship_code(train.sparkSession)
    xs = [col(c).cast("double") for c in features]
    stats = centred_stats(train.select(*[x.alias(c) for x, c in zip(xs, features)], F.lit(0.0).alias("_z")),
                          features, "_z")
    mean, cov = stats[1], stats[3] / max(stats[0], 1)
    _, vecs = np.linalg.eigh(cov)
    direction = vecs[:, -1]
    proj = sum([(col(c).cast("double") - float(m)) * float(w) for c, m, w in zip(features, mean, direction)],
               F.lit(0.0))
    # distinct points only: copies of a row would all fall in one block
    points, asked = _points(train, features, (col(label),)), _points(query, features, (F.lit(0.0),))
    n_blocks = max(1, int(np.ceil(points.count() / block_size)))
    probs = [i / n_blocks for i in range(1, n_blocks)]
    accuracy = max(10000, 10 * n_blocks)  # cuts are off by a tenth of a block at most
    cuts = points.agg(F.percentile_approx(proj, probs, accuracy)).first()[0] if probs else []
    splits = [-float("inf")] + sorted(set(float(c) for c in (cuts or []))) + [float("inf")]
    if len(splits) >= 3:
        bucketize = Bucketizer(splits=splits, inputCol="_proj", outputCol="_blk", handleInvalid="keep").transform
    else:
        def bucketize(df):
            return df.withColumn("_blk", F.lit(0.0))
    cols = ["_rid", "_label", "_n"] + features
    t = bucketize(points.withColumn("_proj", proj))
    qy = bucketize(asked.withColumn("_proj", proj))
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    left = (qy.withColumn("_off", F.explode(offsets))
            .select(F.col("_blk").cast("int").alias("_lb"), (F.col("_blk") + F.col("_off")).cast("int").alias("_rb"),
                    F.lit(0).alias("_role"), *cols))
    right = t.select(F.col("_blk").cast("int").alias("_lb"), F.col("_blk").cast("int").alias("_rb"),
                     F.lit(1).alias("_role"), *cols)
    right = (right.withColumn("_off", F.explode(offsets))
             .select((F.col("_rb") - F.col("_off")).alias("_lb"), "_rb", "_role", *cols))
    tile_fn = _knn_tile(features, k)

    def run(pdf):
        lpdf = pdf[pdf["_role"] == 0][cols].reset_index(drop=True)
        rpdf = pdf[pdf["_role"] == 1][cols].reset_index(drop=True)
        return tile_fn(lpdf, rpdf)

    cands = left.unionByName(right).groupBy("_lb", "_rb").applyInPandas(run, schema=_knn_schema())
    return _for_equal_rows(query, asked.drop("_label"), _mean_of_nearest(cands, k, ["prediction"]), features)
