"""Model selection: fitted preparation, model families, cross-validation, save, load and scoring.

Preparation is fitted on training rows only and stored as SQL inside an MLlib ``PipelineModel``
(lookup tables, a ``SQLTransformer`` holding the fitted constants, then a ``VectorAssembler``), so it saves and
loads with standard MLlib persistence and applies to any rows without dropping one:

* date columns become day, month and year;
* numeric columns are filled with their training mean;
* text columns are filled with their training mode, then two levels become a 0/1 code, up to
  ``max_one_hot`` levels become indicator columns (unseen levels: all zeros), and more levels
  become a smoothed training mean of the label (target encoding), looked up in a stored table.

Model families that have a closed form (baseline, least squares and its penalised variants,
ridge classifier, Gaussian classifiers) are fitted from aggregated statistics and also stored as
SQL; forests and boosted trees for classes come from :mod:`mercato.operators.trees`; the others are
MLlib estimators; k-nearest neighbours keeps its training rows as Parquet.
Cross-validation prepares each fold once, fits every family on it and scores the held-out fold;
folds run on a small thread pool so their Spark jobs overlap.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import NUMERIC_TYPES, q
from mercato.operators import linear, models, trees
from mercato.operators.lookup import fit_lookup
from mercato.operators.metrics import classification_metrics, multiclass_metrics, regression_metrics
from mercato.operators.outliers import remove_outliers
from mercato.operators.prepare import category_levels, fit_mean_imputer, fit_mode_imputer
from mercato.session import checkpoint_dir, fresh_subdir, ship_code

REGRESSION_FAMILIES = ("baseline", "linear", "ridge", "lasso", "elastic_net", "huber", "decision_tree",
                       "random_forest", "boosted_trees", "knn")
CLASSIFICATION_FAMILIES = ("baseline", "logistic_regression", "linear_svm", "ridge_classifier", "naive_bayes",
                           "linear_discriminant", "quadratic_discriminant", "decision_tree", "random_forest",
                           "boosted_trees", "knn")

def _lit(v) -> str:
    """A SQL literal: text quoted, numbers as exact doubles (a bare 0.5 would be a decimal)."""
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _on_raw(expr: str, src, features) -> str:
    """Rewrite an expression over typed columns to read the raw columns through their coercion."""
    for c in sorted(features, key=len, reverse=True):
        expr = expr.replace(q(c), src(c))
    return expr


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


# --------------------------------------------------------------------------------------------
# preparation
# --------------------------------------------------------------------------------------------


def fit_preparation(train: DataFrame, features: list[str], target: str | None, task: str,
                    max_one_hot: int = 25, smoothing: float = 10.0, coercion: dict[str, str] | None = None,
                    classes: list[str] | None = None):
    """Fit the preparation on training rows; returns ``(PipelineModel, prepared_columns, names)``.

    ``coercion`` (from :func:`mercato.operators.prepare.coercion_exprs`) types raw columns first;
    its SQL is embedded, so the saved preparation reads raw rows. ``prepared_columns`` are the
    ``prep_*`` columns the model reads; ``names`` maps each to a readable name for exports. With
    ``classes``, the texts of a class label, a many-level column gets a code for each class, its share."""
    coercion = coercion or {}
    raw_cols = set(train.columns)
    if coercion:
        train = train.select(*[F.expr(coercion.get(c, q(c))).alias(c) for c in train.columns]).persist()  # typed once for all statistics
    schema = {f.name: f.dataType for f in train.schema.fields}

    def src(c: str) -> str:
        return f"({coercion[c]})" if c in coercion and c in raw_cols else q(c)

    numeric, dates, texts = [], [], []
    for c in features:
        dt = schema[c]
        if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            dates.append(c)
        elif isinstance(dt, NUMERIC_TYPES) or isinstance(dt, T.BooleanType):
            numeric.append(c)
        else:
            texts.append(c)
    parts: list[tuple[str, str]] = []  # (sql expression before imputation, readable name)
    for c in numeric:
        parts.append((f"CAST({q(c)} AS DOUBLE)", c))
    for c in dates:
        for fn, suffix in (("dayofmonth", "day"), ("month", "month"), ("year", "year")):
            parts.append((f"CAST({fn}({q(c)}) AS DOUBLE)", f"{c}_{suffix}"))
    # means of the numeric parts, from (typed) training rows
    tmp = train.select(*[F.expr(e).alias(f"_p{i}") for i, (e, _) in enumerate(parts)]) if parts else None
    means = fit_mean_imputer(tmp, [f"_p{i}" for i in range(len(parts))]) if parts else {}
    exprs, names = [], {}
    for i, (e, name) in enumerate(parts):
        m = means[f"_p{i}"]
        fill = _lit(m if m is not None else 0.0)
        e = _on_raw(e, src, features)
        exprs.append((f"CASE WHEN {e} IS NULL OR isnan({e}) THEN {fill} ELSE {e} END", name))
    modes = fit_mode_imputer(train, texts) if texts else {}
    targets: list[tuple[str, Column]] = []  # numbers whose means code a column of many levels
    if target is not None:
        text = F.col(q(target)).cast("string")
        targets = [(f"_{c}", (text == F.lit(c)).cast("double")) for c in classes] if classes else [("", F.col(q(target)).cast("double"))]
    lookups: list[tuple[int, Column, str]] = []  # first place among the expressions, text in training rows, and in raw rows
    for c in texts:
        filled = f"COALESCE(CAST({src(c)} AS STRING), {_lit(modes[c])})"
        levels = category_levels(train, c, max_one_hot)
        if levels is not None and len(levels) <= 2:
            if len(levels) == 2:
                exprs.append((f"CASE WHEN {filled} = {_lit(levels[1])} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END", c))
        elif levels is not None:
            for lv in levels:
                exprs.append((f"CASE WHEN {filled} = {_lit(lv)} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END", f"{c}_{lv}"))
        elif targets:
            lookups.append((len(exprs), F.coalesce(F.col(q(c)).cast("string"), F.lit(modes[c])), filled))
            exprs += [(None, f"{c}{suffix}") for suffix, _ in targets]
    cols = []
    select = []
    taken: set[str] = set()
    for i, (e, name) in enumerate(exprs):
        plain, again = name, 2
        while name.lower() in taken:  # tables and files compare column names without case
            name, again = f"{plain}_{again}", again + 1
        taken.add(name.lower())
        out = f"prep_{i}_{_safe(name)}"[:120]
        cols.append(out)
        names[out] = name
        if e is not None:
            select.append(f"{e} AS {q(out)}")
    stages = [fit_lookup(train, text, sql, [t for _, t in targets], cols[k:k + len(targets)], smoothing) for k, text, sql in lookups]
    if coercion:
        train.unpersist()
    statement = "SELECT *" + "".join(", " + s for s in select) + " FROM __THIS__"
    model = PipelineModel(stages=[*stages, SQLTransformer(statement=statement),
                                  VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")])
    return model, cols, names


# --------------------------------------------------------------------------------------------
# model families
# --------------------------------------------------------------------------------------------


def _sql_model(select_exprs: str) -> PipelineModel:
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__")])


def _linear_sql(cols, b0, b) -> str:
    return " + ".join([_lit(b0)] + [f"{q(c)} * {_lit(w)}" for c, w in zip(cols, b)])


def _sigmoid(expr: str) -> str:
    return f"1D / (1D + exp(-({expr})))"


class KnnModel:
    """k-nearest-neighbour predictor holding its training rows (saved as Parquet).

    With ``classes`` (their number), each class has its share of the neighbours as a score."""

    def __init__(self, train: DataFrame, cols: list[str], k: int, task: str, classes: int = 0):
        self.train, self.cols, self.k, self.task, self.classes = train, cols, k, task, classes

    def transform(self, df: DataFrame) -> DataFrame:
        rid = "_qid"
        q_rows = models.with_row_ids(df, rid)
        t = self.train.select(F.col("_rid"), F.col("label"), *self.cols)
        asked = q_rows.withColumnRenamed(rid, "_rid")
        if self.classes:
            shares = {f"_share_{c}": F.col("label") == c for c in range(self.classes)}
            found = q_rows.join(models.knn_means(t, asked, self.cols, shares, self.k).withColumnRenamed("_rid", rid), rid, "left")
            return _add_best_class(found.withColumn("scores", F.array(*shares)).drop(rid, *shares))
        pred = models.knn_predict(t, asked, self.cols, "label", self.k)
        out = q_rows.join(pred.withColumnRenamed("_rid", rid), rid, "left").drop(rid)
        if self.task == "classification":
            out = out.withColumn("score", F.col("prediction")).withColumn(
                "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
        return out

    def save(self, path: str) -> None:
        self.train.write.mode("overwrite").parquet(f"{path}/train")
        spark = self.train.sparkSession
        meta = json.dumps({"cols": self.cols, "k": self.k, "task": self.task, "classes": self.classes})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KnnModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return KnnModel(spark.read.parquet(f"{path}/train"), meta["cols"], meta["k"], meta["task"], meta.get("classes", 0))


def fit_family(family: str, task: str, train: DataFrame, cols: list[str], seed: int = 42, tree_params=None):
    """Fit one family on prepared training rows (``label`` double, ``features`` vector, ``cols``).

    Returns a model with ``transform(df)`` adding ``prediction`` (and ``score`` for classes)."""
    tree_params = tree_params or {}
    if family == "baseline":
        if task == "regression":
            mean = train.agg(F.avg("label")).first()[0]
            return _sql_model(f"{_lit(mean)} AS prediction")
        r = train.agg(F.avg("label").alias("share"), F.count_if(F.col("label") == 1).alias("ones"),
                      F.count("*").alias("n")).first()
        majority = 1.0 if r["ones"] * 2 > r["n"] else 0.0
        return _sql_model(f"{_lit(majority)} AS prediction, {_lit(r['share'])} AS score")
    if family in ("linear", "ridge", "lasso", "elastic_net", "ridge_classifier"):
        data = train if family != "ridge_classifier" else train.withColumn(
            "label", F.when(F.col("label") > 0, 1.0).otherwise(-1.0))
        stats = linear.wide_stats(data, cols, "label")
        if family in ("linear", "ridge", "ridge_classifier"):
            alpha = 0.0 if family == "linear" else 1.0
            if alpha == 0.0:
                b = np.linalg.lstsq(stats[3], stats[4], rcond=None)[0]
                b0 = float(stats[2] - stats[1] @ b)
            else:
                b0, b = linear.ridge_from_stats(stats, alpha)
        else:
            b0, b = linear.elastic_net_from_stats(stats, 1.0, 1.0 if family == "lasso" else 0.5)
        expr = _linear_sql(cols, b0, b)
        if family == "ridge_classifier":
            return _sql_model(f"CASE WHEN ({expr}) > 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction, {_sigmoid(expr)} AS score")
        return _sql_model(f"{expr} AS prediction")
    if family == "huber":
        return LinearRegression(featuresCol="features", labelCol="label", loss="huber", epsilon=1.35,
                                regParam=1e-4, standardization=True, maxIter=100).fit(train)
    if family == "logistic_regression":
        beta = linear.newton_fit_wide(train, cols, "label", "logistic", C=1.0)
        expr = _linear_sql(cols, beta[0], beta[1:])
        return _sql_model(f"CASE WHEN ({expr}) > 0 THEN 1D ELSE 0D END AS prediction, {_sigmoid(expr)} AS score")
    if family == "linear_svm":
        beta = linear.newton_fit_wide(train, cols, "label", "svm", C=1.0)
        expr = _linear_sql(cols, beta[0], beta[1:])
        return _sql_model(f"CASE WHEN ({expr}) > 0 THEN 1D ELSE 0D END AS prediction, {_sigmoid(expr)} AS score")
    if family in ("naive_bayes", "linear_discriminant", "quadratic_discriminant"):
        return _ChainModel([GaussianScorer(spec=json.dumps(_gaussian_spec(family, train, cols)))])
    if family in models.TREE_FAMILIES:
        if task == "classification" and family != "decision_tree":
            return _fit_trees(family, train, cols, 2, seed, tree_params)
        fitted = models.tree_estimator(family, task, "label", seed, **tree_params).fit(train)
        return _with_probability(fitted) if task == "classification" else fitted
    if family == "knn":
        return KnnModel(models.with_row_ids(train.select("label", *cols)), cols, 5, task)
    raise ValueError(f"unknown model family {family!r}")


def _fit_trees(family: str, train: DataFrame, cols: list[str], classes: int, seed: int, params: dict) -> _ChainModel:
    if family == "boosted_trees":
        return _ChainModel([trees.fit_boosted_trees(train, cols, classes, params.get("iterations", 100), params.get("step", 0.1))])
    return _ChainModel([trees.fit_random_forest(train, cols, classes, seed, params.get("trees", 100), params.get("max_depth", 8), params.get("min_rows", 5))])


# --------------------------------------------------------------------------------------------
# more than two classes
# --------------------------------------------------------------------------------------------

_BEST_CLASS = "CAST(array_position(scores, array_max(scores)) - 1 AS DOUBLE)"  # the first of equally good ones


def _add_best_class(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.expr(_BEST_CLASS))


def fit_classes(family: str, train: DataFrame, cols: list[str], classes: int, seed: int = 42):
    """Fit one family on prepared rows whose ``label`` is a class from 0 to ``classes - 1``.

    Returns a model whose ``transform(df)`` adds ``prediction`` and ``scores``, one per class. The
    baseline, Gaussian, tree, forest and neighbour models know any number of classes; for the
    others each class is fitted against all the rest, and the one with the highest score wins."""
    if family == "knn":
        return KnnModel(models.with_row_ids(train.select("label", *cols)), cols, 5, "classification", classes)
    if family == "baseline":
        counts = {int(r["label"]): r["count"] for r in train.groupBy("label").count().collect()}
        shares = ", ".join(_lit(counts.get(c, 0) / max(1, sum(counts.values()))) for c in range(classes))
        return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, array({shares}) AS scores FROM __THIS__"), _best_class_stage()])
    if family in ("naive_bayes", "linear_discriminant", "quadratic_discriminant"):
        return _ChainModel([GaussianScorer(spec=json.dumps(_gaussian_spec(family, train, cols)))])
    if family == "decision_tree":
        return _ChainModel([models.tree_estimator(family, "classification", "label", seed).fit(train), ClassScore(source="classes")])
    if family in ("random_forest", "boosted_trees"):
        return _fit_trees(family, train, cols, classes, seed, {})
    stages = []
    for c in range(classes):
        own = fit_family(family, "classification", train.withColumn("label", (F.col("label") == c).cast("double")), cols, seed)
        stages += own.pipeline.stages if isinstance(own, _ChainModel) else own.stages
        stages.append(SQLTransformer(statement=f"SELECT * EXCEPT (prediction, score), score AS _score_{c} FROM __THIS__"))
    names = ", ".join(f"_score_{c}" for c in range(classes))
    stages.append(SQLTransformer(statement=f"SELECT * EXCEPT ({names}), array({names}) AS scores FROM __THIS__"))
    return PipelineModel(stages=[*stages, _best_class_stage()])


def _best_class_stage() -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {_BEST_CLASS} AS prediction FROM __THIS__")


class ClassScore(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``score``, the model's probability of class 1, from its probability vector or (for
    margin classifiers) the logistic function of its raw margin; or, for ``classes``, all
    probabilities as ``scores``."""

    source = Param(Params._dummy(), "source", "probability, raw or classes", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, source: str = "probability"):
        super().__init__()
        self._setDefault(source="probability")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.getOrDefault(self.source) == "classes":
            return df.withColumn("scores", vector_to_array(F.col("probability")))
        if self.getOrDefault(self.source) == "probability":
            score = vector_to_array(F.col("probability"))[1]
        else:
            score = 1.0 / (1.0 + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
        return df.withColumn("score", score)


def _with_probability(model):
    return _ChainModel([model, ClassScore(source="probability")])


class _ChainModel:
    """Stages applied in order; saved as one PipelineModel."""

    def __init__(self, stages):
        self.pipeline = PipelineModel(stages=list(stages))

    def transform(self, df):
        return self.pipeline.transform(df)


def _gaussian_spec(family: str, train: DataFrame, cols: list[str]) -> dict:
    """Fitted Gaussian classifier as plain numbers: per class a log prior, mean and the inverse
    covariance (diagonal for naive Bayes, pooled for LDA, per class for QDA) with its log
    determinant. One per-partition NumPy pass gathers the class moments."""
    classes = sorted(float(r[0]) for r in train.select("label").distinct().collect())
    stats = linear.class_moments(train, cols, "label", classes)
    n = sum(v[0] for v in stats.values())
    p = len(cols)
    out = {"cols": cols, "classes": []}
    if family == "naive_bayes":
        total = sum(v[2] for v in stats.values())
        grand = sum(v[0] * v[1] for v in stats.values()) / n
        overall_var = (np.diag(total) + sum(v[0] * (v[1] - grand) ** 2 for v in stats.values())) / n
        eps = 1e-9 * max(float(overall_var.max()), 1e-12)
    if family == "linear_discriminant":
        pooled = sum(v[2] for v in stats.values()) / max(n - len(stats), 1)
        pooled = pooled + 1e-6 * max(1.0, float(np.trace(pooled)) / p) * np.eye(p)
    for c, (nk, m, scatter) in sorted(stats.items()):
        if family == "naive_bayes":
            var = np.diag(scatter) / nk + eps
            inv, logdet = np.diag(1.0 / var), float(np.sum(np.log(var)))
        elif family == "linear_discriminant":
            inv, logdet = np.linalg.pinv(pooled), 0.0
        else:
            cov = scatter / max(nk - 1, 1)
            cov = cov + 1e-6 * max(1.0, float(np.trace(cov)) / p) * np.eye(p)
            inv, logdet = np.linalg.pinv(cov), float(np.linalg.slogdet(cov)[1])
        out["classes"].append({"label": c, "log_prior": math.log(nk / n), "mean": m.tolist(),
                               "inv": inv.tolist(), "logdet": logdet})
    return out


class GaussianScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scores a fitted Gaussian classifier (``spec`` as JSON) in Arrow batches: ``prediction``
    (largest log prior plus Gaussian log density, smaller class on ties), ``score`` (posterior
    probability of the largest class) and ``scores`` (of the classes from 0 on)."""

    spec = Param(Params._dummy(), "spec", "fitted classifier as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, spec: str = "{}"):
        super().__init__()
        self._setDefault(spec="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = json.loads(self.getOrDefault(self.spec))
        classes = spec["classes"]

        places = [int(cl["label"]) for cl in classes]

        @F.pandas_udf("prediction double, score double, scores array<double>")
        def score(rows: pd.DataFrame) -> pd.DataFrame:
            x = rows.to_numpy(dtype=np.float64)
            s = []
            for cl in classes:
                d = x - np.asarray(cl["mean"])
                quad = np.einsum("ij,jk,ik->i", d, np.asarray(cl["inv"]), d)
                s.append(cl["log_prior"] - 0.5 * cl["logdet"] - 0.5 * quad)
            s = np.column_stack(s)
            best = np.argmax(s, axis=1)
            labels = np.asarray([cl["label"] for cl in classes])
            top = s - s.max(axis=1, keepdims=True)
            post = np.exp(top) / np.exp(top).sum(axis=1, keepdims=True)
            every = np.zeros((len(x), max(places) + 1))
            every[:, places] = post
            return pd.DataFrame({"prediction": labels[best], "score": post[:, -1], "scores": list(every)})

        ship_code(df.sparkSession)
        inputs = F.struct(*[F.col(q(c)).cast("double").alias(f"x{i}") for i, c in enumerate(spec["cols"])])
        out = df.withColumn("_g", score(inputs))
        return out.withColumn("prediction", F.col("_g.prediction")).withColumn("score", F.col("_g.score")).withColumn("scores", F.col("_g.scores")).drop("_g")


# --------------------------------------------------------------------------------------------
# cross-validation and selection
# --------------------------------------------------------------------------------------------


def prepare_fold(train: DataFrame, held: DataFrame, features, target, task, outliers: bool, seed: int,
                 coercion: dict[str, str] | None = None, classes: list[str] | None = None):
    """Fit preparation on ``train`` (then drop its outliers) and apply it to both sides.

    ``label`` is the target as a number, or its place in ``classes``."""
    prep, cols, names = fit_preparation(train, features, target, task, coercion=coercion, classes=classes)
    label = F.col(q(target)).cast("double")
    if classes:
        label = (F.array_position(F.array(*map(F.lit, classes)), F.col(q(target)).cast("string")) - 1).cast("double")
    tr = prep.transform(train).withColumn("label", label)
    if outliers and cols:
        tr = remove_outliers(tr, cols, 0.05, seed=seed)
    te = prep.transform(held).withColumn("label", label)
    return prep, cols, names, tr, te


def _fold_predictions(fold: int, data: DataFrame, features, target, task, families, outliers, seed, coercion, classes, count, at_once) -> str:
    """Write one fold's held-out predictions of every family; returns their folder.

    Columns: ``model, fold, label, prediction`` and ``score``, or ``scores`` of each of ``classes``."""
    train = data.where(F.col("fold") != fold).drop("fold")
    held = data.where(F.col("fold") == fold).drop("fold")
    _, cols, _, tr, te = prepare_fold(train, held, features, target, task, False, seed, coercion, classes)
    prepared = tr = tr.select("label", "features", *cols)
    if outliers and cols:
        tr = remove_outliers(prepared.persist(), cols, 0.05, seed=seed)  # which reads the rows several times
    name, kind = ("scores", "array<double>") if classes else ("score", "double")
    tr = models.spread(tr, count, at_once).persist()
    tr.count()
    prepared.unpersist()
    te = te.select("label", "features", *cols).persist()
    result = None
    for fam in families:
        model = fit_classes(fam, tr, cols, len(classes), seed) if classes else fit_family(fam, task, tr, cols, seed)
        scored = model.transform(te)
        score = F.col(name) if name in scored.columns else F.lit(None)
        part = scored.select(F.lit(fam).alias("model"), F.lit(fold).alias("fold"), "label",
                             F.col("prediction").cast("double").alias("prediction"),
                             score.cast(kind).alias(name))
        result = part if result is None else result.unionByName(part)
    path = fresh_subdir(checkpoint_dir(data.sparkSession), "fold")
    result.write.parquet(path)
    tr.unpersist()
    te.unpersist()
    return path


def cross_validate(data: DataFrame, features: list[str], target: str, task: str, folds: int = 10,
                   families=None, outliers: bool = True, seed: int = 42, threads: int = 10,
                   coercion: dict[str, str] | None = None, classes: list[str] | None = None) -> DataFrame:
    """Mean held-out metrics per family over ``folds`` folds (``data`` carries ``fold``).

    ``classes`` are the texts of a class label; without them, a class label is 0 or 1.

    The folds are drawn once and shared by all fits. Each fold's predictions are written to the
    checkpoint folder, and one aggregation over all of them gives the metrics."""
    families = families or (REGRESSION_FAMILIES if task == "regression" else CLASSIFICATION_FAMILIES)
    spark = data.sparkSession
    ship_code(spark)
    data = data.persist()
    count = data.count()
    at_once = max(1, min(threads, folds))

    def run(fold):
        return _fold_predictions(fold, data, features, target, task, families, outliers, seed, coercion, classes, count, at_once)

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        written = list(pool.map(run, range(1, folds + 1)))
    data.unpersist()
    score = "scores array<double>" if classes else "score double"
    preds = spark.read.schema(f"model string, fold int, label double, prediction double, {score}").parquet(*written)
    if task == "regression":
        per_fold = regression_metrics(preds, "label", "prediction", by=["model", "fold"])
        metrics, key = ["mae", "mse", "rmse", "r2", "rmsle", "mape"], "r2"
    else:
        per_fold = (multiclass_metrics(preds, len(classes), by=["model", "fold"]) if classes else
                    classification_metrics(preds, "label", "prediction", "score", by=["model", "fold"]))
        metrics, key = ["accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc"], "accuracy"
    rows = per_fold.groupBy("model").agg(*[F.avg(m).alias(m) for m in metrics]).collect()  # a row per family
    board = spark.createDataFrame(rows, "model string, " + ", ".join(f"{m} double" for m in metrics))
    return board.orderBy(F.col(key).desc_nulls_last(), "model")


# --------------------------------------------------------------------------------------------
# saving, loading and scoring
# --------------------------------------------------------------------------------------------


def save_model(path: str, prep: PipelineModel, model, family: str, task: str, features, target, classes: list[str] | None = None,
               source: str | None = None) -> None:
    """Save preparation and model side by side under ``path`` (replacing an earlier save).

    ``source`` names the data that the model was made for."""
    spark = SparkSession.getActiveSession()
    prep.write().overwrite().save(f"{path}/preparation")
    if isinstance(model, KnnModel):
        model.save(f"{path}/knn")
    else:
        pm = model.pipeline if isinstance(model, _ChainModel) else (
            model if isinstance(model, PipelineModel) else PipelineModel(stages=[model]))
        pm.write().overwrite().save(f"{path}/model")
    meta = json.dumps({"family": family, "task": task, "features": list(features), "target": target, "classes": classes, "source": source})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


class SavedModel:
    def __init__(self, spark: SparkSession, path: str):
        self.meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        self.prep = PipelineModel.load(f"{path}/preparation")
        if self.meta["family"] == "knn":
            self.model = KnnModel.load(spark, f"{path}/knn")
        else:
            self.model = PipelineModel.load(f"{path}/model")

    def score(self, df: DataFrame) -> DataFrame:
        """Every input row, unchanged, plus ``prediction`` (and ``score`` for a 0/1 label).

        Of a label with texts, the prediction is the text."""
        cols = df.columns
        prepared = self.prep.transform(df)
        out = self.model.transform(prepared)
        if classes := self.meta.get("classes"):
            text = F.element_at(F.array(*map(F.lit, classes)), F.col("prediction").cast("int") + 1)
            return out.select(*[F.col(q(c)) for c in cols], text.alias("prediction"))
        extra = [F.col("prediction")]
        if self.meta["task"] == "classification":
            extra = [F.col("prediction").cast("int").alias("prediction"),
                     (F.col("score") if "score" in out.columns else F.lit(None)).cast("double").alias("score")]
        return out.select(*[F.col(q(c)) for c in cols], *extra)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    return SavedModel(spark, path)


def fit_and_save(data: DataFrame, features, target, task, family: str, path: str, outliers: bool = True,
                 seed: int = 42, coercion: dict[str, str] | None = None, classes: list[str] | None = None, source: str | None = None):
    """Refit a family with its preparation on all training rows and save both."""
    prep, cols, _, tr, _ = prepare_fold(data, data.limit(0), features, target, task, outliers, seed, coercion, classes)
    tr = models.spread(tr.select("label", "features", *cols), data.count()).persist()  # most fits pass over the rows many times
    model = fit_classes(family, tr, cols, len(classes), seed) if classes else fit_family(family, task, tr, cols, seed)
    save_model(path, prep, model, family, task, features, target, classes, source)
    tr.unpersist()
    return prep, model


