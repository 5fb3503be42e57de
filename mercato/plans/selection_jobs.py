"""Model selection jobs over the uploaded tables in ``folder``: each takes ``(spark, folder)``.

The end-to-end jobs validate the choice of target and features, publish a setup summary, export
the cleaned data set as CSV, compare model families by cross-validation, refit the winner with its
preparation on all training rows and save it under the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import col, q
from mercato.operators import clusters, models
from mercato.operators import pipeline as pl
from mercato.operators import prepare as prep
from mercato.operators import shop
from mercato.operators.outliers import remove_outliers
from mercato.plans import model_jobs
from mercato.session import checkpoint_dir, fresh_subdir, warehouse_dir
from mercato.sources.files import write_csv
from mercato.sources.shop import read_table

TARGETS = {"regression": "annual_spend", "classification": "churned"}
OTHER = {"regression": "churned", "classification": "annual_spend"}
MOST_CLASSES = 100


def _root(spark: SparkSession) -> str:
    return f"{warehouse_dir(spark)}/modelling"


def model_path(spark: SparkSession, task: str) -> str:
    return f"{_root(spark)}/{task}/model"


def modelling_choice(raw: DataFrame, task: str, target: str | None = None, features: list[str] | None = None, folds: int = 10, seed: int = 42) -> dict:
    """A checked choice of target and features of any table: its training rows with folds, and how to type its columns.

    Rows without a target are dropped; the split is stratified for classification. ``classes`` are the
    texts of a class label, or None if it is 0 or 1."""
    feats, target = prep.resolve_features(raw.columns, task, features, target)
    coercion = prep.coercion_exprs(raw)
    labelled = raw.where(F.expr(coercion[target]).isNotNull())
    strat, classes = None, None
    if task == "classification":
        strat, classes = target, prep.category_levels(labelled, target, MOST_CLASSES)
        if classes is None or len(classes) < 2:
            raise ValueError(f"the target {target!r} must have 2 to {MOST_CLASSES} classes")
        classes = None if classes == ["0", "1"] else classes
    split = prep.train_test_split(labelled, 0.7, stratify=strat, seed=seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    train_folds = prep.assign_folds(train, folds, stratify=strat, seed=seed)
    return {"raw": raw, "labelled": labelled, "train": train, "test": test, "folds": train_folds,
            "coercion": coercion, "features": feats, "target": target, "classes": classes}


def modelling_data(spark: SparkSession, folder: str, task: str, folds: int = 10) -> dict:
    """The choice for the churn upload: all columns but the targets are features."""
    raw, target = model_jobs.churn(spark, folder), TARGETS[task]
    return modelling_choice(raw, task, target, [c for c in raw.columns if c not in (target, OTHER[task])], folds)


def _compare(d: dict, task: str, folds: int = 10, outliers: bool = True) -> DataFrame:
    return pl.cross_validate(d["folds"], d["features"], d["target"], task, folds, outliers=outliers, coercion=d["coercion"], classes=d["classes"])


def compare_regressors(spark: SparkSession, folder: str) -> DataFrame:
    return _compare(modelling_data(spark, folder, "regression"), "regression")


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    return _compare(modelling_data(spark, folder, "classification"), "classification")


def setup_rows(d: dict, task: str, folds: int, outliers: bool, train_rows: int) -> list[tuple[str, str]]:
    raw, coercion = d["raw"], d["coercion"]
    typed = raw.select(*[F.expr(coercion[c]).alias(c) for c in raw.columns])
    feats, target = d["features"], d["target"]
    kinds = {"numeric": 0, "categorical": 0, "date": 0}
    for f in typed.select(*[col(c) for c in feats]).schema.fields:
        name = f.dataType.simpleString()
        kinds["date" if name in ("date", "timestamp", "timestamp_ntz") else
              "categorical" if name == "string" else "numeric"] += 1
    any_missing = F.lit(False)
    for c in feats:
        any_missing = any_missing | col(c).isNull()
    r = typed.agg(F.count("*").alias("n"), F.count_if(col(target).isNull()).alias("no_target"),
                  F.count_if(any_missing).alias("missing"),
                  F.count_distinct(col(target)).alias("levels")).first()
    target_type = ("Binary" if r["levels"] == 2 else "Multiclass") if task == "classification" else "Regression"
    test_rows = d["test"].count()
    return [("Target", target), ("Target type", target_type), ("Original rows", str(r["n"])),
            ("Original columns", str(len(raw.columns))), ("Rows dropped for missing target", str(r["no_target"])),
            ("Numeric features", str(kinds["numeric"])), ("Categorical features", str(kinds["categorical"])),
            ("Date features", str(kinds["date"])), ("Rows with missing values", str(r["missing"])),
            ("Fold number", str(folds)), ("Remove outliers", str(outliers)), ("Outlier fraction", "0.05"),
            ("Train rows", str(train_rows)), ("Test rows", str(test_rows))]


def setup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The classification setup of the churn upload: every other column is a feature."""
    raw = model_jobs.churn(spark, folder)
    feats, target = prep.resolve_features(raw.columns, "classification")
    d = modelling_data(spark, folder, "classification")
    d["features"] = feats
    _, cols, _, tr, _ = pl.prepare_fold(d["train"], d["train"].limit(0), feats, target, "classification",
                                        True, 42, d["coercion"])
    rows = setup_rows(d, "classification", 10, True, tr.count())
    return spark.createDataFrame(rows, "description string, value string")


def cleaned_frame(d: dict, task: str) -> DataFrame:
    """The prepared modelling table: readable feature columns beside the target (training fit)."""
    prep_model, cols, names = pl.fit_preparation(d["train"], d["features"], d["target"], task,
                                                 coercion=d["coercion"], classes=d["classes"])
    out = prep_model.transform(d["labelled"])
    return out.select(*[F.col(q(c)).alias(names[c]) for c in cols],
                      F.expr(d["coercion"][d["target"]]).alias(d["target"]))


def cleaned_dataset(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Export the prepared classification table as CSV; returns the exported rows."""
    d = modelling_data(spark, folder, "classification")
    frame = cleaned_frame(d, "classification")
    path = target_path or f"{_root(spark)}/classification/cleaned_dataset.csv"
    write_csv(frame, path)
    return frame


def cleaned_dataset_plain(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Export the chosen features beside the target, untransformed, rows without a target dropped."""
    raw = model_jobs.churn(spark, folder)
    feats, target = prep.resolve_features(raw.columns, "classification")
    frame = prep.select_features(raw, "classification", feats, target).where(col(target).isNotNull())
    path = target_path or f"{_root(spark)}/classification/cleaned_dataset_plain.csv"
    write_csv(frame, path)
    return frame


def select_model(table: DataFrame, task: str, target: str | None = None, features: list[str] | None = None,
                 outliers: bool = True, folds: int = 10, base: str | None = None, source: str | None = None) -> DataFrame:
    """Model selection end to end on any ``table``: returns the leaderboard, best family first.

    ``target`` is a number, or a class label as 0 and 1 or as texts; by default it is the last column
    and all others are ``features``. Under ``base`` (by default a folder of the task in the warehouse)
    it writes ``setup_summary``, ``cleaned_dataset.csv`` and the winner, refitted with its preparation on
    all training rows, as ``model`` (see :func:`mercato.operators.pipeline.load_model`). ``source`` is stored with it."""
    spark = table.sparkSession
    base = base or f"{_root(spark)}/{task}"
    d = modelling_choice(table, task, target, features, folds)
    board = _compare(d, task, folds, outliers)
    rows = board.collect()
    train_rows = d["train"].count()
    if outliers:
        train_rows = pl.prepare_fold(d["train"], d["train"].limit(0), d["features"], d["target"], task, True, 42, d["coercion"], d["classes"])[3].count()
    spark.createDataFrame(setup_rows(d, task, folds, outliers, train_rows), "description string, value string") \
        .write.mode("overwrite").parquet(f"{base}/setup_summary")
    write_csv(cleaned_frame(d, task), f"{base}/cleaned_dataset.csv")
    pl.fit_and_save(d["train"], d["features"], d["target"], task, rows[0]["model"], f"{base}/model", outliers,
                    coercion=d["coercion"], classes=d["classes"], source=source)
    return spark.createDataFrame(rows, board.schema)


def _select_on_churn(spark: SparkSession, folder: str, task: str) -> DataFrame:
    raw = model_jobs.churn(spark, folder)
    features = [c for c in raw.columns if c not in (TARGETS[task], OTHER[task])]
    return select_model(raw, task, TARGETS[task], features, source=folder.rstrip("/"))


def regression_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _select_on_churn(spark, folder, "regression")


def classification_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _select_on_churn(spark, folder, "classification")


def _saved_classifier(spark: SparkSession, folder: str) -> pl.SavedModel:
    """The classifier selected for the table in ``folder``; selected now if none was, or one for another folder."""
    path = model_path(spark, "classification")
    saved = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/meta")
    if saved.getFileSystem(spark._jsc.hadoopConfiguration()).exists(saved):
        model = pl.load_model(spark, path)
        if model.meta.get("source") == folder.rstrip("/"):
            return model
    classification_model_selection(spark, folder)
    return pl.load_model(spark, path)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every churn row, unchanged, with the saved classifier's prediction and class-1 score."""
    return _saved_classifier(spark, folder).score(model_jobs.churn(spark, folder))


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the selected family, save it to a folder, load it back, and count rows scored identically.

    The family is that of the classifier saved for this folder; a selection runs first only if there is none."""
    winner = _saved_classifier(spark, folder).meta["family"]
    d = modelling_data(spark, folder, "classification")
    path = f"{_root(spark)}/save_reload/model"
    prep_model, model = pl.fit_and_save(d["train"], d["features"], d["target"], "classification", winner, path,
                                        coercion=d["coercion"])
    rows = models.with_row_ids(model_jobs.churn(spark, folder), "_row")
    original = model.transform(prep_model.transform(rows))
    reloaded = pl.load_model(spark, path).score(rows)
    a = original.select("_row", F.col("prediction").cast("int").alias("p1"),
                        (F.col("score") if "score" in original.columns else F.lit(None)).cast("double").alias("s1"))
    b = reloaded.select("_row", F.col("prediction").alias("p2"), F.col("score").alias("s2"))
    same = a.join(b, "_row").where(F.col("p1").eqNullSafe(F.col("p2")) & F.col("s1").eqNullSafe(F.col("s2")))
    return spark.createDataFrame([(rows.count(), same.count())], "rows_scored bigint, rows_identical bigint")


def _clustering_data(df: DataFrame, cols: list[str]) -> tuple[PipelineModel, DataFrame]:
    """A preparation that fills missing numbers with the column's mean, and its rows without the 5% most anomalous."""
    means = prep.fit_mean_imputer(df, cols)
    exprs = ", ".join(
        f"CASE WHEN {q(c)} IS NULL OR isnan(CAST({q(c)} AS DOUBLE)) THEN {pl._lit(means[c])} "
        f"ELSE CAST({q(c)} AS DOUBLE) END AS {q('prep_' + c)}" for c in cols)
    prep_model = PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"prep_{c}" for c in cols], outputCol="features")])
    imputed = prep_model.transform(df).select(*[F.col(f"prep_{c}").alias(c) for c in cols])
    return prep_model, models.with_row_ids(remove_outliers(imputed, cols, 0.05, seed=42), "_row")


def clustering_model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, drop the 5% most anomalous rows, fit k-means with four clusters, export and save."""
    df = model_jobs.segments(spark, folder)
    cols = model_jobs.SEGMENT_COLUMNS
    prep_model, kept = _clustering_data(df, cols)
    out, km = models.kmeans(kept, cols, k=4, seed=42)
    out = out.select(*cols, "cluster")
    base = f"{_root(spark)}/clustering"
    n_in, n_kept = df.count(), out.count()
    summary = [("Original rows", str(n_in)), ("Original columns", str(len(df.columns))),
               ("Numeric features", str(len(cols))), ("Remove outliers", "True"), ("Outlier fraction", "0.05"),
               ("Rows after outlier removal", str(n_kept)), ("Clusters", "4")]
    spark.createDataFrame(summary, "description string, value string").write.mode("overwrite") \
        .parquet(f"{base}/setup_summary")
    write_csv(out, f"{base}/cleaned_dataset.csv")
    prep_model.write().overwrite().save(f"{base}/model/preparation")
    km.stages[-1].write().overwrite().save(f"{base}/model/kmeans")
    return out


def cluster_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """K-means of the segment upload for 2 to 10 clusters, with their quality; the best is saved with its preparation."""
    cols = model_jobs.SEGMENT_COLUMNS
    prep_model, kept = _clustering_data(model_jobs.segments(spark, folder), cols)
    found = clusters.fit_centroids(kept, cols, list(range(2, 11)))
    best = max(found, key=lambda k: (found[k]["silhouette_squared"], -k))
    base = f"{_root(spark)}/cluster_counts/model"
    prep_model.write().overwrite().save(f"{base}/preparation")
    clusters.nearest_centroid_model(found[best]["centroids"], [f"prep_{c}" for c in cols]).write().overwrite().save(f"{base}/clusters")
    names = ("n_rows", "within_ss", "silhouette_squared", "calinski_harabasz", "smallest_cluster")
    return spark.createDataFrame([(k, *(own[x] for x in names), k == best) for k, own in sorted(found.items())],
                                 "k int, n_rows bigint, within_ss double, silhouette_squared double, calinski_harabasz double, smallest_cluster bigint, best boolean")


SEGMENTATION_FEATURES = ["orders", "spend", "days_since_last"]


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Four segments of the shop's customers by their orders, spend and days since the last order; the model is saved."""
    lines = shop.customer_behaviour(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details"))
    path = fresh_subdir(checkpoint_dir(spark), "customers")
    lines.write.parquet(path)
    customers = spark.read.schema(lines.schema).parquet(path)
    found = clusters.fit_centroids(customers, SEGMENTATION_FEATURES, [4])[4]
    model = f"{_root(spark)}/customer_segments/model"
    clusters.nearest_centroid_model(found["centroids"], SEGMENTATION_FEATURES).write().overwrite().save(model)
    return PipelineModel.load(model).transform(customers)
