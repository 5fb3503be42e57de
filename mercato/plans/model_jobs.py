"""Preparation and modelling jobs over the uploaded tables in ``folder``: each takes ``(spark, folder)``.

``shopper_churn`` carries a regression target (``annual_spend``) and a class label (``churned``)
that derive from the same customers, so neither is ever a feature for the other.
``shopper_segments`` is the clustering upload.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import col
from mercato.operators import gaussian, linear, models
from mercato.operators import prepare as prep
from mercato.operators.outliers import remove_outliers as drop_outliers
from mercato.sources.shop import read_any

FOUR = ["orders_last_year", "avg_order_value", "days_since_last_order", "discount_share_pct"]
SEGMENT_COLUMNS = ["Age", "Income", "SpendingScore", "Savings"]
CHURN_CATEGORIES = ["preferred_channel", "home_district", "newsletter"]


def churn(spark: SparkSession, folder: str) -> DataFrame:
    return read_any(spark, folder, "shopper_churn")


def segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_any(spark, folder, "shopper_segments")


def imputed_segments(spark: SparkSession, folder: str) -> DataFrame:
    df = segments(spark, folder)
    return prep.impute(df, df, SEGMENT_COLUMNS)


# --------------------------------------------------------------------------------------------
# preparation
# --------------------------------------------------------------------------------------------


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return prep.coerce_types(churn(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    df = churn(spark, folder)
    feats = [c for c in df.columns if c not in ("annual_spend", "churned")]
    return prep.select_features(df, "regression", feats, "annual_spend")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return prep.train_test_split(churn(spark, folder), 0.7, stratify="churned", seed=42)


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    split = prep.train_test_split(churn(spark, folder), 0.7, stratify="churned", seed=42)
    train = split.where(F.col("split") == "train").drop("split")
    return prep.assign_folds(train, 10, stratify="churned", seed=42)


def impute(spark: SparkSession, folder: str) -> DataFrame:
    return imputed_segments(spark, folder)


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    df = churn(spark, folder).select(*CHURN_CATEGORIES)
    return prep.impute_categories(df, df, CHURN_CATEGORIES)


def expand_dates(spark: SparkSession, folder: str) -> DataFrame:
    return prep.expand_dates(churn(spark, folder), ["customer_since"])


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    df = churn(spark, folder)
    return prep.encode_categories(df, df, {"newsletter": "newsletter_code"}, {"preferred_channel": "channel"})


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    df = churn(spark, folder)
    return prep.target_encode(df, df, "home_district", "churned", "district_code", 10.0)


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prep.encode_labels(churn(spark, folder), "preferred_channel")[0]


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return drop_outliers(imputed_segments(spark, folder), SEGMENT_COLUMNS, 0.05, seed=42)


def infer_task(spark: SparkSession, folder: str) -> DataFrame:
    return models.infer_task(churn(spark, folder))


# --------------------------------------------------------------------------------------------
# single models
# --------------------------------------------------------------------------------------------


def fit_baseline(spark: SparkSession, folder: str) -> DataFrame:
    df = churn(spark, folder)
    rows = [("annual_spend", models.fit_baseline(df, "annual_spend", "regression")),
            ("churned", models.fit_baseline(df, "churned", "classification"))]
    return spark.createDataFrame(rows, "target string, prediction double")


def _coefficients(spark, rows):
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "annual_spend", "least_squares"))


def fit_ridge_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "annual_spend", "ridge", alpha=1.0))


def fit_lasso_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "annual_spend", "lasso", alpha=1.0))


def fit_huber_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Huber regression (epsilon 1.35, scale estimated jointly) with MLlib's robust loss."""
    rows = linear.complete_rows(churn(spark, folder), FOUR + ["annual_spend"])
    data = VectorAssembler(inputCols=FOUR, outputCol="features").transform(
        rows.withColumn("annual_spend", col("annual_spend").cast("double")))
    model = LinearRegression(featuresCol="features", labelCol="annual_spend", loss="huber", epsilon=1.35,
                             regParam=0.0, standardization=False, maxIter=500, tol=1e-9).fit(data)
    return _coefficients(spark, linear.coefficient_rows(FOUR, model.intercept, model.coefficients.toArray()))


def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "churned", "logistic", C=1.0))


def fit_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "churned", "svm", C=1.0))


def fit_ridge_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, linear.fit_linear(churn(spark, folder), FOUR, "churned", "ridge_classifier",
                                                  alpha=1.0))


def _four_rows(spark, folder, label):
    return linear.complete_rows(churn(spark, folder), FOUR + [label])


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    rows = gaussian.naive_bayes_params(_four_rows(spark, folder, "churned"), FOUR, "churned")
    return spark.createDataFrame([(int(r[0]), *r[1:]) for r in rows],
                                 "class int, feature string, prior double, mean double, variance double")


def fit_linear_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    rows = _four_rows(spark, folder, "churned")
    pred = gaussian.lda_prediction(rows, FOUR, "churned")
    return rows.select(*FOUR, "churned", pred.cast("int").alias("prediction"))


def fit_quadratic_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    rows = _four_rows(spark, folder, "churned")
    pred = gaussian.qda_prediction(rows, FOUR, "churned")
    return rows.select(*FOUR, "churned", pred.cast("int").alias("prediction"))


def _tree_job(spark, folder, family, **params) -> DataFrame:
    rows = linear.complete_rows(churn(spark, folder), FOUR + ["annual_spend", "churned"])
    rows = rows.select(*FOUR, "annual_spend", "churned")
    split = prep.train_test_split(rows, 0.7, stratify="churned", seed=42)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    out = []
    for task, label in (("regression", "annual_spend"), ("classification", "churned")):
        model = models.fit_tree_model(train, FOUR, label, task, family, seed=42, **params)
        scored = model.transform(test.withColumn("_y", col(label)))
        out.append(scored.select(*FOUR, "annual_spend", "churned", F.lit(task).alias("task"),
                                 F.col("prediction").cast("double")))
    return out[0].unionByName(out[1])


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _tree_job(spark, folder, "decision_tree")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _tree_job(spark, folder, "random_forest", trees=100)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _tree_job(spark, folder, "boosted_trees", iterations=100)


def boosted_trees_training_error(spark: SparkSession, folder: str) -> DataFrame:
    rows = linear.complete_rows(churn(spark, folder), FOUR + ["annual_spend", "churned"])
    split = prep.train_test_split(rows.select(*FOUR, "annual_spend", "churned"), 0.7, stratify="churned", seed=42)
    train = split.where(F.col("split") == "train").drop("split")
    errors = models.boosting_training_error(train, FOUR, "annual_spend", iterations=1000)
    return spark.createDataFrame([(i + 1, e) for i, e in enumerate(errors)], "iteration int, train_rmse double")


def knn_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Savings predicted from Age, Income and SpendingScore by the 5 nearest rows (a row is its
    own neighbour)."""
    rows = linear.complete_rows(segments(spark, folder), SEGMENT_COLUMNS)
    data = models.with_row_ids(rows.select(*SEGMENT_COLUMNS))
    pred = models.knn_predict(data, data, ["Age", "Income", "SpendingScore"], "Savings", k=5)
    return data.join(pred, "_rid").select(*SEGMENT_COLUMNS, "prediction")


def knn_predict_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`knn_predict`, searching only nearby blocks along the first principal direction."""
    rows = linear.complete_rows(segments(spark, folder), SEGMENT_COLUMNS)
    data = models.with_row_ids(rows.select(*SEGMENT_COLUMNS))
    pred = models.knn_predict_approx(data, data, ["Age", "Income", "SpendingScore"], "Savings", k=5)
    return data.join(pred, "_rid").select(*SEGMENT_COLUMNS, "prediction")


def kmeans(spark: SparkSession, folder: str) -> DataFrame:
    out, _ = models.kmeans(imputed_segments(spark, folder), SEGMENT_COLUMNS, k=4, seed=42)
    return out.select(*SEGMENT_COLUMNS, "cluster")
