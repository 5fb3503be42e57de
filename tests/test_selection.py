import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import linear, pipeline
from mercato.operators.prepare import coercion_exprs
from mercato.plans import selection_jobs


@pytest.fixture
def rows(spark):
    return spark.range(400).select(
        (F.col("id") % 2 + 1).cast("int").alias("fold"), (F.col("id") % 17 + 2000.0).alias("a"),
        F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("b"),
        (3 * (F.col("id") % 17) + F.when(F.col("id") % 3 == 0, 5).otherwise(0)).cast("double").alias("y"))


def test_one_pass_statistics_equal_centred_ones(spark, rows):
    data = rows.select("a", F.col("fold").cast("double").alias("c"), "y")
    for mine, plain in zip(linear.wide_stats(data, ["a", "c"], "y"), linear.centred_stats(data, ["a", "c"], "y")):
        np.testing.assert_allclose(mine, plain, rtol=1e-9, atol=1e-6)


def test_cross_validation_ranks_the_true_model_first(spark, rows):
    board = pipeline.cross_validate(rows, ["a", "b"], "y", "regression", 2, ["baseline", "linear"], outliers=False).collect()
    assert [r["model"] for r in board] == ["linear", "baseline"]
    assert board[0]["r2"] > 0.999999 and board[1]["r2"] <= 0


def test_nearest_neighbours_take_part_in_cross_validation(spark, rows):
    board = pipeline.cross_validate(rows, ["a", "b"], "y", "regression", 2, ["baseline", "knn"], outliers=False).collect()
    assert [r["model"] for r in board] == ["knn", "baseline"] and board[0]["r2"] > 0.9


@pytest.fixture
def tiers(spark):
    """A made-up upload with a label of three texts that two of its columns tell."""
    return spark.range(900).select(
        ((F.col("id") * 37) % 100).cast("double").alias("spend"), F.when(F.col("id") % 50 != 0, ((F.col("id") * 11) % 7).cast("string")).alias("visits"),
        F.concat(F.lit("D"), (F.col("id") * 13 % 60).cast("string")).alias("district"), F.lit("unused").alias("note"),
        F.when((F.col("id") * 37) % 100 < 30, "low").when((F.col("id") * 37) % 100 < 60, "it's mid").when(F.col("id") % 90 != 1, "high").alias("tier"))


def test_a_text_label_of_three_classes(spark, tiers, scratch_dir):
    board = selection_jobs.select_model(tiers, "classification", "tier", ["spend", "visits", "district"], outliers=False, folds=2, base=scratch_dir).collect()
    assert {r["model"] for r in board} == set(pipeline.CLASSIFICATION_FAMILIES)
    scores = {r["model"]: r["accuracy"] for r in board}
    assert [r["accuracy"] for r in board] == sorted(scores.values(), reverse=True) and board[0]["accuracy"] >= scores["baseline"] + 0.1
    assert all(0 <= r[m] <= 1 for r in board for m in ("accuracy", "auc", "recall", "precision", "f1")) and all(-1 <= r[m] <= 1 for r in board for m in ("kappa", "mcc"))
    unseen = tiers.withColumn("district", F.when(F.col("spend") < 50, "never seen").otherwise(F.col("district")))
    scored = pipeline.load_model(spark, f"{scratch_dir}/model").score(unseen)
    assert scored.columns == [*tiers.columns, "prediction"] and scored.count() == 900
    assert {r[0] for r in scored.select("prediction").distinct().collect()} == {"low", "it's mid", "high"}
    assert scored.where(F.col("prediction") == F.col("tier")).count() > 0.9 * tiers.where("tier IS NOT NULL").count()
    exported = spark.read.csv(f"{scratch_dir}/cleaned_dataset.csv", header=True)
    assert exported.columns[-1] == "tier" and exported.count() == tiers.where("tier IS NOT NULL").count()


def test_a_column_of_a_hundred_thousand_levels(spark, scratch_dir):
    """Codes are looked up in a table, so they are fitted, saved, loaded and applied whatever their number."""
    rows = spark.range(200_000).select(F.concat(F.lit("level "), (F.col("id") % 100_000).cast("string")).alias("code"), (F.col("id") % 100_000 % 2).cast("double").alias("y"))
    prep, cols, _ = pipeline.fit_preparation(rows, ["code"], "y", "regression", coercion=coercion_exprs(rows))
    prep.write().save(scratch_dir + "/preparation")
    again = type(prep).load(scratch_dir + "/preparation")
    asked = spark.createDataFrame([("level 7",), ("level 8",), ("never seen",)], "code string")
    codes = {r["code"]: r[cols[0]] for r in again.transform(asked).collect()}
    assert codes == pytest.approx({"level 7": (2 + 10 * 0.5) / 12, "level 8": (0 + 10 * 0.5) / 12, "never seen": 0.5})
    assert again.transform(rows).count() == 200_000


def test_a_saved_model_of_another_folder_is_not_used(spark, monkeypatch, scratch_dir, sf001, sf01):
    """Scoring a folder takes the model selected for it, and selects one if the saved model is another folder's."""
    selected = []

    def select(spark, folder):
        selected.append(folder)
        data = selection_jobs.modelling_data(spark, folder, "classification")
        pipeline.fit_and_save(data["train"], data["features"], data["target"], "classification", "baseline", f"{scratch_dir}/model", coercion=data["coercion"], source=folder)

    monkeypatch.setattr(selection_jobs, "model_path", lambda spark, task: f"{scratch_dir}/model")
    monkeypatch.setattr(selection_jobs, "classification_model_selection", select)
    for folder in (sf001, sf001, sf01, sf01):
        scored = selection_jobs.score_with_saved_model(spark, folder)
        assert scored.count() == spark.read.parquet(f"{folder}/shopper_churn.parquet").count() and scored.where("prediction IS NULL").isEmpty()
    assert selected == [sf001, sf01]


def test_a_refit_keeps_its_prepared_rows_on_all_cores(spark, monkeypatch, scratch_dir):
    """Fits pass over the rows many times: they are prepared once, and not left in the one piece that they came in."""
    seen = []

    def fit(family, task, train, cols, seed):
        seen.append((train.rdd.getNumPartitions(), train.storageLevel.useMemory))
        return pipeline._sql_model("1D AS prediction")

    monkeypatch.setattr(pipeline, "fit_family", fit)
    rows = spark.range(0, 50_000, 1, 1).select((F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("y"))
    pipeline.fit_and_save(rows, ["a"], "y", "regression", "baseline", scratch_dir + "/m", outliers=False)
    assert seen == [(3, True)]


def test_folds_that_run_side_by_side_share_the_cores(spark, monkeypatch):
    """A fit passes over its rows hundreds of times, so ten folds at once must not have a task per core each."""
    seen, fit = [], pipeline.fit_family

    def watch(family, task, train, cols, seed):
        seen.append(train.rdd.getNumPartitions())
        return fit(family, task, train, cols, seed)

    monkeypatch.setattr(pipeline, "fit_family", watch)
    rows = spark.range(0, 90_000, 1, 4).select((F.col("id") % 10 + 1).cast("int").alias("fold"), (F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 17).cast("double").alias("y"))
    pipeline.cross_validate(rows, ["a"], "y", "regression", 10, ["baseline"], outliers=False)
    assert seen == [1] * 10
