import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from mercato.operators import models, pipeline

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of three classes, told by a and b; c is of no use."""
    found = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(997)).cast("double").alias("a"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7)).cast("double").alias("b"),
                                     F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2)).cast("double").alias("c"), F.pmod(F.xxhash64("id", F.lit(3)), F.lit(10)).alias("noise"))
    label = F.when(F.col("noise") == 0, 0).when(F.col("a") < 300, 0).when(F.col("b") < 4, 1).otherwise(2).cast("double")
    return VectorAssembler(inputCols=COLS, outputCol="features").transform(found.withColumn("label", label)).drop("noise").repartition(3).persist()


@pytest.mark.parametrize("family", ["boosted_trees", "random_forest"])
def test_trees_of_three_classes_are_fitted_together_and_saved(spark, rows, scratch_dir, monkeypatch, family):
    monkeypatch.setattr(pipeline, "fit_family", None)  # which fits one class against the rest
    model = pipeline.fit_classes(family, rows, COLS, 3)
    model.pipeline.write().save(scratch_dir + "/model")
    scored = PipelineModel.load(scratch_dir + "/model").transform(rows).select("label", "prediction", "scores").collect()
    assert np.mean([r["label"] == r["prediction"] for r in scored]) > 0.9
    assert all(len(r["scores"]) == 3 and r["prediction"] == np.argmax(r["scores"]) for r in scored)


def test_neighbours_are_searched_once_for_all_classes(spark, monkeypatch, rows):
    searches, search = [], models.search_cells
    monkeypatch.setattr(models, "search_cells", lambda *a: searches.append(1) or search(*a))
    found = pipeline.fit_classes("knn", rows, COLS, 3).transform(rows).select("label", "prediction", "scores").collect()
    assert len(searches) == 1 and len(found) == 3000
    assert all(sum(r["scores"]) == pytest.approx(1) for r in found)
