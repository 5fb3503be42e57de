"""Cleaning and preparation: contract-level checks on the sample tables and hand-made cases."""

import pytest
from pyspark.sql import functions as F

from mercato.operators import prepare as prep
from mercato.plans import model_jobs


def test_coerce_types_on_churn(spark, sf01):
    df = model_jobs.coerce_types(spark, sf01)
    types = dict(df.dtypes)
    assert types["customer_since"] == "date" and types["support_tickets"] == "bigint"
    assert types["preferred_channel"] == "string" and types["orders_last_year"] == "int"
    raw = model_jobs.churn(spark, sf01)
    assert df.count() == raw.count()
    assert df.where(F.col("preferred_channel") == "APP ").count() == raw.where(F.col("preferred_channel") == "APP ").count()


def test_select_features_rules(spark):
    df = spark.createDataFrame([(1, 2.0, "a", 0)], "a int, b double, c string, y int")
    assert prep.select_features(df, "classification").columns == ["a", "b", "c", "y"]
    assert prep.select_features(df, "clustering").columns == ["a", "b", "c", "y"]
    with pytest.raises(ValueError):
        prep.select_features(df, "regression", ["a", "y"], "y")
    with pytest.raises(ValueError):
        prep.select_features(df, "regression", ["zzz"], "y")
    with pytest.raises(ValueError):
        prep.select_features(df, "regression", ["a"], None)


def _shares(df, key, label):
    rows = df.groupBy(label, key).count().collect()
    totals = {}
    for r in rows:
        totals[r[label]] = totals.get(r[label], 0) + r["count"]
    return {(r[label], r[key]): (r["count"], totals[r[label]]) for r in rows}


def test_split_is_stratified_and_layout_free(spark, sf01):
    df = model_jobs.churn(spark, sf01)
    a = prep.train_test_split(df, 0.7, "churned", 42)
    b = prep.train_test_split(df.repartition(7), 0.7, "churned", 42)
    for (label, side), (n, tot) in _shares(a, "split", "churned").items():
        if side == "train":
            assert abs(n - 0.7 * tot) <= max(0.01 * tot, 2)
    key = [F.col(c) for c in df.columns]
    assert sorted(map(tuple, a.groupBy(*key, "split").count().collect()), key=str) == \
        sorted(map(tuple, b.groupBy(*key, "split").count().collect()), key=str)
    # identical rows land on the same side
    assert a.groupBy(*key).agg(F.count_distinct("split").alias("s")).where("s > 1").count() == 0


def test_folds_are_balanced(spark, sf01):
    folds = model_jobs.assign_folds(spark, sf01)
    for (label, fold), (n, tot) in _shares(folds, "fold", "churned").items():
        assert 1 <= fold <= 10
        assert abs(n - 0.1 * tot) <= max(0.01 * tot, 2)


def test_impute_uses_training_rows_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    held = spark.createDataFrame([(100.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in prep.impute(train, held, ["x"]).collect()] == [100.0, 2.0, 2.0]


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    assert [r[0] for r in prep.impute_categories(df, df, ["c"]).collect()] == ["b", "a", "a"]


def test_expand_dates(spark):
    df = spark.createDataFrame([(" 2024-02-29 ", 1), ("NA", 2), ("2024-13-01", 3)], "d string, v int")
    rows = [tuple(r) for r in prep.expand_dates(df, ["d"]).collect()]
    assert rows == [(1, 29, 2, 2024), (2, None, None, None), (3, None, None, None)]


def test_encoders(spark):
    train = spark.createDataFrame([("yes", "web"), ("no", "app"), (None, "Web")], "n string, ch string")
    other = spark.createDataFrame([("no", "store"), ("yes", None)], "n string, ch string")
    rows = [tuple(r) for r in prep.encode_categories(train, other, {"n": "n_code"}, {"ch": "ch"}).collect()]
    assert rows == [("no", "store", 0, ["Web", "app", "web"], [0, 0, 0]),
                    ("yes", None, 1, ["Web", "app", "web"], [0, 0, 0])]
    lab = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), (None, 1)], "lvl string, y int")
    codes = {r["lvl"]: r["code"] for r in prep.target_encode(lab, lab, "lvl", "y", "code", 10.0).collect()}
    prior = 3 / 4
    assert abs(codes["a"] - (2 * 0.5 + 10 * prior) / 12) < 1e-12
    assert abs(codes[None] - prior) < 1e-12
    enc, levels = prep.encode_labels(lab, "lvl")
    assert levels == ["a", "b"] and enc.count() == 3
    back = enc.select(prep.decode_labels(F.col("label_index"), levels).alias("x"), "lvl").collect()
    assert all(r["x"] == r["lvl"] for r in back)


def test_remove_outliers_on_segments(spark, sf01):
    df = model_jobs.imputed_segments(spark, sf01)
    kept = model_jobs.remove_outliers(spark, sf01)
    n, k = df.count(), kept.count()
    assert 0.04 * n <= n - k <= 0.06 * n
    big = df.where("Income > 300000").count()
    assert kept.where("Income > 300000").count() <= 0.1 * big


def test_texts_that_look_unlike_numbers_are_not_cast(spark):
    """A failed cast is slow, so types are decided after a look at the text; every text that can be cast must pass it."""
    texts = ["1", " 7", "\t7", "7\t", "+5", "1d", "1.5f", "2e-5", "0x1p-3", "-inf", "+Infinity", "NaN", "1.e+5", ".5", "5.", "-.5e-3D", "2020-01-02", "no", "D23", "infinite", "1e", "--1"]
    t = F.col("t")
    cast = spark.createDataFrame([(x,) for x in texts], "t string").select(
        "t", t.try_cast("bigint").isNotNull().alias("whole"), t.try_cast("double").isNotNull().alias("number"),
        t.rlike(prep._MAYBE_WHOLE_RE).alias("maybe_whole"), t.rlike(prep._MAYBE_NUMBER_RE).alias("maybe_number")).collect()
    assert all(r["maybe_whole"] >= r["whole"] and r["maybe_number"] >= r["number"] for r in cast)
    assert not any(r["maybe_whole"] or r["maybe_number"] for r in cast if r["t"] in ("2020-01-02", "no", "D23"))
