"""Profiling reports against reference SQL (DuckDB) and known answers."""

import math

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import plain_double_text
from mercato.operators import profiling as prof
from mercato.plans import profile_jobs
from tests.helpers import assert_matches_sql

CASES = [
    ("numeric_summary", prof.NUMERIC_SUMMARY_SQL, True),
    ("extreme_values", prof.EXTREME_VALUES_SQL, False),
    ("histograms", prof.HISTOGRAMS_SQL, True),
    ("spearman_correlations", prof.SPEARMAN_CORRELATIONS_SQL, False),
    ("null_correlations", prof.NULL_CORRELATIONS_SQL, False),
    ("duplicate_rows", prof.DUPLICATE_ROWS_SQL, True),
    ("table_overview", prof.TABLE_OVERVIEW_SQL, False),
    ("missing_patterns", prof.MISSING_PATTERNS_SQL, False),
    ("datetime_summary", prof.DATETIME_SUMMARY_SQL, False),
    ("sample_rows", prof.SAMPLE_ROWS_SQL, False),
    ("text_summary", prof.TEXT_SUMMARY_SQL, False),
    ("cramers_v", prof.CRAMERS_V_SQL, False),
    ("interactions", prof.INTERACTIONS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql, ordered):
    assert_matches_sql(getattr(profile_jobs, name)(spark, sf01), sf01, sql, ordered=ordered, digits=8)


def test_sample_moments_known_answer(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0), (10.0, 7.0)], "x double, c double")
    rows = {r["column"]: r for r in prof.numeric_summary(df).collect()}
    assert math.isclose(rows["x"]["skewness"], 1.697056, rel_tol=1e-6)
    assert math.isclose(rows["x"]["kurtosis"], 3.152, rel_tol=1e-6)
    assert rows["x"]["p50"] == 3.0 and rows["c"]["skewness"] is None
    corr = prof.spearman_correlations(df).first()
    assert corr["correlation"] is None and corr["n_rows"] == 5


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    r = prof.numeric_summary(df).first()
    assert r["p50"] == 2.5 and r["n"] == 4


def test_plain_double_text(spark):
    vals = [1e7, 0.0001, 123.45, -2.5e-5, 1.0, 1.2345678e10, -0.0 + 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]
    assert got == ["10000000.0", "0.0001", "123.45", "-0.000025", "1.0", "12345678000.0", "0.0"]


def test_value_frequencies_ties_and_share(spark):
    df = spark.createDataFrame([("b", 1.5), ("a", 1.5), ("a", None), (None, float("nan"))], "s string, x double")
    rows = [tuple(r) for r in prof.value_frequencies(df, n=1).collect()]
    assert rows == [("s", 1, "a", 2, 0.5), ("x", 1, "1.5", 2, 0.5)]


def test_column_kinds_reads_text(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "yes", "3", "a", 1), ("NA", "No ", "4", "b", 2), ("", "yes", " ", "c", 3)],
        "d string, b string, n string, t string, i int")
    kinds = {r["column"]: r["kind"] for r in prof.column_kinds(df).collect()}
    assert kinds == {"d": "datetime", "b": "boolean", "n": "categorical", "t": "categorical", "i": "categorical"}


def test_word_frequencies_unicode(spark):
    # made-up review texts for the test
    df = spark.createDataFrame([("Très bien! GOOD good",), ("très-tres 😀good",), (None,)], "t string")
    rows = [tuple(r) for r in prof.text_word_frequencies(df, "t", n=3).collect()]
    assert rows == [(1, "good", 3), (2, "très", 2), (3, "bien", 1)]


def test_datetime_histogram_integer_bins(spark):
    import datetime as dt
    ts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 3), dt.datetime(2024, 1, 1, 0, 0, 0, 10)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    rows = [(r["bin"], r["count"]) for r in prof.datetime_histograms(df, bins=4).collect()]
    assert rows == [(1, 1), (2, 1), (3, 0), (4, 1)]


def test_distinct_counts_exact_when_small(spark, sf01):
    got = {r["column"]: r["approx_distinct"] for r in profile_jobs.distinct_counts_approx(spark, sf01).collect()}
    df = spark.read.parquet(sf01 + "/reviews.parquet")
    for c in ["rating", "product_id", "customer_id"]:
        exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
        if exact <= 1000:
            assert got[c] == exact
        else:
            assert abs(got[c] - exact) <= 0.05 * exact


def test_character_frequencies_count_code_points(spark):
    df = spark.createDataFrame([("aab\n",), ("b\U0001f600a",), ("",), (None,)], "t string")
    assert [tuple(r) for r in prof.text_character_frequencies(df, "t", 3).collect()] == [(1, "a", 3), (2, "b", 2), (3, "\n", 1)]


def test_number_that_follows_a_category_correlates_and_alerts(spark):
    df = spark.createDataFrame([("x" if i % 2 else "y", float(i % 2 * 100 + i / 100), i % 4 // 2 * 1.0 + i // 4) for i in range(80)]
                               + [(None, float("inf"), float("nan")), ("x", None, 1.0)], "side string, level double, other double")
    found = {r["column_a"]: r["cramers_v"] for r in prof.mixed_correlations(df, ["level", "other"], ["side"]).collect()}
    assert math.isclose(found["level"], 1.0) and found["other"] < 0.3
    assert ("level", "high_correlation") in {(r["column"], r["alert"]) for r in prof.quality_alerts(df).collect()}


def test_report_has_samples_texts_and_mixed_correlations(spark, sf01, scratch_dir):
    rows = {r["section"]: r["row_count"] for r in profile_jobs.profile_report(spark, sf01, scratch_dir).collect()}
    for section in ("sample_rows", "text_summary", "text_word_frequencies", "text_character_frequencies", "mixed_correlations"):
        assert rows[section] > 0


def test_time_histogram_keeps_stored_times_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t UNION ALL SELECT TIMESTAMP_NTZ'2024-03-10 04:30:00'")
        bins = prof.datetime_histograms(df, bins=2).select("lower", "upper", "count").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(str(r["lower"]), str(r["upper"]), r["count"]) for r in bins] == [
        ("2024-03-10 02:30:00", "2024-03-10 03:30:00", 1), ("2024-03-10 03:30:00", "2024-03-10 04:30:00", 1)]
