"""Profiling jobs over the uploaded tables in ``folder``: each takes ``(spark, folder)``.

``shopper_churn`` stands for a mixed upload (text, numbers, dates as text), ``shopper_segments``
for a numeric one; reviews and orders supply the free-text and timestamp columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import profiling as prof
from mercato.session import warehouse_dir
from mercato.sources.shop import read_any, read_table

CATEGORICAL_CHURN_COLUMNS = ["preferred_channel", "home_district", "newsletter", "churned"]


def _churn(spark, folder):
    return read_any(spark, folder, "shopper_churn")


def _segments(spark, folder):
    return read_any(spark, folder, "shopper_segments")


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_kinds(_churn(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return prof.table_overview(_churn(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_summary(_churn(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.distinct_counts_approx(read_table(spark, folder, "reviews"))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.numeric_summary(_segments(spark, folder), exact=True)


def numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.numeric_summary(_segments(spark, folder), exact=False)


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return prof.value_frequencies(_churn(spark, folder))


def extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    return prof.extreme_values(_segments(spark, folder))


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    return prof.histograms(_segments(spark, folder))


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.text_summary(read_table(spark, folder, "reviews"), "review_text")


def text_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return prof.text_word_frequencies(read_table(spark, folder, "reviews"), "review_text")


def datetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.datetime_summary(read_table(spark, folder, "shop_orders"), ["order_date", "ingested_at"])


def datetime_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return prof.datetime_histograms(read_table(spark, folder, "shop_orders"), columns=["order_date", "ingested_at"])


def spearman_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return prof.spearman_correlations(_segments(spark, folder))


def cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    return prof.cramers_v(_churn(spark, folder), CATEGORICAL_CHURN_COLUMNS)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return prof.interactions(_segments(spark, folder))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return prof.missing_patterns(_churn(spark, folder))


def null_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_correlations(_segments(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.duplicate_rows(_segments(spark, folder))


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quality_alerts(_churn(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.sample_rows(read_table(spark, folder, "shop_orders"), "id")


def _per_column(function, df: DataFrame, columns: list[str]) -> DataFrame:
    """``function(df, column)`` for each column, under one another."""
    parts = [function(df, c).select(F.lit(c).alias("column"), "*") for c in columns]
    return reduce(DataFrame.unionByName, parts)


def profile(df: DataFrame, order_by: str | None = None, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole report for one table, as named tables.

    Samples are the first and last rows by ``order_by``, or else by the first column. Many sections
    read ``df`` and its per-column value ``counts``, so a caller that writes them all should persist both."""
    counts = prof.value_count_table(df, df.columns) if counts is None else counts
    nums = prof.numeric_columns(df)
    kinds = prof.column_kinds(df)
    summary = prof.column_summary(df, counts)
    overview = prof.table_overview(df)
    numeric = prof.numeric_summary(df, nums) if nums else None
    kind = {r["column"]: r["kind"] for r in kinds.collect()}
    cat = [c for c, k in kind.items() if k in ("categorical", "boolean")]
    texts = [c for c, t in df.dtypes if t == "string" and kind[c] in ("categorical", "text")]
    measures = [c for c in nums if c not in cat]
    sections = {
        "column_kinds": kinds, "table_overview": overview, "column_summary": summary,
        "value_frequencies": prof.value_frequencies(df, counts=counts),
        "missing_patterns": prof.missing_patterns(df), "null_correlations": prof.null_correlations(df),
        "duplicate_rows": prof.duplicate_rows(df),
        "quality_alerts": prof.quality_alerts(df, summary, numeric, kinds, overview, counts),
        "sample_rows": prof.sample_rows(df, order_by or df.columns[0]),
    }
    if texts:
        sections.update({"text_summary": _per_column(prof.text_summary, df, texts),
                         "text_word_frequencies": _per_column(prof.text_word_frequencies, df, texts),
                         "text_character_frequencies": _per_column(prof.text_character_frequencies, df, texts)})
    if cat and measures:
        sections["mixed_correlations"] = prof.mixed_correlations(df, measures, cat)
    if nums:
        sections.update({"numeric_summary": numeric, "extreme_values": prof.extreme_values(df, columns=nums),
                         "histograms": prof.histograms(df, columns=nums),
                         "spearman_correlations": prof.spearman_correlations(df, nums),
                         "interactions": prof.interactions(df, columns=nums)})
    if len(cat) >= 2:
        sections["cramers_v"] = prof.cramers_v(df, cat)
    if prof.timestamp_columns(df):
        sections["datetime_summary"] = prof.datetime_summary(df)
        sections["datetime_histograms"] = prof.datetime_histograms(df)
    return sections


def profile_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Profile the uploaded table and publish every section as a Parquet table under ``target``;
    returns one row per section with its row count."""
    target = (target or f"{warehouse_dir(spark)}/profile").rstrip("/")
    df, rows = _churn(spark, folder).persist(), []
    counts = prof.value_count_table(df, df.columns).persist()
    for name, frame in profile(df, counts=counts).items():
        path = f"{target}/{name}"
        frame.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    counts.unpersist()
    df.unpersist()
    return spark.createDataFrame(rows, "section string, row_count bigint")
