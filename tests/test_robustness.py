"""Late rows, frequent rows, unseen values and other zones: nothing is lost or shifted."""

import datetime as dt

from mercato.operators import pipeline, prepare, profiling
from mercato.streaming import jobs


def test_an_order_far_in_the_future_loses_no_late_order(spark, scratch_dir):
    source, table = f"{scratch_dir}/landing/shop_orders", f"{scratch_dir}/table"
    for k, day in enumerate(["2024-03-01", "2031-05-01", "2024-02-01", "2024-02-02"]):
        row = [(k, 1, dt.datetime.fromisoformat(day), dt.datetime(2024, 3, 1 + k))]
        spark.createDataFrame(row, "id bigint, customer_id bigint, order_date timestamp_ntz, ingested_at timestamp_ntz").coalesce(1).write.mode("append").parquet(source)
    jobs.monthly_orders_stream(spark, source, table, f"{scratch_dir}/progress", files_per_batch=1).awaitTermination()
    assert [tuple(r)[:3] for r in jobs.read_monthly_orders(spark, table).collect()] == [(2024, 2, 2), (2024, 3, 1), (2031, 5, 1)]


def test_words_are_split_before_they_are_lower_cased(spark):
    texts = spark.createDataFrame([("\u0130zmir",)], "t string")
    assert [r["word"] for r in profiling.text_word_frequencies(texts, "t").collect()] == ["i\u0307zmir"]


def test_time_histogram_ignores_the_session_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 3, 11, 2, 30),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        bins = profiling.datetime_histograms(rows, bins=2).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (bins[0]["lower"], bins[-1]["upper"]) == (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 30))


def test_prepared_names_differ_without_case_and_new_rows_are_scored(spark):
    train = spark.createDataFrame([("web", "1", 1.0), ("Web", "2", 0.0), ("app", "3", 1.0)] * 3, "channel string, tickets string, label double")
    coercion = prepare.coercion_exprs(train)
    model, _, names = pipeline.fit_preparation(train, ["channel", "tickets"], "label", "classification", coercion=coercion)
    assert len({name.lower() for name in names.values()}) == len(names) == 4
    new = spark.createDataFrame([("phone", "many", 0.0), (None, None, 1.0)], train.schema)
    assert model.transform(new).select("features").count() == len(model.transform(new).select("features").collect()) == 2
