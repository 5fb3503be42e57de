"""Streaming jobs: results equal the batch answer, across a stop and restart."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import ratio_half_up
from mercato.sources.shop import read_table
from mercato.streaming import jobs


def _landing_files(src: str, table: str, out: str, parts: int):
    """Split a table, in its stored (landing) order, into numbered landing files."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    if "ingested_at" in data.column_names:
        data = data.take(pc.sort_indices(data, [("ingested_at", "ascending")]))
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"{table}-{i:04d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _run_in_two_halves(spark, src, table, scratch, start, parts=6):
    staging = os.path.join(scratch, "all")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = _landing_files(src, table, staging, parts)
    for p in files[:3]:
        shutil.copy2(p, landing)
    start(landing).awaitTermination()          # first run sees half the files
    for p in files[3:]:
        shutil.copy2(p, landing)
    start(landing).awaitTermination()          # restart from the checkpoint: only new files


def test_monthly_orders_survive_restart(spark, sf01, scratch_dir):
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _run_in_two_halves(spark, sf01, "shop_orders", scratch_dir,
                       lambda src: jobs.monthly_orders_stream(spark, src, table, ck, files_per_batch=1))
    got = sorted(map(tuple, jobs.read_monthly_orders(spark, table).collect()))
    orders = read_table(spark, sf01, "shop_orders")
    want = sorted(map(tuple, orders.groupBy(F.year("order_date"), F.month("order_date"))
                      .agg(F.count("*"), F.count_if(F.col("customer_id").isNull())).collect()))
    assert got == want


def test_product_ratings_upsert(spark, sf01, scratch_dir):
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _run_in_two_halves(spark, sf01, "reviews", scratch_dir,
                       lambda src: jobs.product_ratings_stream(spark, src, table, ck, files_per_batch=2))
    got = sorted(map(tuple, jobs.read_product_ratings(spark, table).collect()))
    reviews = read_table(spark, sf01, "reviews")
    want = reviews.groupBy("product_id").agg(
        F.count("*").alias("rows"), F.count("rating").alias("n"), F.sum("rating").alias("s"))
    want = sorted(map(tuple, want.select("product_id", "rows", "n",
                                         F.when(F.col("n") > 0, ratio_half_up(F.col("s"), F.col("n")))).collect()))
    assert got == want


def test_merged_rows_replace_their_keys_only(spark, scratch_dir):
    """A replayed batch puts its own buckets in place again, also when the table had lost one."""
    table, schema = f"{scratch_dir}/table", "product_id bigint, review_rows bigint, total_reviews bigint, rating_sum bigint"
    write = jobs._merge_writer(table, f"{scratch_dir}/ck", "product_id")
    rows = lambda: {r[0]: r[1] for r in jobs.read_product_ratings(spark, table).collect()}
    assert rows() == {}
    write(spark.createDataFrame([(k, 1, 1, 5) for k in range(200)], schema), 0)
    second = spark.createDataFrame([(k, 2, 2, 9) for k in (3, 500)], schema)
    write(second, 1)
    expected = {**dict.fromkeys(range(200), 1), 3: 2, 500: 2}
    assert rows() == expected
    bucket = spark.read.parquet(table).where("product_id = 3").select("bucket").first()[0]
    shutil.rmtree(f"{table}/bucket={bucket}")  # as if the job had died while it replaced this bucket
    write(second, 1)
    assert rows() == expected and spark.read.parquet(table).count() == 201


@pytest.mark.parametrize("name,sql", [
    ("streaming_monthly_orders", jobs.STREAMING_MONTHLY_ORDERS_SQL),
    ("streaming_product_ratings", jobs.STREAMING_PRODUCT_RATINGS_SQL),
])
def test_stream_jobs_match_sql(spark, sf01, name, sql):
    from mercato.plans import stream_jobs
    from tests.helpers import assert_matches_sql
    assert_matches_sql(getattr(stream_jobs, name)(spark, sf01), sf01, sql)
