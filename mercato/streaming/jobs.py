"""Structured Streaming jobs over landing files, with checkpointed, restartable sinks.

* :func:`monthly_orders_stream` - orders per month of order date, kept current as order rows land,
  however late. State is one row per month; each micro-batch upserts the months it touched.
* :func:`product_ratings_stream` - per-product review count and rating average, merged by product
  into one table as reviews land.
* :func:`delivery_days_stream` - delivered shipments matched to orders (a stream-static join),
  appended exactly once to a Parquet table.

The monthly table is written merge-on-read, as it gets a few rows a batch: micro-batch ``b`` writes the new values of the keys it
touched to ``<table>/batch_id=b`` (overwriting that folder if the batch is replayed after a
failure, so a replay never duplicates), and :func:`read_upserts` returns the latest value per key.
The ratings table has a row per product in buckets of products, and a batch rewrites those it touches.
Checkpoints live under the session's shared checkpoint folder, so a stopped job resumes exactly
where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.columns import ratio_half_up
from mercato.operators.shop import is_status
from mercato.sources.shop import SHOP_SCHEMAS


#: Buckets of a merged table; a batch rewrites those that hold one of its keys.
MERGE_BUCKETS = 64


def landing_stream(spark: SparkSession, table: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a shop table's landing files (a folder or a glob) as a stream with its declared schema.

    Files are taken oldest first; ``files_per_batch`` caps how many one micro-batch reads."""
    reader = spark.readStream.schema(SHOP_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _upsert_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
    return write


def _merge_writer(table_path: str, checkpoint: str, key: str):
    """Replace the rows of a batch's keys in the table, bucket by bucket; other buckets stay untouched.

    The new buckets are first written whole beside the checkpoint. If a batch is replayed after its
    buckets were written there, these are put in place again, as the table may hold only some of them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{checkpoint.rstrip('/')}/merged/{batch_id}"
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{staged}/_SUCCESS")
        if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
            new = batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(MERGE_BUCKETS)).cast("int")).persist()
            touched = [row[0] for row in new.select("bucket").distinct().collect()]
            try:
                old = spark.read.schema(new.schema).parquet(table_path).where(F.col("bucket").isin(touched))
                merged = old.join(new.select(key), key, "left_anti").unionByName(new)
            except AnalysisException:  # the first batch
                merged = new
            merged.write.mode("overwrite").parquet(staged)
            new.unpersist()
        (spark.read.parquet(staged).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table_path))
    return write


def read_upserts(spark: SparkSession, table_path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current table: for every key, the row written by the latest micro-batch (an empty
    table of ``schema`` when no batch has written anything yet)."""
    try:
        log = spark.read.parquet(table_path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch_id int").drop("batch_id")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _start(df: DataFrame, mode: str, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.format("parquet").start(sink["path"])


# --------------------------------------------------------------------------------------------
# orders per month
# --------------------------------------------------------------------------------------------

MONTHLY_KEYS = ["order_year", "order_month"]


def monthly_orders_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the monthly order counts job (``total_orders``, ``guest_orders`` per month).

    State is one row per month, so it is kept for good and a row counts however late it lands."""
    orders = landing_stream(spark, "shop_orders", source, files_per_batch)
    month = F.date_trunc("month", F.col("order_date").cast("timestamp")).alias("month_start")
    counts = (orders.select(month, "customer_id")
              .groupBy("month_start")
              .agg(F.count("*").alias("total_orders"),
                   F.count_if(F.col("customer_id").isNull()).alias("guest_orders")))
    out = counts.select(F.year("month_start").alias("order_year"), F.month("month_start").alias("order_month"),
                        "total_orders", "guest_orders")
    return _start(out, "update", checkpoint, once, foreach_batch=_upsert_writer(table_path))


def read_monthly_orders(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "order_year int, order_month int, total_orders bigint, guest_orders bigint"
    return read_upserts(spark, table_path, MONTHLY_KEYS, schema).select(
        *MONTHLY_KEYS, "total_orders", "guest_orders").orderBy(*MONTHLY_KEYS)


# --------------------------------------------------------------------------------------------
# product ratings
# --------------------------------------------------------------------------------------------


def product_ratings_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the per-product rating job: all review rows, non-null ratings and their sum, per
    product (state is one row per product, bounded by the catalogue)."""
    reviews = landing_stream(spark, "reviews", source, files_per_batch)
    per_product = (reviews.groupBy("product_id")
                   .agg(F.count("*").alias("review_rows"), F.count("rating").alias("total_reviews"),
                        F.sum("rating").alias("rating_sum")))
    return _start(per_product, "update", checkpoint, once, foreach_batch=_merge_writer(table_path, checkpoint, "product_id"))


def read_product_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "product_id bigint, review_rows bigint, total_reviews bigint, rating_sum bigint"
    try:
        cur = spark.read.schema(schema).parquet(table_path)
    except AnalysisException:  # no batch has written anything yet
        cur = spark.createDataFrame([], schema)
    return cur.select("product_id", "review_rows", "total_reviews",
                      F.when(F.col("total_reviews") > 0, ratio_half_up(F.col("rating_sum"), F.col("total_reviews")))
                      .alias("average_rating")).orderBy("product_id")


# --------------------------------------------------------------------------------------------
# delivery days
# --------------------------------------------------------------------------------------------


def delivery_days_stream(spark: SparkSession, source: str, orders: DataFrame, table_path: str, checkpoint: str,
                         status: str = "delivered", files_per_batch: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Start the delivered-shipment job: each landing shipment is matched to its order (the order
    table is static) and delivered ones are appended to a Parquet table exactly once."""
    ships = landing_stream(spark, "shipping", source, files_per_batch)
    matched = (ships.where(is_status(status)).select("order_id", "shipping_date")
               .join(orders.select(F.col("id").alias("order_id"), "order_date"), "order_id")
               .select("order_id", F.datediff(F.to_date("shipping_date"), F.to_date("order_date"))
                       .cast("int").alias("delivery_days")))
    return _start(matched, "append", checkpoint, once, path=table_path)


# Reference SQL for the final tables, over the same tables read as a batch.

STREAMING_MONTHLY_ORDERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       COUNT(*) AS total_orders, COUNT(*) FILTER (WHERE customer_id IS NULL) AS guest_orders
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAMING_PRODUCT_RATINGS_SQL = """
SELECT product_id, COUNT(*) AS review_rows, COUNT(rating) AS total_reviews,
       CASE WHEN COUNT(rating) = 0 THEN NULL
            ELSE sign(SUM(rating)) * CAST((2 * 100 * abs(SUM(rating)) + COUNT(rating)) // (2 * COUNT(rating))
                 AS DOUBLE) / 100 END AS average_rating
FROM reviews GROUP BY product_id ORDER BY product_id
"""
