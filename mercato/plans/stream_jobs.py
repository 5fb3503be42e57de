"""Streaming jobs run to completion over the landing files in ``folder``: each takes ``(spark, folder)``.

The landing files of a table are ``<folder>/<table>*.parquet``. Each run gets fresh sink and
checkpoint folders (under the warehouse and the shared checkpoint folder), processes everything
available, and returns the sink table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import checkpoint_dir, fresh_subdir, warehouse_dir
from mercato.sources.shop import read_table
from mercato.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = fresh_subdir("", name).strip("/")
    return f"{warehouse_dir(spark)}/streams/{run}", f"{checkpoint_dir(spark)}/streams/{run}"


def landing(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}*.parquet"


def streaming_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    table, ck = _paths(spark, "monthly_orders")
    jobs.monthly_orders_stream(spark, landing(folder, "shop_orders"), table, ck).awaitTermination()
    return jobs.read_monthly_orders(spark, table)


def streaming_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    table, ck = _paths(spark, "product_ratings")
    jobs.product_ratings_stream(spark, landing(folder, "reviews"), table, ck).awaitTermination()
    return jobs.read_product_ratings(spark, table)


def streaming_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    table, ck = _paths(spark, "delivery_days")
    orders = read_table(spark, folder, "shop_orders")
    jobs.delivery_days_stream(spark, landing(folder, "shipping"), orders, table, ck).awaitTermination()
    return spark.read.parquet(table)
