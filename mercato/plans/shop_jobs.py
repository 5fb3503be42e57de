"""Shop jobs: each takes ``(spark, folder)``, reads the declared shop tables from ``folder`` and
returns the operator's result. The warehouse jobs also publish tables under the session's
warehouse folder (``spark.sql.warehouse.dir``) unless a target folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import references, shop
from mercato.session import warehouse_dir
from mercato.sources.shop import SHOP_TABLES, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return shop.total_revenue(_t(spark, folder, "order_details"))


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return shop.best_sellers(_t(spark, folder, "order_details"), _t(spark, folder, "products"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop.top_customers(_t(spark, folder, "shop_orders"))


def low_stock_alert(spark: SparkSession, folder: str) -> DataFrame:
    return shop.low_stock(_t(spark, folder, "products"))


def monthly_discount_share(spark: SparkSession, folder: str) -> DataFrame:
    return shop.monthly_discount_share(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_details"),
                                       _t(spark, folder, "products"), _t(spark, folder, "discounts"))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return shop.product_ratings(_t(spark, folder, "products"), _t(spark, folder, "reviews"))


def product_ratings_integer_average(spark: SparkSession, folder: str) -> DataFrame:
    return shop.product_ratings(_t(spark, folder, "products"), _t(spark, folder, "reviews"),
                                integer_average=True)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return shop.cohort_retention(_t(spark, folder, "shop_orders"))


def wishlist_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return shop.wishlist_affinity(_t(spark, folder, "wishlists"), _t(spark, folder, "shop_orders"),
                                  _t(spark, folder, "order_details"), _t(spark, folder, "products"))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return shop.product_pairs(_t(spark, folder, "order_details"))


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return shop.delivery_days(_t(spark, folder, "shop_orders"), _t(spark, folder, "shipping"))


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return shop.product_scorecard(_t(spark, folder, "products"), _t(spark, folder, "order_details"),
                                  _t(spark, folder, "reviews"), _t(spark, folder, "wishlists"))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return shop.monthly_kpis(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_details"))


def delivery_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return shop.delivery_time_summary(_t(spark, folder, "shop_orders"), _t(spark, folder, "shipping"))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return shop.repeat_purchase_gaps(_t(spark, folder, "shop_orders"))


def discount_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return shop.discount_uplift(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_details"),
                                _t(spark, folder, "products"), _t(spark, folder, "discounts"))


def shop_references_check(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count, per reference between shop tables, the rows that refer to nothing, and set them aside.

    The dashboard's joins drop such rows without a word. They are written whole, with the reference
    that failed, to ``target`` (by default the warehouse folder's ``quarantine`` subfolder), a table
    for each shop table; a row that fails twice is there twice. The shop tables stay as they are.
    """
    target = (target or f"{warehouse_dir(spark)}/quarantine").rstrip("/")
    found, aside = [], set()
    for ref in references.SHOP_REFERENCES:
        child = _t(spark, folder, ref.child)
        counts = references.reference_counts(child, ref.column, _t(spark, folder, ref.parent)).persist()
        n = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        found.append((*ref, *counts.agg(n(F.lit(True)), n(F.col("value").isNull()), n(~F.col("resolves"))).first()))
        lost = references.dangling_rows(child, ref.column, counts).withColumns({"failed_column": F.lit(ref.column), "parent_table": F.lit(ref.parent)})
        lost.write.mode("append" if ref.child in aside else "overwrite").parquet(f"{target}/{ref.child}")
        aside.add(ref.child)
        counts.unpersist()
    return spark.createDataFrame(found, "child_table string, child_column string, parent_table string, n_rows bigint, n_null bigint, n_dangling bigint")


# The ten dashboard queries, by the table name they are published under.
DASHBOARD_QUERIES = {
    "total_revenue": total_revenue,
    "best_sellers": best_sellers,
    "top_customers": top_customers,
    "low_stock_alert": low_stock_alert,
    "monthly_discount_share": monthly_discount_share,
    "product_ratings": product_ratings,
    "cohort_retention": cohort_retention,
    "wishlist_affinity": wishlist_affinity,
    "product_pairs": product_pairs,
    "delivery_days": delivery_days,
}

_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType())])


def shop_tables_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read the seven shop tables with their declared schemas and publish them as Parquet tables.

    A file whose columns or types differ from the declaration fails the job before anything is
    written. Each table replaces its previous copy under ``target`` (default: the warehouse
    folder's ``shop`` subfolder). Returns one row per table with the rows written, counted from
    the written copy.
    """
    target = (target or f"{warehouse_dir(spark)}/shop").rstrip("/")
    frames = {name: read_table(spark, folder, name) for name in SHOP_TABLES}  # validates all first
    rows = []
    for name, df in frames.items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, _COUNTS_SCHEMA)


def dashboard_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the ten shop queries and publish each result as a Parquet table for the dashboard.

    Returns one row per published table with its row count, counted from the written copy.
    """
    target = (target or f"{warehouse_dir(spark)}/dashboard").rstrip("/")
    rows = []
    for name, job in DASHBOARD_QUERIES.items():
        path = f"{target}/{name}"
        job(spark, folder).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, _COUNTS_SCHEMA)
