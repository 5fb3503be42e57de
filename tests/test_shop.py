"""Shop queries against their reference SQL (DuckDB) and hand-made edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import references
from mercato.plans import shop_jobs
from mercato.sources.shop import SHOP_SCHEMAS
from tests.helpers import assert_matches_sql

ORDERED = {"best_sellers", "top_customers", "low_stock_alert", "monthly_discount_share",
           "product_ratings", "product_ratings_integer_average", "cohort_retention",
           "wishlist_affinity", "product_pairs", "monthly_kpis", "delivery_time_summary"}


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.mark.parametrize("name,sql", [
    
    ("shop_references_check", references.SHOP_REFERENCES_SQL)])
def test_newer_shop_queries_match_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(shop_jobs, name)(spark, sf01), sf01, sql)


def test_dangling_rows_are_set_aside_whole(spark, sf01, scratch_dir):
    found = {(r.child_table, r.child_column): r.n_dangling for r in shop_jobs.shop_references_check(spark, sf01, scratch_dir).collect()}
    for (child, column), n in found.items():
        aside = spark.read.parquet(f"{scratch_dir}/{child}")
        assert aside.columns == [*spark.read.parquet(f"{sf01}/{child}.parquet").select(*[f.name for f in SHOP_SCHEMAS[child].fields]).columns, "failed_column", "parent_table"]
        assert aside.where(F.col("failed_column") == column).count() == n
    assert found["order_details", "product_id"] > 0
