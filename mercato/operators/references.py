"""Checks that a table's references resolve, and sets the rows aside whose don't.

Rows are counted per referenced id before the ids meet the parent table, so a best-selling product
or a bot's account is one row of the join. The few ids without a parent then pick out their rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    child: str
    column: str
    parent: str


SHOP_REFERENCES = (
    Reference("order_details", "order_id", "shop_orders"), Reference("order_details", "product_id", "products"),
    Reference("reviews", "product_id", "products"), Reference("wishlists", "product_id", "products"),
    Reference("discounts", "product_id", "products"), Reference("shipping", "order_id", "shop_orders"))

SHOP_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{r.child}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, COUNT(*) AS n_rows,
       COUNT(*) - COUNT({r.column}) AS n_null,
       COUNT(*) FILTER (WHERE {r.column} IS NOT NULL AND {r.column} NOT IN (SELECT id FROM {r.parent})) AS n_dangling
FROM {r.child}""" for r in SHOP_REFERENCES)


def reference_counts(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` per value of ``column``: ``value``, ``n`` and whether it ``resolves`` to an ``id`` of ``parent``.

    A null refers to nothing, so it resolves to null."""
    counts = child.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ids = parent.select(F.col("id").alias("value")).distinct().withColumn("known", F.lit(True))
    return counts.join(ids, "value", "left").select("value", "n", F.when(F.col("value").isNotNull(), F.coalesce("known", F.lit(False))).alias("resolves"))


def dangling_rows(child: DataFrame, column: str, counts: DataFrame) -> DataFrame:
    """The rows of ``child``, whole, whose ``column`` resolves to nothing by ``counts``."""
    lost = counts.where(~F.col("resolves")).select(F.col("value").alias("_lost"))
    return child.join(lost, child[column] == F.col("_lost"), "left_semi")
