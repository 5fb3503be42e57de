"""The seven shop tables: declared schemas, checked reads and warehouse writes.

Every shop query reads its tables through :func:`read_table`, which compares the file's own schema
(read from the Parquet footers, no data scan) with the declaration and fails on any difference.
Values are never altered on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("id", _ID), T.StructField("name", T.StringType()),
        T.StructField("category_id", _ID), T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("list_price", _MONEY)]),
    "discounts": T.StructType([
        T.StructField("id", _ID), T.StructField("product_id", _ID), T.StructField("category_id", _ID),
        T.StructField("is_active", T.BooleanType()), T.StructField("start_date", _TS),
        T.StructField("end_date", _TS), T.StructField("discount_pct", T.DecimalType(5, 2))]),
    "shop_orders": T.StructType([
        T.StructField("id", _ID), T.StructField("customer_id", _ID),
        T.StructField("order_date", _TS), T.StructField("ingested_at", _TS)]),
    "order_details": T.StructType([
        T.StructField("order_id", _ID), T.StructField("product_id", _ID),
        T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", _MONEY)]),
    "shipping": T.StructType([
        T.StructField("id", _ID), T.StructField("order_id", _ID), T.StructField("shipping_date", _TS),
        T.StructField("status", T.StringType()), T.StructField("carrier", T.StringType())]),
    "reviews": T.StructType([
        T.StructField("id", _ID), T.StructField("customer_id", _ID), T.StructField("product_id", _ID),
        T.StructField("rating", T.IntegerType()), T.StructField("review_text", T.StringType()),
        T.StructField("review_date", _TS), T.StructField("ingested_at", _TS)]),
    "wishlists": T.StructType([
        T.StructField("customer_id", _ID), T.StructField("product_id", _ID),
        T.StructField("added_at", _TS)]),
}

SHOP_TABLES = tuple(SHOP_SCHEMAS)


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(c for c in set(want) & set(have) if have[c] != want[c])
    if missing or extra or wrong:
        detail = []
        if missing:
            detail.append(f"missing columns {missing}")
        if extra:
            detail.append(f"undeclared columns {extra}")
        if wrong:
            detail.append("wrong types " + ", ".join(
                f"{c}: {have[c].simpleString()} (declared {want[c].simpleString()})" for c in wrong))
        raise SchemaMismatch(f"table {name}: " + "; ".join(detail))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one shop table from ``folder/<name>.parquet``, failing unless it matches its declaration."""
    declared = SHOP_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def read_tables(spark: SparkSession, folder: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def read_any(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an uploaded (undeclared) table such as ``shopper_churn`` as stored."""
    return spark.read.parquet(table_path(folder, name))
