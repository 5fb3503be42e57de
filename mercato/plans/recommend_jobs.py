"""Recommender jobs over the shop tables in ``folder``: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import recommend as rec
from mercato.session import checkpoint_dir, fresh_subdir, warehouse_dir
from mercato.sources.files import read_rating_pivot as read_pivot_file
from mercato.sources.files import write_rating_pivot
from mercato.sources.shop import read_table

#: Customers whose votes are stored together in the saved index.
BUCKET_CUSTOMERS = 20_000


def _active(spark: SparkSession, folder: str, by: str = "customer_id") -> DataFrame:
    return rec.active_reviews(read_table(spark, folder, "reviews"), read_table(spark, folder, "products"), by=by)


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rec.rating_matrix(_active(spark, folder))


def active_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _active(spark, folder)


def active_reviews_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return _active(spark, folder, by="product_id")


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix(spark, folder)


def customer_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return rec.customer_vectors(_matrix(spark, folder))


def known_customers(spark: SparkSession, folder: str) -> DataFrame:
    return rec.known_customers(_matrix(spark, folder))


def customer_ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    return rec.rating_pivot(_matrix(spark, folder))


def read_rating_pivot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the rating matrix as a wide CSV (blank where unrated), then read it back as long rows."""
    path = target or fresh_subdir(f"{warehouse_dir(spark)}/rating_pivot", "run")
    write_rating_pivot(rec.rating_pivot(_matrix(spark, folder), fill=None), path)
    return read_pivot_file(spark, path)


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    return rec.similar_customers(_matrix(spark, folder), k=2, metric="cosine")


def similar_customers_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    return rec.similar_customers(_matrix(spark, folder), k=2, metric="euclidean")


def similar_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rec.similar_customers_approx(_matrix(spark, folder), k=10)


def candidate_products(spark: SparkSession, folder: str) -> DataFrame:
    active = _active(spark, folder)
    matrix = rec.rating_matrix(active)
    return rec.candidate_products(active, rec.similar_customers(matrix, k=2), n_neighbors=2)


def recommend_all_customers(spark: SparkSession, folder: str) -> DataFrame:
    active = _active(spark, folder)
    matrix = rec.rating_matrix(active)
    return rec.recommend_all(active, rec.similar_customers(matrix, k=2), n_neighbors=2, n_recommendations=3)


def recommend_for_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for the known customer with the most active review rows, from the saved index."""
    index = _saved_index(spark, folder)
    customer = rec.most_active_customer(index.tables["active_reviews"], index.tables["rating_matrix"])
    me = spark.createDataFrame([] if customer is None else [(customer,)], "customer_id bigint")
    return index.answer(me, n_neighbors=2).where("status = 'recommended'").select("rank", "name", "votes").orderBy("rank")


def build_recommender_index(spark: SparkSession, folder: str, target: str, k: int = 10) -> dict[str, str]:
    """Build and save the active review log, the rating matrix, ``k`` cosine neighbours per customer and
    the votes that answer requests as Parquet tables under ``target``; returns their paths.

    The votes lie in buckets of some ten thousand customers. ``folder`` is stored with the index."""
    active = _active(spark, folder)
    paths = {name: f"{target.rstrip('/')}/{name}" for name in ("active_reviews", "rating_matrix", "neighbors")}
    active.write.mode("overwrite").parquet(paths["active_reviews"])
    saved_active = spark.read.parquet(paths["active_reviews"])
    rec.rating_matrix(saved_active).write.mode("overwrite").parquet(paths["rating_matrix"])
    saved_matrix = spark.read.parquet(paths["rating_matrix"])
    rec.similar_customers(saved_matrix, k=k).write.mode("overwrite").parquet(paths["neighbors"])
    buckets = rec.known_customers(saved_matrix).count() // BUCKET_CUSTOMERS + 1
    votes = rec.neighbor_votes(saved_active, spark.read.parquet(paths["neighbors"]))
    rec.serving_table(saved_matrix, votes, buckets).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target.rstrip('/')}/serving")
    spark.createDataFrame([(folder.rstrip("/"), buckets)], "source string, buckets int").coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/about")
    return paths


class SavedIndex:
    """A saved recommender index: its ``source`` folder, its ``tables``, and answers to requests."""

    def __init__(self, spark: SparkSession, target: str):
        self.source, self.buckets = spark.read.parquet(f"{target.rstrip('/')}/about").first()
        self.tables = load_recommender_index(spark, target)
        self.serving = spark.read.parquet(f"{target.rstrip('/')}/serving")

    def answer(self, requests: DataFrame, n_neighbors: int = 3, n_recommendations: int = 3) -> DataFrame:
        return rec.answer_requests(self.serving, requests, self.buckets, n_neighbors, n_recommendations)


def _saved_index(spark: SparkSession, folder: str, target: str | None = None) -> SavedIndex:
    """The index saved for the reviews in ``folder``; built now if there is none, or one for another folder.

    After new reviews have landed in the folder, ``recommender_index_build`` brings it up to date."""
    target = target or f"{warehouse_dir(spark)}/recommender"
    about = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/about/_SUCCESS")
    if about.getFileSystem(spark._jsc.hadoopConfiguration()).exists(about):
        index = SavedIndex(spark, target)
        if index.source == folder.rstrip("/"):
            return index
    build_recommender_index(spark, folder, target)
    return SavedIndex(spark, target)


def serve_recommendations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Answer a request of every customer with a wish list from the saved index, without a search for neighbours."""
    return _saved_index(spark, folder, target).answer(read_table(spark, folder, "wishlists"))


def recommender_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hide what each customer liked last, and count how often 1 to 10 neighbours bring it back."""
    active = rec.active_reviews(read_table(spark, folder, "reviews"), read_table(spark, folder, "products"), also=("review_date",))
    hidden, left = (_saved(x, "hit-rate") for x in rec.hide_latest_liked(active))
    neighbors = rec.similar_customers(rec.rating_matrix(left), k=10)
    return rec.hit_rates(rec.neighbor_votes(left, neighbors), hidden)


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = fresh_subdir(checkpoint_dir(df.sparkSession), label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_recommender_index(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The saved recommender tables, by name."""
    return {name: spark.read.parquet(f"{target.rstrip('/')}/{name}")
            for name in ("active_reviews", "rating_matrix", "neighbors")}


def recommender_index_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and save the recommender index; returns the saved neighbour table."""
    target = target or f"{warehouse_dir(spark)}/recommender"
    build_recommender_index(spark, folder, target)
    return load_recommender_index(spark, target)["neighbors"]
