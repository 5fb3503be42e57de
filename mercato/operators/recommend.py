"""User-based collaborative filtering: products liked by a customer's most similar customers.

The pipeline is a chain of lazy DataFrames:

* :func:`active_reviews` - the review log with product names, kept for customers (or products)
  with more than ``above`` review rows;
* :func:`rating_matrix` - one mean rating per (customer, product), the sparse matrix in long form;
* :func:`similar_customers` - exact nearest customers by cosine or Euclidean distance, unrated
  products counting as 0 (see :mod:`mercato.operators.neighbors`);
* :func:`candidate_products` - neighbours' highly rated reviews of products the customer has not
  reviewed by name;
* :func:`recommend_all` / :func:`recommend_products` - names ranked by candidate votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import ratio_half_up
from mercato.operators.neighbors import approximate_neighbors, nearest_neighbors, sparse_vectors
from mercato.session import ship_code


class UnknownCustomer(ValueError):
    """The customer id is not in the rating matrix, so the recommender cannot serve it."""


# --------------------------------------------------------------------------------------------
# review log and rating matrix
# --------------------------------------------------------------------------------------------

ACTIVE_REVIEWS_SQL = """
WITH active AS (SELECT customer_id FROM reviews GROUP BY customer_id HAVING COUNT(*) > 25)
SELECT r.id AS review_id, r.customer_id, r.product_id, p.name, r.rating
FROM reviews r JOIN products p ON r.product_id = p.id
WHERE r.customer_id IN (SELECT customer_id FROM active)
"""

ACTIVE_REVIEWS_BY_PRODUCT_SQL = """
WITH active AS (SELECT product_id FROM reviews GROUP BY product_id HAVING COUNT(*) > 25)
SELECT r.id AS review_id, r.customer_id, r.product_id, p.name, r.rating
FROM reviews r JOIN products p ON r.product_id = p.id
WHERE r.product_id IN (SELECT product_id FROM active)
"""

RATING_MATRIX_SQL = """
WITH active AS (SELECT customer_id FROM reviews GROUP BY customer_id HAVING COUNT(*) > 25),
log AS (
    SELECT r.customer_id, r.product_id, r.rating
    FROM reviews r JOIN products p ON r.product_id = p.id
    WHERE r.customer_id IN (SELECT customer_id FROM active)
)
SELECT customer_id, product_id, AVG(rating) AS rating
FROM log WHERE rating IS NOT NULL GROUP BY customer_id, product_id
"""

CUSTOMER_VECTORS_SQL = """
WITH active AS (SELECT customer_id FROM reviews GROUP BY customer_id HAVING COUNT(*) > 25),
log AS (
    SELECT r.customer_id, r.product_id, r.rating
    FROM reviews r JOIN products p ON r.product_id = p.id
    WHERE r.customer_id IN (SELECT customer_id FROM active)
), m AS (
    SELECT customer_id, product_id, AVG(rating) AS rating
    FROM log WHERE rating IS NOT NULL GROUP BY customer_id, product_id
)
SELECT customer_id, map_from_entries(list((product_id, rating) ORDER BY product_id)) AS ratings,
       CAST(COUNT(*) AS INTEGER) AS n_items, SUM(rating * rating) AS sq_norm
FROM m GROUP BY customer_id
"""

KNOWN_CUSTOMERS_SQL = """
WITH active AS (SELECT customer_id FROM reviews GROUP BY customer_id HAVING COUNT(*) > 25)
SELECT DISTINCT r.customer_id
FROM reviews r JOIN products p ON r.product_id = p.id
WHERE r.customer_id IN (SELECT customer_id FROM active) AND r.rating IS NOT NULL
"""


_MATRIX_CTE = """
WITH active AS (SELECT customer_id FROM reviews GROUP BY customer_id HAVING COUNT(*) > 25),
log AS (
    SELECT r.customer_id, r.product_id, r.rating
    FROM reviews r JOIN products p ON r.product_id = p.id
    WHERE r.customer_id IN (SELECT customer_id FROM active)
), m AS (
    SELECT customer_id, product_id, AVG(rating) AS rating
    FROM log WHERE rating IS NOT NULL GROUP BY customer_id, product_id
), norms AS (
    SELECT customer_id, SUM(rating * rating) AS sq FROM m GROUP BY customer_id
), dots AS (
    SELECT a.customer_id AS c, b.customer_id AS nb, SUM(a.rating * b.rating) AS dot
    FROM m a JOIN m b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
    GROUP BY 1, 2
), pairs AS (
    SELECT x.customer_id AS c, y.customer_id AS nb, x.sq AS sx, y.sq AS sy, COALESCE(d.dot, 0) AS dot
    FROM norms x JOIN norms y ON x.customer_id <> y.customer_id
    LEFT JOIN dots d ON d.c = x.customer_id AND d.nb = y.customer_id
)
"""

SIMILAR_CUSTOMERS_SQL = _MATRIX_CTE + """
, dist AS (
    SELECT c, nb, CASE WHEN sx = 0 OR sy = 0 THEN 1.0 ELSE 1 - dot / (sqrt(sx) * sqrt(sy)) END AS distance
    FROM pairs
), ranked AS (
    SELECT c, nb, distance, row_number() OVER (PARTITION BY c ORDER BY round(distance, 9), nb) AS rank
    FROM dist
)
SELECT c AS customer_id, CAST(rank AS INTEGER) AS rank, nb AS neighbor_id, distance
FROM ranked WHERE rank <= 2
"""

SIMILAR_CUSTOMERS_EUCLIDEAN_SQL = _MATRIX_CTE + """
, diffs AS (
    SELECT x.customer_id AS c, y.customer_id AS nb,
           SUM((COALESCE(a.rating, 0) - COALESCE(b.rating, 0)) ^ 2) AS d2
    FROM norms x JOIN norms y ON x.customer_id <> y.customer_id
    JOIN (SELECT DISTINCT product_id FROM m) items ON TRUE
    LEFT JOIN m a ON a.customer_id = x.customer_id AND a.product_id = items.product_id
    LEFT JOIN m b ON b.customer_id = y.customer_id AND b.product_id = items.product_id
    GROUP BY 1, 2
), ranked AS (
    SELECT c, nb, sqrt(d2) AS distance,
           row_number() OVER (PARTITION BY c ORDER BY round(sqrt(d2), 9), nb) AS rank
    FROM diffs
)
SELECT c AS customer_id, CAST(rank AS INTEGER) AS rank, nb AS neighbor_id, distance
FROM ranked WHERE rank <= 2
"""


def active_reviews(reviews: DataFrame, products: DataFrame, above: int = 25,
                   by: str = "customer_id", also: tuple[str, ...] = ()) -> DataFrame:
    """Reviews with product names, kept for groups of ``by`` with more than ``above`` review rows.

    Rows are counted per group with partial aggregation; the qualifying keys then semi-join the
    log, so a reviewer with a third of all reviews is split across tasks, not gathered in one.
    ``also`` names further columns of ``reviews`` to keep.
    """
    if by not in ("customer_id", "product_id"):
        raise ValueError("by must be 'customer_id' or 'product_id'")
    keys = reviews.groupBy(by).agg(F.count("*").alias("n")).where(F.col("n") > above).select(by)
    names = products.select(F.col("id").alias("product_id"), "name")
    return (reviews.join(keys, by, "left_semi")
            .join(names, "product_id")
            .select(F.col("id").alias("review_id"), "customer_id", "product_id", "name", "rating", *also))


def rating_matrix(active: DataFrame, item: str = "product_id") -> DataFrame:
    """Mean of the non-null ratings per (customer, item); pairs without one are absent."""
    return (active.where(F.col("rating").isNotNull())
            .groupBy("customer_id", item)
            .agg(F.avg("rating").alias("rating")))


def customer_vectors(matrix: DataFrame) -> DataFrame:
    """Per customer: the sparse rating vector as a map, its entry count and squared norm."""
    v = sparse_vectors(matrix)
    return v.select(F.col("key").alias("customer_id"), F.map_from_arrays("items", "vals").alias("ratings"),
                    F.size("items").cast("int").alias("n_items"), "sq_norm")


def known_customers(matrix: DataFrame) -> DataFrame:
    """Customers present in the rating matrix: the only ids the recommender serves."""
    return matrix.select("customer_id").distinct()


# --------------------------------------------------------------------------------------------
# neighbours
# --------------------------------------------------------------------------------------------


def similar_customers(matrix: DataFrame, k: int = 2, metric: str = "cosine",
                      customers: DataFrame | None = None, block_size: int = 2048) -> DataFrame:
    """The ``k`` nearest other customers of every customer (or of ``customers``), exactly.

    Returns ``customer_id, rank, neighbor_id, distance``.
    """
    return nearest_neighbors(sparse_vectors(matrix), k, metric, queries=customers, block_size=block_size)


def similar_customers_approx(matrix: DataFrame, k: int = 10, bands: int = 40, bits: int = 3,
                             seed: int = 42) -> DataFrame:
    """Approximate cosine neighbours for large customer sets (exact distances, candidates from
    random-projection buckets)."""
    return approximate_neighbors(sparse_vectors(matrix), k, bands, bits, seed)


# --------------------------------------------------------------------------------------------
# candidates and recommendations
# --------------------------------------------------------------------------------------------


def candidate_products(active: DataFrame, neighbors: DataFrame, n_neighbors: int = 2,
                       min_rating: int = 4) -> DataFrame:
    """Neighbours' reviews rated at least ``min_rating`` whose product name the customer has not
    reviewed (exact name, at any rating). Each qualifying review row is one vote.
    """
    nb = neighbors.where(F.col("rank") <= n_neighbors).select("customer_id", "neighbor_id")
    liked = (active.where((F.col("rating") >= min_rating) & F.col("name").isNotNull())
             .select("review_id", F.col("customer_id").alias("neighbor_id"), "name", "rating"))
    seen = active.where(F.col("name").isNotNull()).select("customer_id", "name").distinct()
    return (nb.join(liked, "neighbor_id")
            .join(seen, ["customer_id", "name"], "left_anti")
            .select("customer_id", "review_id", "neighbor_id", "name", "rating"))


def rank_votes(candidates: DataFrame, n_recommendations: int = 3) -> DataFrame:
    """Per customer, the top names by votes (candidate rows), ties by name: ``customer_id, rank,
    name, votes``. The per-customer limit is applied inside each task before the shuffle.
    """
    votes = candidates.groupBy("customer_id", "name").agg(F.count("*").alias("votes"))
    w = Window.partitionBy("customer_id").orderBy(F.col("votes").desc(), F.col("name"))
    return (votes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n_recommendations)
            .select("customer_id", F.col("rank").cast("int"), "name", "votes"))


def recommend_all(active: DataFrame, neighbors: DataFrame, n_neighbors: int = 2,
                  n_recommendations: int = 3, min_rating: int = 4) -> DataFrame:
    """Batch recommendations for every customer with neighbours."""
    return rank_votes(candidate_products(active, neighbors, n_neighbors, min_rating), n_recommendations)


def neighbor_votes(active: DataFrame, neighbors: DataFrame, min_rating: int = 4) -> DataFrame:
    """Votes of each neighbour for each name that the customer hasn't reviewed: ``customer_id, neighbor_rank, name, votes``.

    The votes of the first n neighbours are those with a rank up to n, so one table answers for every
    number of neighbours. Reviews are counted per reviewer and name before they are joined.
    """
    liked = (active.where((F.col("rating") >= min_rating) & F.col("name").isNotNull())
             .groupBy(F.col("customer_id").alias("neighbor_id"), "name").agg(F.count("*").alias("votes")))
    seen = active.where(F.col("name").isNotNull()).select("customer_id", "name").distinct()
    return (neighbors.select("customer_id", "neighbor_id", F.col("rank").alias("neighbor_rank")).join(liked, "neighbor_id")
            .join(seen, ["customer_id", "name"], "left_anti").select("customer_id", "neighbor_rank", "name", "votes"))


def _top_names(votes: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """The ``n`` names with most votes per ``keys``, ties by name, with their ``rank``."""
    w = Window.partitionBy(*keys).orderBy(F.col("votes").desc(), F.col("name"))
    return votes.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def serving_table(matrix: DataFrame, votes: DataFrame, buckets: int) -> DataFrame:
    """All that answers a request, by customer: ``neighbor_votes`` and a row without name for every known customer.

    Stored by ``bucket`` (see :func:`customer_bucket`), a request reads its customers' buckets only.
    """
    known = known_customers(matrix).select("customer_id", F.lit(0).alias("neighbor_rank"), F.lit(None).cast("string").alias("name"), F.lit(0).cast("long").alias("votes"))
    return known.unionByName(votes).withColumn("bucket", customer_bucket(buckets))


def customer_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("customer_id").cast("long")), F.lit(buckets)).cast("int")


def answer_requests(serving: DataFrame, requests: DataFrame, buckets: int, n_neighbors: int = 3, n_recommendations: int = 3) -> DataFrame:
    """Recommendations for each distinct ``customer_id`` of ``requests`` from a stored ``serving_table``.

    Returns ``customer_id, status, rank, name, votes``. A customer's names have the status
    ``recommended``; a customer without any has one row, ``none`` if known and ``unknown`` otherwise.
    """
    asked = requests.select(F.col("customer_id").cast("long").alias("customer_id")).distinct().withColumn("bucket", customer_bucket(buckets))
    found = asked.join(serving.where(F.col("neighbor_rank") <= n_neighbors), ["bucket", "customer_id"], "left")
    votes = found.groupBy("customer_id", "name").agg(F.sum("votes").alias("votes"), F.max("neighbor_rank").isNotNull().alias("known"))
    # a known customer's row without a name has no votes, so it comes behind all names and shows only if there is none
    top = _top_names(votes, n_recommendations, ["customer_id"]).where("name IS NOT NULL OR rank = 1")
    named = F.col("name").isNotNull()
    status = F.when(named, "recommended").when(F.col("known"), "none").otherwise("unknown")
    return top.select("customer_id", status.alias("status"), F.when(named, F.col("rank")).alias("rank"), "name", F.when(named, F.col("votes")).alias("votes"))


def hide_latest_liked(active: DataFrame, min_rating: int = 4) -> tuple[DataFrame, DataFrame]:
    """Withhold from each customer the name liked last: ``(customer_id, hidden)``, and the log without those rows.

    ``active`` also has ``review_date``; of reviews at the same time the one with the larger id is the latest.
    """
    liked = active.where((F.col("rating") >= min_rating) & F.col("name").isNotNull())
    hidden = liked.groupBy("customer_id").agg(F.max_by("name", F.struct("review_date", "review_id")).alias("hidden"))
    left = active.join(hidden, "customer_id", "left").where(~F.col("name").eqNullSafe(F.col("hidden")) | F.col("hidden").isNull())
    return hidden, left.drop("hidden", "review_date")


def hit_rates(votes: DataFrame, hidden: DataFrame, most_neighbors: int = 10, n_recommendations: int = 3) -> DataFrame:
    """How often the ``hidden`` names are recommended, for 1 to ``most_neighbors`` neighbours.

    ``votes`` are the ``neighbor_votes`` of the log without the hidden names. Returns ``n_neighbors,
    tested_customers, served_customers, hits, hit_rate`` (in per cent).
    """
    spark = votes.sparkSession
    tested = hidden.count()
    counted = votes.join(hidden.select("customer_id"), "customer_id", "left_semi").withColumn(
        "n_neighbors", F.explode(F.sequence("neighbor_rank", F.lit(most_neighbors)))).groupBy("n_neighbors", "customer_id", "name").agg(F.sum("votes").alias("votes"))
    top = _top_names(counted, n_recommendations, ["n_neighbors", "customer_id"]).join(hidden, "customer_id")
    served = top.groupBy("n_neighbors", "customer_id").agg(F.max((F.col("name") == F.col("hidden")).cast("long")).alias("hit"))
    totals = served.groupBy("n_neighbors").agg(F.count("*").alias("served_customers"), F.sum("hit").alias("hits"))
    rows = spark.range(1, most_neighbors + 1).select(F.col("id").cast("int").alias("n_neighbors"), F.lit(tested).cast("long").alias("tested_customers"))
    none = F.lit(0).cast("long")
    return (rows.join(totals, "n_neighbors", "left")
            .select("n_neighbors", "tested_customers", F.coalesce("served_customers", none).alias("served_customers"), F.coalesce("hits", none).alias("hits"))
            .withColumn("hit_rate", F.when(F.col("tested_customers") > 0, ratio_half_up(F.col("hits") * 100, F.col("tested_customers")))).orderBy("n_neighbors"))


def recommend_products(active: DataFrame, matrix: DataFrame, customer_id: int, n_neighbors: int = 2,
                       n_recommendations: int = 3, neighbors: DataFrame | None = None,
                       min_rating: int = 4) -> DataFrame:
    """Top names for one customer: ``rank, name, votes``.

    Raises :class:`UnknownCustomer` when the id is not in the rating matrix. Neighbours are taken
    from a saved ``neighbors`` table when given (it must hold at least ``n_neighbors`` per customer),
    otherwise searched for this customer alone.
    """
    if known_customers(matrix).where(F.col("customer_id") == F.lit(customer_id)).isEmpty():
        raise UnknownCustomer(f"customer {customer_id} is not in the rating matrix")
    me = matrix.sparkSession.createDataFrame([(int(customer_id),)], "customer_id bigint")
    if neighbors is None:
        neighbors = similar_customers(matrix, k=n_neighbors, customers=me)
    mine = neighbors.where(F.col("customer_id") == F.lit(customer_id))
    own = active.where(F.col("customer_id") == F.lit(customer_id))
    others = active.join(mine.select(F.col("neighbor_id").alias("customer_id")), "customer_id", "left_semi")
    return (recommend_all(own.unionByName(others), mine, n_neighbors, n_recommendations, min_rating)
            .select("rank", "name", "votes").orderBy("rank"))


def most_active_customer(active: DataFrame, matrix: DataFrame) -> int | None:
    """The known customer with the most active review rows (smallest id on a tie)."""
    counts = (active.join(known_customers(matrix), "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.count("*").alias("n")))
    row = counts.orderBy(F.col("n").desc(), F.col("customer_id")).select("customer_id").first()
    return None if row is None else int(row[0])


# --------------------------------------------------------------------------------------------
# wide ratings table
# --------------------------------------------------------------------------------------------


#: Cells of the wide table that a task makes at a time.
CELLS_AT_ONCE = 1_000_000


def _widen(items: list, fill: str | None):
    """Customers with their ``entries`` (item ``i``, value ``v``) as rows with a column per item."""
    order = np.argsort(np.array(items))
    ascending = np.array(items)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS_AT_ONCE // len(items))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                entries = part.column("entries")
                rows = np.repeat(np.arange(len(part)), entries.value_lengths().to_numpy())
                own, values = (entries.flatten().field(k) for k in ("i", "v"))
                own = own.to_numpy(zero_copy_only=False)
                place = np.minimum(np.searchsorted(ascending, own), len(items) - 1)
                known = ascending[place] == own
                source = np.full((len(items), len(part)), -1)
                source[order[place[known]], rows[known]] = np.flatnonzero(known)
                cells = values.take(pa.array(source.ravel(), mask=source.ravel() < 0))
                cells = cells if fill is None else cells.fill_null(fill)
                columns = [cells.slice(k * len(part), len(part)) for k in range(len(items))]
                yield pa.RecordBatch.from_arrays([part.column("customer_id"), *columns], names=["customer_id", *map(str, items)])
    return run


def rating_pivot(matrix: DataFrame, items: list | None = None, fill: str | None = "") -> DataFrame:
    """The wide customer ratings table: one row per customer, one column per product id.

    ``items`` fixes the columns (default: every product in the matrix, ascending). With
    ``fill=""`` the cells are text and unrated cells are blank, as shown to users; with
    ``fill=None`` they stay doubles and unrated cells are null.

    Only the ratings are exchanged and sorted, a list per customer; rows become wide at the end.
    """
    if items is None:
        items = [r[0] for r in matrix.select("product_id").distinct().orderBy("product_id").collect()]
    if not items:
        return matrix.select("customer_id").distinct().orderBy("customer_id")
    ship_code(matrix.sparkSession)
    kind = T.DoubleType() if fill is None else T.StringType()
    entry = F.struct(F.col("product_id").alias("i"), F.col("rating").cast(kind).alias("v"))
    lists = matrix.groupBy("customer_id").agg(F.collect_list(entry).alias("entries")).orderBy("customer_id")
    schema = T.StructType([matrix.schema["customer_id"], *[T.StructField(str(i), kind) for i in items]])
    return lists.mapInArrow(_widen(items, fill), schema)
