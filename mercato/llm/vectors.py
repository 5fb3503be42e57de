"""Near-duplicate vectors by p-stable hashing.

Normalised vectors are projected on random directions and the projections cut into cells; vectors
in the same cells of a table are compared by their exact cosine. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, connected_components, read_table
from mercato.session import ship_code

CELL = 2.0
#: Vectors compared at once; a fuller bucket is compared block by block.
BLOCK = 1000


def same_cell(distance: float) -> float:
    """Probability that one projection puts two vectors at this distance in the same cell."""
    c = distance / CELL
    return 1 - math.erfc(1 / (c * math.sqrt(2))) - 2 * c / math.sqrt(2 * math.pi) * (1 - math.exp(-1 / (2 * c * c)))


def table_plan(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors.

    Each table leaves about 10 unrelated (orthogonal) vectors in a bucket, and a pair just at the
    threshold shares a bucket of some table with probability ``recall``.
    """
    depth = max(1, math.ceil(math.log(max(n, 20) / 10) / -math.log(same_cell(math.sqrt(2)))))
    near = same_cell(math.sqrt(max(2 - 2 * threshold, 1e-6))) ** depth
    return depth, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near)))


def _buckets(vectors: np.ndarray, depth: int, tables: int) -> np.ndarray:
    """Bucket per vector and table; the directions depend on the vectors' length alone."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.normal(size=(vectors.shape[1], depth * tables))
    cells = np.floor((vectors @ directions + random.uniform(0, CELL, depth * tables)) / CELL).astype(np.int64).reshape(-1, tables, depth)
    factors = random.integers(1 << 62, size=(tables, depth)) * 2 + 1
    return (cells * factors).sum(axis=2) + vectors.shape[1]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists are equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(rows: pa.Table, threshold: float) -> list[tuple[int, int, int]]:
    """Links within one bucket or between two of its blocks: id, partners, smallest id linked here."""
    ids, copies, table = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["table"][0].as_py()
    x, block = _matrix(rows["vector"]), rows["block"].to_numpy()
    buckets = np.array(rows["buckets"].to_pylist(), np.int64)[:, :table]
    linked = x @ x.T >= threshold
    for earlier in buckets.T:  # pairs that an earlier table has compared
        linked &= earlier[:, None] != earlier
    if rows["other"][0].as_py() != rows["own"][0].as_py():
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    root = ids.copy()
    while len(ids):
        new = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (new == root).all():
            break
        root = new
    return list(zip(ids.tolist(), (linked @ copies).tolist(), root.tolist()))


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is the vector itself). Null, empty
    and zero vectors, and those with null or non-finite components, link with nothing, nor do
    vectors of different lengths. ``recall`` is the expected share found of pairs at the threshold;
    closer pairs are found more surely, and no pair below the threshold is linked.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    space = Workspace(spark, "vectors")
    vectors = vectors.select("vec_id", "embedding")
    usable = F.expr("""size(embedding) > 0 AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    distinct = space.save(vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding")
                          .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    depth, tables = table_plan(distinct.count(), threshold, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                for at in range(0, len(own), 2048):
                    part = own.slice(at, 2048)
                    buckets = _buckets(_matrix(part["embedding"]), depth, tables)
                    yield pa.RecordBatch.from_arrays([part["id"], part["copies"], part["embedding"], pa.array(list(buckets), pa.list_(pa.int64()))],
                                                     ["id", "copies", "vector", "buckets"])

    kind = dict(vectors.dtypes)["embedding"]
    hashes = space.save(distinct.mapInArrow(hashed, f"id long, copies long, vector {kind}, buckets array<long>"))
    members = hashes.select("*", F.posexplode("buckets").alias("table", "bucket"))
    sizes = (hashes.select(F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket")
             .agg(F.count("*").alias("size")).where("size > 1"))
    blocks = F.ceil(F.col("size") / BLOCK)
    tiles = (members.join(sizes, ["table", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("own", F.least("block", "partner")).withColumn("other", F.greatest("block", "partner")))
    # Small buckets share a group, as a group costs more than comparing them.
    groups = hashes.count() * tables // BLOCK + 1
    tiles = tiles.withColumn("share", F.when(blocks == 1, F.pmod("bucket", F.lit(groups))).otherwise(F.col("bucket"))).drop("size", "partner")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        ends = np.flatnonzero(np.diff(group["bucket"].to_numpy())) + 1
        found = [row for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(group)]) if b - a > 1
                 for row in _compare(group.slice(a, b - a), threshold)]
        return pa.table({name: pa.array([row[k] for row in found], pa.int64()) for k, name in enumerate(("id", "partners", "root"))})

    links = space.save(tiles.groupBy("table", "share", "own", "other").applyInArrow(compare, "id long, partners long, root long"))
    components = connected_components(spark, links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("partners").alias("partners"))
    classes = (distinct.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("embedding", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return vectors.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, folder, "embeddings"))
