"""Tables and files that jobs keep in the cluster's shared folders, and connected components."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir, fresh_subdir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow file system and path of a shared folder's URI (file, hdfs, s3, gs; s3a counts as s3)."""
    uri = uri.replace("s3a://", "s3://", 1)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_file(uri: str, data: bytes) -> None:
    """Write one file whole; its folder is made if missing."""
    store, path = filesystem(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)


class Workspace:
    """Intermediate tables of one run, as Parquet in the folder ``spark.checkpoint.dir`` names.

    A saved table cuts the lineage, survives lost executors, and is read by column. ``drop``
    removes tables that this workspace wrote, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_subdir(checkpoint_dir(spark), label)
        self._paths: dict[int, str] = {}
        self._frames: list[DataFrame] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._frames)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        self._frames.append(saved)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest reachable id per node: columns ``node`` and ``component``.

    ``edges`` has two id columns, in any direction; a node without edges may stand as a pair with
    itself or with null. Nodes are re-linked to the smallest neighbour of their larger, then of their smaller
    neighbours (large-star and small-star) until nothing changes, which takes about log(n) rounds.
    Each round is a combinable minimum and a join, so a node with very many links is no single
    group, and each is saved.
    """
    space = Workspace(spark, "components")
    a, b = edges.columns
    nodes = space.save(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                       .where("a IS NOT NULL").distinct())
    links, before = nodes.where("a > b"), None
    held = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.select("a", F.col("low").alias("b")).union(
            joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        saved = space.save(small)
        now = saved.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if held is not None:
            space.drop(held)
        links = held = saved
        if now == before:
            break
        before = now
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
