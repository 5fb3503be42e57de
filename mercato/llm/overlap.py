"""Near-duplicate documents: Jaccard similarity of word n-gram sets by a blocked sparse product.

The documents' n-gram sets are the rows of a sparse matrix, and its product with its own transpose
counts the n-grams two documents share. The product is only worked out where links can lie:

1. Of two linked sets, each has a known least number of common n-grams among its first ones in any
   fixed order. Documents whose first n-grams are too seldom found elsewhere are set aside.
2. The same holds for the order by rarity among the rest. Documents that share one of their rarest
   n-grams form blocks, outside which there can be no link.
3. Within a block all overlaps are accumulated, and pairs under the bound that their sizes give
   are discarded.

No step depends on chance: every pair at or above the threshold is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, connected_components, read_table
from mercato.llm.words import hash_words, mix, shingle_sets, text_chunks
from mercato.session import ship_code

#: Documents multiplied at once; a larger block is worked out part by part.
BLOCK = 1000
#: N-grams that more documents of a block share than this are multiplied as dense columns.
DENSE = 24


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start, count, data, offsets in text_chunks(column):
        yield start, count, *shingle_sets(*hash_words(data, offsets), size)


def _most_missing(n, percent: int):
    """N-grams of a set of ``n`` that a linked set may lack."""
    return n - (n * percent + 99) // 100


def _digests(documents: DataFrame, size: int) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, grams, ends in _sets(batch["text"], size):
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (grams, mix(grams + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, count), pa.array(np.diff(ends)),
                                                  *(pa.array((x[ends[1:]] - x[ends[:-1]]).view(np.int64)) for x in sums)],
                                                 ["doc_id", "n_shingles", "digest", "digest2"])

    return documents.mapInArrow(digest, "doc_id long, n_shingles long, digest long, digest2 long")


def _candidates(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Ids of documents of which enough n-grams occur in other documents to have a link.

    Looks at the n-grams with the smallest hashes: a tenth of them more than a linked set may lack,
    so a tenth must be found elsewhere. N-grams that documents read together share are counted at
    once and sent on a single time, so a very common one is no large group. The balance of a
    document begins at minus the number it needs.
    """
    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, grams, ends in _sets(batch["text"], size):
                n = np.diff(ends)
                looked = np.minimum(n, _most_missing(n, percent) + 1 + n // 10)
                own = np.repeat(np.arange(count), n)
                first = np.arange(len(grams)) - ends[own] < looked[own]
                grams, own = grams[first], own[first]
                distinct, which, times = np.unique(grams, return_inverse=True, return_counts=True)
                shared = times[which] > 1
                balance = np.bincount(own[shared], minlength=count) - (looked - _most_missing(n, percent))
                ids = batch["doc_id"].slice(start, count)
                alone, common, some = np.flatnonzero(~shared), distinct[times > 1], np.flatnonzero(n)
                keys = [grams[alone], common, mix(some.astype(np.uint64) + grams[:1].sum())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)),
                    pa.chunked_array([ids.take(pa.array(own[alone])), pa.nulls(len(common), pa.int64()), ids.take(pa.array(some))]).combine_chunks(),
                    pa.chunked_array([pa.nulls(len(alone) + len(common), pa.int32()), pa.array(balance[some], pa.int32())]).combine_chunks()],
                    ["gram", "doc_id", "balance"])

    rows = documents.mapInArrow(first_grams, "gram long, doc_id long, balance int")
    found = rows.withColumn("times", F.count("*").over(Window.partitionBy("gram"))).where(
        "doc_id IS NOT NULL AND (times > 1 OR balance IS NOT NULL)")
    return found.groupBy("doc_id").agg(F.sum(F.coalesce("balance", F.lit(1))).alias("balance")).where("balance >= 0").select("doc_id")


def _rows(documents: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, grams, ends in _sets(batch["text"], size):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, count), pa.array(np.diff(ends)),
                                                  pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))],
                                                 ["doc_id", "n", "grams"])

    return documents.mapInArrow(rows, "doc_id long, n long, grams array<long>")


def multiply(sizes: np.ndarray, ends: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of documents are linked, from their sizes and those n-grams that others share."""
    count = len(sizes)
    own = np.repeat(np.arange(count), np.diff(ends))
    order = np.argsort(grams, kind="stable")
    own, (_, which, times) = own[order], np.unique(grams[order], return_inverse=True, return_counts=True)
    overlap = np.zeros((count, count), np.float32)
    dense = np.flatnonzero(times > DENSE)
    column = np.full(len(times), -1)
    column[dense] = np.arange(len(dense))
    for at in range(0, len(dense), 4096):
        here = (column[which] >= at) & (column[which] < at + 4096)
        part = np.zeros((count, min(4096, len(dense) - at)), np.float32)
        part[own[here], column[which[here]] - at] = 1
        overlap += part @ part.T
    few = (times[which] <= DENSE) & (times[which] > 1)
    own, which = own[few], which[few]
    for step in range(1, DENSE):
        same = np.flatnonzero(which[step:] == which[:-step])
        if not len(same):
            break
        pairs, n = np.unique(own[same] * count + own[same + step], return_counts=True)
        overlap[pairs // count, pairs % count] += n
        overlap[pairs % count, pairs // count] += n
    both = sizes[:, None] + sizes
    linked = (100 + percent) * overlap.astype(np.int64) >= percent * both
    np.fill_diagonal(linked, False)
    return linked


def link_documents(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose sets of ``size``-word shingles are similar.

    Two documents link when their Jaccard similarity is at least ``percent`` hundredths. A-Z count
    as a-z, words are parted by white space, and a text of fewer words is one shingle. Returns per
    document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Null and blank texts have no shingles and no links; a row without an id joins no group.
    """
    spark = documents.sparkSession
    ship_code(spark)
    space = Workspace(spark, "overlap")
    documents = documents.select("doc_id", "text")
    digests = space.save(_digests(documents, size))
    same = ["n_shingles", "digest", "digest2"]
    classes = digests.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    candidates = _candidates(documents, size, percent).join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    rows = space.save(_rows(documents.join(space.save(candidates), "doc_id", "left_semi"), size))
    each = rows.select("doc_id", "n", F.explode("grams").alias("gram"))
    times = each.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    shared = space.save(each.join(times, "gram").groupBy("doc_id", "n")
                        .agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).gram.alias("grams"))
                        .where(F.size("grams") >= F.col("n") - _most_missing_column("n", percent)))
    # The rarest come first: those that no other document has, which are left out, and then these.
    rarest = _most_missing_column("n", percent) + 1 - (F.col("n") - F.size("grams"))
    places = space.save(shared.select("doc_id", F.explode(F.slice("grams", F.lit(1), F.greatest(F.lit(0), rarest).cast("int"))).alias("gram")))
    lowest = places.groupBy("gram").agg(F.min("doc_id").alias("low"), F.count("*").alias("times")).where("times > 1")
    blocks = connected_components(spark, places.join(lowest, "gram").select("doc_id", "low").distinct())
    blocks = space.save(blocks.withColumnRenamed("node", "doc_id"))
    parts = F.ceil(F.col("documents") / BLOCK)
    tiles = (shared.join(blocks, "doc_id").join(blocks.groupBy("component").agg(F.count("*").alias("documents")).where("documents > 1"), "component")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("component", F.least("part", "partner").alias("a"), F.greatest("part", "partner").alias("b"), "doc_id", "n", "grams"))

    def product(group: pa.Table) -> pa.Table:
        ids, grams = group["doc_id"].to_numpy(), group["grams"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(grams.value_lengths().to_numpy())])
        linked = multiply(group["n"].to_numpy(), ends, grams.flatten().to_numpy(), percent)
        root = ids.copy()
        while (new := np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))).tolist() != root.tolist():
            root = new
        some = linked.any(axis=1)
        return pa.table({"doc_id": ids[some], "root": root[some]})

    links = space.save(tiles.groupBy("component", "a", "b").applyInArrow(product, "doc_id long, root long"))
    components = connected_components(spark, links).withColumnRenamed("node", "first_id")
    groups = classes.join(components, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return digests.join(groups, same, "left").select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _most_missing_column(name: str, percent: int):
    return F.expr(f"{name} - ({name} * {percent} + 99) div 100")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose five-word shingle sets have a Jaccard similarity of 0.75 or more."""
    return link_documents(read_table(spark, folder, "documents"))
