"""Repeated passages by content-defined chunking.

A rolling gear hash of the last bytes decides where a chunk ends, so the same passage is cut in the
same places wherever it stands, and an insertion only changes the chunks next to it. Chunks with
equal digests are copies; all but the first are reported, also within one document. Where a run of
copied chunks ends, the text is compared with the first one's, as the copy may reach into the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, read_table
from mercato.llm.words import mix, powers, text_chunks
from mercato.session import ship_code

#: A chunk ends where the top bits of the gear hash are zero (every 2^4 bytes on average), unless
#: such a place lies less than LEAST bytes before; a longer stretch without one is cut every MOST bytes.
BITS, LEAST, MOST = 4, 16, 256

_GEAR = mix(np.arange(1000, 1256, dtype=np.uint64))
_BYTES = [mix(np.arange(k, k + 256, dtype=np.uint64)) for k in (2000, 3000)]
_BASES = [0xA0761D6478BD642F, 0xE7037ED1A0B428DB]


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes up to each byte, in four doublings of the window."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint64(width))
    return hashes


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all chunks, ascending, and the end of ``data``. Texts' borders and only whole characters count."""
    ends = np.flatnonzero(gear_hash(data) >> np.uint64(64 - BITS) == 0) + 1
    ends = ends[np.diff(ends, prepend=-LEAST) >= LEAST]
    whole = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])
    ends = whole[np.searchsorted(whole, ends)]
    cuts = np.unique(np.concatenate([offsets, ends]))
    extra = np.maximum(np.diff(cuts) - 1, 0) // MOST
    if extra.any():
        k = np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        more = np.repeat(cuts[:-1], extra) + k * MOST
        cuts = np.unique(np.concatenate([cuts, whole[np.searchsorted(whole, more)]]))
    return cuts


def document_chunks(documents: DataFrame) -> DataFrame:
    """All chunks of whole ``documents``: ``doc_id``, ``start``, ``end`` (characters) and a 128-bit digest.

    ``first_start`` is where the first equal chunk of the same document starts.
    """
    ship_code(documents.sparkSession)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in text_chunks(batch["text"]):
                if not len(data):
                    continue
                cuts = cut(data, offsets)
                text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                first, digests = characters[offsets[text]], []
                for values, base in zip(_BYTES, _BASES):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers(base, len(data)), dtype=np.uint64)])
                    digests.append(mix((sums[cuts[1:]] - sums[cuts[:-1]]) * powers(pow(base, -1, 1 << 64), len(data))[cuts[:-1]]))
                begin = (characters[cuts[:-1]] - first).astype(np.int32)
                _, earliest, same = np.unique(mix(digests[0] + text.astype(np.uint64)) ^ digests[1], return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(start + text)), pa.array(begin), pa.array((characters[cuts[1:]] - first).astype(np.int32)),
                    pa.array(begin[earliest[same]]), *(pa.array(x.view(np.int64)) for x in digests)],
                    ["doc_id", "start", "end", "first_start", "digest", "digest2"])

    return documents.select("doc_id", "text").mapInArrow(chunks, "doc_id long, start int, end int, first_start int, digest long, digest2 long")


def _merged(spans: DataFrame, *same: str) -> DataFrame:
    """One row for all spans with equal ``same`` that touch or overlap, with the first one's ``first_doc_id``."""
    in_order = Window.partitionBy(*same).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_order)).groupBy(*same, "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), *([] if "first_doc_id" in same else [F.min_by("first_doc_id", "start").alias("first_doc_id")]))
            .drop("passage"))


def _extended(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """Move the ends of copied ``runs`` outwards as far as the text equals that ``shift`` characters before in the first document.

    A chunk has about MOST bytes at most, so a copy reaches no further than that beyond its whole chunks.
    """
    @F.pandas_udf("int")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(commonprefix(pair)) for pair in zip(a, b)], dtype="int32")

    texts = documents.select(F.col("doc_id").alias("_id"), "text")
    left = lambda at: F.reverse(F.expr(f"substring(text, greatest({at} - {MOST}, 0) + 1, least({at}, {MOST}))"))
    right = lambda at: F.expr(f"substring(text, {at} + 1, {MOST})")
    own = runs.join(texts, F.col("doc_id") == F.col("_id")).withColumns({"before": left("start"), "after": right("end")}).drop("_id", "text")
    return own.join(texts, F.col("first_doc_id") == F.col("_id")).select(
        "doc_id", "first_doc_id", (F.col("start") - shared("before", left("(start - shift)"))).alias("start"),
        (F.col("end") + shared("after", right("(end - shift)"))).alias("end"))


def repeated_passages(documents: DataFrame, least: int = 80) -> DataFrame:
    """Stretches of ``documents`` (doc_id, text) that stand in a document with a smaller id, or earlier in the same one.

    Chunks that follow each other both here and where they stand first make one run, which is extended
    to where the copy ends; runs that touch make one passage. Passages of fewer than ``least``
    characters are left alone. A copy is found if its whole chunks make half of ``least``, which some
    copies of little more than ``least`` fail. Returns ``doc_id``, ``start`` and ``end`` (characters,
    end excluded) and ``first_doc_id``, the first document that has the passage's beginning. Null and
    empty texts, and rows without an id, have no passages. Ids should be unique, as they tell where a
    passage stands.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    chunks = document_chunks(documents)
    firsts = (chunks.groupBy("digest", "digest2").agg(F.min_by("first_start", "doc_id").alias("first_start"), F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    later = "doc_id > first_doc_id OR start > first_start AND doc_id = first_doc_id"
    copies = (chunks.drop("first_start").join(firsts, ["digest", "digest2"]).where(later)
              .select("doc_id", "start", "end", "first_doc_id", F.expr("start - first_start").alias("shift")))
    runs = _merged(copies, "doc_id", "first_doc_id", "shift").where(F.col("end") - F.col("start") >= least / 2)
    runs = Workspace(documents.sparkSession, "passages").save(runs)
    return (_merged(_extended(runs, documents), "doc_id").where(F.col("end") - F.col("start") >= least)
            .select("doc_id", "start", "end", "first_doc_id"))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the ``passages`` that ``repeated_passages`` found; no row is dropped."""
    found = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_passages"))
    rest = F.expr("""concat(array_join(transform(_passages, (p, i) -> substring(text,
        if(i = 0, 0, _passages[i - 1].end) + 1, p.start - if(i = 0, 0, _passages[i - 1].end))), ''),
        substring(text, element_at(_passages, -1).end + 1))""")
    return documents.join(found, "doc_id", "left").withColumn("text", F.when(F.col("_passages").isNull(), F.col("text")).otherwise(rest)).select(documents.columns)


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``documents`` that an earlier document has too."""
    return repeated_passages(read_table(spark, folder, "documents"))
