"""Benchmark decontamination: which words of a document lie in a passage of a benchmark item.

Every item is cut into windows of its consecutive words, and a document contains a window only if
it contains all its words. So the prefix that has to be joined is one word, the window's rarest
in the corpus; its place in the window then fixes where the whole window would lie, and that
stretch is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, read_table
from mercato.llm.words import NON_ALPHANUMERIC, hash_windows, hash_words, text_chunks
from mercato.session import ship_code

#: Characters of benchmark text whose windows are sent to every task at once; a larger benchmark takes several passes.
PASS_CHARACTERS = 16_000_000
#: Candidate places compared at once.
BLOCK = 1 << 20


class Windows:
    """Windows of benchmark items, found by their rarest word."""

    def __init__(self, rows: pa.Table):
        """``rows``: item, hash and length of every window, its rarest word and that word's place in it."""
        names = rows["item"].combine_chunks().dictionary_encode() if len(rows) else pa.array([], pa.string()).dictionary_encode()
        self.names, self.items = names.dictionary.to_pylist(), names.indices.to_numpy().astype(np.int64)
        self.hashes, rarest = (rows[name].to_numpy().view(np.uint64) for name in ("window", "rarest"))
        self.lengths, self.offsets = (rows[name].to_numpy().astype(np.int64) for name in ("length", "place"))
        order = np.argsort(rarest, kind="stable")  # unsigned
        self.items, self.hashes, self.lengths, self.offsets = (x[order] for x in (self.items, self.hashes, self.lengths, self.offsets))
        self.prefixes, self.starts, self.sizes = np.unique(rarest[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.prefixes >> np.uint64(44)).astype(np.int64)] = True

    def match(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words hit (a mark per word), and pairs of text and item with an occurrence."""
        edges, texts, items = np.zeros(len(words) + 1, np.int64), [], []
        at = np.flatnonzero(self.filter[(words >> np.uint64(44)).astype(np.int64)]) if len(self.prefixes) else np.zeros(0, np.int64)
        which = np.searchsorted(self.prefixes, words[at]) % max(1, len(self.prefixes))
        same = self.prefixes[which] == words[at] if len(at) else np.zeros(0, bool)
        at, which = at[same], which[same]
        text_of = np.searchsorted(first, at, side="right") - 1
        whole: dict[int, np.ndarray] = {}
        done = np.cumsum(self.sizes[which])
        cuts = np.searchsorted(done, np.arange(0, int(done[-1]) if len(done) else 0, BLOCK)).tolist() + [len(at)]
        for a, b in zip(cuts, cuts[1:]):
            n = self.sizes[which[a:b]]
            window = np.repeat(self.starts[which[a:b]] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            start, text = np.repeat(at[a:b], n) - self.offsets[window], np.repeat(text_of[a:b], n)
            fits = (start >= first[text]) & (start + self.lengths[window] <= first[text + 1])
            window, start, text = window[fits], start[fits], text[fits]
            for length in np.unique(self.lengths[window]).tolist():
                if length not in whole:
                    whole[length] = hash_windows(words, length)
                own = np.flatnonzero(self.lengths[window] == length)
                own = own[whole[length][start[own]] == self.hashes[window[own]]]
                np.add.at(edges, start[own], 1)
                np.add.at(edges, start[own] + length, -1)
                texts.append(text[own])
                items.append(self.items[window[own]])
        pairs = np.unique(np.stack([np.concatenate([*texts, at[:0]]), np.concatenate([*items, at[:0]])]), axis=1)
        return np.cumsum(edges[:-1]) > 0, pairs[0], pairs[1]


def _word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (ascending hashes) occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        known = np.zeros(1 << 20, bool)
        known[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch["text"]):
                words, _ = hash_words(data, offsets, NON_ALPHANUMERIC)
                words = words[known[(words >> np.uint64(44)).astype(np.int64)]]
                at = np.searchsorted(vocabulary, words) % len(vocabulary)
                total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        for row in documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row["word"]] = row["n"]
    return counts


def _build_windows(documents: DataFrame, items: DataFrame, size: int) -> Windows:
    """The windows of all ``items`` (item_id, text), each with its rarest word in ``documents``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, data, offsets in text_chunks(batch["text"]):
                found, first = hash_words(data, offsets, NON_ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays([batch["item_id"].slice(start, count), pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(found.view(np.int64)))], ["item", "words"])

    split = Workspace(documents.sparkSession, "benchmark-words").save(items.mapInArrow(words, "item string, words array<long>"))
    vocabulary = np.sort(split.select(F.explode("words").alias("word")).distinct().toArrow()["word"].to_numpy().view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, _word_counts(documents, vocabulary)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = shared.value
        for row in (row for batch in batches for row in zip(batch["item"], batch["words"])):
            own = row[1].values.to_numpy().view(np.uint64)
            length = min(size, len(own))
            if length:
                often = np.lib.stride_tricks.sliding_window_view(counts[np.searchsorted(vocabulary, own)], length)
                place = often.argmin(axis=1)
                n = len(place)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row[0].as_py()] * n), pa.array(hash_windows(own, length).view(np.int64)), pa.array(np.full(n, length, np.int32)),
                    pa.array(own[np.arange(n) + place].view(np.int64)), pa.array(place.astype(np.int32))], ["item", "window", "length", "rarest", "place"])

    return Windows(split.mapInArrow(windows, "item string, window long, length int, rarest long, place int").distinct().toArrow())


def mark_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Add to whole ``documents`` (text, ...) what they share with all items of ``benchmark`` (item_id, text).

    A-Z count as a-z; words are runs of digits, letters and non-ASCII characters. A window is
    ``size`` consecutive words of an item, or a shorter item as a whole. Adds ``n_words``, ``n_hit``
    (words inside a window's occurrence), ``item_ids`` (as strings, sorted) and ``contaminated``;
    columns of these names are replaced. Null and empty texts have no words; items without an id or
    words match nothing. Every row stands for itself, whatever its other columns hold.
    """
    spark = documents.sparkSession
    ship_code(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    characters = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    passes, space = characters // PASS_CHARACTERS + 1, Workspace(spark, "contamination")
    documents = documents.drop("n_words", "n_hit", "item_ids", "contaminated", "_hits")
    marked = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "item_ids": F.lit(None).cast("array<string>"), "_hits": F.lit(None).cast("binary")})
    for k in range(passes):
        windows = _build_windows(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k), size)
        marked = _scan(space.save(marked) if k else marked, windows)
    return marked.withColumn("contaminated", F.col("n_hit") > 0).drop("_hits")


def _scan(marked: DataFrame, windows: Windows) -> DataFrame:
    """Add the occurrences of ``windows`` to what earlier passes found."""
    shared = marked.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            names = batch.schema.names
            for start, count, data, offsets in text_chunks(batch["text"]):
                words, first = hash_words(data, offsets, NON_ALPHANUMERIC)
                hit, texts, found = windows.match(words, first)
                part = batch.slice(start, count)
                items, hits, n_hit = (part[name].to_pylist() for name in ("item_ids", "_hits", "n_hit"))
                of_text = np.searchsorted(texts, np.arange(count + 1))
                for k in np.flatnonzero(np.diff(of_text)).tolist():
                    own = np.packbits(hit[first[k]:first[k + 1]])
                    own = own | np.frombuffer(hits[k], np.uint8) if hits[k] else own
                    hits[k], n_hit[k] = own.tobytes(), int(np.unpackbits(own).sum())
                    items[k] = sorted({*(items[k] or []), *(windows.names[x] for x in found[of_text[k]:of_text[k + 1]])})
                columns = dict(zip(names, part.columns)) | {
                    "n_words": pa.array(np.diff(first)), "n_hit": pa.array(n_hit, pa.int64()),
                    "item_ids": pa.array([x or [] for x in items], pa.list_(pa.string())),
                    "_hits": pa.array(hits, pa.binary())}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return marked.mapInArrow(scan, marked.schema)


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """What ``mark_contamination`` finds, per row of ``documents`` (doc_id, text): ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256`` (of the item ids, joined by commas), ``contaminated`` and ``item_ids``."""
    return mark_contamination(documents.select("doc_id", "text"), benchmark, size).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in windows of ten words of ``benchmark`` items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
