"""Token archives: whole texts as token ids, compressed by a Re-Pair grammar per shard.

In each shard the frequent pairs of neighbouring ids become nonterminals, again and again. A shard
stores the rules, every nonterminal's expansion length and each document's place, so a single
document, or part of one, is decoded without the rest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, filesystem, read_table, write_file
from mercato.llm.tokens import text_encoder, tokenizer_path
from mercato.session import fresh_subdir, ship_code, warehouse_dir

#: Tokens after which a shard is closed; a longer document fills one alone.
SHARD_TOKENS = 1 << 20
#: Words whose ids a worker keeps, in about 400 MB.
KEPT_WORDS = 1_700_000
_HEADER = struct.Struct("<8s5q")
_MAGIC = b"REPAIR01"


def build_grammar(ids: np.ndarray, last: np.ndarray, first_nonterminal: int, max_symbols: int = 1 << 16,
                  min_count: int = 24, max_rounds: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by nonterminals until no pair occurs ``min_count`` times.

    ``last`` marks each document's last id; no pair crosses it. A round replaces all pairs found
    frequent, from left to right where they overlap. Returns the remaining symbols, their ``last``
    marks and the rules (pairs of earlier symbols, numbered from ``first_nonterminal``).
    """
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    next_symbol = first_nonterminal
    for _ in range(max_rounds):
        if len(symbols) < 2 or next_symbol >= max_symbols:
            break
        left, right = symbols[:-1], symbols[1:]
        slot = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)
        slot[last[:-1]] = 0
        often = np.bincount(slot, minlength=1 << 20) >= min_count  # never less than a pair's own count
        often[0] = False
        at = np.flatnonzero(often[slot])
        pairs, which, counts = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at],
                                         return_inverse=True, return_counts=True)
        best = np.flatnonzero(counts >= min_count)
        best = best[np.argsort(-counts[best], kind="stable")][:max_symbols - next_symbol]
        if not len(best):
            break
        number = np.zeros(len(pairs), np.uint32)
        number[best] = np.arange(next_symbol, next_symbol + len(best), dtype=np.uint32)
        taken = number[which] > 0
        at, new = at[taken], number[which[taken]]
        run_start = np.concatenate([[True], np.diff(at) != 1])
        start = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - start) % 2 == 0  # in a run of overlapping pairs, every second one
        at, new = at[free], new[free]
        symbols = symbols.copy()
        symbols[at] = new
        last = last.copy()
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([pairs[best] >> np.uint64(32), pairs[best] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        next_symbol += len(best)
    return symbols, last, np.concatenate(rules)


def _expand(symbols: np.ndarray, rules: np.ndarray, first_nonterminal: int) -> np.ndarray:
    while (nonterminal := symbols >= first_nonterminal).any():
        place = np.cumsum(1 + nonterminal) - 1 - nonterminal
        out = np.empty(len(symbols) + int(nonterminal.sum()), np.uint32)
        out[place] = symbols
        pair = rules[symbols[nonterminal] - first_nonterminal]
        out[place[nonterminal]], out[place[nonterminal] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def write_shard(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A shard of documents (each at least one id) in the archive's format."""
    counts = np.array([len(x) for x in texts], np.int64)
    ids = np.concatenate(texts)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    first_nonterminal = int(ids.max()) + 1
    symbols, last, rules = build_grammar(ids, last, first_nonterminal)
    lengths = np.ones(first_nonterminal + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), first_nonterminal):
        lengths[k] = lengths[a] + lengths[b]
    width = 2 if first_nonterminal + len(rules) <= 1 << 16 else 4
    known = np.array([x is not None for x in doc_ids])
    body = b"".join([
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), known.tobytes(), counts.astype("<i8").tobytes(),
        (np.flatnonzero(last) + 1).astype("<i8").tobytes(), rules.astype("<u4").tobytes(),
        lengths[first_nonterminal:].astype("<u4").tobytes(), symbols.astype(f"<u{width}").tobytes()])
    return _HEADER.pack(_MAGIC, len(doc_ids), first_nonterminal, len(rules), len(symbols), width) + body


class Shard:
    """One shard read from ``data`` at ``offset``; ``end`` is the offset behind it."""

    def __init__(self, data: bytes, offset: int = 0):
        magic, docs, self.first_nonterminal, n_rules, n_symbols, width = _HEADER.unpack_from(data, offset)
        if magic != _MAGIC:
            raise ValueError("not a token archive")
        self.end = offset + _HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            found = np.frombuffer(data, kind, count, self.end)
            self.end += found.nbytes
            return found

        self.doc_ids, self.known, self.n_tokens, self.symbol_ends = take("<i8", docs), take("?", docs), take("<i8", docs), take("<i8", docs)
        self.rules, lengths = take("<u4", 2 * n_rules).reshape(-1, 2), take("<u4", n_rules)
        self.symbols = take(f"<u{width}", n_symbols)
        self.lengths = np.concatenate([np.ones(self.first_nonterminal, np.int64), lengths])
        self.table = np.concatenate([np.arange(self.first_nonterminal, dtype=np.uint32), _expand(
            np.arange(self.first_nonterminal, self.first_nonterminal + n_rules, dtype=np.uint32), self.rules, self.first_nonterminal)])
        self.places = np.cumsum(self.lengths) - self.lengths

    def decode(self, first: int, last: int) -> np.ndarray:
        """Token ids of the documents at positions ``first`` to ``last - 1`` of the shard."""
        start = self.symbol_ends[first - 1] if first else 0
        symbols = self.symbols[start:self.symbol_ends[last - 1]]
        lengths = self.lengths[symbols]
        before = np.cumsum(lengths) - lengths
        return self.table[np.repeat(self.places[symbols] - before, lengths) + np.arange(int(lengths.sum()))].astype("<u4")


def write_token_archive(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write archives in ascending doc_id order to ``folder``.

    A null text counts as empty; a null doc_id comes first. Returns one row per file: ``part`` (its
    place in the order), ``path`` and ``n_tokens``. A task that is run again writes a new file, and
    only the file of the attempt that succeeded is listed.
    """
    ship_code(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shards, ids, texts, tokens, total = TaskContext.get(), [], [], [], 0, 0
        encoder = text_encoder(tokenizer, KEPT_WORDS)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, text in encoder.encode_all(batch["text"], end_id):
                ids.append(doc_ids[row])
                texts.append(text)
                tokens += len(text)
                if tokens >= SHARD_TOKENS:
                    shards.append(write_shard(ids, texts))
                    ids, texts, tokens, total = [], [], 0, total + tokens
        if ids:
            shards.append(write_shard(ids, texts))
        if shards:
            path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
            write_file(path, b"".join(shards))
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": path, "n_tokens": total + tokens}])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return Workspace(documents.sparkSession, "token-files").save(
        ordered.mapInArrow(write, "part long, path string, n_tokens long"))


def read_token_archive(files: DataFrame) -> DataFrame:
    """Decode every document of the archives that ``write_token_archive`` lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = filesystem(file["path"])
            with store.open_input_file(path) as source:
                data = source.read()
            at, start = 0, file["start"]
            while at < len(data):
                shard = Shard(data, at)
                at, ids = shard.end, shard.decode(0, len(shard.doc_ids))
                ends = np.cumsum(shard.n_tokens)
                begins = ends - shard.n_tokens
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, pa.int64(), mask=~shard.known), pa.array(start + begins), pa.array(shard.n_tokens),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
                start += len(ids)

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (files.select("path", before.alias("start")).repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_archive(spark: SparkSession, folder: str, target: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` as a token archive in a new folder under ``target`` (by default the
    warehouse folder), read it back, and return what it holds per document."""
    files = write_token_archive(read_table(spark, folder, "documents"), fresh_subdir(target or warehouse_dir(spark), "token-archive"),
                                tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1)
    return read_token_archive(files)
