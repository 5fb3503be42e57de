"""Best-fit packing of documents into token sequences of one length.

Only how many pieces there are of each length decides the plan, so it is made from at most
``capacity`` counts, whatever the size of the corpus; Spark then numbers the pieces of each length
and gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, read_table
from mercato.llm.tokens import text_encoder, tokenizer_path
from mercato.session import ship_code

#: Pieces of one length that are numbered in one group.
GROUP_ROWS = 50_000
#: Words whose ids a worker keeps; packing often follows other work, so it leaves room for that.
KEPT_WORDS = 500_000


def exact_fill(gap: int, free: np.ndarray) -> list[int]:
    """One, two or three available lengths that sum to ``gap``, largest first; empty if none do.

    ``free[n]`` is the number of available pieces of length ``n``.
    """
    if gap < len(free) and free[gap] > 0:
        return [gap]
    if pair := _exact_pair(gap, free):
        return pair
    have = (free[:gap] > 0).astype(np.float64)
    sums = np.convolve(have, have)  # sums[n] > 0: two lengths sum to n
    first = np.flatnonzero(have)[::-1]
    for a in first[sums[gap - first] > 0.5].tolist():
        free[a] -= 1
        pair = _exact_pair(gap - a, free)
        free[a] += 1
        if pair:
            return [a, *pair]
    return []


def _exact_pair(gap: int, free: np.ndarray) -> list[int]:
    a = np.arange((gap + 1) // 2, gap)
    both = (free[a] > 0) & (free[gap - a] > 0) & ((2 * a != gap) | (free[a] > 1))
    return [int(a[both][-1]), gap - int(a[both][-1])] if both.any() else []


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n`` from 1 to ``capacity``.

    The longest piece left opens a sequence. Its gap is filled exactly by up to three lengths if
    they are available; otherwise the longest piece that fits goes in and the smaller gap is tried.
    The same combination is repeated while its pieces last, so each uses up a length. Rows: length,
    first piece number, pieces per sequence, repeats, first sequence, offset.
    """
    free, used, slots, sequence = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64), [], 0
    longest = capacity
    while True:
        while longest and not free[longest]:
            longest -= 1
        if not longest:
            return np.array(slots, np.int64).reshape(-1, 6)
        combination, gap = {longest: 1}, capacity - longest
        free[longest] -= 1
        while gap:
            fill = exact_fill(gap, free)
            if not fill:
                fitting = np.flatnonzero(free[:gap + 1])
                fill = [int(fitting[-1])] if len(fitting) else []
            for length in fill:
                free[length] -= 1
                combination[length] = combination.get(length, 0) + 1
                gap -= length
            if not fill:
                break
        for length, n in combination.items():
            free[length] += n
        repeats, offset = min(int(free[length]) // n for length, n in combination.items()), 0
        for length, n in combination.items():
            slots.append((length, used[length], n, repeats, sequence, offset))
            used[length] += n * repeats
            free[length] -= n * repeats
            offset += n * length
        sequence += repeats


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity``; a cut text's first piece may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A null text counts as empty.
    """
    ship_code(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, KEPT_WORDS)
        for batch in batches:
            rows, doc_ids = [], batch["doc_id"].to_pylist()
            for row, ids in encoder.encode_all(batch["text"], end_id):
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    rows.append((doc_ids[row], piece, start, end - start, zlib.crc32(ids[start:end])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    names, kinds = ["doc_id", "piece", "start", "length", "ids_crc32"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, ...), dropping none.

    Pieces of one length are numbered in groups of bounded size, so a length that most pieces have
    is no single group. The plan sent to all tasks has at most 64 rows per length.
    """
    space = Workspace(pieces.sparkSession, "pieces")
    pieces = space.save(pieces)
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(by_length)] = list(by_length.values())
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    plan_keys = plan[:, 0] * (1 << 48) + plan[:, 1]

    groups = int(max(by_length.values(), default=0)) // GROUP_ROWS + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("_number", number).join(
        sizes.select("length", "_group", before.alias("_before")), ["length", "_group"]).withColumn(
        "_number", F.col("_number") + F.col("_before")).select(*pieces.columns, "_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["_number"].to_numpy()
            slot = plan[np.searchsorted(plan_keys, length * (1 << 48) + number, side="right") - 1]
            k = number - slot[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(slot[:, 4] + k // slot[:, 2]),
                                              pa.array(slot[:, 5] + length * (k % slot[:, 2]))], names)

    names = [*pieces.columns, "sequence_id", "offset"]
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack whole ``documents`` (doc_id, text), each closed by id 0, into sequences of ``capacity`` tokens."""
    return pack(token_pieces(documents, tokenizer_path("byte_bpe_50k.json", tokenizers), 0, capacity), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
