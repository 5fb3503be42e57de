"""Alignment of two tokenizers' ids on the same texts, and how often ids correspond.

Both tokenizers cut a text's bytes, and where a token of each ends, one group of ids on one side
stands for one group on the other. Dictionaries from ends to positions give these places as a set
intersection. Neither tokenizer joins words, so words are aligned one by one and looked up later.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.pieces import BLANK, PieceEncoder
from mercato.llm.storage import Workspace, read_table
from mercato.llm.tokens import TextEncoder, WordValues, gather, slices, split_words, tokenizer_path
from mercato.session import ship_code

#: Counted id pairs that are sent to every task at once; more of them take several passes.
PASS_PAIRS = 4_000_000


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Where tokens of both sequences end, given their sizes in bytes, and how many tokens of each lie before."""
    left_at, right_at = (dict(zip(np.cumsum(sizes).tolist(), range(1, len(sizes) + 1))) for sizes in (left, right))
    ends = sorted(left_at.keys() & right_at.keys())
    return ends, *(np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (left_at, right_at))


def _byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if printable, or else one of those from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {**{chr(byte): byte for byte in printable}, **{chr(256 + k): byte for k, byte in enumerate(others)}}


class Aligner:
    """Aligns texts, with a blank before them, between a byte-level tokenizer and a SentencePiece model.

    Values of a text: numbers of ids on both sides and of groups, then its links as ``left * width + right``.
    """

    def __init__(self, left: str, right: str, max_words: int = 700_000):
        self.left, self.right = TextEncoder(left, 1, plain_specials=True), PieceEncoder(right, 1)
        library, byte_of = self.right.library, _byte_characters()
        vocabulary = self.left.tokenizer.get_vocab(with_added_tokens=False)
        left_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            left_bytes[k] = bytes(byte_of[c] for c in token if c in byte_of)
        self.width = self.right.width
        right_bytes = [library.id_to_piece(k).replace(BLANK, " ").encode() for k in range(self.width)]
        for byte, k in enumerate(self.right.byte_ids):
            right_bytes[k] = bytes([byte])
        self.bytes = left_bytes, right_bytes
        self.sizes = tuple(np.array(list(map(len, x)), np.int64) for x in self.bytes)
        # Ids as written: followed by a comma, or by what ends their side of a group.
        self.names = [(np.array([f"{k}," for k in range(len(x))], object), np.array([f"{k}{end}" for k in range(len(x))], object))
                      for x, end in zip(self.bytes, "|;")]
        self.words = WordValues(self._align_words, max_words)
        self.written: list[str] = []  # the groups of the words that are kept, in their order

    def align(self, texts: list[str], *ids: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Values of all texts end to end, how many each has, and the groups as written.

        ``ids`` are the texts' ids on both sides, end to end, and how many each text has. A text
        whose bytes are not those of its ids has no groups.
        """
        raw = [text.encode() for text in texts]
        whole = b"".join(raw)
        if any(b"".join(map(own.__getitem__, flat.tolist())) != whole for own, (flat, _) in zip(self.bytes, ids)):
            kept = np.ones(len(texts), bool)
            for own, (flat, sizes) in zip(self.bytes, ids):
                ends = np.cumsum(sizes).tolist()
                kept &= [b"".join(map(own.__getitem__, flat[a:b].tolist())) == text for a, b, text in zip([0, *ends], ends, raw)]
            ids = [(flat[np.repeat(kept, sizes)], np.where(kept, sizes, 0)) for flat, sizes in ids]
            raw = [text if keep else b"" for text, keep in zip(raw, kept)]
        (left, n_left), (right, n_right) = ids
        ends, a, b = common_ends(self.sizes[0][left], self.sizes[1][right])
        a_size, b_size = np.diff(a, prepend=0), np.diff(b, prepend=0)
        group_end = np.searchsorted(ends, np.cumsum(list(map(len, raw))), side="right")

        n = a_size * b_size
        group = np.repeat(np.arange(len(ends)), n)
        k = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        links = (left[(a - a_size)[group] + k // b_size[group]].astype(np.int64) * self.width
                 + right[(b - b_size)[group] + k % b_size[group]])
        link_end = np.concatenate([[0], np.cumsum(n)])[group_end]
        heads = np.stack([n_left, n_right, np.diff(group_end, prepend=0)], axis=1)
        values = np.insert(links, np.repeat(np.concatenate([[0], link_end[:-1]]), 3), heads.ravel())

        marks = np.empty(len(left) + len(right), object)
        for flat, cut, size, other, (inner, last) in ((left, a, a_size, b - b_size, self.names[0]), (right, b, b_size, a, self.names[1])):
            text = inner[flat]
            text[cut - 1] = last[flat[cut - 1]]
            marks[np.arange(len(flat)) + np.repeat(other, size)] = text
        marks, cuts = marks.tolist(), [0, *np.concatenate([[0], a + b])[group_end].tolist()]
        return values, np.diff(link_end, prepend=0) + 3, ["".join(marks[x:y]) for x, y in zip(cuts, cuts[1:])]

    def _align_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.words.numbers:
            self.written = []
        values, sizes, written = self.align([" " + word for word in words], self.left.encode_words(words), self.right.encode_words(words))
        self.written += written
        return values, sizes

    def _align_text(self, text: str) -> tuple[np.ndarray, str]:
        left, right = self.left.encode_text(" " + text), self.right.encode(pa.array([text], pa.large_string()))[0]
        values, _, written = self.align([" " + text], (left, np.array([len(left)])), (right, np.array([len(right)])))
        return (values, written[0]) if values[2] else (np.zeros(3, np.int64), "")

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, str]]:
        """Values and written groups of every text (none of them null)."""
        odd = pc.match_substring_regex(texts, f"{self.left.WHOLE}|^ |  |{BLANK}").to_numpy(zero_copy_only=False)
        distinct, at, offsets = split_words(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        number = self.words.lookup(distinct)[at]
        starts, sizes = self.words.starts[number], self.words.sizes[number]
        heads = np.stack([self.words.values[starts + k] for k in range(3)], axis=1)
        links = gather(self.words.values, starts + 3, sizes - 3)
        ends = np.concatenate([[0], np.cumsum(sizes - 3)])[offsets].tolist()
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        for k, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            if odd[k]:
                values, written = self._align_text(texts[k].as_py())
                yield values, written[:-1]
            elif empty[k] or not heads[a:b, 2].all():
                yield np.zeros(3, np.int64), ""
            else:
                yield np.concatenate([heads[a:b].sum(axis=0), links[ends[k]:ends[k + 1]]]), "".join([self.written[x] for x in number[a:b].tolist()])[:-1]


@functools.lru_cache(maxsize=1)
def aligner(left: str, right: str) -> Aligner:
    """The aligner of two tokenizer files, kept while its Python worker lives."""
    return Aligner(left, right)


_ALIGNED = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
            ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]


def align_documents(documents: DataFrame, left: str, right: str, with_groups: bool = True) -> DataFrame:
    """Align whole ``documents`` (doc_id, text) between the tokenizer files ``left`` and ``right``.

    Returns ``doc_id``, the numbers of ids ``n_a`` and ``n_b``, of groups and of links (pairs of ids in
    one group), ``groups`` as ``a1,a2|b1;a3|b2,b3`` with its digest, and the distinct linked ``pairs``
    (left id times the right vocabulary's size plus right id) with their ``times``. Null and empty
    texts, and those that either tokenizer doesn't keep byte by byte, have no ids and an empty digest.
    """
    ship_code(documents.sparkSession)
    fields = [field for field in _ALIGNED if with_groups or field[0] != "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(left, right)
        for batch in batches:
            for start, texts in slices(batch["text"]):
                rows = []
                for values, written in both.read(texts):
                    pairs, times = np.unique(values[3:], return_counts=True)
                    digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
                    rows.append((*values[:3].tolist(), len(values) - 3, digest, *([written] if with_groups else []), pairs, times))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), *(
                    pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), fields))], ["doc_id", *(name for name, _ in fields)])

    kinds = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>", pa.list_(pa.int32()): "array<int>"}
    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(
        [f"doc_id {dict(documents.dtypes)['doc_id']}", *(f"{name} {kinds[kind]}" for name, kind in fields)]))


def count_pairs(aligned: DataFrame, width: int) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair``, ``n``, and whether no pair of the same left id has more (``best``)."""
    ship_code(aligned.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch["pairs"].flatten().to_numpy())
            size += len(held[-1])
            if size > 4_000_000:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / width)))  # a group has at most ``width`` rows
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` of aligned documents by ``n_best``, how many links are a best pair, and ``count_sum``, the sum of all links' counts."""
    space = Workspace(aligned.sparkSession, "pair-counts")
    counts = space.save(counts)
    passes = counts.count() // PASS_PAIRS + 1
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(passes):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).toArrow().sort_by("pair")
        shared = aligned.sparkSession.sparkContext.broadcast(tuple(part[name].to_numpy() for name in ("pair", "n", "best")))
        rated = _add_counts(rated if k == 0 else space.save(rated), shared)
    return rated.drop("pairs", "times")


def _add_counts(rated: DataFrame, shared) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            names, sums = batch.schema.names, []
            pairs, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(batch["pairs"].value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
            times = np.where(pair[at] == pairs, times, 0) if len(pair) else times[:0]
            for name, own in (("n_best", best), ("count_sum", n)):
                total = np.concatenate([[0], np.cumsum(times * own[at] if len(pair) else np.zeros(len(pairs), np.int64))])[ends]
                sums.append((names.index(name), pa.array(batch[name].to_numpy() + np.diff(total))))
            columns = batch.columns
            for k, column in sums:
                columns[k] = column
            yield pa.RecordBatch.from_arrays(columns, names)

    return rated.mapInArrow(add, rated.schema)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the ids of all ``documents`` correspond between a byte-level and a SentencePiece vocabulary."""
    left, right = (tokenizer_path(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = Workspace(spark, "alignment").save(align_documents(read_table(spark, folder, "documents"), left, right, with_groups=False))
    rated = rate_links(aligned, count_pairs(aligned, PieceEncoder(right).width))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
