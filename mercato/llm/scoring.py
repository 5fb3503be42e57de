"""Language-model scores by a weighted backoff automaton of word n-grams.

Contexts of up to two words are states, and every word seen after one is an arc with its smoothed
probability. Where a state has no arc for a word, its failure arc leads to the next shorter context
at the cost of a weight, down to the root, which has an arc for every word. Each text is read once
from left to right, carrying the state.

The model is the counts of all n-grams of the training texts, so it grows with them, and no task
holds it whole. Texts are cut into slices of bounded size. Each slice asks for the counts of its own
n-grams and builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, read_table
from mercato.llm.words import HashIndex, hash_windows, hash_words, mix, text_chunks
from mercato.session import ship_code

#: Hash of the token that ends every text.
END = np.uint64(0x5EED0FE11DE7A11E)
ORDER = 3
#: A context seen c times gives its own counts sqrt(c) parts of the probability, and the next shorter context so many.
SHORTER_PARTS = 4.0
#: Tokens of a slice (a longer text is one slice), and of each order's n-grams that are counted together.
SLICE_TOKENS = 800_000
BUCKET_TOKENS = 1_500_000
#: Tokens that the automaton reads one by one; so long stretches of texts are read side by side.
STRETCH = 256
#: N-grams are told apart by the first 56 bits of their hashes; the last bit then tells whether one stands in a training text.
GRAM, TRAINING, BITS = np.uint64(0xFFFFFFFFFFFFFF00), np.uint64(1), np.uint64(8)


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, compressed: small values take little room that way."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _groups(ascending: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(ascending)), bool), ascending[1:] != ascending[:-1]]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of whole texts: their distinct words' hashes, and every token as a number among these."""
    def sliced() -> pa.RecordBatch:
        ids, held_out, sizes, tokens = zip(*held)
        words, numbers = np.unique(np.concatenate(tokens), return_inverse=True)
        one = lambda parts: pa.ListArray.from_arrays([0, sum(map(len, parts))], pa.concat_arrays(parts))
        return pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId() << 32 | number]), one(ids), one(held_out), one([pa.array(x) for x in sizes]),
            pa.array([_pack(words)]), pa.array([_pack(numbers.astype(np.uint32))]), pa.array([len(numbers)])],
            ["slice", "doc_ids", "held_out", "sizes", "words", "tokens", "n_tokens"])

    held, size, number = [], 0, 0
    for batch in batches:
        for start, count, data, offsets in text_chunks(batch["text"]):
            words, first = hash_words(data, offsets)
            held.append((batch["doc_id"].slice(start, count), batch["held_out"].slice(start, count), np.diff(first) + 1, np.insert(words, first[1:], END)))
            size += len(held[-1][-1])
            if size >= SLICE_TOKENS:
                yield sliced()
                held, size, number = [], 0, number + 1
    if held:
        yield sliced()


class Slice:
    """One slice's texts as read from its row."""

    def __init__(self, row: dict):
        self.words, self.tokens = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.asarray(row["sizes"], np.int64))])
        self.text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.held_out = np.asarray(row["held_out"], bool)

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Where an n-gram starts that lies in one text, and its hash."""
        found = hash_windows(self.words[self.tokens], order)
        whole = np.flatnonzero(self.text[:len(found)] == self.text[order - 1:order - 1 + len(found)])
        return whole, found[whole] & GRAM


def _count_requests(buckets: int):
    """Per slice, order and range of hashes: the slice's distinct n-grams and how often its training texts hold each."""
    bounds = np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(len(batch))):
            own = Slice(row)
            for order in range(1, ORDER + 1):
                start, grams = own.grams(order)
                grams |= ~own.held_out[own.text[start]]
                grams.sort()
                at = _groups(grams & GRAM)
                if len(at):
                    n, grams = np.add.reduceat((grams & TRAINING).astype(np.int64), at), grams[at] & GRAM
                    cuts = [*np.searchsorted(grams, bounds).tolist(), len(grams)]
                    some = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([order] * len(some), pa.int32()), pa.array([k for k, _, _ in some]), pa.array([row["slice"]] * len(some)),
                        pa.array([_pack(np.diff(grams[a:b] >> BITS, prepend=np.uint64(0))) for _, a, b in some]), pa.array([_pack(n[a:b]) for _, a, b in some])],
                        ["size", "bucket", "slice", "grams", "n"])
    return ask


def _add_up(requests: pa.Table) -> pa.Table:
    """Answer all requests for one range of hashes with the counts over all slices, in the requests' order.

    The first answer also tells how many n-grams and occurrences the range has in training texts.
    """
    grams = [np.cumsum(_unpack(x.as_py(), np.uint64)) for x in requests["grams"]]
    n, ends = np.concatenate([_unpack(x.as_py(), np.int64) for x in requests["n"]]), np.cumsum([len(x) for x in grams])[:-1]
    grams = np.concatenate(grams)
    order = np.argsort(grams)
    at = _groups(grams[order])
    sums = np.add.reduceat(n[order], at)
    n[order] = np.repeat(sums, np.diff(at, append=len(order)))
    once = lambda x: pa.array([int(x), *[0] * len(ends)])
    return pa.table({"slice": requests["slice"], "size": requests["size"], "bucket": requests["bucket"],
                     "n": pa.array([_pack(x) for x in np.split(n, ends)]), "distinct": once(np.count_nonzero(sums)), "total": once(sums.sum())})


class Automaton:
    """The states and arcs that a slice's texts can reach.

    State 0 is the root, then come the slice's words and then its pairs of words. ``to``, ``weight``
    and ``arcs`` hold the arcs of all states but the root, whose arc for a word leads to the word's
    state; ``fail`` and ``backoff`` hold the failure arcs. Weights are log10 of probabilities.
    """

    def __init__(self, own: Slice, counts: list[np.ndarray], total: int, distinct: int):
        """``counts``: of each order's distinct n-grams, in the order of their hashes."""
        n_words, shorter = len(own.words), lambda n: SHORTER_PARTS / (SHORTER_PARTS + np.sqrt(n))
        self.count = np.empty(n_words, np.int64)
        self.count[np.argsort(hash_windows(own.words, 1))] = counts[0]
        chance, n, number, states = (self.count + 1) / (total + distinct + 1), self.count, own.tokens, 1
        self.root = np.log10(chance)
        fail, backoff, keys, to, weight = [np.zeros(n_words + 1, np.int64)], [np.zeros(1), np.log10(shorter(n))], [], [], []
        for order in range(2, ORDER + 1):
            start, grams = own.grams(order)
            by_hash = np.argsort(grams)
            at = _groups(grams[by_hash])
            example = start[by_hash[at]]
            left, right, word = number[example], number[example + 1], own.tokens[example + order - 1]
            more, seen = counts[order - 1], n[left]
            chance = (1 - shorter(seen)) * more / np.maximum(seen, 1) + shorter(seen) * chance[right]
            known, after = np.flatnonzero(more), states + len(n)
            keys.append(((states + left) << 32 | word)[known])
            weight.append(np.log10(chance[known]))
            if order < ORDER:
                to.append(after + known)
                fail.append(states + right)
                backoff.append(np.log10(shorter(more)))
                number = np.zeros(len(own.tokens) + 1, np.int64)
                number[start[by_hash]] = np.repeat(np.arange(len(at)), np.diff(at, append=len(by_hash)))
                n, states = more, after
            else:
                to.append(states + right[known])
        self.arcs = HashIndex(mix(np.concatenate(keys).view(np.uint64)))
        self.to, self.weight, self.fail, self.backoff = map(np.concatenate, (to, weight, fail, backoff))

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each of many states: the next states, and the words' log probabilities."""
        state, after, gained = state.copy(), word + 1, np.zeros(len(state))
        left = np.flatnonzero(state)
        while len(left):
            arc = self.arcs.find(mix((state[left] << 32 | word[left]).view(np.uint64)))
            hit = arc >= 0
            gained[left[hit]] += self.weight[arc[hit]]
            after[left[hit]] = self.to[arc[hit]]
            left = left[~hit]
            gained[left] += self.backoff[state[left]]
            state[left] = self.fail[state[left]]
            left = left[state[left] > 0]
        at_root = state == 0
        gained[at_root] += self.root[word[at_root]]
        return after, gained

    def score(self, own: Slice) -> np.ndarray:
        """Log probability of every text, read from left to right.

        A state is at most the last two words, so a stretch within a text takes its first state from the two before it.
        """
        sizes = np.diff(own.first)
        text = np.repeat(np.arange(len(sizes)), -(-sizes // STRETCH))
        begin = own.first[text] + STRETCH * (np.arange(len(text)) - np.searchsorted(text, text))
        end = np.minimum(begin + STRETCH, own.first[text + 1])
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(1 - ORDER, min(STRETCH, int(sizes.max()))):
            live = np.flatnonzero((begin + step >= own.first[text]) & (begin + step < end))
            state[live], gained = self.read(state[live], own.tokens[begin[live] + step])
            if step >= 0:
                total[live] += gained
        return np.bincount(text, total, len(sizes))


def score_texts(documents: DataFrame) -> DataFrame:
    """Score whole ``documents`` (doc_id, text, held_out) by a model of those that aren't held out.

    A-Z count as a-z, words are parted by white space, and each text has one more token, its end; a
    null text has that alone. Returns one row per row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``base_score`` (log10
    probability by word counts plus one) and ``score`` (by the automaton). Null and repeated ids are
    kept as they are, and a null ``held_out`` counts as false.
    """
    spark = documents.sparkSession
    ship_code(spark)
    space = Workspace(spark, "scoring")
    slices = space.save(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out")).mapInArrow(
        _cut, "slice long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, tokens binary, n_tokens long"))
    buckets = (slices.agg(F.sum("n_tokens")).first()[0] or 0) // BUCKET_TOKENS + 1
    counts = space.save(slices.select("slice", "held_out", "sizes", "words", "tokens")
                        .mapInArrow(_count_requests(buckets), "size int, bucket long, slice long, grams binary, n binary")
                        .groupBy("size", "bucket").applyInArrow(_add_up, "slice long, size int, bucket long, n binary, distinct long, total long"))
    total, distinct = counts.where("size = 1").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("total", "distinct"))).first()

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        row = row.to_pylist()[0]
        own = Slice(row)
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(ORDER)]
        for answer in answers.sort_by([("size", "ascending"), ("bucket", "ascending")]).to_pylist():
            found[answer["size"] - 1].append(_unpack(answer["n"], np.int64))
        automaton = Automaton(own, [np.concatenate(x) for x in found], total, distinct)
        sums = lambda x: np.bincount(own.text, x[own.tokens], len(own.held_out))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": own.held_out, "n_tokens": np.diff(own.first),
                         "n_known": sums(automaton.count > 0).astype(np.int64), "train_tokens": np.full(len(own.held_out), total),
                         "base_score": sums(automaton.root), "score": automaton.score(own)})

    return slices.drop("n_tokens").groupBy("slice").cogroup(counts.select("slice", "size", "bucket", "n").groupBy("slice")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` by a model that has read six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))
