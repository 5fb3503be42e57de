"""SentencePiece ids by a table of prefixes, without merging.

Merging pairs by their scores has one outcome for every prefix of a text, so each prefix has one
last token. It is the longest piece that ends there and would stay apart from the last token of
what lies before it. The table of last tokens is filled from left to right: an automaton finds the
pieces that end at a place, and two tokens are tested by undoing their merges, latest first. The
ids are then read off backwards.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.storage import read_table
from mercato.llm.tokens import WordValues, gather, slices, split_words, tokenizer_path
from mercato.session import ship_code

BLANK = "▁"
_UNKNOWN = -1
_NEVER = 1 << 40
#: Pairs of tokens whose test is remembered.
KEPT_PAIRS = 4_000_000


class PieceEncoder:
    """Encodes texts as the ``sentencepiece`` library does with a BPE model that keeps texts as they are.

    Blanks count as the character U+2581, one stands before every text, and characters without a
    piece become one id per byte. No piece has a blank behind another character, so words are
    encoded one by one, and those met before are looked up.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.width = model.get_piece_size()
        every = range(self.width)
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pieces = {model.id_to_piece(k): k for k in every
                  if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("pieces may hold blanks at their beginning only")
        # Several blanks are merged after everything else, from the left, so the longest runs come first.
        self.runs = sorted(((len(x), k) for x, k in pieces.items() if not x.strip(BLANK)), reverse=True)
        pieces = {x: k for x, k in pieces.items() if len(x) == 1 or x.strip(BLANK)}
        self.sizes = np.ones(len(every), np.int64)
        self.sizes[list(pieces.values())] = list(map(len, pieces))
        self.sizes = self.sizes.tolist()
        merges = sorted((x for x in pieces if len(x) > 1), key=lambda x: -model.get_score(pieces[x]))
        self.turn = dict.fromkeys(every, -1)  # when a piece is merged; single characters are there from the start
        self.turn.update((pieces[x], turn) for turn, x in enumerate(merges))
        self.merged = {(pieces[x[:cut]], pieces[x[cut:]]): self.turn[pieces[x]] for x in merges for cut in range(1, len(x))
                       if x[:cut] in pieces and x[cut:] in pieces}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(pieces, key=len):
            own = pieces[piece]
            cuts = [(pieces.get(piece[:cut]), pieces.get(piece[cut:])) for cut in range(1, len(piece))]
            halves = [(a, b) for a, b in cuts if self._reachable(a) and self._reachable(b) and self._apart(a, b, self.turn[own])]
            if halves:
                self.halves[own] = halves[0]
            if self._reachable(own):
                self.automaton.add_word(piece, own)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words = WordValues(self.encode_words, max_words)

    def _reachable(self, token: int | None) -> bool:
        return token is not None and (self.turn[token] < 0 or token in self.halves)

    def _apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before the turn ``until`` joins characters of two neighbouring tokens."""
        left_until = right_until = until
        while True:
            turn = self.merged.get((left, right), _NEVER)
            if turn < left_until and turn <= right_until and turn < until:  # of equal merges the left one comes first
                return False
            if self.turn[left] > self.turn[right]:
                left_until, left = self.turn[left], self.halves[left][1]
            elif self.turn[right] >= 0:
                right_until, right = self.turn[right], self.halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one or more blanks (as U+2581) and the characters up to the next blank."""
        blanks = len(word) - len(word.lstrip(BLANK))
        text = word[max(0, blanks - 1):]
        last: list[int] = []  # of every prefix its last token
        done, sizes, pairs = 0, self.sizes, self.pairs
        for end, token in self.automaton.iter(text):  # longer pieces first
            if end < done:
                continue
            if end > done:
                last += [_UNKNOWN] * (end - done)
                done = end
            before = end - sizes[token]
            if before >= 0:
                pair = last[before] << 32 | token
                apart = pairs.get(pair)
                if apart is None:
                    apart = pairs[pair] = last[before] == _UNKNOWN or self._apart(last[before], token)
                if not apart:
                    continue
            last.append(token)
            done += 1
        last += [_UNKNOWN] * (len(text) - done)
        ids, at = [], len(text)
        while at:
            token = last[at - 1]
            if token == _UNKNOWN:
                ids += [self.byte_ids[byte] for byte in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= sizes[token]
        if blanks > 1:
            left = blanks - 1
            if sizes[ids[-1]] == 1 and text[0] == BLANK:  # the last blank has not joined the word
                left, ids = blanks, ids[:-1]
            run = []
            for size, token in self.runs:
                run += [token] * (left // size)
                left %= size
            ids += reversed(run)
        return ids[::-1]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a blank before it, and how many each has."""
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        found = [self.encode_word(BLANK + word) for word in words]
        return np.fromiter(itertools.chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (without nulls) end to end, and each text's offset among them."""
        several = pc.match_substring_regex(texts, f"^ |  |{BLANK}")
        if pc.any(several).as_py():
            texts = pc.replace_with_mask(texts, several, pa.array(map(_mark_runs, texts.filter(several).to_pylist()), texts.type))
        distinct, at, offsets = split_words(texts)
        number = self.words.lookup(distinct)[at]
        starts, sizes = self.words.starts[number], self.words.sizes[number]
        sizes[offsets[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = 0
        return gather(self.words.values, starts, sizes), np.concatenate([[0], np.cumsum(sizes)])[offsets]


def _mark_runs(text: str) -> str:
    """``text`` with a plain blank where a word begins and U+2581 for the other blanks before it."""
    lead = len(text) - len(text.lstrip(f" {BLANK}"))
    return BLANK * lead + re.sub(f"[ {BLANK}]+", lambda run: " " + BLANK * (len(run[0]) - 1), text[lead:])


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str, max_words: int = 1_000_000) -> PieceEncoder:
    """The encoder of a file, kept while its Python worker lives."""
    return PieceEncoder(path, max_words)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Ids of whole ``documents`` (doc_id, text): columns ``doc_id`` and ``ids``; null and empty texts have none."""
    ship_code(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for start, texts in slices(batch["text"]):
                ids, offsets = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(documents.dtypes)['doc_id']}, ids array<int>")


def piece_digests(encoded: DataFrame, model: str) -> DataFrame:
    """Sizes and digests of what ``encode_pieces`` returns, and of the texts decoded from it.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    ship_code(encoded.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(model).library
        for batch in batches:
            ids, offsets = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            rows = [ids[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in rows], pa.string()),
                pa.array([hashlib.sha256(library.decode(x.tolist()).encode()).hexdigest() for x in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, f"doc_id {dict(encoded.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of all ``documents``, as digests, and those of the texts that they decode to."""
    model = tokenizer_path("piece_bpe_32k.model", tokenizers)
    return piece_digests(encode_pieces(read_table(spark, folder, "documents"), model), model)
