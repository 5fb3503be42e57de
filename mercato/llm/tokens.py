"""Token ids of whole texts, with the ids of words seen before kept per worker.

Words repeat far more often than texts do. A batch's texts are split into words by Arrow, each
distinct word is looked up once, and NumPy gathers the ids of all texts, so Python handles neither
single tokens nor repeated words.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mercato.llm.words import text_chunks

#: Bytes of text whose ids are gathered at once; a longer single text is still handled whole.
CHUNK_BYTES = 1 << 22


def fill_null_texts(texts: pa.Array) -> pa.Array:
    """A null text counts as empty."""
    return texts.cast(pa.large_string()).fill_null("")


def slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of bounded size: the first one's row, and their texts without nulls."""
    texts = fill_null_texts(texts)
    for start, count, _, _ in text_chunks(texts, max_bytes):
        yield start, texts.slice(start, count)


def fold_case(texts: pa.Array) -> pa.Array:
    """A-Z as a-z."""
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    for _, count, data, offsets in text_chunks(texts, 1 << 62):
        return pa.LargeStringArray.from_buffers(count, pa.py_buffer(offsets), pa.py_buffer(small[data]))
    return texts


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of all ``starts`` and ``sizes``, end to end."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class WordValues:
    """Runs of numbers per word, computed by ``find`` for words not met before; at most ``max_words`` are kept.

    ``find`` returns the values of some words end to end, and how many each word has.
    """

    def __init__(self, find: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int):
        self.find, self.max_words = find, max_words
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.values, self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def lookup(self, words: list[str]) -> np.ndarray:
        """Numbers of distinct ``words``, which stay valid until the next call; ``starts`` and ``sizes`` tell their values' places."""
        if len(self.numbers) > self.max_words:
            self.clear()
        number = np.fromiter(map(self.numbers.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(number < 0)
        if len(new):
            unknown = [words[k] for k in new.tolist()]
            values, sizes = self.find(unknown)
            number[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
            self.numbers.update(zip(unknown, number[new].tolist()))
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.values = np.concatenate([self.values, values]) if len(self.values) else values
        return number


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words between single blanks, each text's words as positions in that list, and the texts' offsets among them."""
    parts = pc.split_pattern(texts, " ")
    words = parts.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return words.dictionary.to_pylist(), words.indices.to_numpy(), offsets


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, a word at a time.

    Both byte-level and word-end tokenizers treat a single blank between two words as a boundary
    that no token crosses, so a text's ids are its words' ids in a row. A text with a blank after
    other white space is encoded whole, as runs of white space can form tokens of their own.
    Strings of special tokens in a text become these tokens, as the library does by default, or
    ordinary text if ``plain_specials`` is set.
    """

    #: A blank after white space, or the character that parts words while new ones are encoded.
    WHOLE = r"[\s\x0b\x1c-\x1f\x85\p{Z}] |\x00"
    #: Letters of English and western European languages; each has a lower-case form of one letter.
    LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
    PLAIN = re.compile(f"([{LETTERS}]+)([.,;:!?]*)")

    def __init__(self, path: str, max_words: int = 1_000_000, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.border = self.encode_text(" \x00")
        self.before = self.as_seen("a")[:-1]
        self.letters = {ord(c): self.as_seen(c).removeprefix(self.before) for c in self.LETTERS}
        #: Where A-Z count as a-z they are made so first, which leaves fewer words; not in a text with a special token's string in any case.
        self.folds = all(self.letters[k] == self.letters[k + 32] for k in range(ord("A"), ord("Z") + 1))
        specials = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self.WHOLE + (f"|(?i:{'|'.join(specials)})" if self.folds and specials else "")
        self.encode_marks = functools.cache(lambda marks: self.encode_text(marks).tolist())
        self.words = WordValues(self.encode_words, max_words)

    def as_seen(self, word: str) -> str:
        """What the tokenizer's model is given for a blank and then ``word``, which must be one piece."""
        text = self.tokenizer.normalizer.normalize_str(f" {word}") if self.tokenizer.normalizer else f" {word}"
        (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return piece

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a blank before it, and how many each has.

        A word of common letters is one piece to the tokenizer, and so are punctuation marks behind it,
        so its model is given the letters as it is used to see them. That takes a third of the time.
        """
        find, ids, ends, places, rest = self.tokenizer.model.tokenize, [], [], [], []
        for k, word in enumerate(words):
            if found := self.PLAIN.fullmatch(word):
                letters, marks = found.groups()
                ids += [token.id for token in find(self.before + letters.translate(self.letters))]
                if marks:
                    ids += self.encode_marks(marks)
                ends.append(len(ids))
                places.append(k)
            else:
                rest.append(k)
        values, lengths = self.encode_in_rows([words[k] for k in rest])
        lengths = np.concatenate([np.diff(np.array(ends, np.int64), prepend=0), lengths])
        values, order = np.concatenate([np.array(ids, np.uint32), values]), np.argsort(np.array(places + rest, np.int64))
        return gather(values, (np.cumsum(lengths) - lengths)[order], lengths[order]), lengths[order]

    def encode_in_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words; in a row, with a border between two words, they cost less than one by one."""
        found, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(words), 8192):
            row = "".join([f" {word} \x00" for word in words[i:i + 8192]])
            ids = np.array(self.tokenizer.encode_batch_fast([row], add_special_tokens=False)[0].ids, np.uint32)
            borders = np.flatnonzero(ids == self.border[-1])
            sizes.append(np.diff(borders, prepend=-1) - len(self.border))
            own = np.ones(len(ids), bool)
            for k in range(len(self.border)):
                own[borders - k] = False
            found.append(ids[own])
        return np.concatenate(found), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (without nulls) end to end, and each text's offset among them."""
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        by_word = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        distinct, at, offsets = split_words(fold_case(by_word) if self.folds else by_word)
        number = self.words.lookup(distinct)[at]
        starts, sizes = self.words.starts[number], self.words.sizes[number]
        sizes[offsets[:-1]] = 0  # no blank stands before the first word
        ids, before = gather(self.words.values, starts, sizes), np.concatenate([[0], np.cumsum(sizes)])[offsets]
        first = pc.list_element(pc.split_pattern(texts, " ", max_splits=1), 0).to_pylist() if len(texts) else []
        heads = [x.ids for x in self.tokenizer.encode_batch_fast(first, add_special_tokens=False)] if first else []
        for k in np.flatnonzero(whole).tolist():
            heads[k] = self.encode_text(texts[k].as_py())
        head_sizes = np.fromiter(map(len, heads), np.int64, len(heads))
        ends = before[1:] + np.cumsum(head_sizes)
        result = np.empty(len(ids) + int(head_sizes.sum()), np.uint32)
        places = np.repeat(before[:-1], head_sizes) + np.arange(int(head_sizes.sum()))
        rest = np.ones(len(result), bool)
        rest[places] = False
        result[places] = np.concatenate([np.asarray(x, np.uint32) for x in heads]) if heads else 0
        result[rest] = ids
        return result, np.concatenate([[0], ends])

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every text's row and its ids with ``end_id`` behind them, as little-endian unsigned 32-bit integers."""
        for start, part in slices(texts):
            ids, offsets = self.encode(part)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]), start):
                yield k, ids[a:b]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, max_words: int = 1_000_000, plain_specials: bool = False) -> TextEncoder:
    """The encoder of a file, kept while its Python worker lives; a million words take about 250 MB."""
    return TextEncoder(path, max_words, plain_specials)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
