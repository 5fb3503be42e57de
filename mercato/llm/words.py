"""Words and word shingles of whole Arrow batches as 64-bit hashes, computed with NumPy.

A string column's UTF-8 bytes lie end to end in one Arrow buffer, so the words of thousands of
texts are found and hashed in a few array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b"\t\n\x0b\x0c\r "
#: Every ASCII byte but 0-9 and a-z; upper case is folded before the test.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Bytes hashed at once; a longer single text is still hashed whole.
CHUNK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> _SHIFT)) * _STEP
    x = (x ^ (x >> _SHIFT)) * _STEP
    return x ^ (x >> _SHIFT)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2^64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:count]


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``max_bytes`` (or one longer row).

    Yields first row, number of rows, their UTF-8 bytes and the rows' offsets in those bytes. A
    null text has no bytes.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last - first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE
               ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the offset of its first word (one entry more than texts).

    A-Z count as a-z. A word is a maximal run of bytes outside ``separators``, within one text.
    """
    n_texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    breaks = np.zeros(256, bool)
    breaks[np.frombuffer(separators, np.uint8)] = True
    inside = ~breaks[folded][data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | starts_text[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | starts_text[1:])) + 1
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[folded][data] * powers(_BASE, len(data)), out=summed[1:])
    hashes = mix((summed[ends] - summed[starts]) * powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; windows that cross a text's end are the caller's to drop."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return mix(total)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, ascending within it, and each text's offsets among them.

    A text of fewer than ``size`` words, but not none, has its whole word sequence as one shingle.
    """
    counts = np.diff(first)
    n_windows = np.where(counts >= size, counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), n_windows)
    position = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + first[text]
    shingles = hash_windows(words, size)[position]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([hash_windows(words[first[i]:first[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
        text, shingles = np.concatenate([text, short]), np.concatenate([shingles, mix(whole + counts[short].astype(np.uint64))])
    order = np.argsort(shingles)
    narrow = np.uint16 if len(counts) < 1 << 16 else np.int64  # 16-bit keys are sorted by radix
    order = order[np.argsort(text[order].astype(narrow), kind="stable")]
    text, shingles = text[order], shingles[order]
    if len(text):
        keep = np.concatenate([[True], (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])])
        text, shingles = text[keep], shingles[keep]
    return shingles, np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int64)


class HashIndex:
    """Finds 64-bit hashes among distinct ``keys``; as hashes are even, their first bits tell where to look."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted((self.keys >> self.shift).astype(np.int64), np.arange((1 << bits) + 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position in ``keys`` as given to the index, or -1."""
        slot = (keys >> self.shift).astype(np.int64)
        at, end, found = self.starts[slot], self.starts[slot + 1], np.full(len(keys), -1, np.int64)
        left = np.flatnonzero(at < end)
        while len(left):
            here = at[left]
            hit = self.keys[here] == keys[left]
            found[left[hit]] = self.order[here[hit]]
            at[left] += 1
            left = left[~hit & (here + 1 < end[left])]
        return found
