"""Piece encoding against the library, and token alignment against a plain version, on texts made up here."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mercato.llm import alignment, pieces
from mercato.llm.tokens import tokenizer_path

DOCUMENTS = "doc_id long, text string, pairs string, ids int"
BYTE, PIECE = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
PARTS = ["a", " ", "  ", "\n", "\t", "▁", "ing", "the", "The", "aaaa", "é", "é", "<s>", "<0x0A>", "\x00", "　", "123", "!!??", "\r\n", "😀",
         "梦", "안녕", "------", " " * 15, "<|endoftext|>", "don't", " "]


def odd_texts(count, seed=1):
    draw = random.Random(seed)
    mixed = ["".join(draw.choice(PARTS) + draw.choice(["", " ", ""]) for _ in range(draw.randrange(12))) for _ in range(count)]
    letters = ["".join(draw.choices("abcdehilnorst ", k=60)) for _ in range(count)]
    return ["", " ", "▁", *mixed, *letters, "y" * 30_000 + " the end" * 5_000, mixed[0], mixed[1]]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_are_the_librarys():
    texts = [*odd_texts(3000), *(" " * k + "b" + " " * k for k in range(70))]
    encoder, library = pieces.PieceEncoder(PIECE, max_words=2000), sentencepiece.SentencePieceProcessor(model_file=PIECE)
    for _ in range(2):  # the second time some words are known
        ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(texts)


def test_document_pieces(spark):
    texts = [*odd_texts(200), None]
    documents = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], DOCUMENTS)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE)
    found = {row["doc_id"]: tuple(row)[1:] for row in pieces.piece_digests(pieces.encode_pieces(documents, PIECE), PIECE).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[k] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def plain_alignment(text, byte, piece):
    """Groups of ids between common ends, found token by token."""
    if not text:
        return []
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    left = [(x, bytes(table[c] for c in byte.id_to_token(x))) for x in byte.encode(" " + text, add_special_tokens=False).ids]
    right = [(x, bytes([int(p[3:5], 16)]) if piece.is_byte(x) else p.replace("▁", " ").encode()) for x in piece.encode(text) for p in [piece.id_to_piece(x)]]
    if not b"".join(b for _, b in left) == b"".join(b for _, b in right) == (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(left):
        own, other, a, b = [left[i][0]], [right[j][0]], len(left[i][1]), len(right[j][1])
        i, j = i + 1, j + 1
        while a != b:
            if a < b:
                own.append(left[i][0])
                a, i = a + len(left[i][1]), i + 1
            else:
                other.append(right[j][0])
                b, j = b + len(right[j][1]), j + 1
        groups.append((own, other))
    return groups


@pytest.mark.parametrize("pairs_at_once", [10**6, 300])
def test_alignment(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PASS_PAIRS", pairs_at_once)  # counts are sent at once, or in several passes
    texts = [*odd_texts(150), None]
    documents = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], DOCUMENTS)
    aligned = alignment.align_documents(documents, BYTE, PIECE)
    byte, piece = Tokenizer.from_file(BYTE), sentencepiece.SentencePieceProcessor(model_file=PIECE)
    byte.encode_special_tokens = True
    groups = [plain_alignment(text, byte, piece) for text in texts]
    links = [[(a, b) for own, other in own_groups for a in own for b in other] for own_groups in groups]
    counts, most = collections.Counter(pair for own in links for pair in set(own)), collections.Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    found = {row["doc_id"]: row for row in alignment.rate_links(aligned, alignment.count_pairs(aligned, piece.get_piece_size())).collect()}
    for k, own in enumerate(groups):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        row = found[k]
        assert (row["groups"], row["groups_sha256"]) == (written, digest(written) if own else "")
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[k]))
        assert (row["n_best"], row["count_sum"]) == (sum(counts[p] == most[p[0]] for p in links[k]), sum(counts[p] for p in links[k]))


def test_rows_of_words_that_change_their_bytes_have_no_groups():
    """One text of a row differs from its ids' bytes; the others keep their groups."""
    aligner = alignment.Aligner(BYTE, PIECE)
    (left, n_left), (right, n_right) = aligner.left.encode_words(["the", "end"]), aligner.right.encode_words(["the", "end"])
    values, sizes, written = aligner.align([" thé", " end"], (left, n_left), (right, n_right))
    assert sizes.tolist() == [3, len(values) - 3] and values[2] == 0 and values[5] == 1
    assert written == ["", f"{left[-1]}|{right[-1]};"] and np.array_equal(values[3:5], [1, 1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    aligned = alignment.align_documents(none, BYTE, PIECE)
    assert alignment.rate_links(aligned, alignment.count_pairs(aligned, 32_000)).count() == 0
    assert pieces.piece_digests(pieces.encode_pieces(none, PIECE), PIECE).count() == 0
