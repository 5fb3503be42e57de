"""Training-data operators against plain versions of what they compute, on small rows made here."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import (chunks, contamination, grammar, language, overlap, packing, scoring, secrets, vectors, warc)
from mercato.llm.storage import connected_components
from mercato.llm.tokens import TextEncoder, tokenizer_path

DOCUMENTS = "doc_id long, text string"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = [f"w{k}" for k in range(40)] + ["É", "naïve,", "X", "12"]


def odd_texts(count=150, seed=5):
    """Made-up texts: short ones, near copies, repeated rows, white space, nulls and a very long one."""
    draw = random.Random(seed)
    bases = [[draw.choice(WORDS) for _ in range(draw.choice([2, 5, 9, 40, 70]))] for _ in range(10)]
    rows = []
    for k in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        rows.append((k, " ".join(words)))
    return [*rows, (900, None), (901, ""), (902, " \n\t "), (903, "a  b   c \n d"), (904, "x" * 50_000 + " " + "w1 w2 " * 5_000), (905, "İΣ <|endoftext|>")]


def roots(ids, links):
    """Smallest reachable id per id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(FOLD))


def by_id(df):
    return {row[0]: row for row in df.collect()}


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(odd_texts(), DOCUMENTS).withColumns({"n": F.lit(1), "gram": F.lit("x"), "balance": F.lit(None).cast("int")})


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 22), (30, 30), (9, 8), (8, 7), (None, 1)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    real = [*links[:-1], (1, 1)]
    assert dict(map(tuple, found.collect())) == roots({x for pair in real for x in pair}, real)


def test_similar_documents(documents, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 30)
    sets = {}
    for i, text in odd_texts():
        words = words_of(text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = roots(sets, links)
    assert set(map(tuple, overlap.link_documents(documents).collect())) == {(i, len(x), root[i]) for i, x in sets.items()}


@pytest.mark.parametrize("characters", [10**9, 200])
def test_contamination(spark, documents, monkeypatch, characters):
    monkeypatch.setattr(contamination, "PASS_CHARACTERS", characters)
    texts = dict(odd_texts())
    items = [(1, texts[3]), (10, texts[40]), (2, "w1 w2"), (3, None), (4, ""), (None, texts[5]), (2, "w1 w2")]
    windows = collections.defaultdict(set)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, text in items:
        words = words_of(text, pattern)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words and i is not None else 0):
            windows[tuple(words[k:k + size])].add(str(i))
    found = by_id(contamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in texts.items():
        words, hit, names = words_of(text, pattern), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    names |= own
                    hit |= set(range(k, k + size))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i])[:6] == (i, len(words), len(hit), len(names), digest, bool(hit))


def test_token_archive_and_packing(spark, documents, scratch_dir):
    word, byte = (Tokenizer.from_file(tokenizer_path(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    files = grammar.write_token_archive(documents, scratch_dir, tokenizer_path("word_bpe_49k.json"), 1)
    start, found = 0, by_id(grammar.read_token_archive(files))
    for i, text in odd_texts():
        ids = np.array([*word.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    pieces = packing.pack_documents(documents, capacity=64).collect()
    spans, own = collections.defaultdict(list), collections.defaultdict(list)
    for row in pieces:
        spans[row["sequence_id"]].append((row["offset"], row["offset"] + row["length"]))
        own[row["doc_id"]].append(row)
    for places in map(sorted, spans.values()):
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])] and places[-1][1] <= 64
    for i, text in odd_texts():
        ids, at = np.array([*byte.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for row in sorted(own[i], key=lambda row: row["piece"]):
            assert (row["start"], row["ids_crc32"]) == (at, zlib.crc32(ids[at:at + row["length"]]))
            at += row["length"]
        assert at == len(ids) and len(own[i]) == -(-len(ids) // 64)
    assert len(spans) <= -(-sum(row["length"] for row in pieces) // 64) + 1


@pytest.mark.parametrize("characters", [10**9, 100])
def test_contamination_keeps_every_row(spark, monkeypatch, characters):
    """Rows without an id, or with the same one, each keep what they hold, in one pass and in several."""
    monkeypatch.setattr(contamination, "PASS_CHARACTERS", characters)
    item = " ".join(f"word{k}" for k in range(30))
    rows = [(None, f"so {item}"), (None, "so 1 2 3"), (7, "a clean text"), (7, f"{item} so"), (7, f"{item} so"), (None, None)]
    items = [(k, f"{item} {k}") for k in range(6)]
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("n_hit", F.lit("x"))
    found = contamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    counts = collections.Counter((row["doc_id"], row["n_words"], row["n_hit"], row["n_items"]) for row in found.collect())
    assert counts == {(None, 31, 30, 6): 1, (None, 4, 0, 0): 1, (7, 3, 0, 0): 1, (7, 31, 30, 6): 2, (None, 0, 0, 0): 1}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_ids_of_whole_batches_are_the_librarys(name, plain):
    """Odd texts, made up here, stand beside plain ones and change none of their ids."""
    parts = ["went", "The", "to", " ", "  ", "\n", "\t", "İstanbul", "İ", "'s", "don't", "ΟΔΟΣ", "e\u0301", "\u0301", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>",
             "\x00", "\u00a0", "\u3000", "12", "!?", "\r\n", "😀", "中文", "x" * 40, "."]
    draw = random.Random(3)
    texts = ["we went to İstanbul yesterday", "plain English text stands here", "", " ", *("".join(
        draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(12))) for _ in range(3000))]
    texts += [f"so {chr(c)}x{chr(c)} and {chr(c)}?! {chr(c)}\u0301 or x{chr(c)}, too" for c in range(0x250)]
    encoder = TextEncoder(tokenizer_path(name), max_words=500, plain_specials=plain)
    library = Tokenizer.from_file(tokenizer_path(name))
    library.encode_special_tokens = plain
    for _ in range(2):  # the second time most words are known
        found = dict(encoder.encode_all(pa.array(["É so", *texts]).slice(1), 1))
        assert [found[k].tolist() for k in range(len(texts))] == [x.ids + [1] for x in library.encode_batch(texts, add_special_tokens=False)]


def test_a_shard_decodes_single_documents():
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 9, n).astype("<u4") for n in (1, 5_000, 3, 20_000)]
    data = grammar.write_shard([7, None, 8, 9], texts)
    shard = grammar.Shard(data)
    assert len(shard.rules) and len(data) < sum(x.nbytes for x in texts) / 3
    assert all((shard.decode(k, k + 1) == text).all() for k, text in enumerate(texts))


def test_secrets(spark):
    # made-up strings from parts of secrets, none of them real
    parts = ["password", "PassWd", "ſecret", "toKen", "api_key", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "dead", "é", "\n", "-_.+/", ",", "ghp_", "x" * 36]
    draw = random.Random(2)
    rows = [(k, "".join(draw.choices(parts, k=draw.randrange(25)))) for k in range(2000)] + [(-1, None), (-2, "a" * 100_000)]
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 12), ("access", "(AKIA[A-Z0-9]+)", 1, 18), ("hex", "([0-9a-f]+)", 1, 16)]
    found = by_id(secrets.find_secrets(spark.createDataFrame(rows, DOCUMENTS)))
    hidden = by_id(secrets.redact_secrets(spark.createDataFrame(rows, DOCUMENTS), mark="☃"))
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)
        digest = hashlib.sha256(",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        assert tuple(found[i])[:5] == (i, *(sum(k == kind for _, k, _ in spans) for kind in range(3)), digest)
        assert ("☃" in (hidden[i]["text"] or "")) == bool(found[i]["spans"])


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    near = [(k, (centres[k % 6] + draw.normal(size=16) * 0.08).tolist()) for k in range(200)]
    rows = [*near, *((300 + k, near[0][1]) for k in range(5)), (400, None), (401, []), (402, [0.0] * 16), (403, [math.nan] * 16), (404, [None] * 16), (405, [1.0, 2.0])]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 400}
    links = [(a, b) for a in units for b in units if a < b and units[a] @ units[b] >= 0.95]
    root, degree = roots([i for i, _ in rows], links), collections.Counter(x for pair in links for x in pair)
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=1 - 1e-9)
    assert set(map(tuple, found.collect())) == {(i, degree[i], root[i], root[i] == i) for i, _ in rows}


def test_scores(spark):
    rows = [(i, text, i % 5 == 0) for i, text in odd_texts(400)]
    found = by_id(scoring.score_texts(spark.createDataFrame(rows, DOCUMENTS + ", held_out boolean")))
    counts = collections.Counter(w for _, text, held in rows if not held for w in [*words_of(text), None])
    total = sum(counts.values())
    for i, text, held in rows:
        words = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert tuple(found[i])[:5] == (i, held, len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i]["base_score"] == pytest.approx(base)
    unseen = [row for row in found.values() if row["held_out"] and row["n_tokens"] > 20]
    assert sum(row["score"] for row in unseen) > sum(row["base_score"] for row in unseen)


@pytest.mark.parametrize("size", [10**9, 700])
def test_scores_follow_a_backoff_distribution_of_all_words(spark, monkeypatch, size):
    """Rare words stand in n-grams too, however large the corpus, and from every context the chances sum to 1."""
    filler = [(1000 + k, " ".join(f"f{k}x{j}" for j in range(100)), False) for k in range(400)]
    rows = [(i, text, i % 5 == 0) for i, text in odd_texts(100)] + filler + [(2000, "rare pair here", False), (2001, "a rare pair here", False), (2002, "rare pair here", True)]
    rows += [(None, "w1 w2 rare pair here", False), (2002, "w3 unknown w1", None)]
    counts = collections.Counter()
    for _, text, held in rows:
        tokens = (*words_of(text), None)
        counts.update(tokens[i:i + n] for n in (1, 2, 3) for i in range(len(tokens) - n + 1) if not held)
    words = [w for w in counts if len(w) == 1]
    total = sum(counts[w] for w in words)

    @functools.cache
    def chance(context, word):
        if not context:
            return (counts[word,] + 1) / (total + len(words) + 1)
        own = math.sqrt(counts[context])
        here = counts[*context, word] / counts[context] if own else 0
        return (own * here + 4 * chance(context[1:], word)) / (own + 4)

    for context in ((), ("rare",), ("rare", "pair"), ("w1",), ("w1", "w2"), ("f1x1", "f1x2")):
        assert sum(chance(context, w) for w, in words) + chance(context, "never seen") == pytest.approx(1.0)
    monkeypatch.setattr(scoring, "SLICE_TOKENS", size)  # all texts of a task are one slice, or many
    monkeypatch.setattr(scoring, "BUCKET_TOKENS", size)
    found = scoring.score_texts(spark.createDataFrame(rows, DOCUMENTS + ", held_out boolean")).collect()
    expected = []
    for i, text, held in rows:
        tokens = (*words_of(text), None)
        expected.append((i or 0, len(tokens), bool(held), sum(math.log10(chance(tokens[max(0, k - 2):k], w)) for k, w in enumerate(tokens))))
    for row, own in zip(sorted((row["doc_id"] or 0, row["n_tokens"], row["held_out"], row["score"]) for row in found), sorted(expected), strict=True):
        assert row == pytest.approx(own)


def test_languages(spark):
    draw = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ench", "ung"], "cc": ["ét", "oix", "eau"]}
    rows = [(k, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randrange(3, 40))), lang)
            for k, lang in enumerate(draw.choices(list(syllables), k=600))]
    labelled = spark.createDataFrame(rows, DOCUMENTS + ", lang string")
    model = language.train_on(labelled.where("doc_id % 4 != 2"))
    found = by_id(language.identify(labelled.where("doc_id % 4 = 2"), model))
    assert sum(row["lang_pred"] == row["lang"] for row in found.values()) >= 0.98 * len(found)
    odd = by_id(language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "étoix eau")], DOCUMENTS), model))
    assert [odd[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["und", "und", "und", "cc"]


def test_unknown_languages_are_rejected(spark, sf01):
    """Texts in a language that was left out of training are rejected, and those of the others stay."""
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")  # the sample that calibrates must hold some hundred texts of each
    labelled = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND length(text) > 20")
    for left_out in ("de", "fr"):
        model = language.train_on(labelled.where(F.col("lang") != left_out).where("doc_id % 4 != 2"))
        found = language.identify(labelled.where("doc_id % 4 = 2"), model)
        shares = {row["unknown"]: row["share"] for row in found.groupBy((F.col("lang") == left_out).alias("unknown"))
                  .agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
        assert shares[True] < 0.05 and shares[False] > 0.98


def test_web_archives(spark, scratch_dir):
    page = "<p>" + "text " * 40
    rows = [(5, "http://a.example/x y", page), (3, None, page), (9, "http://b.example/\r\nX: 1", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    streams = warc.write_archives(pages, f"{scratch_dir}/streams")
    found = by_id(warc.read_archives(warc.normalise_archives(streams, f"{scratch_dir}/records")))
    for i, _, html in rows:
        payload, again = (html or "").encode(), html == page and i != 3
        assert tuple(found[i]) == (i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None)


def test_repeated_passages(spark):
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijé", k=draw.randrange(2, 9))) for _ in range(n))
    passage, clean = text(60), [text(200) for _ in range(20)]
    rows = [(k, f"{x[:k * 7]} {passage} {x[k * 7:]}" if k < 10 else x) for k, x in enumerate(clean)] + [(50, clean[15]), (51, None), (52, "")]
    documents, texts = spark.createDataFrame(rows, DOCUMENTS), dict(rows)
    passages = chunks.repeated_passages(documents)
    found = passages.collect()
    assert {row["doc_id"] for row in found} == {*range(1, 10), 50} and {row["first_doc_id"] for row in found} == {0, 15}
    assert all(texts[row["doc_id"]][row["start"]:row["end"]] in texts[row["first_doc_id"]] for row in found)
    left = by_id(chunks.remove_passages(documents, passages))
    for i, whole in texts.items():
        for row in sorted((r for r in found if r["doc_id"] == i), key=lambda r: -r["start"]):
            whole = whole[:row["start"]] + whole[row["end"]:]
        assert left[i]["text"] == whole


def test_passages_repeated_within_a_document(spark):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(n))
    passage = text(80)
    whole = " ".join(f"{text(30)} {passage}" for _ in range(5))
    documents = spark.createDataFrame([(7, whole), (8, text(300))], DOCUMENTS)
    passages = chunks.repeated_passages(documents)
    found = sorted(passages.collect(), key=lambda row: row["start"])
    assert [(row["doc_id"], row["first_doc_id"]) for row in found] == [(7, 7)] * 4
    assert all(whole.index(whole[row["start"]:row["end"]]) < row["start"] for row in found)
    left = by_id(chunks.remove_passages(documents, passages))[7]["text"]
    assert passage in left and len(left) < len(whole) - 2 * len(passage)


def test_short_passages_are_found_whole(spark):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijé", k=draw.randrange(2, 9))) for _ in range(n))
    passages = [text(45) for _ in range(300)]
    texts = {k: f"{text(30)} {passages[k % 300]} {text(30)}" for k in range(600)}
    found = collections.defaultdict(list)
    for row in chunks.repeated_passages(spark.createDataFrame(list(texts.items()), DOCUMENTS)).collect():
        found[row["doc_id"]].append(row)
    assert set(found) == set(range(300, 600))
    for i, (row,) in found.items():
        copied = texts[i][row["start"]:row["end"]]
        assert row["first_doc_id"] == i - 300 and passages[i - 300] in copied and copied in texts[i - 300]


def test_empty_tables(spark, scratch_dir):
    none, path = spark.createDataFrame([], DOCUMENTS + ", lang string, held_out boolean"), tokenizer_path("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    results = [overlap.link_documents(none), contamination.find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")),
               grammar.read_token_archive(grammar.write_token_archive(none, scratch_dir, path, 1)), packing.pack_documents(none),
               scoring.score_texts(none), language.identify(none, language.train_on(none)), secrets.find_secrets(none), chunks.repeated_passages(none),
               vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               warc.read_archives(warc.normalise_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir), scratch_dir))]
    assert [df.count() for df in results] == [0] * len(results)
