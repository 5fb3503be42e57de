"""Language identification by averaged subword embeddings.

A text's subwords are all its runs of three and of five bytes, hashed to rows of an embedding
table; their mean goes through a linear softmax. Both are trained by stochastic gradient descent on
a bounded sample. Texts are rejected if the softmax is unsure, or if their subwords are rare in the
sample, as those of a language that was not learned are: a softmax alone is often sure of these too. As the layer is linear, each row's share of the outcome is computed once, and
reading a text only adds up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_table
from mercato.llm.words import text_chunks
from mercato.session import ship_code

UNDETERMINED = "und"
ROWS = 1 << 15
DIMENSIONS = 16
#: Bound of the training sample: about so many texts of each language and in all, and so many characters of each.
TEXTS_PER_LANGUAGE = 1500
TEXTS = 400_000
CHARACTERS = 1500

_FOLD = np.full(256, 32, np.uint8)  # ASCII other than letters parts words and tells nothing
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def subwords(data: np.ndarray) -> np.ndarray:
    """Table rows of the subwords that begin at each byte, three and five bytes long."""
    x = np.concatenate([_FOLD[data], np.full(4, 32, np.uint8)]).astype(np.uint32)
    n = len(data)
    three = (x[:n] * np.uint32(65599) + x[1:n + 1]) * np.uint32(65599) + x[2:n + 2]
    five = (three * np.uint32(65599) + x[3:n + 3]) * np.uint32(65599) + x[4:]
    return np.stack([three * np.uint32(2654435769), (five + np.uint32(1)) * np.uint32(2246822519)]) >> np.uint32(17)


class LanguageModel:
    """``shares[k]`` is row k's contribution to each language's score before the softmax, ``often[k]`` the logarithm of its count."""

    def __init__(self, languages: list[str], shares: np.ndarray, bias: np.ndarray, often: np.ndarray):
        self.languages, self.shares, self.bias, self.often = languages, shares, bias, often
        self.sharpness, self.least_score, self.least_familiar = 1.0, 0.0, 0.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of every language for every text (an empty text gets the bias alone)."""
        sizes, rows = np.diff(offsets), subwords(data)
        logits = np.empty((len(sizes), len(self.languages)))
        for k in range(len(self.languages)):
            column = np.ascontiguousarray(self.shares[:, k])
            total = np.concatenate([[0.0], np.cumsum(column[rows[0]] + column[rows[1]], dtype=np.float64)])
            logits[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(2 * sizes, 1) + self.bias[k]
        return _softmax(logits * self.sharpness)

    def familiarity(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often every text's longer subwords occur in the training sample, as a mean of logarithms."""
        total = np.concatenate([[0.0], np.cumsum(self.often[subwords(data)[1]], dtype=np.float64)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 32, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on parts of the texts of 20 bytes to their full length; every fifth text calibrates.

    Calibration chooses the sharpness of the softmax with the least log loss, and the score and
    familiarity under which a prediction is rejected: each at most 1 in 1,000 right ones.
    """
    languages, random = sorted(set(labels)), np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    data = [np.frombuffer(text.encode("utf-8", "replace"), np.uint8) for text in texts]
    held = np.arange(len(data)) % 5 == 4
    vectors = random.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    for epoch in range(epochs):
        order = random.permutation(np.flatnonzero(~held | (len(data) < 50)))
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            chosen, rows = order[at:at + batch], []
            for k in chosen:
                size = int(np.exp(random.uniform(np.log(20), np.log(max(21, len(data[k]))))))
                start = int(random.integers(0, max(1, len(data[k]) - size)))
                rows.append(subwords(data[k][start:start + size]).ravel())
            sizes = np.array([len(x) for x in rows])
            flat, which = np.concatenate(rows), np.repeat(np.arange(len(chosen)), sizes)
            mean = np.add.reduceat(vectors[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            wrong = _softmax(mean @ weights + bias)
            wrong[np.arange(len(chosen)), target[chosen]] -= 1
            back = (wrong @ weights.T / sizes[:, None]).astype(np.float32)
            weights -= step / len(chosen) * (mean.T @ wrong)
            bias -= step / len(chosen) * wrong.sum(axis=0)
            np.subtract.at(vectors, flat, step * 20 * back[which])  # each row is rare, so it moves further
    counts = np.zeros(ROWS, np.int64)
    for k in np.flatnonzero(~held | (len(data) < 50)):
        counts += np.bincount(subwords(data[k])[1], minlength=ROWS)
    model = LanguageModel(languages, vectors @ weights, bias, np.log1p(counts).astype(np.float32))
    test = [data[k] for k in np.flatnonzero(held)]
    if test:
        own, right = np.concatenate([[0], np.cumsum([len(x) for x in test])]), target[held]
        plain = np.log(np.maximum(model.scores(np.concatenate(test), own), 1e-300))
        losses = {s: -np.log(np.maximum(_softmax(plain * s)[np.arange(len(right)), right], 1e-300)).mean() for s in (0.5, 1, 2, 4, 8, 16)}
        model.sharpness = min(losses, key=losses.get)
        scores = _softmax(plain * model.sharpness)
        hit = scores.argmax(axis=1) == right
        if hit.any():
            model.least_score = float(np.quantile(scores.max(axis=1)[hit], 0.001))
            model.least_familiar = float(np.quantile(model.familiarity(np.concatenate(test), own)[hit], 0.001))
    return model


def train_on(labelled: DataFrame) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (doc_id, text, lang), or return None if it has no usable row.

    Of every language about ``TEXTS_PER_LANGUAGE`` texts are taken by a hash of their ids (fewer if all would exceed ``TEXTS``),
    and of a longer text ``CHARACTERS`` characters from a place that the hash picks.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    counts = labelled.groupBy("lang").count().collect()  # a row per language
    if not counts:
        return None
    each = min(TEXTS_PER_LANGUAGE, TEXTS / len(counts))
    rates = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, each * 1e6 / n)])
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - CHARACTERS))
    rows = (labelled.where(draw < F.try_element_at(rates, "lang"))
            .select("lang", F.substr("text", start.cast("int"), F.lit(CHARACTERS)).alias("text"), F.xxhash64("doc_id").alias("at"))
            .toPandas().sort_values(["at", "lang", "text"]))
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``documents``, read from whole texts.

    A text that is null or has no letter is undetermined with score 0 and not accepted, and so is
    every text without a model. Columns of these names in ``documents`` are replaced.
    """
    ship_code(documents.sparkSession)
    documents = documents.drop("lang_pred", "score", "accepted")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for start, count, data, offsets in text_chunks(texts):
                letter = np.concatenate([[0], np.cumsum((_FOLD[data] > 32) & (data < 128))])
                known = letter[offsets[1:]] > letter[offsets[:-1]]
                for k in np.flatnonzero(~known):
                    known[k] = any(map(str.isalpha, texts[start + int(k)].as_py() or ""))
                known &= model is not None
                scores = model.scores(data, offsets) if model else np.zeros((count, 1))
                best = scores.argmax(axis=1)
                names = np.array(model.languages if model else [UNDETERMINED], object)[best]
                top = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0.0)
                accepted = known & (top >= model.least_score) & (model.familiarity(data, offsets) >= model.least_familiar) if model else known
                part = batch.slice(start, count)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.where(known, names, UNDETERMINED), pa.string()), pa.array(top), pa.array(accepted)],
                    [*part.schema.names, "lang_pred", "score", "accepted"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in [*documents.dtypes, ("lang_pred", "string"), ("score", "double"), ("accepted", "boolean")])
    return documents.mapInArrow(predict, fields)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_on(documents.where(~held_out).select("doc_id", "text", "lang"))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
