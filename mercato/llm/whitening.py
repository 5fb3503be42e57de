"""Whitening of vectors by the leading components of their covariance.

The covariance is summed up by Spark; as a matrix of the vectors' length it fits the driver. Its
largest eigenvalues are enclosed in an interval, and a contour integral around that interval, a sum
of shifted solves, projects random vectors onto their eigenvectors. The Rayleigh-Ritz method then
parts these, and the inertia of the shifted covariance tells how many there must be.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_table
from mercato.session import ship_code

#: Entries are scaled and shifted to whole numbers, so that sums are exact in any order.
SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 45)
BLOCK = 4096


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``: the positive pivots of its shifted elimination."""
    rest, positive = matrix - value * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(size.argmax(), size.shape)
        if not size[i, j]:
            break
        k = int(size.diagonal().argmax())
        if size[k, k] >= 0.64 * size[i, j]:
            pivots, positive = [k], positive + int(rest[k, k] > 0)
        else:  # such a pair of rows has one positive and one negative eigenvalue
            pivots, positive = [i, j], positive + 1
        others = np.delete(np.arange(len(rest)), pivots)
        edge = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - edge @ np.linalg.solve(rest[np.ix_(pivots, pivots)], edge.T)
        rest = (rest + rest.T) / 2
    return positive


def enclose(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval with the ``count`` largest eigenvalues and few others, and how many it holds."""
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01 + np.finfo(float).tiny
    low, inside, above = -high, len(matrix), high
    for _ in range(60):
        if inside <= count + count // 2:
            break
        middle = (low + above) / 2
        found = count_above(matrix, middle)
        if found >= count:
            low, inside = middle, found
        else:
            above = middle
    return low, high, inside


def leading_components(matrix: np.ndarray, count: int, nodes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, norm = len(matrix), float(np.linalg.norm(matrix))
    count = min(count, size)
    if not norm:
        return np.zeros(count), np.eye(size)[:, :count]
    matrix = matrix / norm
    low, high, inside = enclose(matrix, count)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(nodes)
    turns = radius * np.exp(0.5j * np.pi * (places + 1))  # half the circle; the other half is its mirror image
    width, random = min(size, inside + inside // 2 + 4), np.random.default_rng(size)
    while True:
        basis, error = random.normal(size=(size, width)), math.inf
        for _ in range(60):
            if width < size:
                projected = sum(w * (turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, basis)).real for w, turn in zip(weights, turns))
            else:
                projected = basis
            basis, _ = np.linalg.qr(projected)
            values, parts = np.linalg.eigh(basis.T @ matrix @ basis)
            order = np.argsort(-values)
            values, basis = values[order], basis @ parts[:, order]
            before, error = error, float(np.abs(matrix @ basis[:, :inside] - basis[:, :inside] * values[:inside]).max())
            if error < 1e-13 and error > before / 2:  # it gets no better
                break
        if width == size or (error < 1e-13 and int((values > low).sum()) == inside):
            return values[:count] * norm, basis[:, :count]
        width = min(size, 2 * width)  # some are missing, or hard to part from their neighbours


def _whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _add_up(vectors: DataFrame, length: int | None, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """``sums`` of blocks of vectors, added up: totals by the vectors' length and the place in the sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for own in np.unique(lengths).tolist() if length is None else [length]:
                column = batch["embedding"].filter(pa.array(lengths == own))
                for at in range(0, len(column), BLOCK):
                    totals[own] = totals.get(own, 0) + sums(_whole_numbers(column.slice(at, BLOCK), own))
        for own, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), own)), pa.array(np.arange(len(total))), pa.array(total)], ["length", "place", "total"])

    total = F.col("total").cast("decimal(38,0)") if kind == "long" else F.col("total")
    rows = vectors.select("embedding").mapInArrow(run, f"length long, place long, total {kind}").groupBy("length", "place").agg(F.sum(total).alias("total"))
    return {(row["length"], row["place"]): row["total"] for row in rows.collect()}


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their leading ``components``, each scaled to variance 1.

    Every entry ``c`` counts as the whole number ``floor(1024 * c) + 100000`` (``c`` beyond 3.4e10 as
    that). Vectors that are null or empty, or hold null or non-finite entries, are left out, and so
    are those of another length than most have. Components are numbered from 1; those without any
    variance don't appear, so equal vectors give no rows. Returns per vector and component
    ``vec_id``, ``component``, ``n`` (vectors used), ``deviation`` (exact sum over the dimensions of
    ``(n * x - sum)²``, or null beyond 2^63), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the covariance of the results is from the identity at most).
    """
    spark = vectors.sparkSession
    ship_code(spark)
    schema = ("vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
              .format(dict(vectors.dtypes)["vec_id"]))
    vectors = vectors.select("vec_id", "embedding").where("""size(embedding) > 0 AND forall(embedding,
        x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    found = _add_up(vectors, None, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    if not found:
        return spark.createDataFrame([], schema)
    n, length = max((int(total), own) for (own, place), total in found.items() if not place)
    sums = [int(found[length, place + 1]) for place in range(length)]
    centre = np.array([total // n for total in sums], np.int64)
    rest = np.array([total % n for total in sums], np.int64)  # sums of the vectors less the centre
    vectors = vectors.where(F.size("embedding") == length)
    centred = lambda x: (x - centre) - rest / n

    def products(x: np.ndarray) -> np.ndarray:
        return (centred(x).T @ centred(x)).ravel()

    moments = _add_up(vectors, length, products, "double")
    covariance = np.array([moments[length, place] for place in range(length * length)]).reshape(length, length) / n
    values, directions = leading_components((covariance + covariance.T) / 2, components)
    present = values > length * np.finfo(float).eps * max(float(np.trace(covariance)), np.finfo(float).tiny)
    scaled, explained = directions[:, present] / np.sqrt(values[present]), values[present] / np.trace(covariance) if present.any() else values[:0]
    kept = len(explained)
    if not kept:
        return spark.createDataFrame([], schema)
    again = _add_up(vectors, length, lambda x: ((centred(x) @ scaled).T @ (centred(x) @ scaled)).ravel(), "double")
    identity_error = float(np.abs(np.array([again[length, k] for k in range(kept * kept)]).reshape(kept, kept) / n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                x = _whole_numbers(part["embedding"], length)
                size = ((n * centred(x)) ** 2).sum(axis=1)
                with np.errstate(over="ignore"):
                    deviation = ((n * (x - centre) - rest) ** 2).sum(axis=1)  # right wherever it fits, as wrapped digits cancel out
                rows = np.repeat(np.arange(len(part)), kept)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=(size >= 2.0 ** 63)[rows]),
                    pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(rows), identity_error))], names)

    names = [part.split()[0] for part in schema.split(", ")]
    return vectors.mapInArrow(project, schema)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their eight leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
