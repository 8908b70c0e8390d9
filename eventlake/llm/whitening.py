"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never gathered. Each step multiplies X by a few
directions V and the resulting columns U by X transposed, as two passes over
the stored rows, and makes both orthogonal to all earlier ones. This turns X
into a small (block) bidiagonal matrix whose singular value decomposition,
done on the driver, gives the components and their deviations.

A column of U is as long as the table, so it is not stored: it lies in the
range of X, and ``p`` with u = Xp, as long as a row, stands for it. A step takes as
many directions as components are wanted, so that equal eigenvalues are found
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_rows, stored
from .vectors import matrix, usable, whole_steps, widest

CONVERGED = 1e-14  # largest part of a component, to the greatest deviation, still outside the steps
FLAT = 1e-13       # variance to the greatest one below which a direction counts as constant


@dataclass
class Whitening:
    """Components in columns, by falling variance, and what the fit counted."""

    n: int
    sums: np.ndarray          # exact sum of each dimension
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def packed(vectors: DataFrame, column: str, width: int) -> DataFrame:
    """Rows of whole numbers packed into blocks, in the narrowest type that holds them."""
    def make():
        def work(batch):
            rows = matrix(batch.column(0), width).astype(np.int64)
            kind = np.result_type(np.min_scalar_type(-abs(int(rows.min(initial=-1)))),
                                  np.min_scalar_type(-abs(int(rows.max(initial=1))) - 1))
            return [[len(rows)], [kind.str], [rows.astype(kind).tobytes()]]
        return work
    return map_rows(vectors.select(column), "n bigint, kind string, rows binary", make)


def unpacked(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for kind, rows in zip(batch["kind"].to_pylist(), batch["rows"]):
        yield np.frombuffer(rows.as_buffer(), kind).reshape(-1, width)


def summed(blocks: DataFrame, width: int, shape: tuple[int, int], kind: str, make) -> np.ndarray:
    """Sum over all blocks of the matrix that ``make`` turns each block into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in unpacked(batch, width):
                part = make(rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    parts = blocks.mapInArrow(run, f"at bigint, value {kind}")
    result = np.zeros(shape[0] * shape[1], np.int64 if kind == "bigint" else np.float64)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
        result[row["at"]] = row["value"]
    return result.reshape(shape)


class CentredRows:
    """The distinct rows less their mean, as an operator on the stored blocks."""

    def __init__(self, blocks: DataFrame, width: int, mean: np.ndarray):
        self.blocks, self.width, self.mean = blocks, width, mean

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """(X left) transposed times (X right): one pass over the rows."""
        mean = self.mean

        def make(rows):
            centred = rows - mean
            return (centred @ left).T @ (centred @ right)
        return summed(self.blocks, self.width, (left.shape[1], right.shape[1]), "double", make)

    def back(self, p: np.ndarray) -> np.ndarray:
        """X transposed times the columns u = Xp."""
        mean = self.mean

        def make(rows):
            centred = rows - mean
            return centred.T @ (centred @ p)
        return summed(self.blocks, self.width, (self.width, p.shape[1]), "double", make)


def orthogonal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``new`` less its part in the orthonormal ``basis``; done twice, to rounding."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    return new


def bidiagonalise(rows: CentredRows, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading right singular vectors of ``rows`` and their singular values."""
    width = rows.width
    v, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((width, count)))
    all_v, all_p = v, np.zeros((width, 0))
    small = np.zeros((0, 0))                    # U transposed times X times V
    p, carried = all_p, np.zeros((0, count))    # last step's columns, and X V's part in them
    top = 0.0
    while True:
        p, mix = v - p @ carried, np.eye(v.shape[1])
        column = np.zeros((all_p.shape[1], v.shape[1]))
        column[len(column) - len(carried):] = carried
        for _ in range(2):  # a second time only where lengths differ so much that rounding shows
            found = rows.products(np.hstack([all_p, p]), p)
            again, gram = found[:all_p.shape[1]], found[all_p.shape[1]:]
            column += again @ mix
            squares, turn = np.linalg.eigh(gram - again.T @ again)
            top = max(top, squares.max(initial=0.0))
            keep = squares > FLAT * top
            lengths = np.sqrt(squares[keep])
            p = (p - all_p @ again) @ turn[:, keep] / lengths
            mix = (turn[:, keep] * lengths).T @ mix
            if not len(lengths) or lengths.min() > 1e-3 * lengths.max():
                break
        small = np.block([[small, column], [np.zeros((len(lengths), small.shape[1])), mix]])
        all_p = np.hstack([all_p, p])
        left, values, right = np.linalg.svd(small, full_matrices=False)
        if not len(lengths) or all_v.shape[1] >= width:
            break
        rest = orthogonal(rows.back(p), all_v)
        outside = np.abs(rest @ left[-len(lengths):, :count]).max()
        new, sizes, mix = np.linalg.svd(rest, full_matrices=False)
        new = new[:, sizes > CONVERGED * np.sqrt(top)][:, :width - all_v.shape[1]]
        if outside <= CONVERGED * values[0] or not new.shape[1]:
            break
        v, _ = np.linalg.qr(orthogonal(new, all_v))
        carried = (v.T @ rest).T
        all_v = np.hstack([all_v, v])
    return all_v @ right[:count].T, values[:count]


def fit(vectors: DataFrame, column: str, count: int) -> Whitening | None:
    """Fit on each distinct vector of whole numbers once; None if they do not vary.

    Directions without variance give no component, so there can be fewer than ``count``.
    """
    width = widest(vectors, column)
    if not width:
        return None
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(column))
    distinct = vectors.select(F.concat(column, missing).alias(column)).distinct()
    blocks = stored(packed(distinct, column, width), "vector_blocks")
    n = blocks.agg(F.sum("n")).first()[0]
    sums = summed(blocks, width, (1, width), "bigint", lambda x: x.sum(0, np.int64, keepdims=True))[0]
    rows = CentredRows(blocks, width, sums / n)
    components, deviations = bidiagonalise(rows, min(count, width))
    varied = deviations ** 2 > FLAT * max(np.square(deviations).max(initial=0.0), 1e-100)
    if n < 2 or not varied.any():
        return None
    components, variances = components[:, varied], deviations[varied] ** 2 / n
    largest = np.abs(components).argmax(0)
    components = components * np.sign(components[largest, np.arange(len(largest))])
    mean = rows.mean
    total = summed(blocks, width, (1, 1), "double",
                   lambda x: np.square(x - mean).sum(keepdims=True))[0, 0] / n
    scaled = components / np.sqrt(variances)
    error = np.abs(rows.products(scaled, scaled) / n - np.eye(len(variances))).max()
    return Whitening(n, sums, components, variances, variances / total, float(error))


def squared_distance(x: np.ndarray, n: int, sums: np.ndarray) -> list:
    """Sum over dimensions of (n*x - sums)^2, exact; None where a long cannot hold it."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * max(x.shape[1], 1) < 2 ** 63:
        return np.square(n * x.astype(np.int64) - sums).sum(1)
    exact = np.square(n * x.astype(np.int64).astype(object) - sums.astype(object)).sum(1)
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(embeddings: DataFrame, row_id: str, vector: str, count: int = 4) -> DataFrame:
    """One row for each usable vector and component: its whitened coordinate, and the fit's figures.

    Rows whose vector is null or holds a null or non-finite number are left
    out. Repeated rows stay, but a vector counts once in the fit, however many
    rows hold it. Vectors shorter than the longest are filled up with 0. Without
    variance there are no components, so the result is empty.
    """
    rows = stored(embeddings.filter(usable(vector)).select(
        F.col(row_id).alias("vec_id"), whole_steps(vector).alias("x")), "whole_vectors")
    model = fit(rows, "x", count)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width, kept = model.components.shape
    mean, scaled = model.sums / model.n, model.components / np.sqrt(model.variances)

    def make():
        def work(batch):
            x = matrix(batch.column(1), width)
            size = len(x)
            distance = pa.array(squared_distance(x, model.n, model.sums), pa.int64())
            each = np.repeat(np.arange(size), kept)
            return [batch.column(0).cast(pa.int64()).take(pa.array(each)),
                    np.tile(np.arange(1, kept + 1), size), np.full(size * kept, model.n),
                    distance.take(pa.array(each)), ((x - mean) @ scaled).ravel(),
                    np.tile(model.explained, size), np.full(size * kept, model.identity_error)]
        return work
    return map_rows(rows, schema, make)
