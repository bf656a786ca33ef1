"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are turned into whole numbers, so their sums and products are exact and
do not depend on how Spark deals the rows. Three passes run on Spark: sums,
products of the centred entries, and the projection.

The covariance has one row and column per dimension, whatever the number of
vectors, and is taken apart on the driver. A Cholesky factorisation that always
takes the largest remaining variance gives a triangular factor; Jacobi rotations
then make the columns of that factor orthogonal. Their squared lengths are the
eigenvalues, and scaled to length one they are the components. This finds small
eigenvalues more exactly than working on the covariance itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import vector_batches
from crashkit.llm.stored import stored

SCALE = 1024
SHIFT = 100_000
# Entries from here on are not used: sums of their products get too long.
LARGEST = 2.0**40


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per pivot; its
    rows are triangular in the order of the pivots. It ends where no variance is
    left beyond rounding."""
    rest, columns = np.diag(matrix).astype(float).copy(), []
    least = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    while len(columns) < len(matrix):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            break
        done = np.array(columns).T if columns else np.empty((len(matrix), 0))
        column = (matrix[:, pivot] - done @ done[pivot]) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0
        columns.append(column)
        rest -= column**2
        rest[pivot] = -np.inf
    return np.array(columns).T if columns else np.empty((len(matrix), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal. Each round
    turns disjoint pairs of columns at once; a sweep meets every pair."""
    columns = factor.copy()
    n = columns.shape[1]
    seats = np.arange(n + n % 2)  # with an odd number, one column sits out
    for _ in range(60):
        largest = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            a, b = a[b < n], b[b < n]
            a, b = a[a < n], b[a < n]
            left, right = columns[:, a], columns[:, b]
            aa, bb, ab = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            largest = max(largest, cosine.max(initial=0))
            turn = cosine > 1e-16
            slope = (bb[turn] - aa[turn]) / (2 * ab[turn])
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
            c = 1 / np.hypot(1, tangent)
            s = c * tangent
            columns[:, a[turn]], columns[:, b[turn]] = c * left[:, turn] - s * right[:, turn], s * left[:, turn] + c * right[:, turn]
            seats[1:] = np.roll(seats[1:], 1)
        if largest < n * np.finfo(float).eps:
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from largest to smallest, and unit eigenvectors as columns.
    Directions without variance are left out."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def exact_covariance(numbers: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of the vectors ``x``, divisor n. Entries are centred on the
    whole number next to their mean before they are multiplied; what is missing
    to the mean is put right exactly."""
    centre = [s // n for s in sums]
    dims = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims), object)
        for _, x in vector_batches(batches, 0, dims, np.int64):
            x = x - np.array(centre)
            # Below 2**53, products of floats are exact and much faster.
            exact = np.abs(x).max(initial=0).astype(float) ** 2 * len(x) < 2**53
            part = x.astype(float) if exact else x.astype(object)
            total += (part.T @ part).astype(np.int64 if exact else object).astype(object)
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], names=["i", "j", "part"]
        )

    parts = numbers.select("x").mapInArrow(products, "i long, j long, part string")
    covariance = np.zeros((dims, dims))
    for row in parts.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        i, j = row["i"], row["j"]
        left = [s - n * c for s, c in ((sums[i], centre[i]), (sums[j], centre[j]))]
        covariance[i, j] = covariance[j, i] = float(Fraction(n * int(row["total"]) - left[0] * left[1], n * n))
    return covariance


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector, with

    * ``n``: the number of usable vectors, all of which the components are fitted on,
    * ``deviation``: the squared distance of ``n * x`` from the sum of all, exact,
    * ``whitened``: its first ``components`` whitened components,
    * ``explained``: the share of the total variance that each of them has,
    * ``identity_error``: how far the covariance of ``whitened`` is from the identity.

    ``x`` is ``floor(1024 * entry) + 100000``. Vectors that are null or empty, that
    hold null or non-finite entries or entries of 2**40 and more take no part;
    neither do those of another length than most (on a tie, the longer). Repeated
    rows count each time. Directions without variance cannot be whitened and are
    left out, so equal vectors alone give empty lists, and an empty table gives no
    rows.
    """
    scaled = F.transform(vector_col, lambda c: F.floor(SCALE * F.when(F.abs(c.cast("double")) < LARGEST, c.cast("double"))) + SHIFT)
    numbers = vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("x")).where("size(x) > 0 AND forall(x, e -> e IS NOT NULL)")
    numbers = stored(numbers, "whole_vectors")
    usual = numbers.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    dims, n = usual["dims"], usual["count"]
    numbers = numbers.where(F.size("x") == dims)
    by_entry = numbers.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"))
    sums = [int(r["total"]) for r in by_entry.orderBy("i").collect()]
    covariance = exact_covariance(numbers, n, sums)
    values, directions = principal_components(covariance)
    values, directions = values[:components], directions[:, :components]
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    means = np.array([s / n for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in vector_batches(batches, 1, dims, np.int64):
            white = (x - means) @ directions / np.sqrt(values)
            away = float(n) * (np.abs(x).max(initial=0).astype(float) + np.abs(means).max())
            number = np.int64 if away**2 * dims < 2**62 else object
            deviation = ((x.astype(number) * n - np.array(sums, number)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [ids.column(0), pa.array([n] * len(x), pa.int64()), pa.array([str(d) for d in deviation]), pa.array(list(white), pa.list_(pa.float64())),
                 pa.array([explained] * len(x), pa.list_(pa.float64()))],
                names=["vec_id", "n", "deviation", "whitened", "explained"],
            )

    white = stored(
        numbers.select("vec_id", "x").mapInArrow(project, schema.replace("decimal(38,0)", "string"))
        .withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)")),
        "whitened_vectors",
    )
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - (1.0 if i == j else 0.0)) for i, j in pairs]
    worst = white.agg(*errors).first() if errors else [0.0]
    return white.withColumn("identity_error", F.lit(float(max(worst))))
