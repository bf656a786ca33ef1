"""Quality scores of documents by a regularised quadratic discriminant.

A document becomes a few statistics of its characters and words, transformed so
that they spread about evenly. Each class (good, poor) is a Gaussian over them,
with a covariance that is shrunk towards its own diagonal. The score is the
probability of the good class, from the difference of the two log densities;
their Mahalanobis distances use Cholesky factors that the model keeps.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import slices, text_slices
from crashkit.session import ensure_checkpoint_dir

LOWER, UPPER, DIGIT, SPACE, BREAK, MARK, SYMBOL, BEYOND_ASCII = range(8)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.int64)
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                        (b"0123456789", DIGIT), (b" \t", SPACE), (b"\r\n", BREAK), (b".,;:?'\"()-", MARK)):
        kinds[list(chars)] = kind
    kinds[128:] = BEYOND_ASCII
    return kinds


BYTE_CLASS = _byte_classes()
N_STATISTICS = 9


def statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics for each text. An empty text has the
    statistics of no characters and no words."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    kinds = BYTE_CLASS[np.frombuffer(b"".join(raw), np.uint8)]
    counts = np.bincount(owner * 8 + kinds, minlength=8 * len(raw)).reshape(-1, 8).astype(float)
    words = np.zeros((len(raw), 3))
    for i, text in enumerate(raw):
        own = text.split()
        words[i] = len(own), len(set(own)), sum(map(operator.eq, own, own[1:]))
    n_bytes, (n, distinct, repeated) = counts.sum(axis=1), words.T
    letters = counts[:, LOWER] + counts[:, UPPER] + counts[:, BEYOND_ASCII]
    # The added places keep shares of very short texts near those of no findings.
    share = lambda part, whole: np.log(0.05 + part / (whole + 100))
    return np.column_stack([
        np.log1p((n_bytes + 100) / (n + 100 / 6)),
        share(counts[:, UPPER], letters),
        share(counts[:, DIGIT], n_bytes),
        share(counts[:, MARK], n_bytes),
        share(counts[:, SYMBOL], n_bytes),
        share(counts[:, BREAK], n),
        share(n_bytes - letters, n_bytes),
        share(repeated, n),
        share(n - distinct, n),
    ])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log weights of both classes."""

    means: np.ndarray
    whitening: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float):
        """From each class's number of rows, sums and sums of products. A class
        without rows takes the moments of all rows."""
        means, factors, logs = [], [], []
        for k in (0, 1):
            n, total, product = counts[k], sums[k], products[k]
            if n == 0:
                n, total, product = max(counts.sum(), 1), sums.sum(axis=0), products.sum(axis=0)
            mean = total / n
            cov = product / n - np.outer(mean, mean)
            spread = np.diag(np.maximum(np.diag(cov), 0) + 1e-3)
            factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread + 1e-6 * np.eye(len(mean)))
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            logs.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(logs))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log = [
            w - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
            for m, f, w in zip(self.means, self.whitening, self.log_weights)
        ]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, statistics`` for every row; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, 1):
            found = pa.FixedSizeListArray.from_arrays(pa.array(statistics(texts).ravel()), N_STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), found.cast(pa.list_(pa.float64()))], names=["doc_id", "statistics"]
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        measure, "doc_id long, statistics array<double>"
    )


def is_held_out(id_column) -> F.Column:
    """A fifth of all documents, by their ids, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def fit(
    measured: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", shrinkage: float = 0.1
) -> QuadraticDiscriminant:
    """Learn from every labelled document that is not held out; ``id_col`` names the
    ids of ``labels``. Labels other than 0 and 1 are ignored. Only the summed moments reach the driver."""
    known = labels.where(F.col(label_col).isin(0, 1) & ~is_held_out(id_col)).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("_label")
    )
    x, size = F.col("statistics"), N_STATISTICS
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = measured.join(known, "doc_id").groupBy("_label").agg(
        F.count("*"), *[F.sum(x[i]) for i in range(size)], *[F.sum(x[i] * x[j]) for i, j in pairs]
    )
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, n, *moments in rows.collect():
        counts[label], sums[label] = n, moments[:size]
        for (i, j), product in zip(pairs, moments[size:]):
            products[label, i, j] = products[label, j, i] = product
    return QuadraticDiscriminant.from_moments(counts, sums, products, shrinkage)


def score_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Every text is read once; its statistics serve both learning and scoring.
    Empty and null texts are scored like any other. Without labels all
    documents score 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = with_statistics(docs, id_col, text_col).checkpoint()
    model = fit(measured, labels, id_col=id_col)

    @F.pandas_udf("double")
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(found.tolist()).reshape(-1, N_STATISTICS)))

    scored = measured.select("doc_id", is_held_out("doc_id").alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    model = fit(with_statistics(docs, id_col, text_col), labels, id_col=id_col)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        parts = [model.score(statistics(part)) for part in slices([t or "" for t in texts])]
        return pd.Series(np.concatenate(parts) >= threshold if parts else [], dtype=bool)

    return docs.where(good(F.col(text_col)))
