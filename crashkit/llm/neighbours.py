"""Approximate nearest neighbours with a permutation index.

Some of the vectors serve as pivots. Every vector is represented by its
nearest pivots in order, and posted under each of them in an inverted file.
A query visits the files of its own nearest pivots; what it finds there adds up
to the footrule distance between the two orders (how far pivots are displaced,
with missing ones just behind the last). The candidates with the least footrule
distance are then ranked by their true inner products. Both the pivots and the
candidates of a query grow with the square root of the number of vectors: the more
there are, the better their orders tell which are near.

Long vectors have large inner products with many others, which a direction alone
does not tell. For the orders, every indexed vector therefore gets one more
component that makes all lengths equal; queries have zero there, which leaves
their inner products as they are.

Vectors are dealt into blocks at random. A task holds one block of the index and
one block of the queries, so its memory is bounded, and the best of each block
are merged. Of equal vectors, only those with the least ids can be among the
nearest, and only these are indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashkit.session import ensure_checkpoint_dir

# Pivots and candidates of a query, for each unit of the square root of the number
# of vectors. On vectors that are close to random, more than 95 % of the nearest
# are among these candidates.
PIVOTS, FEWEST_PIVOTS = 4.5, 64
CANDIDATES = 28
ORDER_LENGTH = 64
INDEX_BLOCK = 20_000
QUERY_BLOCK = 10_000


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, not all zero, and all
    components present and finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the ``length`` nearest pivots of each vector, in order."""
    products = vectors @ pivots.T
    length = min(length, len(pivots))
    near = np.argpartition(-products, length - 1, axis=1)[:, :length]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(products, near, 1), axis=1, kind="stable"), 1)


def of_equal_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more component, so that all are as long as the
    longest, whose squared length is given."""
    missing = np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(missing)])


class PermutationIndex:
    """One block of vectors with its inverted files. Pivots are of equal length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, length: int, longest: float):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        orders = nearest_pivots(of_equal_length(vectors, longest), pivots, length)
        self.length = orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.members = (by_pivot // self.length).astype(np.int32)
        self.places = (by_pivot % self.length).astype(np.int32)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def candidates(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` vectors whose pivot order is nearest to ``order``. A pivot
        in places i and j of the two orders brings the footrule distance down by
        twice the distance of the later place from the end."""
        nearness = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            a, b = self.starts[pivot], self.starts[pivot + 1]
            nearness[self.members[a:b]] += self.length - np.maximum(self.places[a:b], place)
        return np.argpartition(-nearness, n - 1)[:n] if n < len(nearness) else np.arange(len(nearness))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> pd.DataFrame:
        found = []
        n = max(int(np.ceil(share * len(self.ids))), 8 * k)
        for query, vector, order in zip(query_ids, queries, nearest_pivots(queries, self.pivots[:, :-1], self.length)):
            at = self.candidates(order, n)
            at = at[self.ids[at] != query]
            scores = self.vectors[at] @ vector
            if len(at) > k:  # all that tie with the last one stay in the running
                near = scores >= np.partition(scores, len(at) - k)[len(at) - k] - 1e-12
                at, scores = at[near], scores[near]
            best = np.lexsort((self.ids[at], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": self.ids[at[best]], "score": scores[best]}))
        return pd.concat(found)


def search_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, share: float | None = None,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row where ``is_query`` holds,
    the ``k`` other rows with the largest inner products, nearest first and ties
    by smaller id, as far as they are among the ``share`` of all rows with the
    nearest pivot orders. Without a share it follows from the number of rows.

    Vectors that are null, zero or have null or non-finite components take no
    part, nor do those without an id. All vectors have one length. With fewer
    rows than ``k + 1`` every other row is returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
        is_query.alias("_asks"),
    )
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = rows.drop("_asks").withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1).drop("_copy").checkpoint()
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_indexed, longest = indexed.agg(F.count("*"), F.max(squared)).first()
    root = max(n_indexed, 1) ** 0.5
    share = min(1.0, CANDIDATES / root) if share is None else share
    n_pivots = max(FEWEST_PIVOTS, int(PIVOTS * root))
    sampled = indexed.dropDuplicates(["vector"]).orderBy(F.xxhash64("vec_id")).limit(n_pivots).collect()
    pivots = of_equal_length(np.array([r["vector"] for r in sampled]), longest) if sampled else np.empty((0, 1))
    queries = rows.where("_asks").drop("_asks")
    index_blocks = max(1, -(-n_indexed // INDEX_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(column: str, blocks: int, others: int) -> list[Column]:
        """A random block of its own side, and every block of the other."""
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        return [own.alias(column), F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias("_other")]

    left = indexed.select("*", *block("_index", index_blocks, query_blocks)).withColumnRenamed("_other", "_query")
    right = queries.select("*", *block("_query", query_blocks, index_blocks)).withColumnRenamed("_other", "_index")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = PermutationIndex(held["vec_id"].to_numpy(), np.stack(held["vector"]), pivots, ORDER_LENGTH, longest)
        return index.search(asked["vec_id"].to_numpy(), np.stack(asked["vector"]), k, share)

    keys = ("_index", "_query")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
