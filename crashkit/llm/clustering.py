"""Clusters of vectors around centroids, with a vantage-point tree for the search.

Vectors are turned into whole numbers, so distances, sums and centroids are exact
and a run gives the same clusters however Spark deals the rows.

Every round builds a tree over the centroids and broadcasts it; its size depends
on the number of clusters alone. Each node holds one centroid and the ranges of
distances from it that the centroids below its two branches have. By the triangle
inequality these tell how near a branch can come to a vector. Every vector visits
the branch that can come nearest first and stops when none can be as near as the
best centroid so far; branches that can only tie are still visited, because the
lower number wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import vector_batches
from crashkit.llm.stored import stored

SCALE = 1024
# Components from here on are not used: squared distances would not fit a long.
LARGEST = 2.0**17
# Bounds kept at once while searching. Only memory depends on it.
BOUNDS = 4_000_000


class VantageTree:
    """Finds the nearest of ``centroids``, rows of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.centroid: list[int] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        """Add a node for ``members``: the one farthest from their middle, and the
        nearer and the farther half of the others as branches."""
        points = self.centroids[members].astype(float)
        vantage = int(np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
        node = len(self.centroid)
        self.centroid.append(int(members[vantage]))
        self.branches.append([])
        others = np.delete(members, vantage)
        away = np.sqrt(((self.centroids[others] - self.centroids[members[vantage]]) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                self.branches[node].append((self._grow(others[half]), float(away[half].min()), float(away[half].max())))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector."""
        step = max(1, BOUNDS // len(self.centroid))
        parts = [self._nearest(vectors[i : i + step]) for i in range(0, max(1, len(vectors)), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))
        centroid = np.array(self.centroid)
        # How near each open branch can come; infinite where not open.
        bounds = np.full((len(vectors), len(centroid)), np.inf)
        bounds[:, 0] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(centroid))
        while len(rows):
            node = bounds[rows].argmin(axis=1)
            low = bounds[rows, node]
            # The allowance covers the rounding of roots and keeps ties open.
            open_ = low <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-9
            rows, node, low = rows[open_], node[open_], low[open_]
            found = centroid[node]
            distance = ((vectors[rows] - self.centroids[found]) ** 2).sum(axis=1)
            wins = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
            best[rows[wins]], number[rows[wins]] = distance[wins], found[wins]
            bounds[rows, node] = np.inf
            away = np.sqrt(distance.astype(float))
            for at in np.unique(node):
                here = node == at
                for branch, least, most in self.branches[at]:
                    bounds[rows[here], branch] = np.maximum(low[here], np.maximum(away[here] - most, least - away[here]))
        return number, best


def _moved(numbers: DataFrame, tree: VantageTree, dims: int) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each,
    rounded down, or where it was if it has none."""
    shared = numbers.sparkSession.sparkContext.broadcast(tree)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shared.value.centroids)
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, x in vector_batches(batches, 0, dims, np.int64):
            cluster, _ = shared.value.nearest(x)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(list(np.column_stack([counts, sums])[used]), pa.list_(pa.int64()))], names=["cluster", "totals"]
        )

    parts = numbers.select("x").mapInArrow(totals, "cluster long, totals array<long>")
    entries = parts.select("cluster", F.posexplode("totals").alias("i", "part")).groupBy("cluster", "i").agg(F.sum("part").alias("total"))
    found = {(r["cluster"], r["i"]): r["total"] for r in entries.collect()}
    shared.unpersist()
    moved = tree.centroids.copy()
    for cluster in {c for c, _ in found}:
        moved[cluster] = [found[cluster, i + 1] // found[cluster, 0] for i in range(dims)]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for
    every usable vector: its nearest centroid after ``rounds`` rounds, the squared
    distance to it, that distance summed over the cluster and over all, and the
    SHA-256 of the centroid's components.

    Components become ``floor(1024 * c)``. The centroids start as the ``clusters``
    vectors whose ids, with the seed before them, have the smallest SHA-256.

    Vectors take part if they have exactly ``dims`` components, none of them null,
    not finite or 2**17 or larger. Repeated rows count each time. Rows without an
    id take part but start a cluster only where there are too few others. With
    fewer vectors than ``clusters``, each starts one; an empty table gives no rows.
    """
    number = F.transform(vector_col, lambda c: F.floor(SCALE * F.when(F.abs(c.cast("double")) < LARGEST, c.cast("double"))))
    numbers = vectors.select(F.col(id_col).cast("long").alias("vec_id"), number.alias("x"))
    numbers = stored(numbers.where((F.size("x") == dims) & F.forall("x", lambda e: e.isNotNull())), "whole_vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.orderBy(key.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(numbers, VantageTree(centroids), dims)
    shared = numbers.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in vector_batches(batches, 1, dims, np.int64):
            cluster, distance = shared.value.nearest(x)
            yield pa.RecordBatch.from_arrays([ids.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(numbers.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered_vectors")
    totals = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = [
        (c, total, sum(totals.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, total in totals.items()
    ]
    # One row for each cluster.
    named = numbers.sparkSession.createDataFrame(of_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
