"""Lloyd's k-means from a fixed start, one distributed pass per round.

Only the k centres travel. Each round, every task assigns its points to the
nearest centre (ties to the lower number) with vectorised numpy over Arrow
batches and emits k rows of partial sums; Spark adds the partials per
cluster, so the driver receives k rows. The same pass also assigns each
point under the previous round's centres, so the number of changed
assignments comes for free and no per-point state is kept between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "c int, sx double, sy double, n long, chg long"


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """0-based index of the nearest centre per point, the lowest on ties."""
    dx = points[:, 0:1] - centres[None, :, 0]
    dy = points[:, 1:2] - centres[None, :, 1]
    return np.argmin(dx * dx + dy * dy, axis=1)


def _round_partials(centres: np.ndarray, previous: np.ndarray | None):
    k = len(centres)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sx, sy = np.zeros(k), np.zeros(k)
        n = np.zeros(k, dtype=np.int64)
        chg = np.zeros(k, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            pts = pdf[["_x", "_y"]].to_numpy(dtype=float)
            now = nearest_centre(pts, centres)
            moved = np.ones(len(now), dtype=bool) if previous is None else now != nearest_centre(pts, previous)
            sx += np.bincount(now, weights=pts[:, 0], minlength=k)
            sy += np.bincount(now, weights=pts[:, 1], minlength=k)
            n += np.bincount(now, minlength=k)
            chg += np.bincount(now, weights=moved, minlength=k).astype(np.int64)
        yield pd.DataFrame({"c": np.arange(k, dtype=np.int32), "sx": sx, "sy": sy, "n": n, "chg": chg})

    return run


def kmeans(
    points: DataFrame,
    order_by: str,
    x: str,
    y: str,
    k: int,
    max_rounds: int = 100,
) -> tuple[list[tuple[float, float]], list[int], int]:
    """Cluster ``points`` (columns ``x``, ``y``) into ``k`` groups.

    Start: the points with the ``k`` smallest ``order_by`` values are the
    centres 1..k. Each round assigns every point to its nearest centre and
    moves each centre to the mean of its points (a centre with none stays).
    Stops when no assignment changes or after ``max_rounds`` rounds. Returns
    (centres, sizes, rounds run).
    """
    pts = points.select(F.col(x).alias("_x"), F.col(y).alias("_y"), F.col(order_by).alias("_o"))
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = pts.orderBy(F.col("_o").asc()).limit(k).select("_x", "_y").collect()
        centres = np.array([[float(r["_x"]), float(r["_y"])] for r in start])
        if len(centres) == 0:
            return [], [], 0
        xy = pts.select("_x", "_y")
        previous = None
        sizes = np.zeros(len(centres), dtype=np.int64)
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            stats = (
                xy.mapInPandas(_round_partials(centres, previous), _PARTIAL_SCHEMA)
                .groupBy("c")
                .agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n"), F.sum("chg").alias("chg"))
                .collect()
            )
            moved = centres.copy()
            sizes = np.zeros(len(centres), dtype=np.int64)
            n_changed = 0
            for r in stats:
                i = int(r["c"])
                sizes[i] = int(r["n"])
                if r["n"]:
                    moved[i] = (r["sx"] / r["n"], r["sy"] / r["n"])
                n_changed += int(r["chg"])
            if previous is not None and n_changed == 0:
                break
            previous, centres = centres, moved
        return [(float(a), float(b)) for a, b in centres], [int(s) for s in sizes], rounds
    finally:
        pts.unpersist()
