"""Exact-size stratified sampling without replacement.

Every row gets a pseudo-random number from a 64-bit hash of its key and the
seed, so the draw is reproducible and independent of partitioning. A stratum
with n rows keeps the k = max(min_per_stratum, round(n * fraction)) rows with
the smallest numbers, which makes every k-subset equally likely.

Only a small candidate share of each stratum is ranked: rows whose number
falls below a bound chosen so the stratum almost surely yields at least k
candidates. Strata that still come up short (an event of probability around
1e-7) fall back to ranking all of their rows, so the result is always exact.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2**53)


def uniform_from_hash(key: str, seed: int):
    """A number in [0, 1) from the xxhash64 of ``key`` and ``seed``."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def stratified_sample(
    df: DataFrame,
    strata: list[str],
    key: str,
    fraction: float,
    seed: int,
    min_per_stratum: int = 1,
) -> DataFrame:
    """Rows of ``df`` sampled per stratum; ``key`` must be unique per row.

    Halves round up: a stratum of 250 rows at 1% keeps 3.
    """
    frac = Fraction(str(fraction))
    num, den = frac.numerator, frac.denominator
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    want = F.greatest(F.lit(min_per_stratum), F.expr(f"(_n * {2 * num} + {den}) div {2 * den}"))
    slack = F.lit(5.0) * F.sqrt(F.col("_k").cast("double")) + F.lit(10.0)
    sizes = sizes.withColumn("_k", want).withColumn(
        "_p", F.least(F.lit(1.0), (F.col("_k") + slack) / F.col("_n"))
    )
    drawn = df.withColumn("_u", uniform_from_hash(key, seed)).join(sizes, strata)
    candidates = drawn.where(F.col("_u") < F.col("_p"))
    # A stratum can have no candidate at all, so its size decides, not its rows.
    short = (
        sizes.select(*strata, "_k", F.lit(0).alias("_got"))
        .unionByName(candidates.select(*strata, "_k", F.lit(1).alias("_got")))
        .groupBy(*strata)
        .agg(F.sum("_got").alias("_got"), F.first("_k").alias("_k"))
        .where(F.col("_got") < F.col("_k"))
        .select(*strata)
        .withColumn("_short", F.lit(True))
    )
    pool = drawn.join(short, strata, "left").where((F.col("_u") < F.col("_p")) | F.col("_short").isNotNull())
    w = Window.partitionBy(*strata).orderBy("_u", key)
    picked = pool.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_k"))
    return picked.select(*df.columns)


def expected_size(n: int, fraction: float, min_per_stratum: int = 1) -> int:
    """The sample size of a stratum of ``n`` rows (halves round up)."""
    return max(min_per_stratum, math.floor(n * Fraction(str(fraction)) + Fraction(1, 2)))
