"""Exact quantiles per group, nearest-rank definition.

With a group's n values sorted ascending, the q-quantile is the value at
position ceil(q * n), counting from 1. Values are first collapsed into a
histogram (value, count) with a map-side combined aggregation, so a group's
work is proportional to its number of distinct values, not its rows; a
running sum of counts over that histogram then finds each position. The
target position is computed in integer arithmetic from q as an exact
fraction, so ``0.9 * 110`` is 99, not 99.00000000000001.

When values are not from a small domain, ``spread=True`` range-partitions
the sorted histogram so one large group is split over many tasks: each task
sums its own stretch of every group, a small table of those sums gives each
stretch its offset, and the running sums are completed locally. The range
partitioning is checkpointed so the stretch each row belongs to is stable.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.session import ensure_checkpoint_dir


def _ceil_div(n_col: str, q: float):
    """ceil(q * n) as an exact integer expression."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.expr(f"({n_col} * {num} + {den - 1}) div {den}")


def exact_quantiles(
    df: DataFrame,
    group: list[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
    extra: dict[str, object] | None = None,
    spread: bool = False,
) -> DataFrame:
    """One row per ``group``: ``count_name`` (non-NULL values) and one column
    per entry of ``quantiles`` (name -> q) holding the exact q-quantile.

    NULL values are ignored; a group with none of its values set is absent.
    ``extra`` maps further output names to functions ``(value, count) ->
    aggregate Column`` evaluated over the histogram rows, e.g. the maximum or
    the number of values above a limit.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    hist = _spread_running_sums(hist, group, value) if spread else _running_sums(hist, group, value)
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        target = _ceil_div("_n", q)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    for name, fn in (extra or {}).items():
        aggs.append(fn(F.col(value), F.col("_c")).alias(name))
    return hist.groupBy(*group).agg(*aggs)


def _running_sums(hist: DataFrame, group: list[str], value: str) -> DataFrame:
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    return hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))


def _spread_running_sums(hist: DataFrame, group: list[str], value: str) -> DataFrame:
    ensure_checkpoint_dir(hist.sparkSession)
    ranged = hist.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    stretch = ranged.groupBy("_part", *group).agg(F.sum("_c").alias("_pc"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretch.select(
        "_part",
        *group,
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_pc").over(Window.partitionBy(*group)).alias("_n"),
    )
    local = Window.partitionBy("_part", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # NULL is a group like any other.
    own = offsets.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_before", "_n")
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (
        ranged.join(own, same)
        .withColumn("_cum", F.col("_before") + F.sum("_c").over(local))
        .drop("_before", "_part", "_p", *[f"_g{i}" for i in range(len(group))])
    )
