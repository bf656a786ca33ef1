"""Ranking helpers over aggregated rows.

Top-k and position bands become ``TakeOrderedAndProject`` (each partition
keeps its own k best rows, only those meet in one task). Rank filters over
windows (``rank``/``dense_rank`` <= n) get Spark's window group limit, which
also drops rows before the shuffle. Ties are broken by the key, ascending,
NULL last, so repeated runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_break(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, k: int, measure: str, keys: list[str]) -> DataFrame:
    """The ``k`` rows with the highest ``measure``, in rank order."""
    return df.orderBy(F.col(measure).desc(), *_tie_break(keys)).limit(k)


def position_band(df: DataFrame, first: int, last: int, measure: str, keys: list[str]) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based, inclusive) by
    ``measure`` descending, in rank order."""
    ordered = df.orderBy(F.col(measure).desc(), *_tie_break(keys))
    return ordered.offset(first - 1).limit(last - first + 1)


def top_per_group(df: DataFrame, group: list[str], measure: str, keys: list[str]) -> DataFrame:
    """The row with the highest ``measure`` within each ``group``."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *_tie_break(keys))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_dense_ranks(df: DataFrame, n: int, measure: str) -> DataFrame:
    """Every row whose ``measure`` is among the ``n`` highest distinct values
    (ties all stay, so more than ``n`` rows can appear)."""
    w = Window.orderBy(F.col(measure).desc())
    return df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr")


def competition_rank(df: DataFrame, group: list[str], measure: str, n: int, name: str = "rank") -> DataFrame:
    """Rows with rank <= ``n`` within ``group``, where rank is 1 plus the
    number of rows of the group with a higher ``measure`` (ties share)."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)
