"""Frequent items in one pass with a bounded error (partition summaries).

Each task counts the values of its partition and keeps only those seen more
than ``error`` times its row count; what it drops undercounts any value by
at most ``error * rows`` of that partition. Summing the kept counts over all
partitions therefore undercounts every value by at most ``error * N``, and
each partition contributes at most ``1 / error`` rows, so the shuffle is
bounded by partitions / error whatever the data. A value with true count
``f`` gets an estimate in ``[f - error * N, f]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _summaries(column: str, error: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for pdf in batches:
            values = pdf[column].dropna()
            rows += len(values)
            vc = values.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        items, cnts = [], []
        if counts is not None and rows:
            kept = counts[counts > error * rows]
            items, cnts = list(kept.index), [int(c) for c in kept.values]
        # The row with a NULL item carries the partition's row count.
        yield pd.DataFrame({"item": items + [None], "cnt": cnts + [rows]})

    return run


def frequent_items(
    df: DataFrame, column: str, support: float = 0.01, error: float = 0.0025, name: str = "approx_count"
) -> DataFrame:
    """Values of ``column`` (NULLs ignored) whose estimated count is at least
    ``(support - error) * N``, with the estimate.

    Every value with a true count of ``support * N`` or more is returned,
    none below ``(support - 2 * error) * N`` is, and every estimate is within
    ``error * N`` of the truth.
    """
    parts = df.select(column).mapInPandas(_summaries(column, error), "item string, cnt long")
    merged = parts.groupBy("item").agg(F.sum("cnt").alias(name))
    total = F.max(F.when(F.col("item").isNull(), F.col(name))).over(Window.partitionBy())
    return (
        merged.withColumn("_total", total)
        .where(F.col("item").isNotNull() & (F.col(name) >= F.lit(support - error) * F.col("_total")))
        .select(F.col("item").alias(column), name)
    )
