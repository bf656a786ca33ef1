"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crashkit.session import remove_own_folder, work_folder

_own_tables: ContextVar[list[str] | None] = ContextVar("own_tables", default=None)


def _new_table(spark: SparkSession, name: str) -> str:
    path = work_folder(spark, name)
    own = _own_tables.get()
    if own is not None:
        own.append(path)
    return path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read again, so that neither a lost executor nor
    a second use computes them anew."""
    return stored_result(lambda: rows, rows.sparkSession, name)


def stored_result(build: Callable[[], DataFrame], spark: SparkSession, name: str) -> DataFrame:
    """What ``build`` returns, as ``stored``. Tables that it stores on its way are
    deleted as soon as the result is written."""
    path = _new_table(spark, name)
    with stored_meanwhile(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block at its end.
    Results must be written by then."""
    before = _own_tables.set([])
    try:
        yield
    finally:
        for path in _own_tables.get():
            remove_own_folder(spark, path)
        _own_tables.reset(before)
