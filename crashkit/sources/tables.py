"""Reading the crash extracts.

Parquet is the working format: the scan prunes columns and receives pushed
filters, so every analysis reads only what it touches. ``CrashTables`` opens
the tables of one folder lazily, so a job that needs two tables never lists
the others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crashkit.sources.schema import TABLE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class CrashTables:
    """The eight extracts of one folder, opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def crashes(self) -> DataFrame:
        return self._read("crashes")

    @cached_property
    def units(self) -> DataFrame:
        return self._read("units")

    @cached_property
    def persons(self) -> DataFrame:
        return self._read("persons")

    @cached_property
    def charges(self) -> DataFrame:
        return self._read("charges")

    @cached_property
    def damages(self) -> DataFrame:
        return self._read("damages")

    @cached_property
    def endorsements(self) -> DataFrame:
        return self._read("endorsements")

    @cached_property
    def restrictions(self) -> DataFrame:
        return self._read("restrictions")

    @cached_property
    def drivers(self) -> DataFrame:
        return self._read("drivers")

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_COLUMNS:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, name)
