"""The current crash table, maintained by merging report versions in arrival
order.

The table holds one row per crash: its highest-version report. Merging is a
``max`` by version, so it is idempotent (re-applying a batch changes nothing), a
late-arriving lower version never replaces a higher one, and any cut of the
arrivals into batches gives the same final table.

A merge writes only the batch. The table is a few parts that each hold the
versions of some consecutive merges, and readers take the highest version over
all of them. Four parts of like size are merged into one, so parts stay few and each
row is rewritten only about as often as the table grows fourfold.

Storage: ``<table>/parts/`` holds the parts and ``<table>/_progress/<seq>.json``
one record per merge, written to a temporary name and then renamed, once its part
is complete. A record names the part, the first merge it covers and the key of
the last batch. After a stop, the records name complete parts and the run resumes
with the first batch after them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashkit.functions.domain import as_utc_date
from crashkit.operators.versions import current_crashes, latest_rows
from crashkit.session import path_exists, remove_own_folder, write_small_file

PROGRESS_SCHEMA = "seq long, first_seq long, part string, rows long, through string"


class CurrentCrashTable:
    """A current crash table stored under ``path``, with one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: set[str] = set()
        self._parts: list[dict] | None = None

    def parts(self) -> list[dict]:
        """The records of the parts that make up the table, oldest first (read
        once, then kept up to date)."""
        if self._parts is None:
            folder, self._parts = f"{self.path}/_progress", []
            if path_exists(self.spark, folder):
                records = self.spark.read.schema(PROGRESS_SCHEMA).json(f"{folder}/*.json").collect()
                for record in sorted((r.asDict() for r in records), key=lambda r: -r["seq"]):
                    if not self._parts or record["seq"] < self._parts[0]["first_seq"]:
                        self._parts.insert(0, record)
        return self._parts

    def read(self) -> DataFrame | None:
        """The table, or None before the first merge."""
        parts = self.parts()
        return current_crashes(self._rows(parts)) if parts else None

    def _rows(self, parts: list[dict]) -> DataFrame:
        first = self.spark.read.parquet(parts[0]["part"])
        return self.spark.read.schema(first.schema).parquet(*[p["part"] for p in parts])

    def applied_through(self) -> str | None:
        """The key of the last batch merged (e.g. a report date), or None."""
        return self.parts()[-1]["through"] if self.parts() else None

    def _new_part(self) -> str:
        part = f"{self.path}/parts/{uuid.uuid4().hex}"
        self._made.add(part)
        return part

    def _record(self, part: str, rows: int, through: str, replaces: int = 0) -> None:
        """Add a part in place of the newest ``replaces`` ones."""
        parts = self.parts()
        seq = parts[-1]["seq"] + 1 if parts else 0
        gone = parts[len(parts) - replaces :]
        record = {"seq": seq, "first_seq": gone[0]["first_seq"] if gone else seq, "part": part, "rows": rows, "through": through}
        write_small_file(self.spark, f"{self.path}/_progress/{seq:08d}.json", json.dumps(record) + "\n")
        self._parts = [*parts[: len(parts) - replaces], record]
        for old in gone:
            if old["part"] in self._made:
                remove_own_folder(self.spark, old["part"])

    def merge(self, arrivals: DataFrame, through: str) -> DataFrame:
        """Merge ``arrivals`` and record ``through`` as the last batch key."""
        part = self._new_part()
        current_crashes(arrivals).write.parquet(part)
        self._record(part, self.spark.read.parquet(part).count(), through)
        self.compact()
        return self.read()

    def merge_each(self, arrivals: DataFrame, key: str) -> None:
        """Merge ``arrivals`` as one batch for each value of the text column
        ``key``, in ascending order. One Spark job writes all of them; each has
        its own record."""
        part = self._new_part()
        latest = latest_rows(arrivals, [key, "CRASH_ID"], "VERSION_NBR").select(*arrivals.columns)
        latest.hint("rebalance", key).write.partitionBy(key).parquet(part)
        written = self.spark.read.schema(latest.schema).parquet(part)
        for batch, rows in written.groupBy(key).count().orderBy(key).collect():
            self._made.add(f"{part}/{key}={batch}")
            self._record(f"{part}/{key}={batch}", rows, batch)
        self.compact()

    def compact(self) -> None:
        """Merge the newest four parts if the first of them holds at most twice the
        rows of the last, and so on with the parts before."""
        parts = self.parts()
        sizes = [part["rows"] for part in parts]
        while len(sizes) >= 4 and sizes[-4] <= 2 * sizes[-1]:
            sizes[-4:] = [sum(sizes[-4:])]
        taken = len(parts) - len(sizes) + 1
        if taken > 1:
            part = self._new_part()
            current_crashes(self._rows(parts[-taken:])).write.parquet(part)
            self._record(part, self.spark.read.parquet(part).count(), parts[-1]["through"], replaces=taken)


def crash_current_upsert(crashes: DataFrame, table_path: str) -> DataFrame:
    """Merge report versions into the current crash table at ``table_path`` in
    daily batches by the UTC date of ``REPORTED_TS``, in date order, and return it.

    Only versions that the table does not hold yet are merged. A rerun after a
    stop therefore resumes where the table stands, and rows of a day that was
    merged before are still taken in when they arrive later.
    """
    table = CurrentCrashTable(crashes.sparkSession, table_path)
    held = table.read()
    if held is not None:
        held = held.select("CRASH_ID", F.col("VERSION_NBR").alias("_held"))
        crashes = crashes.join(held, "CRASH_ID", "left").where(
            F.col("_held").isNull() | (F.col("VERSION_NBR") > F.col("_held"))
        ).select(*crashes.columns)
    day = F.date_format(as_utc_date("REPORTED_TS"), "yyyy-MM-dd")
    table.merge_each(crashes.withColumn("report_day", day), "report_day")
    result = table.read()
    return current_crashes(crashes.limit(0)) if result is None else result
