"""Current version of versioned records.

Crash reports arrive as versions; later corrections carry a higher version
number. The current row of a key is the one with the highest version. It is
computed with one hash aggregation (``max_by``), which combines map-side
before the shuffle, instead of a window that would sort every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    key: str | list[str],
    version: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the values of ``columns`` on its highest ``version``.

    Rows equal in key and version must be copies (exact repeats), so the pick
    is deterministic. ``columns`` defaults to every other column; the result
    keeps the key, the version and the columns in the input's order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != version]
    payload = [c for c in columns if c != version]
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version)).alias("_row")
    out = df.groupBy(*keys).agg(F.max(version).alias(version), picked)
    return out.select(*keys, version, *[F.col(f"_row.{c}").alias(c) for c in payload])


def current_crashes(crashes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each crash's highest-version report row (``CRASH_ID``, ``VERSION_NBR``
    and ``columns``, by default all)."""
    if columns is None:
        return latest_rows(crashes, "CRASH_ID", "VERSION_NBR").select(*crashes.columns)
    return latest_rows(crashes, "CRASH_ID", "VERSION_NBR", columns)
