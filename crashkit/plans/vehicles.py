"""Vehicles across crashes: identity conflicts, repeat vehicles, crash
networks linked by shared vehicles, distinct vehicles per make.

A vehicle is identified by a valid VIN (17 characters, not ``UNKNOWN``).
Makes are compared trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.functions.domain import clean_make, valid_vin
from crashkit.operators.components import shared_value_components
from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL

_IGNORED_MAKES = ["NA", "UNKNOWN"]


def vin_make_conflicts(units: DataFrame) -> DataFrame:
    """Valid VINs recorded with two or more makes (NULL, ``NA`` and
    ``UNKNOWN`` makes ignored), with the makes and their crash count.

    Makes are reduced to distinct (VIN, make) pairs and crashes to distinct
    (VIN, crash) pairs before grouping by VIN, so a vehicle seen in very many
    crashes never gathers more than its distinct makes in one place."""
    make = clean_make()
    vins = units.where(valid_vin())
    makes = (
        vins.select("VIN", make.alias("make"))
        .where(F.col("make").isNotNull() & ~F.col("make").isin(*_IGNORED_MAKES))
        .distinct()
        .groupBy("VIN")
        .agg(F.array_sort(F.collect_list("make")).alias("makes"))
        .where(F.size("makes") >= 2)
    )
    crashes = vins.select("VIN", "CRASH_ID").distinct().join(makes.select("VIN"), "VIN", "left_semi")
    per_vin = crashes.groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes"))
    return makes.join(per_vin, "VIN").select("VIN", "makes", "crashes")


VIN_MAKE_CONFLICTS_SQL = """
WITH v AS (SELECT VIN, CRASH_ID, upper(trim(VEH_MAKE_ID)) AS make FROM units
           WHERE VIN IS NOT NULL AND length(VIN) = 17 AND VIN <> 'UNKNOWN')
SELECT VIN, list_sort(list(DISTINCT make) FILTER (WHERE make IS NOT NULL AND make NOT IN ('NA', 'UNKNOWN'))) AS makes,
  COUNT(DISTINCT CRASH_ID) AS crashes
FROM v GROUP BY VIN
HAVING COUNT(DISTINCT make) FILTER (WHERE make IS NOT NULL AND make NOT IN ('NA', 'UNKNOWN')) >= 2
"""


def vin_crashes(units: DataFrame) -> DataFrame:
    """Distinct (VIN, CRASH_ID) for valid VINs."""
    return units.where(valid_vin()).select("VIN", "CRASH_ID").distinct()


def repeat_vin_crashes(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Vehicles in two or more crashes, with the times of their first and
    last crash (from current reports; crashes without one are ignored)."""
    cur = current_crashes(crashes, ["CRASH_TS"]).select("CRASH_ID", "CRASH_TS")
    per_vin = vin_crashes(units).join(cur, "CRASH_ID", "left").groupBy("VIN").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.min("CRASH_TS").alias("first_crash_ts"),
        F.max("CRASH_TS").alias("last_crash_ts"),
    )
    return per_vin.where(F.col("crashes") >= 2)


REPEAT_VIN_CRASHES_SQL = f"""
WITH v AS (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND length(VIN) = 17 AND VIN <> 'UNKNOWN')
SELECT v.VIN, COUNT(*) AS crashes, MIN(c.CRASH_TS) AS first_crash_ts, MAX(c.CRASH_TS) AS last_crash_ts
FROM v LEFT JOIN ({CURRENT_CRASHES_SQL}) c USING (CRASH_ID) GROUP BY 1 HAVING COUNT(*) >= 2
"""


def vin_crash_components(units: DataFrame) -> DataFrame:
    """Crashes grouped into networks linked by shared vehicles: one row per
    crash in a network of two or more, with the network's smallest crash id
    and size."""
    links = vin_crashes(units)
    shared = links.groupBy("VIN").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("VIN")
    edges = links.join(shared, "VIN", "left_semi")
    labels = shared_value_components(edges, "CRASH_ID", "VIN")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        "CRASH_ID", F.col("component").alias("component_id"), "component_size"
    )


def approx_distinct_vins_by_make(units: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct valid VINs per make (HyperLogLog++, relative
    standard error ``relative_error``); NULL make is a group."""
    return (
        units.where(valid_vin())
        .groupBy(clean_make().alias("make"))
        .agg(F.approx_count_distinct("VIN", relative_error).alias("approx_vins"))
    )


DISTINCT_VINS_BY_MAKE_SQL = """
SELECT upper(trim(VEH_MAKE_ID)) AS make, COUNT(DISTINCT VIN) AS vins FROM units
WHERE VIN IS NOT NULL AND length(VIN) = 17 AND VIN <> 'UNKNOWN' GROUP BY 1
"""
