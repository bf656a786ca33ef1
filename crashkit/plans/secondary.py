"""Crashes that followed shortly after and close to an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.operators.nearby import cells_within, distance_km, home_cell
from crashkit.plans.places import located_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL

MICROS_PER_MINUTE = 60_000_000


def secondary_crashes(crashes: DataFrame, minutes: int = 120, reach_km: float = 3.0) -> DataFrame:
    """Crashes that an earlier one may have caused: at most ``minutes`` later,
    never at the same instant, and at most ``reach_km`` away.

    One row per such crash with the number of earlier crashes, and the latest of
    them (the lowest id on a tie) with its distance in time and space.

    Crashes meet in cells of space and time twice as wide as the reach. Crashes
    of one place and instant are one event, so a place that stands for many
    crashes, like the middle of a town, holds no more events than there are
    instants to tell apart.
    """
    located = located_crashes(crashes, ["CRASH_TS"]).select(
        "CRASH_ID", F.unix_micros("CRASH_TS").alias("at"), F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")
    )
    event = ["at", "lat", "lon"]
    events = located.groupBy(*event).agg(F.count("*").alias("crashes"), F.min("CRASH_ID").alias("first_id"))
    span, size_km = minutes * MICROS_PER_MINUTE, 4 * reach_km
    lat, lon, at = F.col("lat"), F.col("lon"), F.col("at")

    earlier = events.select(
        home_cell(lat, lon, size_km).alias("cell"), F.floor(at / (2 * span)).alias("period"),
        "crashes", "first_id", at.alias("earlier_at"), lat.alias("earlier_lat"), lon.alias("earlier_lon"),
    )
    periods = F.sequence(F.floor((at - span) / (2 * span)), F.floor(at / (2 * span)))
    later = events.select(*event, F.explode(periods).alias("period")).select(
        *event, "period", F.explode(cells_within(lat, lon, reach_km, size_km)).alias("cell")
    )
    away = distance_km(F.col("earlier_lat"), F.col("earlier_lon"), lat, lon)
    pairs = later.join(earlier, ["cell", "period"]).where(
        (F.col("earlier_at") < at) & (F.col("earlier_at") >= at - span) & (away <= reach_km)
    )
    # The greatest of these is the latest, with the lowest id on a tie.
    latest = F.max(F.struct("earlier_at", (-F.col("first_id")).alias("minus_id"), away.alias("km")))
    preceded = pairs.groupBy(*event).agg(F.sum("crashes").alias("earlier_crashes"), latest.alias("latest"))
    return located.join(preceded, event).select(
        "CRASH_ID", "earlier_crashes", (-F.col("latest.minus_id")).alias("earlier_crash_id"),
        ((at - F.col("latest.earlier_at")) / MICROS_PER_MINUTE).alias("minutes_after"), F.col("latest.km").alias("distance_km"),
    )


SECONDARY_CRASHES_SQL = f"""
WITH c AS (
  SELECT CRASH_ID, CRASH_TS, LATITUDE AS lat, LONGITUDE AS lon FROM ({CURRENT_CRASHES_SQL})
  WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
pairs AS (
  SELECT b.CRASH_ID, a.CRASH_ID AS earlier_id, a.CRASH_TS AS earlier_ts, b.CRASH_TS,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM c a JOIN c b ON a.CRASH_TS < b.CRASH_TS AND a.CRASH_TS >= b.CRASH_TS - INTERVAL 2 HOUR)
SELECT CRASH_ID, COUNT(*) OVER (PARTITION BY CRASH_ID) AS earlier_crashes, earlier_id AS earlier_crash_id,
  (epoch_us(CRASH_TS) - epoch_us(earlier_ts)) / 60e6 AS minutes_after, km AS distance_km
FROM pairs WHERE km <= 3
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY earlier_ts DESC, earlier_id) = 1
"""
