"""What was known when: report versions over time, and drivers' earlier crashes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.operators.versions import current_crashes
from crashkit.sources.schema import PERSON_KEY

MICROS_PER_DAY = 86_400_000_000


def version_periods(crashes: DataFrame) -> DataFrame:
    """Every report version that was ever current, with the period in which it
    was: ``valid_from`` when it arrived until ``valid_to``, when a higher version
    of the crash did, or NULL.

    A version that arrived after a higher one, or together with it, was never
    current. Repeated rows count once.
    """
    # All versions higher than the row's own.
    higher = Window.partitionBy("CRASH_ID").orderBy(F.desc("VERSION_NBR")).rangeBetween(Window.unboundedPreceding, -1)
    position = Window.partitionBy("CRASH_ID").orderBy(F.desc("VERSION_NBR"))
    rows = crashes.withColumns({
        "valid_to": F.min("REPORTED_TS").over(higher),
        "_repeats": F.lag("VERSION_NBR").over(position) == F.col("VERSION_NBR"),
    })
    ever = (F.col("valid_to").isNull() | (F.col("REPORTED_TS") < F.col("valid_to"))) & ~F.coalesce("_repeats", F.lit(False))
    others = [c for c in crashes.columns if c not in ("CRASH_ID", "VERSION_NBR", "REPORTED_TS")]
    return rows.where(ever).select("CRASH_ID", "VERSION_NBR", F.col("REPORTED_TS").alias("valid_from"), "valid_to", *others)


def crash_version_history(crashes: DataFrame, output: str) -> DataFrame:
    """Write the history of all crash reports to ``output`` and return it.

    The files are ordered by ``valid_from``, so a question about an early instant
    skips what arrived later.
    """
    version_periods(crashes).repartitionByRange("valid_from").sortWithinPartitions("valid_from").write.mode("overwrite").parquet(output)
    return crashes.sparkSession.read.parquet(output)


def crashes_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The crash reports as they stood at ``instant``."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


CRASH_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM crashes),
h AS (SELECT v.*, (SELECT MIN(o.REPORTED_TS) FROM crashes o WHERE o.CRASH_ID = v.CRASH_ID AND o.VERSION_NBR > v.VERSION_NBR) AS valid_to FROM v)
SELECT CRASH_ID, VERSION_NBR, REPORTED_TS AS valid_from, valid_to, CRASH_TS, CNTY_NAME, CITY_NAME, RPT_SPEED_LIMIT,
  WTHR_COND_ID, LIGHT_COND_ID, LATITUDE, LONGITUDE, NARRATIVE
FROM h WHERE valid_to IS NULL OR REPORTED_TS < valid_to
"""


def driver_crashes(drivers: DataFrame, crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per driver and reported crash: ``DRVR_ID, CRASH_ID, CRASH_TS`` and
    whether the driver was ``charged`` there, with any charge at all."""
    charged = charges.select(*PERSON_KEY).distinct().withColumn("_charged", F.lit(True))
    times = current_crashes(crashes, ["CRASH_TS"]).select("CRASH_ID", "CRASH_TS")
    involved = drivers.join(charged, PERSON_KEY, "left").groupBy("DRVR_ID", "CRASH_ID").agg(F.max(F.coalesce("_charged", F.lit(False))).alias("charged"))
    return involved.join(times, "CRASH_ID").select("DRVR_ID", "CRASH_ID", "CRASH_TS", "charged")


def driver_crash_history(drivers: DataFrame, crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """For every driver and crash, the driver's earlier crashes: how many, how
    many with a charge, and the full days since the latest of them.

    Crashes at the same instant are not earlier than each other. Repeated rows
    change nothing.
    """
    at = F.unix_micros("CRASH_TS")
    earlier = Window.partitionBy("DRVR_ID").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return driver_crashes(drivers, crashes, charges).select(
        "DRVR_ID", "CRASH_ID", "CRASH_TS", "charged",
        F.count("*").over(earlier).alias("earlier_crashes"),
        F.count(F.when(F.col("charged"), 1)).over(earlier).alias("earlier_charged_crashes"),
        F.floor((at - F.max(at).over(earlier)) / MICROS_PER_DAY).cast("int").alias("days_since_last"),
    )


DRIVER_CRASHES_SQL = """
SELECT d.DRVR_ID, d.CRASH_ID, c.CRASH_TS, bool_or(EXISTS (SELECT 1 FROM charges g
    WHERE g.CRASH_ID = d.CRASH_ID AND g.UNIT_NBR = d.UNIT_NBR AND g.PRSN_NBR = d.PRSN_NBR)) AS charged
FROM drivers d JOIN (SELECT CRASH_ID, arg_max(CRASH_TS, VERSION_NBR) AS CRASH_TS FROM crashes GROUP BY 1) c USING (CRASH_ID)
GROUP BY ALL
"""

DRIVER_CRASH_HISTORY_SQL = f"""
WITH i AS ({DRIVER_CRASHES_SQL})
SELECT a.DRVR_ID, a.CRASH_ID, a.CRASH_TS, a.charged, COUNT(b.CRASH_ID) AS earlier_crashes,
  COUNT(CASE WHEN b.charged THEN 1 END) AS earlier_charged_crashes,
  CAST(MIN(epoch_us(a.CRASH_TS) - epoch_us(b.CRASH_TS)) // 86400000000 AS INTEGER) AS days_since_last
FROM i a LEFT JOIN i b ON a.DRVR_ID = b.DRVR_ID AND b.CRASH_TS < a.CRASH_TS
GROUP BY a.DRVR_ID, a.CRASH_ID, a.CRASH_TS, a.charged
"""


def driver_next_crash_survival(drivers: DataFrame, crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """How long drivers stay free of a further crash, by whether they were
    charged: the product-limit estimate.

    Each crash of a driver starts an interval of full days that ends with the
    driver's next crash at a later instant. Without one it stays open up to the
    last crash of all drivers, and counts as at risk for as long as it lasted.
    """
    starts = driver_crashes(drivers, crashes, charges).select("DRVR_ID", "charged", F.unix_micros("CRASH_TS").alias("at"))
    later = Window.partitionBy("DRVR_ID").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    intervals = starts.withColumn("next", F.min("at").over(later))
    last = starts.agg(F.max("at")).first()[0]
    days = F.floor((F.coalesce("next", F.lit(last)) - F.col("at")) / MICROS_PER_DAY).cast("int")
    # At most two rows for each day of the time covered.
    lengths = intervals.groupBy("charged", days.alias("days")).agg(F.count("*").alias("ended"), F.count("next").alias("next_crashes"))
    longer = Window.partitionBy("charged").orderBy(F.desc("days"))
    up_to = Window.partitionBy("charged").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("next_crashes > 0")
    return at_risk.select(
        "charged", "days", "at_risk", "next_crashes", F.product(1 - F.col("next_crashes") / F.col("at_risk")).over(up_to).alias("crash_free_share")
    )


DRIVER_NEXT_CRASH_SURVIVAL_SQL = f"""
WITH i AS ({DRIVER_CRASHES_SQL}),
n AS (SELECT a.charged, a.CRASH_TS, (SELECT MIN(b.CRASH_TS) FROM i b WHERE b.DRVR_ID = a.DRVR_ID AND b.CRASH_TS > a.CRASH_TS) AS next_ts FROM i a),
l AS (SELECT charged, next_ts IS NOT NULL AS ended,
        CAST((epoch_us(COALESCE(next_ts, (SELECT MAX(CRASH_TS) FROM i))) - epoch_us(CRASH_TS)) // 86400000000 AS INTEGER) AS days FROM n),
r AS (SELECT charged, days, COUNT(*) FILTER (ended) AS next_crashes,
        SUM(COUNT(*)) OVER (PARTITION BY charged ORDER BY days DESC) AS at_risk FROM l GROUP BY charged, days)
SELECT charged, days, CAST(at_risk AS BIGINT) AS at_risk, next_crashes,
  product(1 - next_crashes / at_risk) OVER (PARTITION BY charged ORDER BY days) AS crash_free_share
FROM r WHERE next_crashes > 0
"""
