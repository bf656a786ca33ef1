"""Where crashes happen: grid hotspots, location clusters, review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashkit.operators.kmeans import kmeans
from crashkit.operators.sampling import stratified_sample
from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL, killed_per_crash


def located_crashes(crashes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current crashes with a usable location: both coordinates set and not
    the 0/0 placeholder."""
    cur = current_crashes(crashes, ["LATITUDE", "LONGITUDE", *(columns or [])])
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    return cur.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)))


def crash_grid_hotspots(crashes: DataFrame, persons: DataFrame, n: int = 20) -> DataFrame:
    """The busiest 0.1-degree cells by crash count (ranks 1..``n``, ties all
    stay), with the killed persons of each cell's crashes."""
    cells = (
        located_crashes(crashes)
        .join(killed_per_crash(persons), "CRASH_ID", "left")
        .groupBy(
            F.floor(F.col("LATITUDE") * 10).cast("int").alias("lat_cell"),
            F.floor(F.col("LONGITUDE") * 10).cast("int").alias("lon_cell"),
        )
        .agg(F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("killed"), F.lit(0)).cast("bigint").alias("killed"))
    )
    w = Window.orderBy(F.col("crashes").desc())
    return cells.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


CRASH_GRID_HOTSPOTS_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
k AS (SELECT CRASH_ID, COUNT(*) AS killed FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
      WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1),
c AS (SELECT CAST(floor(LATITUDE * 10) AS INTEGER) AS lat_cell, CAST(floor(LONGITUDE * 10) AS INTEGER) AS lon_cell,
        COUNT(*) AS crashes, COALESCE(SUM(k.killed), 0) AS killed
      FROM cur LEFT JOIN k USING (CRASH_ID)
      WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
      GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (ORDER BY crashes DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


KMEANS_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centre_lat", T.DoubleType(), True),
        T.StructField("centre_lon", T.DoubleType(), True),
        T.StructField("crashes", T.LongType(), False),
    ]
)


def crash_location_kmeans(crashes: DataFrame, k: int = 12, max_rounds: int = 100) -> DataFrame:
    """``k`` clusters of crash locations by Lloyd's k-means in plain degrees,
    started from the locations of the ``k`` smallest crash ids; one row per
    cluster with its centre and number of crashes."""
    points = located_crashes(crashes)
    centres, sizes, _ = kmeans(points, "CRASH_ID", "LATITUDE", "LONGITUDE", k, max_rounds)
    rows = [(i + 1, c[0], c[1], sizes[i]) for i, c in enumerate(centres)]
    return crashes.sparkSession.createDataFrame(rows, KMEANS_SCHEMA)


def county_stratified_sample(crashes: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible sample of current crashes for manual review: per county
    max(1, round(n * fraction)) crashes, each equally likely.

    The draw needs only ids and counties; whole rows are fetched for the sample."""
    placed = current_crashes(crashes, ["CNTY_NAME"])
    drawn = stratified_sample(placed, ["CNTY_NAME"], "CRASH_ID", fraction, seed).select("CRASH_ID")
    return current_crashes(crashes.join(drawn, "CRASH_ID", "left_semi"))
