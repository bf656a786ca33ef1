"""Dense clusters of crashes of any shape, such as a whole stretch of road.

A crash is a core crash when enough crashes lie near it, and core crashes near
each other share a cluster. Comparing all near pairs would take far too long in a
town, so crashes are first gathered in cubes whose points are all near each
other. A cube with enough crashes holds only core crashes of one cluster and is
one node of the graph that is searched; elsewhere each place is a node. Only
places in thinly filled cubes are compared with everything around them.

Two full cubes are linked through one place of each small part of them. Where
that does not settle whether they touch, and no other way connects them, the
places of the parts in question are compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.operators.components import connected_components
from crashkit.operators.nearby import cells_within, distance_km, home_cell
from crashkit.plans.places import located_crashes
from crashkit.session import ensure_checkpoint_dir

PLACE = ["lat", "lon"]


def _pairs(left: DataFrame, right: DataFrame, reach_km: float) -> DataFrame:
    """All pairs of rows up to ``reach_km`` apart, with the columns of ``right``
    named ``other_*`` and their distance as ``km``."""
    lat, lon, size_km = F.col("lat"), F.col("lon"), 2 * reach_km
    others = right.select(home_cell(lat, lon, size_km).alias("_cell"), *[F.col(c).alias(f"other_{c}") for c in right.columns])
    asked = left.select("*", F.explode(cells_within(lat, lon, reach_km, size_km)).alias("_cell"))
    km = distance_km(lat, lon, F.col("other_lat"), F.col("other_lon"))
    return asked.join(others, "_cell").drop("_cell").withColumn("km", km).where(F.col("km") <= reach_km)


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the least node that ``links`` connect each to."""
    groups = connected_components(links, "node", "other_node").withColumnRenamed("component", "cluster_id")
    return nodes.join(groups, "node", "left").select("node", F.coalesce("cluster_id", "node").alias("cluster_id")).checkpoint()


def crash_density_clusters(crashes: DataFrame, reach_km: float = 2.0, least: int = 10) -> DataFrame:
    """``CRASH_ID, cluster_id, is_core`` for every crash in a cluster.

    A crash is core when at least ``least`` crashes, itself included, are at most
    ``reach_km`` away. Others near a core crash join its cluster, the one with the
    lowest id if several qualify. A cluster is named after its lowest core crash.
    """
    ensure_checkpoint_dir(crashes.sparkSession)
    located = located_crashes(crashes).select("CRASH_ID", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    lat, lon = F.col("lat"), F.col("lon")
    cube_km = 0.995 * reach_km / math.sqrt(3)
    places = located.groupBy(*PLACE).agg(F.count("*").alias("n"), F.min("CRASH_ID").alias("first_id")).withColumn("cube", home_cell(lat, lon, cube_km))
    cubes = places.groupBy("cube").agg(F.sum("n").alias("_n"), F.min("first_id").alias("_first"))
    full = F.col("_n") >= least
    places = places.join(cubes, "cube").select(*PLACE, "n", full.alias("full"), F.when(full, F.col("_first")).otherwise(F.col("first_id")).alias("node")).checkpoint()

    # Thinly filled cubes: each place against all around it.
    near = _pairs(places.where("NOT full"), places, reach_km).groupBy("node", "other_node").agg(F.sum("other_n").alias("n")).checkpoint()
    lone = near.groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("node")
    core = places.where("full").select("node").distinct().unionByName(lone).checkpoint()
    of_core = near.join(core.withColumnRenamed("node", "other_node"), "other_node", "left_semi")
    links = of_core.join(core, "node", "left_semi").select("node", "other_node")

    # Full cubes: one place of each part against those of other cubes. Places of
    # two parts can be nearer to each other than those chosen, by the parts' widths.
    part_km = cube_km / 4
    parts = places.where("full").select(*PLACE, "node", home_cell(lat, lon, part_km).alias("part"))
    chosen = parts.groupBy("node", "part").agg(F.min(F.struct(*PLACE)).alias("place")).select("node", "part", "place.*")
    between = _pairs(chosen, chosen, reach_km + 2 * math.sqrt(3) * part_km * 1.001).where("node < other_node")
    between = between.select("node", "part", "other_node", "other_part", "km").checkpoint()
    links = links.unionByName(between.where(F.col("km") <= reach_km).select("node", "other_node")).checkpoint()
    clusters = _labelled(core, links)

    # Parts that may still touch, of cubes in different clusters.
    other = clusters.select(F.col("node").alias("other_node"), F.col("cluster_id").alias("other_cluster"))
    open_ = between.where(F.col("km") > reach_km).join(clusters, "node").join(other, "other_node").where("cluster_id <> other_cluster")
    asked = open_.select("node", "part", "other_node", "other_part").join(parts, ["node", "part"])
    theirs = parts.select(F.col("node").alias("other_node"), F.col("part").alias("other_part"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    touching = asked.join(theirs, ["other_node", "other_part"]).where(distance_km(lat, lon, F.col("other_lat"), F.col("other_lon")) <= reach_km)
    touching = touching.select("node", "other_node").distinct().checkpoint()
    if not touching.isEmpty():
        clusters = _labelled(core, links.unionByName(touching))

    around = of_core.join(core, "node", "left_anti").join(clusters.withColumnRenamed("node", "other_node"), "other_node")
    members = clusters.withColumn("is_core", F.lit(True)).unionByName(
        around.groupBy("node").agg(F.min("cluster_id").alias("cluster_id")).withColumn("is_core", F.lit(False))
    )
    return located.join(places.select(*PLACE, "node"), PLACE).join(members, "node").select("CRASH_ID", "cluster_id", "is_core")
