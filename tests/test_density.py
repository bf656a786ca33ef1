"""Density clusters against brute force over all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crashkit.plans import density, jobs
from crashkit.plans.profiles import CURRENT_CRASHES_SQL
from table_checks import rows_of_sql


def brute_force(ids: np.ndarray, places: np.ndarray, reach_km: float, least: int) -> set[tuple]:
    lat, lon = np.radians(places[:, 0]), np.radians(places[:, 1])
    square = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.minimum(np.sqrt(square), 1)) <= reach_km
    core = near.sum(axis=1) >= least
    cluster = np.where(core, ids, np.iinfo(np.int64).max)
    while True:  # the lowest id spreads among core crashes
        spread = np.where(core, np.where(near & core, cluster, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max), cluster)
        if (spread == cluster).all():
            break
        cluster = spread
    joined = np.where(near & core, cluster, np.iinfo(np.int64).max).min(axis=1)
    return {(int(i), int(c), bool(k)) for i, c, k in zip(ids, joined, core) if c != np.iinfo(np.int64).max}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("this folder is absent")
    rows = rows_of_sql(path, f"""SELECT CRASH_ID, LATITUDE, LONGITUDE FROM ({CURRENT_CRASHES_SQL})
        WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)""")
    want = brute_force(np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float), 2, 10)
    assert {tuple(r) for r in jobs.crash_density_clusters(spark, path).collect()} == want


def test_roads_towns_and_near_misses(spark):
    """Made-up crashes: thin roads, dense towns, a placeholder location, and towns
    just within and just outside reach of each other."""
    rng = np.random.default_rng(5)
    km = 1 / 111.19
    places = [(30 + 0.35 * i * km, -97.0) for i in range(60)]
    for east in (0, 3.05, 6.2, 10, 13.9):
        places += [(32 + y * km, -97 + east * km / np.cos(np.radians(32)) + x * km) for y, x in rng.uniform(-0.6, 0.6, (60, 2))]
    places += [(33.0, -97.0)] * 15 + [(33 + 1.99 * km, -97.0), (33 + 2.01 * km, -97.0)]
    places += [tuple(p) for p in rng.uniform((34, -98), (34.3, -97.7), (500, 2))]
    ids = rng.permutation(len(places))
    rows = [(int(i), 1, float(a), float(b)) for i, (a, b) in zip(ids, places)]
    want = brute_force(ids, np.array(places), 2, 10)
    found = density.crash_density_clusters(spark.createDataFrame(rows * 2, "CRASH_ID long, VERSION_NBR int, LATITUDE double, LONGITUDE double"))
    assert {tuple(r) for r in found.collect()} == want and len({c for _, c, _ in want}) > 4
