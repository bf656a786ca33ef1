"""K-means and the stratified sample against brute-force versions."""

from __future__ import annotations

import numpy as np

from crashkit.operators.sampling import expected_size
from crashkit.plans import jobs
from crashkit.plans import places as pl
from crashkit.plans.profiles import CURRENT_CRASHES_SQL
from table_checks import rows_of_sql

POINTS_SQL = f"""SELECT CRASH_ID, LATITUDE, LONGITUDE FROM ({CURRENT_CRASHES_SQL})
WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0) ORDER BY CRASH_ID"""


def lloyd(points: np.ndarray, k: int, rounds: int = 100):
    centres = points[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and np.array_equal(new, assign):
            break
        assign = new
        for i in range(k):
            members = points[assign == i]
            if len(members):
                centres[i] = members.mean(axis=0)
    sizes = np.bincount(assign, minlength=k)
    return centres, sizes


def test_kmeans_matches_brute_force(spark, odd):
    rows = rows_of_sql(odd, POINTS_SQL)
    pts = np.array([[r[1], r[2]] for r in rows], dtype=float)
    want_centres, want_sizes = lloyd(pts, 12)
    got = sorted(jobs.crash_location_kmeans(spark, odd).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in got] == list(range(1, 13))
    assert [r["crashes"] for r in got] == [int(s) for s in want_sizes]
    for r, (lat, lon) in zip(got, want_centres):
        assert abs(r["centre_lat"] - lat) < 1e-6 and abs(r["centre_lon"] - lon) < 1e-6


def test_kmeans_small_hand_made(spark):
    # Two obvious groups; the start takes the two smallest ids, both in group A.
    rows = [(1, 0.0, 0.1, 1), (2, 0.1, 0.0, 1), (3, 5.0, 5.0, 1), (4, 5.1, 5.0, 1), (5, 0.2, 0.2, 1)]
    df = spark.createDataFrame(rows, "CRASH_ID long, LATITUDE double, LONGITUDE double, VERSION_NBR int")
    centres, sizes, _ = pl.kmeans(df, "CRASH_ID", "LATITUDE", "LONGITUDE", 2)
    assert sorted(sizes) == [2, 3]
    got = sorted((round(a, 6), round(b, 6)) for a, b in centres)
    assert got == [(0.1, 0.1), (5.05, 5.0)]


def test_stratified_sample_sizes_and_reproducibility(spark, odd):
    sample = jobs.county_stratified_sample(spark, odd)
    rows = sample.collect()
    again = {r["CRASH_ID"] for r in jobs.county_stratified_sample(spark, odd).collect()}
    assert {r["CRASH_ID"] for r in rows} == again
    counts = dict(rows_of_sql(odd, f"SELECT CNTY_NAME, COUNT(*) FROM ({CURRENT_CRASHES_SQL}) GROUP BY 1"))
    per: dict = {}
    for r in rows:
        per[r["CNTY_NAME"]] = per.get(r["CNTY_NAME"], 0) + 1
    assert set(per) == set(counts)
    for county, n in counts.items():
        assert per[county] == expected_size(n, 0.01), county
    current = set(rows_of_sql(odd, f"SELECT CRASH_ID, VERSION_NBR FROM ({CURRENT_CRASHES_SQL})"))
    assert {(r["CRASH_ID"], r["VERSION_NBR"]) for r in rows} <= current
    assert len({r["CRASH_ID"] for r in rows}) == len(rows)


def test_stratified_sample_is_uniform_within_a_stratum(spark):
    from crashkit.operators.sampling import stratified_sample

    # 300 strata of 200 rows each; row i of every stratum plays the same part,
    # so across strata each position should be drawn about 5% of the time.
    df = spark.range(0, 60_000).selectExpr("id AS CRASH_ID", "CAST(id DIV 200 AS STRING) AS CNTY_NAME")
    rows = stratified_sample(df, ["CNTY_NAME"], "CRASH_ID", 0.05, 7).collect()
    per: dict = {}
    hits = np.zeros(200)
    for r in rows:
        per[r["CNTY_NAME"]] = per.get(r["CNTY_NAME"], 0) + 1
        hits[r["CRASH_ID"] % 200] += 1
    assert len(per) == 300 and set(per.values()) == {10}
    # 15 expected hits per position out of 300 strata.
    assert hits.min() >= 2 and hits.max() <= 35
