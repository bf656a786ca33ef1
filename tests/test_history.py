"""Report history, drivers' earlier crashes, secondary crashes and combinations
of circumstances, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import pytest

from crashkit.plans import factors, history, jobs, release, secondary, timeline
from crashkit.sources.schema import table_schema
from table_checks import assert_same_rows, new_scratch, rows_of_spark, rows_of_sql

DAY = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)
CRASH = "CRASH_ID long, VERSION_NBR int, CRASH_TS timestamp, REPORTED_TS timestamp, LATITUDE double, LONGITUDE double"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.crash_version_history, history.CRASH_VERSION_HISTORY_SQL),
    (jobs.driver_crash_history, history.DRIVER_CRASH_HISTORY_SQL),
    (jobs.driver_next_crash_survival, history.DRIVER_NEXT_CRASH_SURVIVAL_SQL),
    (jobs.secondary_crashes, secondary.SECONDARY_CRASHES_SQL),
    (jobs.monthly_county_report_lag_trend, timeline.MONTHLY_COUNTY_REPORT_LAG_TREND_SQL),
    (jobs.unreported_crash_estimate, timeline.UNREPORTED_CRASH_ESTIMATE_SQL),
    (jobs.extract_column_profile, release.EXTRACT_COLUMN_PROFILE_SQL),
    (jobs.person_public_release, release.PERSON_PUBLIC_RELEASE_SQL),
])
def test_equals_sql(spark, data_dir, job, sql, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(path, "drivers.parquet")):
        pytest.skip("this folder has no drivers")
    found = rows_of_spark(job(spark, path))
    assert found
    assert_same_rows(found, rows_of_sql(path, sql))


def _hours(*hours):
    return [DAY + dt.timedelta(hours=h) for h in hours]


def test_history_gives_the_highest_version_received_by_any_instant(spark):
    """Made-up versions that arrive late, together and more than once."""
    rng = random.Random(6)
    rows = []
    for crash in range(60):
        for version in range(1, rng.randrange(2, 6)):
            rows += [(crash, version, DAY, _hours(rng.randrange(12))[0], 1.0, float(version))] * rng.choice([1, 1, 2])
    crashes = spark.createDataFrame(rows, CRASH)
    table = history.crash_version_history(crashes, f"{new_scratch()}/history")
    for hour in range(-1, 13):
        instant = _hours(hour)[0]
        want = {}
        for crash, version, _, reported, _, _ in rows:
            if reported <= instant:
                want[crash] = max(version, want.get(crash, 0))
        found = history.crashes_as_of(table, instant).collect()
        assert sorted((r["CRASH_ID"], r["VERSION_NBR"]) for r in found) == sorted(want.items())


def test_earlier_crashes_leave_out_the_same_instant(spark):
    times = _hours(0, 0, 23.99, 24, 50)
    crashes = spark.createDataFrame([(i, 1, t, t, None, None) for i, t in enumerate(times)] * 2, CRASH)
    drivers = spark.createDataFrame([(i, 1, 1, 7) for i in range(5)] * 2 + [(9, 1, 1, 7), (0, 2, 1, 8)], table_schema("drivers"))
    charges = spark.createDataFrame([(1, 1, 1, None, None), (1, 1, 1, None, None), (3, 1, 2, "SPEED", None)], table_schema("charges"))
    found = history.driver_crash_history(drivers, crashes, charges).collect()
    assert sorted((r["DRVR_ID"], r["CRASH_ID"], r["charged"], r["earlier_crashes"], r["earlier_charged_crashes"], r["days_since_last"]) for r in found) == [
        (7, 0, False, 0, 0, None), (7, 1, True, 0, 0, None), (7, 2, False, 2, 1, 0), (7, 3, False, 3, 1, 0), (7, 4, False, 4, 1, 1), (8, 0, False, 0, 0, None),
    ]


def test_survival_by_hand(spark):
    """Uncharged intervals of 2, 2+, 5 and 10+ days, where + marks open ones."""
    crashes = spark.createDataFrame([(i, 1, t, t, None, None) for i, t in enumerate(_hours(0, 48, 72, 192, 240))], CRASH)
    # Driver 1 crashes on days 0 and 2, driver 2 on days 3 and 8, driver 3 on day 10, driver 4 on day 0.
    who = [(0, 1), (1, 1), (2, 2), (3, 2), (4, 3)]
    drivers = spark.createDataFrame([(c, 1, d, d) for c, d in who] + [(0, 1, 4, 4)], table_schema("drivers"))
    found = history.driver_next_crash_survival(drivers, crashes, spark.createDataFrame([], table_schema("charges"))).orderBy("days").collect()
    # Lengths: 2 ended, 8 open, 5 ended, 2 open, 0 open, 10 open.
    assert [(r["days"], r["at_risk"], r["next_crashes"]) for r in found] == [(2, 5, 1), (5, 3, 1)]
    assert [round(r["crash_free_share"], 12) for r in found] == [0.8, round(0.8 * 2 / 3, 12)]


def test_earlier_crashes_across_cells_and_at_the_limits(spark):
    rng = random.Random(7)
    places = [(31.9, -97.2), (0.0, 179.99), (89.99, 40.0)]
    rows = []
    for i in range(700):
        lat, lon = rng.choice(places)
        at = _hours(rng.randrange(0, 40) / 4)[0]
        lon += rng.uniform(-60, 60) if lat > 89 else rng.uniform(-0.05, 0.05)
        rows.append((i, 1, at, at, lat + rng.uniform(-0.01, 0.01) * (lat < 89), (lon + 180) % 360 - 180))
    # Ten more at one place, two at each instant; exactly two hours apart at the ends.
    rows += [(800 + i, 1, t, t, 10.0, 10.0) for i, t in enumerate(_hours(0, 0, 0.5, 0.5, 1, 1, 1.5, 1.5, 2, 2))]
    crashes = spark.createDataFrame(rows, CRASH)
    crashes.toPandas().to_parquet(f"{(root := new_scratch())}/crashes.parquet")
    # Version numbers alone decide here, so the reference needs no other columns.
    sql = secondary.SECONDARY_CRASHES_SQL.replace(f"({secondary.CURRENT_CRASHES_SQL})", "crashes")
    found = rows_of_spark(secondary.secondary_crashes(crashes))
    assert_same_rows([(*r[:4], round(r[4], 6)) for r in found], [(*r[:4], round(r[4], 6)) for r in rows_of_sql(root, sql)])
    counts = {r[0]: r[1:4] for r in found}
    assert counts[808] == (8, 806, 30.0) and 800 not in counts and counts[802] == (2, 800, 30.0)


def _sets_by_brute_force(folder: str) -> list[tuple]:
    rows = rows_of_sql(folder, """
        WITH c AS (SELECT CRASH_ID, arg_max(struct_pack(w := WTHR_COND_ID, l := LIGHT_COND_ID), VERSION_NBR) AS s FROM crashes GROUP BY 1),
        t AS (SELECT CRASH_ID, 'weather: ' || s.w AS trait, s.w AS word FROM c UNION SELECT CRASH_ID, 'light: ' || s.l, s.l FROM c
          UNION SELECT CRASH_ID, 'factor: ' || CONTRIB_FACTR_1_ID, CONTRIB_FACTR_1_ID FROM units
          UNION SELECT CRASH_ID, 'factor: ' || CONTRIB_FACTR_2_ID, CONTRIB_FACTR_2_ID FROM units)
        SELECT c.CRASH_ID, list(trait) FILTER (trait IS NOT NULL AND word NOT IN ('NA', 'UNKNOWN')),
          c.CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') FROM c LEFT JOIN t USING (CRASH_ID) GROUP BY 1""")
    n, n_fatal = len(rows), sum(r[2] for r in rows)
    singles: dict = {}
    for _, traits, _ in rows:
        for t in traits or ():
            singles[t] = singles.get(t, 0) + 1
    common = {t for t, k in singles.items() if k >= n / 100}
    sets: dict = {}
    for _, traits, fatal in rows:
        own = sorted(common & set(traits or ()))
        for size in range(2, len(own) + 1):
            for s in combinations(own, size):
                k, f = sets.get(s, (0, 0))
                sets[s] = (k + 1, f + bool(fatal))
    return [(" + ".join(s), k, f, round(f / k, 9), round(f / k / (n_fatal / n), 9)) for s, (k, f) in sets.items() if k >= n / 100]


def test_frequent_combinations_equal_brute_force(spark, small):
    found = rows_of_spark(jobs.fatal_factor_combinations(spark, small))
    assert max(r[0].count(" + ") for r in found) >= 2
    assert_same_rows(found, _sets_by_brute_force(small))


def test_pile_up_with_very_many_factors(spark):
    """A crash with hundreds of factors, all but three of them rare; the rows are
    made up for the test."""
    crashes = spark.createDataFrame([(i, 1, "RAIN", None) for i in range(100)], "CRASH_ID long, VERSION_NBR int, WTHR_COND_ID string, LIGHT_COND_ID string")
    schema = "CRASH_ID long, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string"
    units = [(0, f"RARE {i}", "NA") for i in range(400)] + [(i, "A", "B") for i in range(20)] + [(i, "C", "UNKNOWN") for i in range(15)] + [(500, "A", "B")] * 9
    persons = spark.createDataFrame([], "CRASH_ID long, PRSN_INJRY_SEV_ID string")
    found = factors.fatal_factor_combinations(crashes, spark.createDataFrame(units, schema), persons, share=10).collect()
    assert {r["traits"]: r["crashes"] for r in found} == {
        "factor: A + factor: B": 20, "factor: A + factor: C": 15, "factor: B + factor: C": 15, "factor: A + weather: RAIN": 20, "factor: B + weather: RAIN": 20,
        "factor: C + weather: RAIN": 15, "factor: A + factor: B + factor: C": 15, "factor: A + factor: B + weather: RAIN": 20,
        "factor: A + factor: C + weather: RAIN": 15, "factor: B + factor: C + weather: RAIN": 15, "factor: A + factor: B + factor: C + weather: RAIN": 15,
    }
    assert {(r["fatal_crashes"], r["fatal_rate"], r["lift"]) for r in found} == {(0, 0.0, None)}
    assert factors.fatal_factor_combinations(crashes.limit(0), spark.createDataFrame(units, schema), persons).count() == 0


def test_estimate_of_unreported_crashes_by_hand(spark):
    """Made-up crashes of three months; of the first month one in four is reported
    a month late, and one crash of the last month arrives after the estimate."""
    times = [("2023-10-05", "2023-10-06")] * 3 + [("2023-10-05", "2023-11-02")] + [("2023-11-05", "2023-11-06")] * 6 + [("2023-11-05", "2023-12-30")] * 2
    times += [("2023-12-31", "2023-12-31")] * 9 + [("2023-12-31", "2024-01-01"), ("2024-01-01", "2024-01-02")]
    stamp = lambda day: dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    rows = [(i, 1, stamp(a), stamp(b), "TRAVIS") for i, (a, b) in enumerate(times)]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, VERSION_NBR int, CRASH_TS timestamp, REPORTED_TS timestamp, CNTY_NAME string")
    found = [(r["month"].month, r["reported"], round(r["expected_total"], 9), r["received_later"]) for r in timeline.unreported_crash_estimate(crashes).orderBy("month").collect()]
    # From age 0 to 1, nine crashes became twelve; from 1 to 2 nothing was added.
    assert found == [(10, 4, 4.0, 0), (11, 8, 8.0, 0), (12, 9, 12.0, 1)]
