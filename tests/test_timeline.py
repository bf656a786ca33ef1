"""Time-based analyses and hotspots against their SQL statements."""

from __future__ import annotations

import pytest

from crashkit.plans import jobs
from crashkit.plans import places as pl
from crashkit.plans import timeline as tl
from table_checks import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (jobs.daily_crash_counts, tl.DAILY_CRASH_COUNTS_SQL),
    (jobs.rolling_28_day_fatal_crashes, tl.ROLLING_28_DAY_FATAL_CRASHES_SQL),
    (jobs.hour_of_week_profile, tl.HOUR_OF_WEEK_PROFILE_SQL),
    (jobs.year_over_year_county_fatalities, tl.YEAR_OVER_YEAR_COUNTY_FATALITIES_SQL),
    (jobs.county_fatality_rank_by_year, tl.COUNTY_FATALITY_RANK_BY_YEAR_SQL),
    (jobs.report_lag_by_county, tl.REPORT_LAG_BY_COUNTY_SQL),
    (jobs.crash_grid_hotspots, pl.CRASH_GRID_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_timeline_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(folder, sql)
    assert_same_rows(got, want)


def test_approx_lag_quantiles_within_rank_error(spark, odd):
    got = {r["CNTY_NAME"]: r for r in jobs.approx_report_lag_quantiles(spark, odd).collect()}
    lags = rows_of_sql(odd, f"SELECT CNTY_NAME, lag_hours FROM ({tl.LAGS_SQL}) ORDER BY 1, 2")
    by_county: dict = {}
    for county, lag in lags:
        by_county.setdefault(county, []).append(lag)
    assert set(got) == set(by_county)

    def exact(values, q):
        import math

        pos = max(1, min(len(values), math.ceil(q * len(values))))
        return values[pos - 1]

    for county, values in by_county.items():
        row = got[county]
        assert row["crashes"] == len(values)
        for name, q in (("p50_hours", 0.5), ("p90_hours", 0.9)):
            lo, hi = exact(values, max(q - 0.01, 0.0)), exact(values, min(q + 0.01, 1.0))
            assert lo - 1e-9 <= row[name] <= hi + 1e-9, (county, name, row[name], lo, hi)
