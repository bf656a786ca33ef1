"""Profile analyses against their SQL statements."""

from __future__ import annotations

import pytest

from crashkit.plans import jobs
from crashkit.plans import profiles as pr
from table_checks import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (jobs.fatalities_by_county_month, pr.FATALITIES_BY_COUNTY_MONTH_SQL),
    (jobs.injury_severity_by_body_style, pr.INJURY_SEVERITY_BY_BODY_STYLE_SQL),
    (jobs.motorcycle_helmet_outcomes, pr.MOTORCYCLE_HELMET_OUTCOMES_SQL),
    (jobs.alcohol_positive_by_age_band, pr.ALCOHOL_POSITIVE_BY_AGE_BAND_SQL),
    (jobs.unlicensed_driver_share_by_state, pr.UNLICENSED_DRIVER_SHARE_BY_STATE_SQL),
    (jobs.speeding_charge_rate_by_make, pr.SPEEDING_CHARGE_RATE_BY_MAKE_SQL),
    (jobs.crash_condition_cube, pr.CRASH_CONDITION_CUBE_SQL),
    (jobs.county_city_rollup, pr.COUNTY_CITY_ROLLUP_SQL),
    (jobs.age_gender_injury_pivot, pr.AGE_GENDER_INJURY_PIVOT_SQL),
    (jobs.driver_age_quartiles_by_severity, pr.DRIVER_AGE_QUARTILES_BY_SEVERITY_SQL),
    (jobs.restricted_drivers_charged, pr.RESTRICTED_DRIVERS_CHARGED_SQL),
    (jobs.commercial_endorsements_heavy_units, pr.COMMERCIAL_ENDORSEMENTS_HEAVY_UNITS_SQL),
    (jobs.units_per_crash_histogram, pr.UNITS_PER_CRASH_HISTOGRAM_SQL),
    (jobs.unit_driver_count_check, pr.UNIT_DRIVER_COUNT_CHECK_SQL),
    (jobs.top_contributing_factors_by_body_style, pr.TOP_CONTRIBUTING_FACTORS_BY_BODY_STYLE_SQL),
    (jobs.vehicle_age_at_crash, pr.VEHICLE_AGE_AT_CRASH_SQL),
    (jobs.speed_limit_fatality_rate, pr.SPEED_LIMIT_FATALITY_RATE_SQL),
    (jobs.charged_units_by_body_style, pr.CHARGED_UNITS_BY_BODY_STYLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(folder, sql)
    assert_same_rows(got, want)
