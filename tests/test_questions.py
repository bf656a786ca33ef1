"""The fixed questions against their SQL statements, on two data sets."""

from __future__ import annotations

import pytest

from crashkit.plans import jobs
from crashkit.plans import questions as q
from table_checks import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (jobs.male_fatalities, q.MALE_FATALITIES_SQL, False),
    (jobs.two_wheeler_count, q.TWO_WHEELER_COUNT_SQL, False),
    (jobs.top_female_state, q.TOP_FEMALE_STATE_SQL, True),
    (jobs.injury_makes_5_to_15, q.INJURY_MAKES_5_TO_15_SQL, True),
    (jobs.top_ethnicity_by_body_style, q.TOP_ETHNICITY_BY_BODY_STYLE_SQL, False),
    (jobs.top_alcohol_zips, q.TOP_ALCOHOL_ZIPS_SQL, True),
    (jobs.severe_insured_no_damage, q.SEVERE_INSURED_NO_DAMAGE_SQL, False),
    (jobs.top_offence_states, q.TOP_OFFENCE_STATES_SQL, False),
    (jobs.top_vehicle_colours, q.TOP_VEHICLE_COLOURS_SQL, False),
    (jobs.eligible_units, q.ELIGIBLE_UNITS_SQL, False),
    (jobs.top_speeding_makes, q.TOP_SPEEDING_MAKES_SQL, True),
    (jobs.injury_make_ranking, q.INJURY_MAKE_RANKING_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_question_matches_sql(spark, request, job, sql, ordered, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(folder, sql)
    assert_same_rows(got, want, ordered=ordered)
