"""Plan properties: lazy building, no Python rows or cartesian joins in the
relational analyses, and answers independent of input partitioning."""

from __future__ import annotations

import os

import pytest

from crashkit.plans import jobs
from crashkit.plans import profiles as pr
from crashkit.plans import questions as q
from crashkit.sources.tables import CrashTables
from table_checks import assert_same_rows, rows_of_spark

LAZY = [
    "male_fatalities", "two_wheeler_count", "top_female_state", "injury_makes_5_to_15",
    "top_ethnicity_by_body_style", "top_alcohol_zips", "severe_insured_no_damage", "top_offence_states",
    "top_vehicle_colours", "eligible_units", "top_speeding_makes", "fatalities_by_county_month",
    "injury_severity_by_body_style", "motorcycle_helmet_outcomes", "alcohol_positive_by_age_band",
    "unlicensed_driver_share_by_state", "speeding_charge_rate_by_make", "crash_condition_cube",
    "county_city_rollup", "age_gender_injury_pivot", "driver_age_quartiles_by_severity",
    "restricted_drivers_charged", "commercial_endorsements_heavy_units", "units_per_crash_histogram",
    "unit_driver_count_check", "top_contributing_factors_by_body_style", "vehicle_age_at_crash",
    "speed_limit_fatality_rate", "daily_crash_counts", "rolling_28_day_fatal_crashes", "hour_of_week_profile",
    "year_over_year_county_fatalities", "county_fatality_rank_by_year", "approx_report_lag_quantiles",
    "crash_grid_hotspots", "charge_category_counts", "charge_text_variants", "zip_normalize",
    "damaged_property_terms", "narrative_keyword_counts", "vin_make_conflicts", "repeat_vin_crashes",
    "approx_distinct_vins_by_make", "crash_correction_audit",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", LAZY)
def test_building_starts_no_job_and_plan_stays_in_the_jvm(spark, small, name, monkeypatch):
    # Opening a Parquet file may run a schema job; open every table first.
    tables = CrashTables(spark, small)
    for t in ("crashes", "units", "persons", "charges", "damages", "endorsements", "restrictions"):
        tables.table(t)
    monkeypatch.setattr(jobs, "_t", lambda _spark, _folder: tables)
    sc = spark.sparkContext
    group = f"build-{name}"
    sc.setJobGroup(group, "building only")
    df = getattr(jobs, name)(spark, small)
    started = sc.statusTracker().getJobIdsForGroup(group)
    sc.setJobGroup("other", "other")
    assert list(started) == [], f"{name} ran Spark jobs while being built"
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word} in plan"


def test_repartitioned_inputs_give_the_same_answers(spark, odd):
    t = CrashTables(spark, odd)
    units, persons, charges = t.units, t.persons, t.charges
    shuffled = {
        "units": units.repartition(7, "VEH_MAKE_ID"),
        "persons": persons.repartition(5),
        "charges": charges.repartition(3, "CHARGE"),
    }
    for build in (
        lambda u, p, c: q.injury_makes_5_to_15(u, p),
        lambda u, p, c: q.top_ethnicity_by_body_style(u, p),
        lambda u, p, c: q.top_alcohol_zips(u, p),
        lambda u, p, c: q.speeding_pipeline(u, p, c)["top_speeding_makes"],
        lambda u, p, c: pr.injury_severity_by_body_style(p, u),
    ):
        a = rows_of_spark(build(units, persons, charges))
        b = rows_of_spark(build(shuffled["units"], shuffled["persons"], shuffled["charges"]))
        assert_same_rows(b, a)


def test_calendar_fields_are_utc_in_any_session_zone(spark, odd):
    from crashkit.plans import timeline as tl
    from table_checks import rows_of_sql

    cases = [
        (jobs.hour_of_week_profile, tl.HOUR_OF_WEEK_PROFILE_SQL),
        (jobs.daily_crash_counts, tl.DAILY_CRASH_COUNTS_SQL),
        (jobs.fatalities_by_county_month, pr.FATALITIES_BY_COUNTY_MONTH_SQL),
        (jobs.year_over_year_county_fatalities, tl.YEAR_OVER_YEAR_COUNTY_FATALITIES_SQL),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job, sql in cases:
            assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(odd, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
