"""Every analysis as a job over a folder of extracts.

Each function takes a session and the folder that holds
``<table>.parquet`` for the extracts, reads only the tables it needs and
returns the analysis's lazy DataFrame. They are the entry points a scheduler
or notebook calls; the analyses themselves live in the other plan modules and
take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashkit.plans import current as cu
from crashkit.plans import density as dn
from crashkit.plans import factors as fc
from crashkit.plans import history as hs
from crashkit.plans import models as ml
from crashkit.plans import places as pl
from crashkit.plans import profiles as pr
from crashkit.plans import quality as qa
from crashkit.plans import questions as q
from crashkit.plans import release as rl
from crashkit.plans import report as rp
from crashkit.plans import report_history as rh
from crashkit.plans import secondary as sc
from crashkit.plans import texts as tx
from crashkit.plans import timeline as tl
from crashkit.plans import vehicles as vh
from crashkit.session import work_folder
from crashkit.sources.schema import TABLE_COLUMNS
from crashkit.sources.tables import CrashTables


def _t(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables(spark, folder)


# The fixed questions ----------------------------------------------------


def male_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return q.male_fatalities(_t(spark, folder).persons)


def two_wheeler_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.two_wheeler_count(t.persons, t.units)


def top_female_state(spark: SparkSession, folder: str) -> DataFrame:
    return q.top_female_state(_t(spark, folder).persons)


def injury_makes_5_to_15(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.injury_makes_5_to_15(t.units, t.persons)


def top_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.top_ethnicity_by_body_style(t.units, t.persons)


def top_alcohol_zips(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.top_alcohol_zips(t.units, t.persons)


def severe_insured_no_damage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.severe_insured_no_damage(t.units, t.damages)


def top_offence_states(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.top_offence_states(t.units, t.charges)


def top_vehicle_colours(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.top_vehicle_colours(t.units, q.top_offence_states(t.units, t.charges))


def eligible_units(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.speeding_pipeline(t.units, t.persons, t.charges)["eligible_units"]


def top_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.speeding_pipeline(t.units, t.persons, t.charges)["top_speeding_makes"]


# Profiles ---------------------------------------------------------------


def fatalities_by_county_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.fatalities_by_county_month(t.persons, t.crashes)


def injury_severity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.injury_severity_by_body_style(t.persons, t.units)


def motorcycle_helmet_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.motorcycle_helmet_outcomes(t.persons, t.units)


def alcohol_positive_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return pr.alcohol_positive_by_age_band(_t(spark, folder).persons)


def unlicensed_driver_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return pr.unlicensed_driver_share_by_state(_t(spark, folder).persons)


def speeding_charge_rate_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.speeding_charge_rate_by_make(t.units, t.charges)


def crash_condition_cube(spark: SparkSession, folder: str) -> DataFrame:
    return pr.crash_condition_cube(_t(spark, folder).crashes)


def county_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.county_city_rollup(t.crashes, t.persons)


def age_gender_injury_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return pr.age_gender_injury_pivot(_t(spark, folder).persons)


def driver_age_quartiles_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return pr.driver_age_quartiles_by_severity(_t(spark, folder).persons)


def restricted_drivers_charged(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.restricted_drivers_charged(t.restrictions, t.charges)


def commercial_endorsements_heavy_units(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.commercial_endorsements_heavy_units(t.endorsements, t.units)


def units_per_crash_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.units_per_crash_histogram(t.units, t.persons)


def unit_driver_count_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.unit_driver_count_check(t.units, t.persons)


def top_contributing_factors_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_contributing_factors_by_body_style(_t(spark, folder).units)


def vehicle_age_at_crash(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.vehicle_age_at_crash(t.units, t.crashes)


def speed_limit_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.speed_limit_fatality_rate(t.crashes, t.persons)


# Time -------------------------------------------------------------------


def daily_crash_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tl.daily_crash_counts(t.crashes, t.persons)


def rolling_28_day_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tl.rolling_28_day_fatal_crashes(t.crashes, t.persons)


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tl.hour_of_week_profile(t.crashes, t.persons)


def year_over_year_county_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tl.year_over_year_county_fatalities(t.crashes, t.persons)


def county_fatality_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tl.county_fatality_rank_by_year(t.crashes, t.persons)


def report_lag_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return tl.report_lag_by_county(_t(spark, folder).crashes)


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tl.approx_report_lag_quantiles(_t(spark, folder).crashes)


# Places -----------------------------------------------------------------


def crash_grid_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pl.crash_grid_hotspots(t.crashes, t.persons)


def crash_location_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return pl.crash_location_kmeans(_t(spark, folder).crashes)


def county_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return pl.county_stratified_sample(_t(spark, folder).crashes)


# Text -------------------------------------------------------------------


def charge_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tx.charge_category_counts(_t(spark, folder).charges)


def charge_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return tx.charge_text_variants(_t(spark, folder).charges)


def zip_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return tx.zip_normalize(_t(spark, folder).persons)


def damaged_property_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tx.damaged_property_terms(_t(spark, folder).damages)


def narrative_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tx.narrative_keyword_counts(_t(spark, folder).crashes)


def approx_top_charge_texts(spark: SparkSession, folder: str) -> DataFrame:
    return tx.approx_top_charge_texts(_t(spark, folder).charges)


# Vehicles ---------------------------------------------------------------


def vin_make_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return vh.vin_make_conflicts(_t(spark, folder).units)


def repeat_vin_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return vh.repeat_vin_crashes(t.units, t.crashes)


def vin_crash_components(spark: SparkSession, folder: str) -> DataFrame:
    return vh.vin_crash_components(_t(spark, folder).units)


def approx_distinct_vins_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return vh.approx_distinct_vins_by_make(_t(spark, folder).units)


# Curated tables and quality checks ---------------------------------------
# These write tables; without an explicit location they go to a new folder
# below the session's checkpoint (or warehouse) folder.


def _all(t: CrashTables, names: list[str]) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in names}


def exact_repeat_removal(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return qa.exact_repeat_removal(_all(t, qa.CRASH_TABLES), output or work_folder(spark, "exact_repeat_removal"))


def orphan_row_check(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return qa.orphan_row_check(_all(t, qa.CRASH_TABLES), output or work_folder(spark, "orphan_row_check"))


def domain_rule_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    tables = _all(t, ["crashes", "units", "persons"])
    return qa.domain_rule_quarantine(tables, output or work_folder(spark, "domain_rule_quarantine"))


def crash_summary_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return qa.crash_summary_table(
        t.crashes, t.units, t.persons, t.charges, t.damages, output or work_folder(spark, "crash_summary_table")
    )


def crash_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.crash_correction_audit(_t(spark, folder).crashes)


def crash_current_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return cu.crash_current_upsert(_t(spark, folder).crashes, output or work_folder(spark, "crash_current_upsert"))


# Report run -------------------------------------------------------------


def crash_report_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The eight reports over the extracts of ``folder``, written below
    ``output`` (a new work folder when not given)."""
    root = output or work_folder(spark, "crash_report_run")
    return rp.crash_report_run(spark, rp.extract_paths(folder), rp.report_paths(root))


def report_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return rh.report_history(t.crashes, t.units, t.persons, t.charges, t.damages, output or work_folder(spark, "report_history"))


# Models -----------------------------------------------------------------


def injury_severity_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    path = model_path or work_folder(spark, "injury_severity_model")
    return ml.injury_severity_model(t.persons, t.units, t.crashes, t.charges, path)


def fatal_crash_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    path = model_path or work_folder(spark, "fatal_crash_model")
    return ml.fatal_crash_model(t.crashes, t.units, t.persons, t.charges, path)


# Further reports --------------------------------------------------------


def injury_make_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.injury_make_ranking(t.units, t.persons)


def charged_units_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pr.charged_units_by_body_style(t.units, t.charges)


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return sc.secondary_crashes(_t(spark, folder).crashes)


def crash_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return dn.crash_density_clusters(_t(spark, folder).crashes)


def fatal_factor_combinations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fc.fatal_factor_combinations(t.crashes, t.units, t.persons)


# History ----------------------------------------------------------------


def crash_version_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return hs.crash_version_history(_t(spark, folder).crashes, output or work_folder(spark, "crash_version_history"))


def driver_crash_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return hs.driver_crash_history(t.drivers, t.crashes, t.charges)


def driver_next_crash_survival(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return hs.driver_next_crash_survival(t.drivers, t.crashes, t.charges)


def monthly_county_report_lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    return tl.monthly_county_report_lag_trend(_t(spark, folder).crashes)


def unreported_crash_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return tl.unreported_crash_estimate(_t(spark, folder).crashes)


# Release ----------------------------------------------------------------


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rl.extract_column_profile(_all(_t(spark, folder), list(TABLE_COLUMNS)))


def person_public_release(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return rl.person_public_release(t.persons, t.crashes, output or work_folder(spark, "person_public_release"))
