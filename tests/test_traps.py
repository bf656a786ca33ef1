"""Hand-built cases for the literal definitions of the fixed questions.

All rows are made up for the test.
"""

from __future__ import annotations

from crashkit.plans import questions as q
from crashkit.sources.schema import table_schema


def _persons(spark, rows):
    cols = [f.name for f in table_schema("persons").fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, table_schema("persons"))


def _units(spark, rows):
    cols = [f.name for f in table_schema("units").fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, table_schema("units"))


def test_null_zip_and_literal_unknown_stay_apart(spark):
    units = _units(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "POLICE CAR/TRUCK"}])
    base = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_HELMET_ID": "NOT APPLICABLE", "PRSN_ALC_RSLT_ID": "Positive"}
    persons = _persons(
        spark,
        [
            {**base, "PRSN_NBR": 1, "DRVR_ZIP": None},
            {**base, "PRSN_NBR": 2, "DRVR_ZIP": "UNKNOWN"},
            {**base, "PRSN_NBR": 3, "DRVR_ZIP": "UNKNOWN"},
            {**base, "PRSN_NBR": 4, "DRVR_ZIP": "78521", "PRSN_ALC_RSLT_ID": "POSITIVE"},
        ],
    )
    rows = [tuple(r) for r in q.top_alcohol_zips(units, persons).collect()]
    assert rows == [("UNKNOWN", 2), ("UNKNOWN", 1)]


def test_persons_are_credited_to_every_unit_of_their_crash(spark):
    units = _units(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "A"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "B"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "B"},
        ],
    )
    persons = _persons(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED"},
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "NOT INJURED"},
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_INJRY_SEV_ID": "POSSIBLE INJURY"},
        ],
    )
    got = {r["VEH_MAKE_ID"]: r["number_of_injuries_and_death"] for r in q.injury_make_ranking(units, persons).collect()}
    assert got == {"A": 2, "B": 4}
    assert q.injury_makes_5_to_15(units, persons).count() == 0


def test_severe_insured_rules(spark):
    units = _units(
        spark,
        [
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "NA", "VEH_DMAG_SCL_2_ID": "DAMAGED 6",
             "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": None, "VEH_DMAG_SCL_2_ID": "DAMAGED 6",
             "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"},
            {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 2", "VEH_DMAG_SCL_2_ID": "DAMAGED 7 HIGHEST",
             "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"},
            {"CRASH_ID": 3, "UNIT_NBR": 2, "VEH_DMAG_SCL_1_ID": "DAMAGED 5", "VEH_DMAG_SCL_2_ID": None,
             "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"},
            {"CRASH_ID": 4, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 5", "FIN_RESP_TYPE_ID": "insurance card"},
            {"CRASH_ID": 5, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": "INSURANCE BINDER"},
        ],
    )
    damages = spark.createDataFrame([(5, None)], table_schema("damages"))
    assert q.severe_insured_no_damage(units, damages).collect()[0][0] == 1


def test_empty_inputs_give_empty_typed_results(spark):
    persons = _persons(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"}])
    units = _units(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1}])
    charges = spark.createDataFrame([], table_schema("charges"))
    top = q.top_female_state(persons)
    assert top.count() == 0 and top.columns == ["DRVR_LIC_STATE_ID", "no_of_accidents"]
    makes = q.speeding_pipeline(units, persons, charges)["top_speeding_makes"]
    assert makes.count() == 0 and makes.columns == ["VEH_MAKE_ID"]
    assert [tuple(r) for r in q.male_fatalities(persons).collect()] == [("number_of_male_killed", 0)]


def test_dense_rank_ties_keep_every_state_and_null_colour_scores_zero(spark):
    units = _units(
        spark,
        [{"CRASH_ID": i, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": s, "VEH_COLOR_ID": c}
         for i, (s, c) in enumerate([("TX", "BLK"), ("OK", "BLK"), ("NA", "WHI"), ("LA", None)], start=1)],
    )
    charges = spark.createDataFrame(
        [(1, 1, 1, "SPEEDING", "x"), (2, 1, 1, "SPEEDING", "x"), (3, 1, 1, "X", "x"), (4, 1, 1, None, "x")],
        table_schema("charges"),
    )
    states = {r["VEH_LIC_STATE_ID"]: r["offenses_count"] for r in q.top_offence_states(units, charges, 1).collect()}
    assert states == {"TX": 1, "OK": 1}
    all_states = {r["VEH_LIC_STATE_ID"]: r["offenses_count"] for r in q.top_offence_states(units, charges).collect()}
    assert all_states == {"TX": 1, "OK": 1, "LA": 0}
    colours = {r["VEH_COLOR_ID"] for r in q.top_vehicle_colours(units, q.top_offence_states(units, charges)).collect()}
    assert colours == {"BLK", None}
