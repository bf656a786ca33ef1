"""The eight fixed questions about road crashes, and the speeding pipeline.

Each function takes extract DataFrames and returns a lazy DataFrame. The
definitions are deliberately literal: most "crash" counts are counts of
person rows or of matched rows, matching is exact and case-sensitive, and
repeated rows each count. Docstrings say what is really counted.

Questions that pair units with persons of the same crash never build the
pairs: each side is counted per crash first and the products summed
(``crashkit.operators.pairs``), which keeps a pile-up crash from becoming a
hot key with a quadratic number of rows.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
like the extracts; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashkit.operators.pairs import pair_counts, side_counts, total_pairs
from crashkit.operators.ranking import position_band, top_dense_ranks, top_k, top_per_group
from crashkit.functions.domain import SEVERE_DAMAGE_LEVELS

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def male_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows that are ``MALE`` and ``KILLED``, as one labelled row.

    It counts persons, not crashes; repeated rows each count; with no match
    the row still appears with 0.
    """
    hit = (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    return persons.where(hit).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("number_of_male_killed").alias("description"), "count"
    )


MALE_FATALITIES_SQL = """
SELECT 'number_of_male_killed' AS description, COUNT(*) AS count
FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
"""


def two_wheeler_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit matches (same crash and unit) whose helmet field is set and
    not ``NOT APPLICABLE``, as one labelled row.

    The helmet field marks a rider of a two-wheeler; body style and charges
    play no part. Repeated rows on either side multiply the matches.
    """
    riders = persons.where(F.col("PRSN_HELMET_ID") != "NOT APPLICABLE")
    n = total_pairs(riders, units, UNIT, name="count")
    return n.select(F.lit("No_of_two_wheeler_booked_for_crashes").alias("description"), "count")


TWO_WHEELER_COUNT_SQL = """
SELECT 'No_of_two_wheeler_booked_for_crashes' AS description, COUNT(*) AS count
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_HELMET_ID <> 'NOT APPLICABLE'
"""


def top_female_state(persons: DataFrame) -> DataFrame:
    """The driver's-licence state with the most ``FEMALE`` person rows.

    The state is where the licence was issued, not where the crash happened;
    NULL is a group of its own. No row when there are no female rows.
    """
    counts = (
        persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("no_of_accidents"))
    )
    return top_k(counts, 1, "no_of_accidents", ["DRVR_LIC_STATE_ID"])


TOP_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS no_of_accidents
FROM persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""


def injury_makes_5_to_15(units: DataFrame, persons: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by (unit, injured-or-killed
    person) pairs of the same crash, whatever their unit numbers.

    A severity counts when it contains ``INJURY`` (case-sensitive, so
    ``NOT INJURED`` does not) or equals ``KILLED``. Rows are in rank order.
    """
    hurt = persons.where(F.col("PRSN_INJRY_SEV_ID").contains("INJURY") | (F.col("PRSN_INJRY_SEV_ID") == "KILLED"))
    counts = pair_counts(units, hurt, ["CRASH_ID"], ["VEH_MAKE_ID"], name="number_of_injuries_and_death")
    return position_band(counts, first, last, "number_of_injuries_and_death", ["VEH_MAKE_ID"])


INJURY_MAKES_5_TO_15_SQL = """
SELECT u.VEH_MAKE_ID, COUNT(*) AS number_of_injuries_and_death
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID LIKE '%INJURY%' OR p.PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY u.VEH_MAKE_ID ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 11 OFFSET 4
"""


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the ethnicity with the most (unit, person) pairs
    of the same crash; NULL is a value in both columns."""
    counts = pair_counts(units, persons, ["CRASH_ID"], ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], name="pairs")
    top = top_per_group(counts, ["VEH_BODY_STYL_ID"], "pairs", ["PRSN_ETHNICITY_ID"])
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, ROW_NUMBER() OVER (
    PARTITION BY u.VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, p.PRSN_ETHNICITY_ID ASC NULLS LAST) AS r
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID) t
WHERE r = 1
"""


def top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIPs by pairs of a car unit and an alcohol-positive,
    helmet-``NOT APPLICABLE`` person of the same crash.

    ``CAR`` is a case-sensitive substring of the body style (so police cars
    count) and only the exact result ``Positive`` counts. The NULL ZIP group
    is shown as ``UNKNOWN`` only after grouping, so it never merges with a
    literal ``UNKNOWN`` ZIP, and comes last among equals. Rows are in rank order.
    """
    cars = units.where(F.col("VEH_BODY_STYL_ID").contains("CAR"))
    drinkers = persons.where(
        (F.col("PRSN_HELMET_ID") == "NOT APPLICABLE") & (F.col("PRSN_ALC_RSLT_ID") == "Positive")
    )
    counts = pair_counts(cars, drinkers, ["CRASH_ID"], ["DRVR_ZIP"], name="no_of_accidents")
    top = top_k(counts, k, "no_of_accidents", ["DRVR_ZIP"])
    return top.select(F.coalesce("DRVR_ZIP", F.lit("UNKNOWN")).alias("DRVR_ZIP"), "no_of_accidents")


TOP_ALCOHOL_ZIPS_SQL = """
SELECT COALESCE(zip, 'UNKNOWN') AS DRVR_ZIP, n AS no_of_accidents FROM (
  SELECT p.DRVR_ZIP AS zip, COUNT(*) AS n
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.PRSN_HELMET_ID = 'NOT APPLICABLE' AND p.PRSN_ALC_RSLT_ID = 'Positive'
    AND u.VEH_BODY_STYL_ID LIKE '%CAR%'
  GROUP BY p.DRVR_ZIP) t
ORDER BY n DESC, zip ASC NULLS LAST LIMIT 5
"""


def severe_and_insured() -> Column:
    """Whether a unit is insured and rated damage level 5 to 7. One whose first
    damage scale is NULL or ``NA`` never is, even when the second is severe."""
    s1, s2 = F.col("VEH_DMAG_SCL_1_ID"), F.col("VEH_DMAG_SCL_2_ID")
    return (
        (s1 != "NA")
        & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & (s1.isin(*SEVERE_DAMAGE_LEVELS) | s2.isin(*SEVERE_DAMAGE_LEVELS))
    )


def severe_insured_no_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with no damaged-property row that have an insured unit
    rated damage level 5 to 7.

    A unit whose first damage scale is NULL or ``NA`` never qualifies, even
    when the second is severe; any damages row excludes its crash.
    """
    crashes = units.where(severe_and_insured()).select("CRASH_ID").distinct()
    kept = crashes.join(damages.select("CRASH_ID"), "CRASH_ID", "left_anti")
    return kept.agg(F.count(F.lit(1)).alias("distinct_crash_id_with_noDamage"))


SEVERE_INSURED_NO_DAMAGE_SQL = """
SELECT COUNT(DISTINCT CRASH_ID) AS distinct_crash_id_with_noDamage FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
  AND VEH_DMAG_SCL_1_ID <> 'NA' AND FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
"""


def top_offence_states(units: DataFrame, charges: DataFrame, ranks: int = 25) -> DataFrame:
    """Plate states (not NULL, not ``NA``) whose count of (unit, non-NULL
    charge) matches on crash and unit is among the ``ranks`` highest distinct
    counts; ties all stay."""
    plated = units.where(F.col("VEH_LIC_STATE_ID") != "NA")
    counts = pair_counts(
        plated, charges, UNIT, ["VEH_LIC_STATE_ID"], right_weight=F.col("CHARGE"), name="offenses_count"
    )
    return top_dense_ranks(counts, ranks, "offenses_count")


TOP_OFFENCE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, offenses_count FROM (
  SELECT u.VEH_LIC_STATE_ID, COUNT(c.CHARGE) AS offenses_count,
    DENSE_RANK() OVER (ORDER BY COUNT(c.CHARGE) DESC) AS r
  FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID <> 'NA'
  GROUP BY u.VEH_LIC_STATE_ID) t
WHERE r <= 25
"""


def top_vehicle_colours(units: DataFrame, offence_states: DataFrame, ranks: int = 10) -> DataFrame:
    """Colours among the ``ranks`` highest distinct counts over all units
    plated in ``offence_states``, charged or not.

    A colour group's score is its non-NULL colours, so the NULL group scores
    0; ``NA`` and ``98`` are ordinary colours. The units are first reduced to
    (state, colour) counts, so only that small table meets the states.
    """
    per_state = units.groupBy("VEH_LIC_STATE_ID", "VEH_COLOR_ID").agg(F.count("VEH_COLOR_ID").alias("_n"))
    states = offence_states.select("VEH_LIC_STATE_ID")
    scored = per_state.join(states, "VEH_LIC_STATE_ID", "left_semi").groupBy("VEH_COLOR_ID").agg(
        F.sum("_n").alias("vehicle_colour_count")
    )
    return top_dense_ranks(scored, ranks, "vehicle_colour_count").select("VEH_COLOR_ID")


TOP_VEHICLE_COLOURS_SQL = """
WITH states AS ({states})
SELECT VEH_COLOR_ID FROM (
  SELECT u.VEH_COLOR_ID, DENSE_RANK() OVER (ORDER BY COUNT(u.VEH_COLOR_ID) DESC) AS r
  FROM units u JOIN states s ON u.VEH_LIC_STATE_ID = s.VEH_LIC_STATE_ID
  GROUP BY u.VEH_COLOR_ID) t
WHERE r <= 10
""".format(states=TOP_OFFENCE_STATES_SQL)


def eligible_units(units: DataFrame, offence_states: DataFrame, colours: DataFrame) -> DataFrame:
    """Units rows (repeats kept) plated in one of ``offence_states`` and
    painted one of ``colours``; a NULL colour never matches."""
    return (
        units.join(offence_states.select("VEH_LIC_STATE_ID"), "VEH_LIC_STATE_ID", "left_semi")
        .join(colours.select("VEH_COLOR_ID"), "VEH_COLOR_ID", "left_semi")
        .select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID")
    )


ELIGIBLE_UNITS_SQL = """
WITH states AS ({states}), colours AS ({colours})
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_LIC_STATE_ID, u.VEH_COLOR_ID, u.VEH_MAKE_ID
FROM units u
WHERE u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
""".format(states=TOP_OFFENCE_STATES_SQL, colours=TOP_VEHICLE_COLOURS_SQL)


def top_speeding_makes(persons: DataFrame, charges: DataFrame, eligible: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes by speed charges against plain ``DRIVER LICENSE``
    holders, among ``eligible`` units; the score is dropped.

    Persons pair with their own charges containing ``SPEED``
    (case-sensitive), those with eligible units of the same crash and unit;
    repeats multiply. A NULL make scores 0. Rows are in rank order.
    """
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID") == "DRIVER LICENSE")
    speeding = charges.where(F.col("CHARGE").contains("SPEED"))
    per_unit = pair_counts(licensed, speeding, PERSON, UNIT, left_by=[], right_by=[], name="_w")
    makes = side_counts(eligible, UNIT, ["VEH_MAKE_ID"], F.col("VEH_MAKE_ID"), "_m")
    scored = per_unit.join(makes, UNIT).groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("_w") * F.col("_m")).alias("speed_charges")
    )
    return top_k(scored, k, "speed_charges", ["VEH_MAKE_ID"]).select("VEH_MAKE_ID")


TOP_SPEEDING_MAKES_SQL = """
WITH states AS ({states}), colours AS ({colours}),
eligible AS (
  SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM units u
  WHERE u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours))
SELECT VEH_MAKE_ID FROM (
  SELECT e.VEH_MAKE_ID, COUNT(e.VEH_MAKE_ID) AS n
  FROM persons p
  JOIN charges c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  JOIN eligible e ON e.CRASH_ID = p.CRASH_ID AND e.UNIT_NBR = p.UNIT_NBR
  WHERE p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE' AND c.CHARGE LIKE '%SPEED%'
  GROUP BY e.VEH_MAKE_ID ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5) t
""".format(states=TOP_OFFENCE_STATES_SQL, colours=TOP_VEHICLE_COLOURS_SQL)


def speeding_pipeline(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda stage: stage,
) -> dict[str, DataFrame]:
    """The four stages of the speeding question, each reusable on its own.

    Two stages read the offence states, and both they and the colours are small
    tables that pick units. ``keep`` may compute such a table at once and return
    its stored rows, so that it is not computed again and Spark knows its size
    before it plans the joins with units.
    """
    states = keep(top_offence_states(units, charges))
    colours = keep(top_vehicle_colours(units, states))
    eligible = eligible_units(units, states, colours)
    makes = top_speeding_makes(persons, charges, eligible)
    return {
        "top_offence_states": states,
        "top_vehicle_colours": colours,
        "eligible_units": eligible,
        "top_speeding_makes": makes,
    }


def injury_make_ranking(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every make ranked by (unit, injured-or-killed person) pairs of the
    same crash, with its position (1 = most; ties broken by make, NULL
    last), so a report can show any band of positions."""
    hurt = persons.where(F.col("PRSN_INJRY_SEV_ID").contains("INJURY") | (F.col("PRSN_INJRY_SEV_ID") == "KILLED"))
    counts = pair_counts(units, hurt, ["CRASH_ID"], ["VEH_MAKE_ID"], name="number_of_injuries_and_death")
    order = Window.orderBy(F.col("number_of_injuries_and_death").desc(), F.col("VEH_MAKE_ID").asc_nulls_last())
    return counts.select(
        F.row_number().over(order).alias("position"), "VEH_MAKE_ID", "number_of_injuries_and_death"
    )


INJURY_MAKE_RANKING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, u.VEH_MAKE_ID ASC NULLS LAST) AS position,
  u.VEH_MAKE_ID, COUNT(*) AS number_of_injuries_and_death
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID LIKE '%INJURY%' OR p.PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY u.VEH_MAKE_ID
"""
