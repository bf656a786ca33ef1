"""Profiles of crashes, units and persons: rates, shares, bands and rollups.

Conventions shared by every analysis here:

* a person is one (CRASH_ID, UNIT_NBR, PRSN_NBR) and a unit one
  (CRASH_ID, UNIT_NBR): exact repeats count once. Rows equal in those keys
  are copies, so ``select(key + needed).distinct()`` both removes repeats and
  prunes columns, as one hash aggregation;
* a crash is described by its highest-version report row
  (``crashkit.operators.versions``);
* person counts are reduced to one row per crash (or unit) before they meet
  the crash or unit table, so the join input never has a hot key.

Each ``*_SQL`` constant states the result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.functions.domain import (
    HEAVY_BODY_STYLES,
    INJURY_SEVERITIES,
    MOTORCYCLE_BODY_STYLES,
    UNLICENSED_TYPES,
    age_band,
    as_utc_date,
    clean_make,
    is_alcohol_positive,
    is_driver,
    is_killed,
    null_safe_count,
)
from crashkit.operators.quantiles import exact_quantiles
from crashkit.operators.ranking import competition_rank
from crashkit.operators.versions import current_crashes

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# SQL pieces: the current report row of each crash, and the UTC clock.
CURRENT_CRASHES_SQL = (
    "SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY VERSION_NBR DESC) = 1"
)
AGE_BAND_SQL = """CASE WHEN PRSN_AGE BETWEEN 0 AND 20 THEN '<21' WHEN PRSN_AGE BETWEEN 21 AND 34 THEN '21-34'
  WHEN PRSN_AGE BETWEEN 35 AND 49 THEN '35-49' WHEN PRSN_AGE BETWEEN 50 AND 64 THEN '50-64'
  WHEN PRSN_AGE BETWEEN 65 AND 120 THEN '65+' ELSE 'unknown' END"""


def distinct_persons(persons: DataFrame, columns: list[str]) -> DataFrame:
    """One row per person with the named attribute columns."""
    return persons.select(*PERSON, *[c for c in columns if c not in PERSON]).distinct()


def distinct_units(units: DataFrame, columns: list[str]) -> DataFrame:
    """One row per unit with the named attribute columns."""
    return units.select(*UNIT, *[c for c in columns if c not in UNIT]).distinct()


def killed_per_crash(persons: DataFrame, name: str = "killed") -> DataFrame:
    """Killed persons per crash (only crashes with at least one)."""
    killed = persons.where(is_killed()).select(*PERSON).distinct()
    return killed.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------


def fatalities_by_county_month(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Killed persons and fatal crashes per county and UTC month of the crash.

    Persons of crashes without a report row are left out.
    """
    cur = current_crashes(crashes, ["CNTY_NAME", "CRASH_TS"])
    per_crash = killed_per_crash(persons).join(cur, "CRASH_ID")
    return (
        per_crash.withColumn("month", F.trunc(as_utc_date("CRASH_TS"), "month"))
        .groupBy("CNTY_NAME", "month")
        .agg(F.sum("killed").alias("killed"), F.count(F.lit(1)).alias("fatal_crashes"))
    )


FATALITIES_BY_COUNTY_MONTH_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT c.CNTY_NAME, CAST(date_trunc('month', timezone('UTC', c.CRASH_TS)) AS DATE) AS month,
  COUNT(*) AS killed, COUNT(DISTINCT k.CRASH_ID) AS fatal_crashes
FROM k JOIN cur c ON c.CRASH_ID = k.CRASH_ID
GROUP BY 1, 2
"""


def injury_severity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons per (body style of their own unit, injury severity) and each
    severity's share within the body style. Persons without a unit row are
    left out; NULL is a value of its own in both columns."""
    p = distinct_persons(persons, ["PRSN_INJRY_SEV_ID"]).groupBy(*UNIT, "PRSN_INJRY_SEV_ID").agg(
        F.count(F.lit(1)).alias("_n")
    )
    u = distinct_units(units, ["VEH_BODY_STYL_ID"])
    counts = p.join(u, UNIT).groupBy("VEH_BODY_STYL_ID", "PRSN_INJRY_SEV_ID").agg(F.sum("_n").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("VEH_BODY_STYL_ID"))
    return counts.withColumn("share", F.col("persons").cast("double") / total)


INJURY_SEVERITY_BY_BODY_STYLE_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID FROM persons),
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
c AS (SELECT u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID, COUNT(*) AS persons
      FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_INJRY_SEV_ID, persons,
  persons / SUM(persons) OVER (PARTITION BY VEH_BODY_STYL_ID) AS share FROM c
"""


def motorcycle_helmet_outcomes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Deaths and severe injuries of motorcycle and moped riders by helmet
    use: ``worn`` (helmet field begins with ``WORN``), ``not worn`` or
    ``unknown`` (anything else, NULL included)."""
    bikes = distinct_units(units, ["VEH_BODY_STYL_ID"]).where(F.col("VEH_BODY_STYL_ID").isin(*MOTORCYCLE_BODY_STYLES))
    riders = distinct_persons(persons, ["PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID"]).join(
        bikes.select(*UNIT), UNIT, "left_semi"
    )
    helmet = F.col("PRSN_HELMET_ID")
    status = (
        F.when(helmet.startswith("WORN"), F.lit("worn"))
        .when(helmet == "NOT WORN", F.lit("not worn"))
        .otherwise(F.lit("unknown"))
    )
    sev = F.col("PRSN_INJRY_SEV_ID")
    out = riders.groupBy(status.alias("helmet_status")).agg(
        F.count(F.lit(1)).alias("riders"),
        null_safe_count(sev == "KILLED").alias("killed"),
        null_safe_count(sev.isin("KILLED", "INCAPACITATING INJURY")).alias("severe"),
    )
    return out.withColumn("killed_rate", F.col("killed").cast("double") / F.col("riders"))


MOTORCYCLE_HELMET_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_HELMET_ID, PRSN_INJRY_SEV_ID FROM persons),
r AS (SELECT * FROM p WHERE EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID
      AND u.UNIT_NBR = p.UNIT_NBR AND u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'MOPED')))
SELECT CASE WHEN starts_with(PRSN_HELMET_ID, 'WORN') THEN 'worn' WHEN PRSN_HELMET_ID = 'NOT WORN' THEN 'not worn'
  ELSE 'unknown' END AS helmet_status,
  COUNT(*) AS riders, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
  COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY')) AS severe,
  COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / COUNT(*) AS killed_rate
FROM r GROUP BY 1
"""


def _drivers(persons: DataFrame, columns: list[str]) -> DataFrame:
    return distinct_persons(persons, ["PRSN_TYPE_ID", *columns]).where(is_driver())


def alcohol_positive_by_age_band(persons: DataFrame) -> DataFrame:
    """Drivers with a positive alcohol test (any case, outer spaces ignored)
    per age band and gender, with the share."""
    d = _drivers(persons, ["PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID"])
    out = d.groupBy(age_band("PRSN_AGE").alias("age_band"), "PRSN_GNDR_ID").agg(
        F.count(F.lit(1)).alias("drivers"), null_safe_count(is_alcohol_positive()).alias("positive")
    )
    return out.withColumn("positive_share", F.col("positive").cast("double") / F.col("drivers"))


ALCOHOL_POSITIVE_BY_AGE_BAND_SQL = f"""
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_AGE, PRSN_GNDR_ID, PRSN_ALC_RSLT_ID
           FROM persons WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE'))
SELECT {AGE_BAND_SQL} AS age_band, PRSN_GNDR_ID, COUNT(*) AS drivers,
  COUNT(*) FILTER (WHERE lower(trim(PRSN_ALC_RSLT_ID)) = 'positive') AS positive,
  COUNT(*) FILTER (WHERE lower(trim(PRSN_ALC_RSLT_ID)) = 'positive') / COUNT(*) AS positive_share
FROM d GROUP BY 1, 2
"""


def unlicensed_driver_share_by_state(persons: DataFrame) -> DataFrame:
    """Drivers per licensing state, and how many were unlicensed or held only
    an ID card."""
    d = _drivers(persons, ["DRVR_LIC_STATE_ID", "DRVR_LIC_TYPE_ID"])
    out = d.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("drivers"),
        null_safe_count(F.col("DRVR_LIC_TYPE_ID").isin(*UNLICENSED_TYPES)).alias("unlicensed"),
    )
    return out.withColumn("unlicensed_share", F.col("unlicensed").cast("double") / F.col("drivers"))


UNLICENSED_DRIVER_SHARE_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID, DRVR_LIC_TYPE_ID
           FROM persons WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE'))
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS drivers,
  COUNT(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN ('UNLICENSED', 'ID CARD')) AS unlicensed,
  COUNT(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN ('UNLICENSED', 'ID CARD')) / COUNT(*) AS unlicensed_share
FROM d GROUP BY 1
"""


def speeding_charge_rate_by_make(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Motor-vehicle units per make (trimmed, upper-cased) and how many had a
    charge whose upper-cased text contains ``SPEED`` or ``VELOCIDAD``."""
    mv = units.where(F.col("UNIT_DESC_ID") == "MOTOR VEHICLE").select(*UNIT, clean_make().alias("make")).distinct()
    text = F.upper(F.col("CHARGE"))
    speeding = (
        charges.where(text.contains("SPEED") | text.contains("VELOCIDAD"))
        .select(*UNIT)
        .distinct()
        .withColumn("_s", F.lit(1))
    )
    out = mv.join(speeding, UNIT, "left").groupBy("make").agg(
        F.count(F.lit(1)).alias("units"), F.count("_s").alias("speeding_units")
    )
    return out.withColumn("rate", F.col("speeding_units").cast("double") / F.col("units"))


SPEEDING_CHARGE_RATE_BY_MAKE_SQL = """
WITH mv AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(VEH_MAKE_ID)) AS make FROM units
            WHERE UNIT_DESC_ID = 'MOTOR VEHICLE'),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges
      WHERE upper(CHARGE) LIKE '%SPEED%' OR upper(CHARGE) LIKE '%VELOCIDAD%')
SELECT make, COUNT(*) AS units, COUNT(s.CRASH_ID) AS speeding_units, COUNT(s.CRASH_ID) / COUNT(*) AS rate
FROM mv LEFT JOIN s ON mv.CRASH_ID = s.CRASH_ID AND mv.UNIT_NBR = s.UNIT_NBR GROUP BY make
"""


def crash_condition_cube(crashes: DataFrame) -> DataFrame:
    """Crashes per (weather, light) pair, per weather, per light and in total.

    ``weather_all``/``light_all`` mark a rolled-up column (then NULL); a NULL
    with the flag false is a real missing value.
    """
    cur = current_crashes(crashes, ["WTHR_COND_ID", "LIGHT_COND_ID"])
    return cur.cube("WTHR_COND_ID", "LIGHT_COND_ID").agg(
        (F.grouping("WTHR_COND_ID") == 1).alias("weather_all"),
        (F.grouping("LIGHT_COND_ID") == 1).alias("light_all"),
        F.count(F.lit(1)).alias("crashes"),
    )


CRASH_CONDITION_CUBE_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL})
SELECT WTHR_COND_ID, LIGHT_COND_ID, GROUPING(WTHR_COND_ID) = 1 AS weather_all,
  GROUPING(LIGHT_COND_ID) = 1 AS light_all, COUNT(*) AS crashes
FROM cur GROUP BY CUBE (WTHR_COND_ID, LIGHT_COND_ID)
"""


def county_city_rollup(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and killed persons per (county, city), per county and overall.

    ``level`` is ``city``, ``county`` or ``all``; a NULL city at level
    ``city`` is a real group of crashes outside cities.
    """
    cur = current_crashes(crashes, ["CNTY_NAME", "CITY_NAME"])
    rows = cur.join(killed_per_crash(persons), "CRASH_ID", "left")
    out = rows.rollup("CNTY_NAME", "CITY_NAME").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("killed"), F.lit(0)).cast("bigint").alias("killed"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "county").otherwise("all")
    return out.select(level.alias("level"), "CNTY_NAME", "CITY_NAME", "crashes", "killed")


COUNTY_CITY_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
k AS (SELECT CRASH_ID, COUNT(*) AS killed FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
      WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1)
SELECT CASE GROUPING_ID(CNTY_NAME, CITY_NAME) WHEN 0 THEN 'city' WHEN 1 THEN 'county' ELSE 'all' END AS level,
  CNTY_NAME, CITY_NAME, COUNT(*) AS crashes, COALESCE(SUM(killed), 0) AS killed
FROM cur LEFT JOIN k USING (CRASH_ID) GROUP BY ROLLUP (CNTY_NAME, CITY_NAME)
"""


def age_gender_injury_pivot(persons: DataFrame) -> DataFrame:
    """Injured or killed persons per age band, one column per gender."""
    hurt = distinct_persons(persons, ["PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_GNDR_ID"]).where(
        F.col("PRSN_INJRY_SEV_ID").isin(*INJURY_SEVERITIES, "KILLED")
    )
    g = F.col("PRSN_GNDR_ID")
    out = hurt.groupBy(age_band("PRSN_AGE").alias("age_band")).agg(
        null_safe_count(g == "MALE").alias("male"),
        null_safe_count(g == "FEMALE").alias("female"),
        null_safe_count(g.isNull() | ~g.isin("MALE", "FEMALE")).alias("other"),
    )
    return out.withColumn("total", F.col("male") + F.col("female") + F.col("other"))


AGE_GENDER_INJURY_PIVOT_SQL = f"""
WITH h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, PRSN_AGE, PRSN_GNDR_ID FROM persons
  WHERE PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY', 'KILLED'))
SELECT {AGE_BAND_SQL} AS age_band,
  COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE') AS male,
  COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE') AS female,
  COUNT(*) FILTER (WHERE PRSN_GNDR_ID IS NULL OR PRSN_GNDR_ID NOT IN ('MALE', 'FEMALE')) AS other,
  COUNT(*) AS total
FROM h GROUP BY 1
"""


def driver_age_quartiles_by_severity(persons: DataFrame) -> DataFrame:
    """Exact quartiles (nearest rank) of driver ages 0 to 120 per injury
    severity, NULL a group."""
    d = _drivers(persons, ["PRSN_AGE", "PRSN_INJRY_SEV_ID"]).where(F.col("PRSN_AGE").between(0, 120))
    q = exact_quantiles(d, ["PRSN_INJRY_SEV_ID"], "PRSN_AGE", {"p25": 0.25, "median": 0.5, "p75": 0.75}, "drivers")
    return q.select("PRSN_INJRY_SEV_ID", "drivers", "p25", "median", "p75")


DRIVER_AGE_QUARTILES_BY_SEVERITY_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE, PRSN_INJRY_SEV_ID FROM persons
           WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND PRSN_AGE BETWEEN 0 AND 120),
r AS (SELECT PRSN_INJRY_SEV_ID, PRSN_AGE,
        row_number() OVER (PARTITION BY PRSN_INJRY_SEV_ID ORDER BY PRSN_AGE) AS pos,
        COUNT(*) OVER (PARTITION BY PRSN_INJRY_SEV_ID) AS n FROM d)
SELECT PRSN_INJRY_SEV_ID, MAX(n) AS drivers,
  MAX(PRSN_AGE) FILTER (WHERE pos = (n * 1 + 3) // 4) AS p25,
  MAX(PRSN_AGE) FILTER (WHERE pos = (n * 1 + 1) // 2) AS median,
  MAX(PRSN_AGE) FILTER (WHERE pos = (n * 3 + 3) // 4) AS p75
FROM r GROUP BY 1
"""


def restricted_drivers_charged(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence restriction, units whose driver had it and how many of
    those units drew any charge."""
    r = restrictions.select(*UNIT, "DRVR_LIC_RESTRIC_ID").distinct()
    charged = charges.select(*UNIT).distinct().withColumn("_c", F.lit(1))
    out = r.join(charged, UNIT, "left").groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count("_c").alias("charged_units")
    )
    return out.withColumn("charged_share", F.col("charged_units").cast("double") / F.col("units"))


RESTRICTED_DRIVERS_CHARGED_SQL = """
WITH r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges)
SELECT DRVR_LIC_RESTRIC_ID, COUNT(*) AS units, COUNT(c.CRASH_ID) AS charged_units,
  COUNT(c.CRASH_ID) / COUNT(*) AS charged_share
FROM r LEFT JOIN c ON r.CRASH_ID = c.CRASH_ID AND r.UNIT_NBR = c.UNIT_NBR GROUP BY 1
"""


def commercial_endorsements_heavy_units(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence endorsement, units whose driver held it and how many of
    them were heavy trucks or buses."""
    e = endorsements.select(*UNIT, "DRVR_LIC_ENDORS_ID").distinct()
    heavy = (
        units.where(F.col("VEH_BODY_STYL_ID").isin(*HEAVY_BODY_STYLES)).select(*UNIT).distinct().withColumn("_h", F.lit(1))
    )
    return e.join(heavy, UNIT, "left").groupBy("DRVR_LIC_ENDORS_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count("_h").alias("heavy_units")
    )


COMMERCIAL_ENDORSEMENTS_HEAVY_UNITS_SQL = """
WITH e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorsements),
h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
      WHERE VEH_BODY_STYL_ID IN ('TRUCK TRACTOR', 'MEDIUM TRUCK', 'SCHOOL BUS', 'TRANSIT BUS'))
SELECT DRVR_LIC_ENDORS_ID, COUNT(*) AS units, COUNT(h.CRASH_ID) AS heavy_units
FROM e LEFT JOIN h ON e.CRASH_ID = h.CRASH_ID AND e.UNIT_NBR = h.UNIT_NBR GROUP BY 1
"""


def units_per_crash_histogram(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes by number of distinct units, with the persons they held."""
    u = units.select(*UNIT).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).cast("int").alias("units_in_crash"))
    p = persons.select(*PERSON).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_p"))
    return u.join(p, "CRASH_ID", "left").groupBy("units_in_crash").agg(
        F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("persons")
    )


UNITS_PER_CRASH_HISTOGRAM_SQL = """
WITH u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units_in_crash FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, COUNT(*) AS n FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons) GROUP BY 1)
SELECT CAST(units_in_crash AS INTEGER) AS units_in_crash, COUNT(*) AS crashes, COALESCE(SUM(n), 0) AS persons
FROM u LEFT JOIN p USING (CRASH_ID) GROUP BY 1
"""


def unit_driver_count_check(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Motor-vehicle units whose number of recorded drivers is not one."""
    mv = units.where(F.col("UNIT_DESC_ID") == "MOTOR VEHICLE").select(*UNIT).distinct()
    drivers = (
        persons.where(is_driver()).select(*PERSON).distinct().groupBy(*UNIT).agg(F.count(F.lit(1)).alias("_d"))
    )
    out = mv.join(drivers, UNIT, "left").select(*UNIT, F.coalesce("_d", F.lit(0)).cast("bigint").alias("drivers"))
    return out.where(F.col("drivers") != 1)


UNIT_DRIVER_COUNT_CHECK_SQL = """
WITH mv AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE UNIT_DESC_ID = 'MOTOR VEHICLE'),
d AS (SELECT CRASH_ID, UNIT_NBR, COUNT(DISTINCT PRSN_NBR) AS n FROM persons
      WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') GROUP BY 1, 2)
SELECT mv.CRASH_ID, mv.UNIT_NBR, COALESCE(d.n, 0) AS drivers
FROM mv LEFT JOIN d ON mv.CRASH_ID = d.CRASH_ID AND mv.UNIT_NBR = d.UNIT_NBR
WHERE COALESCE(d.n, 0) <> 1
"""


def top_contributing_factors_by_body_style(units: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most named contributing factors per body style, both factor
    fields counted once per unit; ties share a rank and all stay."""
    u = distinct_units(units, ["VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"])
    named = (
        u.select(*UNIT, "VEH_BODY_STYL_ID", F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")).alias("factor"))
        .where(F.col("factor").isNotNull() & (F.col("factor") != "NA"))
        .distinct()
    )
    counts = named.groupBy("VEH_BODY_STYL_ID", "factor").agg(F.count(F.lit(1)).alias("units"))
    return competition_rank(counts, ["VEH_BODY_STYL_ID"], "units", n).withColumn("rank", F.col("rank").cast("int"))


TOP_CONTRIBUTING_FACTORS_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units),
f AS (SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID AS factor FROM u
      UNION SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, CONTRIB_FACTR_2_ID FROM u),
c AS (SELECT VEH_BODY_STYL_ID, factor, COUNT(*) AS units FROM f
      WHERE factor IS NOT NULL AND factor <> 'NA' GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY units DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def vehicle_age_at_crash(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Vehicle age (crash year minus model year) per body style: vehicles,
    average and maximum. Model years outside 1900 to crash year + 1 and units
    without a crash report are left out."""
    u = distinct_units(units, ["VEH_BODY_STYL_ID", "VEH_MOD_YEAR"])
    cur = current_crashes(crashes, ["CRASH_TS"]).select("CRASH_ID", F.year(as_utc_date("CRASH_TS")).alias("_year"))
    aged = (
        u.join(cur, "CRASH_ID")
        .where(F.col("VEH_MOD_YEAR").between(F.lit(1900), F.col("_year") + 1))
        .withColumn("_age", F.col("_year") - F.col("VEH_MOD_YEAR"))
    )
    return aged.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("_age").alias("avg_age"),
        F.max("_age").cast("int").alias("max_age"),
    )


VEHICLE_AGE_AT_CRASH_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MOD_YEAR FROM units),
a AS (SELECT u.VEH_BODY_STYL_ID, year(timezone('UTC', c.CRASH_TS)) - u.VEH_MOD_YEAR AS age
      FROM u JOIN cur c ON c.CRASH_ID = u.CRASH_ID
      WHERE u.VEH_MOD_YEAR BETWEEN 1900 AND year(timezone('UTC', c.CRASH_TS)) + 1)
SELECT VEH_BODY_STYL_ID, COUNT(*) AS vehicles, AVG(age) AS avg_age, CAST(MAX(age) AS INTEGER) AS max_age
FROM a GROUP BY 1
"""


def speed_limit_fatality_rate(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons and killed persons by posted speed limit, with the death
    rate. Limits outside 5 to 85 mph and NULL form one NULL group."""
    per_crash = distinct_persons(persons, ["PRSN_INJRY_SEV_ID"]).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("_p"), null_safe_count(is_killed()).alias("_k")
    )
    cur = current_crashes(crashes, ["RPT_SPEED_LIMIT"])
    limit = F.when(F.col("RPT_SPEED_LIMIT").between(5, 85), F.col("RPT_SPEED_LIMIT"))
    out = per_crash.join(cur, "CRASH_ID").groupBy(limit.alias("speed_limit")).agg(
        F.sum("_p").alias("persons"), F.sum("_k").alias("killed")
    )
    return out.withColumn("killed_rate", F.col("killed").cast("double") / F.col("persons"))


SPEED_LIMIT_FATALITY_RATE_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID FROM persons)
SELECT CASE WHEN c.RPT_SPEED_LIMIT BETWEEN 5 AND 85 THEN c.RPT_SPEED_LIMIT END AS speed_limit,
  COUNT(*) AS persons, COUNT(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
  COUNT(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') / COUNT(*) AS killed_rate
FROM p JOIN cur c ON c.CRASH_ID = p.CRASH_ID GROUP BY 1
"""


def charged_units_by_body_style(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per body style, units (each once) and how many drew at least one
    charge against anyone in them, with the share."""
    u = distinct_units(units, ["VEH_BODY_STYL_ID"])
    charged = charges.select(*UNIT).distinct().withColumn("_c", F.lit(1))
    out = u.join(charged, UNIT, "left").groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count("_c").alias("charged_units")
    )
    return out.withColumn("charged_share", F.col("charged_units").cast("double") / F.col("units"))


CHARGED_UNITS_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges)
SELECT VEH_BODY_STYL_ID, COUNT(*) AS units, COUNT(c.CRASH_ID) AS charged_units,
  COUNT(c.CRASH_ID) / COUNT(*) AS charged_share
FROM u LEFT JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR GROUP BY 1
"""
