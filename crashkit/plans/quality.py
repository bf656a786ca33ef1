"""Data quality and curated tables: repeat removal, orphan checks, range
rules, the per-crash summary table and the correction audit.

Jobs that produce tables take an output folder and write Parquet through
Spark's commit protocol with ``overwrite``, so a rerun replaces the previous
output whole. Counts they report are read back from what was written
(Parquet keeps row counts in its footers), so they describe the stored
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.functions.domain import INJURY_SEVERITIES, is_alcohol_positive, is_killed
from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL

CRASH_TABLES = ["crashes", "units", "persons", "charges", "damages", "endorsements", "restrictions"]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Exact repeats -------------------------------------------------------------


def exact_repeat_removal(tables: dict[str, DataFrame], output: str) -> DataFrame:
    """Write every table without exact repeats (rows equal in every column,
    NULL equal to NULL, text compared exactly) to ``output/<table>``; return
    per table the rows read and the rows kept."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        kept = _write(df.distinct(), f"{output}/{name}")
        rows.append((name, df.count(), kept.count()))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


EXACT_REPEAT_REMOVAL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out"
    for t in CRASH_TABLES
)


# Orphans -------------------------------------------------------------------

# (check name, child table, parent table, key columns)
ORPHAN_CHECKS = [
    ("units_without_crash", "units", "crashes", ["CRASH_ID"]),
    ("persons_without_unit", "persons", "units", ["CRASH_ID", "UNIT_NBR"]),
    ("charges_without_person", "charges", "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]),
    ("damages_without_crash", "damages", "crashes", ["CRASH_ID"]),
    ("endorsements_without_unit", "endorsements", "units", ["CRASH_ID", "UNIT_NBR"]),
    ("restrictions_without_unit", "restrictions", "units", ["CRASH_ID", "UNIT_NBR"]),
]


def missing_keys(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` of ``child`` that no ``parent`` row has; NULL matches none."""
    return child.select(*keys).distinct().join(parent.select(*keys).distinct(), keys, "left_anti")


def orphan_rows(child: DataFrame, missing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``child`` (repeats kept) whose keys are among the ``missing`` ones."""
    sought = missing.toDF(*[f"_{k}" for k in keys])
    return child.join(sought, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


def orphan_row_check(tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Write the orphan rows of each check to ``quarantine/<check>`` and
    return one row per check with the number of orphan rows (always six).

    Only keys are shuffled to find the missing ones. These are few as a rule and
    are kept, so that Spark knows their size and leaves whole rows in place."""
    rows = []
    spark = None
    for check, child, parent, keys in ORPHAN_CHECKS:
        spark = tables[child].sparkSession
        missing = missing_keys(tables[child], tables[parent], keys).persist()
        missing.count()
        written = _write(orphan_rows(tables[child], missing, keys), f"{quarantine}/{check}")
        missing.unpersist()
        rows.append((check, written.count()))
    return spark.createDataFrame(rows, "check_name string, orphan_rows bigint")


ORPHAN_ROW_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{check}' AS check_name, COUNT(*) AS orphan_rows FROM {child} c WHERE NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE " + " AND ".join(f"p.{k} = c.{k}" for k in keys) + ")"
    for check, child, parent, keys in ORPHAN_CHECKS
)


# Range rules ---------------------------------------------------------------

# (table, rule, condition that breaks it); NULL never breaks a rule.
DOMAIN_RULES = [
    ("persons", "age_range", "PRSN_AGE NOT BETWEEN 0 AND 120"),
    ("units", "model_year_range", "VEH_MOD_YEAR NOT BETWEEN 1900 AND 2025"),
    ("crashes", "speed_limit_range", "RPT_SPEED_LIMIT NOT BETWEEN 5 AND 85"),
    ("crashes", "zero_location", "LATITUDE = 0 AND LONGITUDE = 0"),
]


def split_by_rules(df: DataFrame, rules: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``broken_rules``) for one table.

    A row breaking several rules is quarantined once, listing all of them;
    together the two parts hold every input row exactly once.
    """
    broken = F.filter(
        F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(rule)) for rule, cond in rules]),
        lambda x: x.isNotNull(),
    )
    tagged = df.withColumn("broken_rules", broken)
    clean = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    bad = tagged.where(F.size("broken_rules") > 0)
    return clean, bad


def domain_rule_quarantine(tables: dict[str, DataFrame], output: str) -> DataFrame:
    """Write clean ``crashes``, ``units`` and ``persons`` tables to
    ``output/clean/<table>`` and rule-breaking rows, tagged with the rules
    broken, to ``output/quarantine/<table>``; return rows broken per
    (table, rule), always four rows."""
    counts = []
    spark = None
    for table in dict.fromkeys(t for t, _, _ in DOMAIN_RULES):
        rules = [(rule, cond) for t, rule, cond in DOMAIN_RULES if t == table]
        spark = tables[table].sparkSession
        clean, bad = split_by_rules(tables[table], rules)
        _write(clean, f"{output}/clean/{table}")
        stored = _write(bad, f"{output}/quarantine/{table}")
        per_rule = {
            r["rule"]: r["n"]
            for r in stored.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        counts.extend((table, rule, int(per_rule.get(rule, 0))) for rule, _ in rules)
    return spark.createDataFrame(counts, "table_name string, rule string, bad_rows bigint")


DOMAIN_RULE_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS bad_rows FROM {t}"
    for t, rule, cond in DOMAIN_RULES
)


# Crash summary -------------------------------------------------------------


def crash_summary(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One wide row per crash with a report: its current report's time,
    county and speed limit with counts of units, persons, deaths, injuries,
    charges and damaged property, and whether any person tested positive for
    alcohol. Exact repeats count once; every count is reduced to one row per
    crash before the joins."""
    cur = current_crashes(crashes, ["CRASH_TS", "CNTY_NAME", "RPT_SPEED_LIMIT"]).drop("VERSION_NBR")
    n_units = units.select("CRASH_ID", "UNIT_NBR").distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"))
    people = persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID").distinct()
    n_people = people.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(is_killed(), F.lit(1))).alias("killed"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID").isin(*INJURY_SEVERITIES), F.lit(1))).alias("injured"),
        F.max(F.coalesce(is_alcohol_positive(), F.lit(False))).alias("alcohol_positive"),
    )
    n_charges = charges.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    n_damages = damages.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("damaged_properties"))
    out = cur
    for part in (n_units, n_people, n_charges, n_damages):
        out = out.join(part, "CRASH_ID", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "CRASH_ID",
        "CRASH_TS",
        "CNTY_NAME",
        "RPT_SPEED_LIMIT",
        *[F.coalesce(c, zero).alias(c) for c in ("units", "persons", "killed", "injured", "charges", "damaged_properties")],
        F.coalesce("alcohol_positive", F.lit(False)).alias("alcohol_positive"),
    )


def crash_summary_table(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, output: str
) -> DataFrame:
    """Write the crash summary to ``output`` (replacing it) and return it."""
    return _write(crash_summary(crashes, units, persons, charges, damages), output)


CRASH_SUMMARY_TABLE_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, COUNT(DISTINCT (UNIT_NBR, PRSN_NBR)) AS persons,
        COUNT(DISTINCT (UNIT_NBR, PRSN_NBR)) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
        COUNT(DISTINCT (UNIT_NBR, PRSN_NBR)) FILTER (WHERE PRSN_INJRY_SEV_ID IN
          ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY')) AS injured,
        bool_or(COALESCE(lower(trim(PRSN_ALC_RSLT_ID)) = 'positive', false)) AS alcohol_positive
      FROM persons GROUP BY 1),
c AS (SELECT CRASH_ID, COUNT(*) AS charges FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
d AS (SELECT CRASH_ID, COUNT(*) AS damaged_properties FROM (SELECT DISTINCT * FROM damages) GROUP BY 1)
SELECT cur.CRASH_ID, cur.CRASH_TS, cur.CNTY_NAME, cur.RPT_SPEED_LIMIT, COALESCE(u.units, 0) AS units,
  COALESCE(p.persons, 0) AS persons, COALESCE(p.killed, 0) AS killed, COALESCE(p.injured, 0) AS injured,
  COALESCE(c.charges, 0) AS charges, COALESCE(d.damaged_properties, 0) AS damaged_properties,
  COALESCE(p.alcohol_positive, false) AS alcohol_positive
FROM cur LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
  LEFT JOIN d USING (CRASH_ID)
"""


# Correction audit ----------------------------------------------------------

AUDITED_COLUMNS = sorted(
    [
        "CRASH_TS",
        "CNTY_NAME",
        "CITY_NAME",
        "RPT_SPEED_LIMIT",
        "WTHR_COND_ID",
        "LIGHT_COND_ID",
        "LATITUDE",
        "LONGITUDE",
        "NARRATIVE",
    ]
)


def crash_correction_audit(crashes: DataFrame) -> DataFrame:
    """Every corrected report version (above the crash's lowest version) with
    the sorted names of the columns that differ from the next lower version
    present; NULL equals NULL. Repeats count once.

    Only the rows of crashes with more than one version are shuffled, once:
    removing repeats and comparing with the previous version both work within
    that partitioning."""
    corrected = crashes.groupBy("CRASH_ID").agg(F.min("VERSION_NBR").alias("_first"), F.max("VERSION_NBR").alias("_last")).where("_first < _last")
    versions = crashes.join(corrected, "CRASH_ID", "left_semi").repartition("CRASH_ID").distinct()
    w = Window.partitionBy("CRASH_ID").orderBy("VERSION_NBR")
    prev = {c: F.lag(c).over(w) for c in AUDITED_COLUMNS}
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in AUDITED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    has_prev = F.lag("VERSION_NBR").over(w).isNotNull()
    return (
        versions.select("CRASH_ID", "VERSION_NBR", "REPORTED_TS", has_prev.alias("_p"), changed.alias("changed"))
        .where("_p")
        .drop("_p")
    )


CRASH_CORRECTION_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT * FROM crashes),
l AS (SELECT *, """ + ", ".join(
    f"LAG({c}) OVER w AS p_{c}" for c in AUDITED_COLUMNS
) + """, LAG(VERSION_NBR) OVER w AS p_v
      FROM v WINDOW w AS (PARTITION BY CRASH_ID ORDER BY VERSION_NBR))
SELECT CRASH_ID, VERSION_NBR, REPORTED_TS,
  list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in AUDITED_COLUMNS
) + """], lambda x: x IS NOT NULL) AS changed
FROM l WHERE p_v IS NOT NULL
"""
