"""Tables for others to use: column profiles of the extracts, and person records
that single nobody out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL
from crashkit.sources.schema import PERSON_KEY, TABLE_COLUMNS

PROFILE = ["CNTY_NAME", "age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
# What each further round leaves out of the profiles of those not yet released.
WITHHELD = ["PRSN_ETHNICITY_ID", "age_from", "CNTY_NAME"]
# Released persons that one task writes, and how many alike stay together.
PERSONS_PER_TASK = 1_000_000
BUNDLE = 100_000


def extract_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of ``tables``: rows, NULLs, different values, and
    the most frequent value with its number of rows (the lesser text on a tie).

    Times and coordinates have no most frequent value. Rows are counted by value
    first, so a value that most rows share is added up before it is moved.
    """

    def value(name: str, kind: str) -> Column:
        if kind == "timestamp":
            return F.unix_micros(name).cast("string")
        return (F.col(name) + 0.0 if kind == "double" else F.col(name)).cast("string")  # -0.0 becomes 0.0

    profiles = []
    for table, rows in tables.items():
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(k not in ("timestamp", "double")).alias("ranked"), value(c, k).alias("value")) for c, k in rows.dtypes]
        counted = rows.select(F.inline(F.array(*columns))).groupBy("column_name", "ranked", "value").agg(F.count("*").alias("n"))
        top = F.min(F.when(F.col("ranked") & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "value")))
        profiles.append(counted.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"), top.alias("top"),
        ).select(F.lit(table).alias("table_name"), "column_name", "row_count", "nulls", "distinct_values",
                 F.col("top.value").alias("top_value"), (-F.col("top.minus_n")).alias("top_count")))
    return reduce(DataFrame.union, profiles)


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    ranked = kind not in ("timestamp", "double")
    top = f"SELECT CAST({column} AS VARCHAR) AS v, COUNT(*) AS n FROM {table} WHERE {ranked} AND {column} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({column}) AS nulls,
  COUNT(DISTINCT {column}) AS distinct_values, (SELECT v FROM ({top})) AS top_value, (SELECT n FROM ({top})) AS top_count FROM {table}"""


EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, column, kind.simpleString()) for table, columns in TABLE_COLUMNS.items() for column, kind in columns
)


def released_profiles(persons: DataFrame, crashes: DataFrame, least: int = 10) -> DataFrame:
    """The number of persons of each profile and injury that
    :func:`person_public_release` releases, ``n``.

    No number of persons makes this table larger than its categories allow. Each
    round marks rows of it, so persons are read and counted once for all rounds.
    """
    county = current_crashes(crashes, ["CNTY_NAME"]).select("CRASH_ID", "CNTY_NAME")
    age = F.when(F.col("PRSN_AGE").between(0, 120), F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    personal = [*PROFILE[1:], "PRSN_INJRY_SEV_ID"]
    people = persons.select(*PERSON_KEY, age.alias("age_from"), *personal[1:]).dropDuplicates(PERSON_KEY)
    per_crash = people.groupBy("CRASH_ID", *personal).agg(F.count("*").alias("n"))
    counts = per_crash.join(county, "CRASH_ID", "left").groupBy("CNTY_NAME", *personal).agg(F.sum("n").alias("n"))
    counts = counts.withColumn("released", F.lit(False))
    alike = F.sum("n").over(Window.partitionBy("released", *PROFILE))
    for withheld in [None, *WITHHELD]:
        if withheld:
            counts = counts.withColumn(withheld, F.when(F.col("released"), F.col(withheld)))
        counts = counts.withColumn("released", F.col("released") | (alike >= least))
    return counts.where("released").drop("released")


def person_public_release(persons: DataFrame, crashes: DataFrame, output: str, least: int = 10) -> DataFrame:
    """Write person records without numbers to ``output`` and return them: county,
    age in tens, gender, ethnicity and injury, each profile at least ``least`` times.

    Persons whose profile is too rare lose their ethnicity, then also their age,
    then also their county, and are released as soon as enough of them are alike.
    Who then still stands out is left out.
    """
    profiles = released_profiles(persons, crashes, least).persist()
    total = profiles.agg(F.sum("n")).first()[0] or 0
    # A row stands for many persons, so tasks are dealt by persons, not by bytes.
    bundles = profiles.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("n"), F.lit(BUNDLE)))).repartition(total // PERSONS_PER_TASK + 1)
    last = F.least(F.col("first") + BUNDLE - 1, F.col("n"))
    one_each = bundles.select(*PROFILE, "PRSN_INJRY_SEV_ID", F.explode(F.sequence("first", last)).alias("_")).drop("_")
    one_each.write.mode("overwrite").parquet(output)
    profiles.unpersist()
    return persons.sparkSession.read.parquet(output)


def _release_sql() -> str:
    steps = [f"""r0 AS (SELECT c.CNTY_NAME, CASE WHEN PRSN_AGE BETWEEN 0 AND 120 THEN PRSN_AGE // 10 * 10 END AS age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID
  FROM (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons) LEFT JOIN ({CURRENT_CRASHES_SQL}) c USING (CRASH_ID))"""]
    for i, withheld in enumerate([None, *WITHHELD]):
        columns = ", ".join(f"NULL AS {c}" if c == withheld else c for c in PROFILE)
        steps.append(f"n{i} AS (SELECT {columns}, PRSN_INJRY_SEV_ID FROM r{i})")
        steps.append(f"a{i} AS (SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(PROFILE)}) AS alike FROM n{i})")
        steps.append(f"r{i + 1} AS (SELECT * EXCLUDE (alike) FROM a{i} WHERE alike < 10)")
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(f"SELECT * EXCLUDE (alike) FROM a{i} WHERE alike >= 10" for i in range(4))


PERSON_PUBLIC_RELEASE_SQL = _release_sql()
