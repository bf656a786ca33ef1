"""Crashes over time: calendars, rolling windows, year-on-year change,
reporting delay.

All clock arithmetic is in UTC (sessions run with a UTC time zone). Crashes
are placed by their highest-version report row; killed persons are counted
once per person and reduced to one row per crash before meeting the crash
table. Calendars and grids (every day of the span, every hour of the week,
every year per county) are generated with ``sequence``/``explode`` from one
aggregated row, never by a cartesian join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.functions.domain import as_utc_date, is_alcohol_positive, month_number, month_start, utc_hour
from crashkit.operators.quantiles import exact_quantiles
from crashkit.operators.ranking import competition_rank
from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import CURRENT_CRASHES_SQL, killed_per_crash

KILLED_PER_CRASH_SQL = """SELECT CRASH_ID, COUNT(*) AS killed FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR
  FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1"""

LATE_HOURS = 720


def _placed(crashes: DataFrame, persons: DataFrame, columns: list[str]) -> DataFrame:
    """Current crashes with their killed-person count (0 when none)."""
    cur = current_crashes(crashes, columns)
    return cur.join(killed_per_crash(persons), "CRASH_ID", "left").withColumn(
        "killed", F.coalesce("killed", F.lit(0)).cast("bigint")
    )


def daily_crash_counts(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and killed persons per UTC day, every day from the first to
    the last crash day included."""
    daily = (
        _placed(crashes, persons, ["CRASH_TS"])
        .groupBy(as_utc_date("CRASH_TS").alias("day"))
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("killed").alias("killed"))
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("killed", F.lit(0)).cast("bigint").alias("killed"),
    )


DAILY_CRASH_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}), k AS ({KILLED_PER_CRASH_SQL}),
d AS (SELECT CAST(timezone('UTC', c.CRASH_TS) AS DATE) AS day, COUNT(*) AS crashes, COALESCE(SUM(k.killed), 0) AS killed
      FROM cur c LEFT JOIN k USING (CRASH_ID) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, COALESCE(d.crashes, 0) AS crashes, COALESCE(d.killed, 0) AS killed FROM cal LEFT JOIN d USING (day)
"""


def rolling_28_day_fatal_crashes(crashes: DataFrame, persons: DataFrame, days: int = 28) -> DataFrame:
    """Per county and day with a fatal crash: that day's fatal crashes and
    those of the ``days`` days ending that day."""
    fatal = killed_per_crash(persons).select("CRASH_ID").join(
        current_crashes(crashes, ["CNTY_NAME", "CRASH_TS"]), "CRASH_ID"
    )
    per_day = fatal.groupBy("CNTY_NAME", as_utc_date("CRASH_TS").alias("day")).agg(
        F.count(F.lit(1)).alias("fatal_crashes")
    )
    w = Window.partitionBy("CNTY_NAME").orderBy(F.col("_d")).rangeBetween(-(days - 1), 0)
    return (
        per_day.withColumn("_d", F.datediff("day", F.lit("1970-01-01")))
        .withColumn("fatal_28d", F.sum("fatal_crashes").over(w))
        .drop("_d")
    )


ROLLING_28_DAY_FATAL_CRASHES_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}), k AS ({KILLED_PER_CRASH_SQL}),
d AS (SELECT c.CNTY_NAME, CAST(timezone('UTC', c.CRASH_TS) AS DATE) AS day, COUNT(*) AS fatal_crashes
      FROM cur c JOIN k USING (CRASH_ID) GROUP BY 1, 2)
SELECT a.CNTY_NAME, a.day, a.fatal_crashes, SUM(b.fatal_crashes) AS fatal_28d
FROM d a JOIN d b ON a.CNTY_NAME = b.CNTY_NAME AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY 1, 2, 3
"""


def hour_of_week_profile(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes per (weekday 1=Monday..7=Sunday, hour 0..23), with how many
    had a positive alcohol test; all 168 cells appear."""
    positive = persons.where(is_alcohol_positive()).select("CRASH_ID").distinct().withColumn("_a", F.lit(1))
    cur = current_crashes(crashes, ["CRASH_TS"])
    day = as_utc_date("CRASH_TS")
    cells = (
        cur.join(positive, "CRASH_ID", "left")
        .groupBy(
            ((F.dayofweek(day) + 5) % 7 + 1).cast("int").alias("weekday"),
            utc_hour("CRASH_TS").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("_a").alias("alcohol_crashes"))
    )
    grid = (
        cells.sparkSession.range(7 * 24)
        .select((F.col("id") / 24).cast("int").alias("_w"), (F.col("id") % 24).cast("int").alias("hour"))
        .select((F.col("_w") + 1).alias("weekday"), "hour")
    )
    return grid.join(cells, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("alcohol_crashes", F.lit(0)).cast("bigint").alias("alcohol_crashes"),
    )


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
a AS (SELECT DISTINCT CRASH_ID FROM persons WHERE lower(trim(PRSN_ALC_RSLT_ID)) = 'positive'),
c AS (SELECT CAST(isodow(timezone('UTC', CRASH_TS)) AS INTEGER) AS weekday,
        CAST(hour(timezone('UTC', CRASH_TS)) AS INTEGER) AS hour,
        COUNT(*) AS crashes, COUNT(a.CRASH_ID) AS alcohol_crashes
      FROM cur LEFT JOIN a USING (CRASH_ID) GROUP BY 1, 2),
g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
      FROM range(1, 8) t(w), range(0, 24) s(h))
SELECT g.weekday, g.hour, COALESCE(c.crashes, 0) AS crashes, COALESCE(c.alcohol_crashes, 0) AS alcohol_crashes
FROM g LEFT JOIN c USING (weekday, hour)
"""


def county_year_killed(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Killed persons per (county, UTC crash year), counties and years that
    have crashes only."""
    return (
        _placed(crashes, persons, ["CNTY_NAME", "CRASH_TS"])
        .groupBy("CNTY_NAME", F.year(as_utc_date("CRASH_TS")).cast("int").alias("year"))
        .agg(F.sum("killed").cast("bigint").alias("killed"))
    )


def year_over_year_county_fatalities(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Killed persons per county and year, every year of the span for every
    county with a crash, with the change from the previous year."""
    per = county_year_killed(crashes, persons)
    span = Window.partitionBy()
    counties = (
        per.groupBy("CNTY_NAME")
        .agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
        .select("CNTY_NAME", F.min("_lo").over(span).alias("_lo"), F.max("_hi").over(span).alias("_hi"))
    )
    grid = counties.select("CNTY_NAME", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    filled = grid.join(per, ["CNTY_NAME", "year"], "left").withColumn(
        "killed", F.coalesce("killed", F.lit(0)).cast("bigint")
    )
    prev = F.lag("killed").over(Window.partitionBy("CNTY_NAME").orderBy("year"))
    return filled.withColumn("prev_killed", prev).withColumn("change", F.col("killed") - F.col("prev_killed"))


YEAR_OVER_YEAR_COUNTY_FATALITIES_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}), k AS ({KILLED_PER_CRASH_SQL}),
per AS (SELECT CNTY_NAME, CAST(year(timezone('UTC', CRASH_TS)) AS INTEGER) AS year, COALESCE(SUM(k.killed), 0) AS killed
        FROM cur LEFT JOIN k USING (CRASH_ID) GROUP BY 1, 2),
yrs AS (SELECT CAST(unnest(generate_series(MIN(year), MAX(year))) AS INTEGER) AS year FROM per),
g AS (SELECT DISTINCT per.CNTY_NAME, yrs.year FROM per, yrs),
f AS (SELECT g.CNTY_NAME, g.year, COALESCE(per.killed, 0) AS killed FROM g LEFT JOIN per USING (CNTY_NAME, year))
SELECT CNTY_NAME, year, killed, LAG(killed) OVER (PARTITION BY CNTY_NAME ORDER BY year) AS prev_killed,
  killed - LAG(killed) OVER (PARTITION BY CNTY_NAME ORDER BY year) AS change FROM f
"""


def county_fatality_rank_by_year(crashes: DataFrame, persons: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` counties by killed persons in each year; ties share a rank
    and all stay at the cut."""
    per = county_year_killed(crashes, persons).where(F.col("killed") >= 1)
    ranked = competition_rank(per, ["year"], "killed", n)
    return ranked.select("year", "CNTY_NAME", "killed", F.col("rank").cast("int").alias("rank"))


COUNTY_FATALITY_RANK_BY_YEAR_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}), k AS ({KILLED_PER_CRASH_SQL}),
per AS (SELECT CAST(year(timezone('UTC', CRASH_TS)) AS INTEGER) AS year, CNTY_NAME, SUM(k.killed) AS killed
        FROM cur JOIN k USING (CRASH_ID) GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY year ORDER BY killed DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM r WHERE rank <= 10
"""


def crash_report_lags(crashes: DataFrame) -> DataFrame:
    """Per crash: county (current row) and hours from the crash to its first
    report (``lag_hours``, fractional)."""
    row = F.max_by(F.struct("CNTY_NAME", "CRASH_TS"), "VERSION_NBR")
    per = crashes.groupBy("CRASH_ID").agg(row.alias("_r"), F.min("REPORTED_TS").alias("_first"))
    lag = (F.unix_micros("_first") - F.unix_micros(F.col("_r.CRASH_TS"))) / F.lit(3_600_000_000.0)
    return per.select("CRASH_ID", "_r.CNTY_NAME", "_r.CRASH_TS", F.col("_first").alias("first_reported"), lag.alias("lag_hours"))


LAGS_SQL = f"""SELECT cur.CNTY_NAME, cur.CRASH_TS, f.first_ts,
  (epoch_us(f.first_ts) - epoch_us(cur.CRASH_TS)) / 3600000000.0 AS lag_hours
FROM ({CURRENT_CRASHES_SQL}) cur
JOIN (SELECT CRASH_ID, MIN(REPORTED_TS) AS first_ts FROM crashes GROUP BY 1) f USING (CRASH_ID)"""


def report_lag_by_county(crashes: DataFrame) -> DataFrame:
    """Exact median, 90th percentile (nearest rank) and maximum of the delay
    from crash to first report per county, with late crashes (over 720 h)."""
    q = exact_quantiles(
        crash_report_lags(crashes),
        ["CNTY_NAME"],
        "lag_hours",
        {"p50_hours": 0.5, "p90_hours": 0.9},
        "crashes",
        extra={
            "max_hours": lambda v, c: F.max(v),
            "late_crashes": lambda v, c: F.coalesce(F.sum(F.when(v > LATE_HOURS, c)), F.lit(0)).cast("bigint"),
        },
        spread=True,
    )
    return q.select("CNTY_NAME", "crashes", "p50_hours", "p90_hours", "max_hours", "late_crashes")


REPORT_LAG_BY_COUNTY_SQL = f"""
WITH l AS ({LAGS_SQL}),
r AS (SELECT CNTY_NAME, lag_hours, row_number() OVER (PARTITION BY CNTY_NAME ORDER BY lag_hours) AS pos,
        COUNT(*) OVER (PARTITION BY CNTY_NAME) AS n FROM l)
SELECT CNTY_NAME, MAX(n) AS crashes,
  MAX(lag_hours) FILTER (WHERE pos = (n + 1) // 2) AS p50_hours,
  MAX(lag_hours) FILTER (WHERE pos = (n * 9 + 9) // 10) AS p90_hours,
  MAX(lag_hours) AS max_hours, COUNT(*) FILTER (WHERE lag_hours > 720) AS late_crashes
FROM r GROUP BY 1
"""


def approx_report_lag_quantiles(crashes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of first-report delay per county from
    Spark's mergeable quantile sketch (rank error about 1/``accuracy``);
    the crash count is exact."""
    lags = crash_report_lags(crashes)
    q = lags.groupBy("CNTY_NAME").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.percentile_approx("lag_hours", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("CNTY_NAME", "crashes", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def monthly_county_report_lag_trend(crashes: DataFrame) -> DataFrame:
    """Exact median delay from crash to first report per county and month of the
    crash, and its change from the month before (below 0: faster), if that has
    crashes."""
    lags = crash_report_lags(crashes).withColumn("_month", month_number("CRASH_TS"))
    found = exact_quantiles(lags, ["CNTY_NAME", "_month"], "lag_hours", {"p50_hours": 0.5}, "crashes", spread=True)
    # One row for each month of a county.
    before = Window.partitionBy("CNTY_NAME").orderBy("_month").rangeBetween(-1, -1)
    return found.select(
        "CNTY_NAME", month_start(F.col("_month")).alias("month"), "crashes", "p50_hours",
        (F.col("p50_hours") - F.first("p50_hours").over(before)).alias("change_hours"),
    )


MONTHLY_COUNTY_REPORT_LAG_TREND_SQL = f"""
WITH l AS (SELECT CNTY_NAME, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month, lag_hours FROM ({LAGS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY CNTY_NAME, month ORDER BY lag_hours) AS pos, COUNT(*) OVER (PARTITION BY CNTY_NAME, month) AS n FROM l),
m AS (SELECT CNTY_NAME, month, MAX(n) AS crashes, MAX(lag_hours) FILTER (WHERE pos = (n + 1) // 2) AS p50_hours FROM r GROUP BY 1, 2)
SELECT a.CNTY_NAME, a.month, a.crashes, a.p50_hours, a.p50_hours - b.p50_hours AS change_hours
FROM m a LEFT JOIN m b ON a.CNTY_NAME = b.CNTY_NAME AND b.month = a.month - INTERVAL 1 MONTH
"""


def unreported_crash_estimate(crashes: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """How many crashes of each month before the given one are still to be reported.

    Past months tell by how much the number of reported crashes grows from one
    month of age to the next. Each month is carried on from its own age by these
    factors. ``received_later`` counts what did arrive afterwards, as a check.
    """
    spark, last = crashes.sparkSession, year * 12 + month - 2
    grown = crash_report_lags(crashes).select(month_number("CRASH_TS").alias("month"), month_number("first_reported").alias("received"))
    # A row for each month and age: as small as the time covered is long.
    counted = grown.where(F.col("month") <= last).groupBy("month", F.greatest(F.col("received") - F.col("month"), F.lit(0)).alias("age")).count().collect()
    known: dict[int, dict[int, int]] = {}
    for of_month, age, n in counted:
        known.setdefault(of_month, {})[age] = n

    def by_age(of_month: int, age: int) -> int:
        return sum(n for a, n in known[of_month].items() if a <= age)

    oldest = max((last - m for m in known), default=0)
    factors = []
    for age in range(oldest):
        old_enough = [m for m in known if last - m > age]
        before = sum(by_age(m, age) for m in old_enough)
        factors.append(sum(by_age(m, age + 1) for m in old_enough) / before if before else 1.0)
    rows = []
    for of_month in sorted(known):
        reported = by_age(of_month, last - of_month)
        if reported:
            rows.append((of_month, reported, math.prod(factors[last - of_month :], start=float(reported)), sum(known[of_month].values()) - reported))
    found = spark.createDataFrame(rows, "month int, reported long, expected_total double, received_later long")
    return found.withColumn("month", month_start(F.col("month")))


UNREPORTED_CRASH_ESTIMATE_SQL = f"""
WITH l AS (SELECT date_diff('month', DATE '0001-01-01', CAST(timezone('UTC', CRASH_TS) AS DATE)) AS m,
    date_diff('month', DATE '0001-01-01', CAST(timezone('UTC', first_ts) AS DATE)) AS r FROM ({LAGS_SQL})),
e AS (SELECT date_diff('month', DATE '0001-01-01', DATE '2023-12-01') AS last),
g AS (SELECT m, greatest(r - m, 0) AS age, last - m AS known FROM l, e WHERE m <= last),
ages AS (SELECT unnest(range((SELECT MAX(known) + 1 FROM g))) AS a),
f AS (SELECT a, COALESCE(COUNT(*) FILTER (age <= a + 1) / NULLIF(COUNT(*) FILTER (age <= a), 0), 1) AS factor FROM ages LEFT JOIN g ON known > a GROUP BY a),
c AS (SELECT m, known, COUNT(*) FILTER (age <= known) AS reported, COUNT(*) FILTER (age > known) AS received_later FROM g GROUP BY 1, 2)
SELECT CAST(DATE '0001-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS month, reported,
  reported * (SELECT product(factor) FROM f WHERE a >= known) AS expected_total, received_later
FROM c WHERE reported > 0
"""
