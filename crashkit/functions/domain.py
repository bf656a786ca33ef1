"""Column expressions for coded crash attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashkit.functions.text import equals_folded

KILLED = "KILLED"
# Injury severities that count as an injury (killed excluded).
INJURY_SEVERITIES = ["POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY"]
# Severities treated as severe: death or incapacitating injury.
SEVERE_SEVERITIES = ["KILLED", "INCAPACITATING INJURY"]
# Person types that drive a unit.
DRIVER_TYPES = ["DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE"]
# Licence types that mean the driver held no driving licence.
UNLICENSED_TYPES = ["UNLICENSED", "ID CARD"]
# Body styles of heavy trucks and buses.
HEAVY_BODY_STYLES = ["TRUCK TRACTOR", "MEDIUM TRUCK", "SCHOOL BUS", "TRANSIT BUS"]
# Body styles of two-wheeled motor vehicles.
MOTORCYCLE_BODY_STYLES = ["MOTORCYCLE", "MOPED"]
# Damage ratings of level 5 to 7.
SEVERE_DAMAGE_LEVELS = ["DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST"]

# Age bands: (label, lowest age, highest age), inclusive.
AGE_BANDS = [("<21", 0, 20), ("21-34", 21, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65+", 65, 120)]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_band(age: Column | str) -> Column:
    """Age band label; ``unknown`` for NULL or ages outside 0 to 120."""
    a = _c(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def is_driver(person_type: Column | str = "PRSN_TYPE_ID") -> Column:
    return _c(person_type).isin(*DRIVER_TYPES)


def is_killed(severity: Column | str = "PRSN_INJRY_SEV_ID") -> Column:
    return _c(severity) == KILLED


def is_alcohol_positive(result: Column | str = "PRSN_ALC_RSLT_ID") -> Column:
    """Alcohol test reads positive, whatever its case and outer spaces."""
    return equals_folded(_c(result), "positive")


def valid_vin(vin: Column | str = "VIN") -> Column:
    """A usable vehicle id: 17 characters and not ``UNKNOWN`` (NULL is not)."""
    v = _c(vin)
    return v.isNotNull() & (F.length(v) == 17) & (v != "UNKNOWN")


def clean_make(make: Column | str = "VEH_MAKE_ID") -> Column:
    """Make trimmed and upper-cased, so case and outer spaces never split one."""
    return F.upper(F.trim(_c(make)))


def as_utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, computed from epoch seconds so it
    never depends on the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def month_number(ts: Column | str) -> Column:
    """UTC calendar months since January of the year 0."""
    day = as_utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    """The first day of a month given by ``month_number``."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0 to 23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(_c(ts)) / 3600), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp (an instant, zone-free)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def null_safe_count(flag: Column) -> Column:
    """Count of rows where ``flag`` is true."""
    return F.count(F.when(flag, F.lit(1)))
