"""Person records for publication: one pass over persons, and odd rows."""

from __future__ import annotations

import os
from collections import Counter

from crashkit.plans import release
from crashkit.sources.schema import table_schema
from crashkit.sources.tables import CrashTables
from table_checks import new_scratch

CRASHES = "CRASH_ID long, VERSION_NBR int, CNTY_NAME string"
PERSONS = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_AGE int, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, PRSN_INJRY_SEV_ID string"


def test_rounds_read_persons_and_crashes_once(spark, small):
    tables = CrashTables(spark, small)
    plan = release.released_profiles(tables.persons, tables.crashes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_repeats_missing_keys_and_bundles(spark, monkeypatch):
    """Made-up rows: two rounds release someone, and one profile fills several bundles."""
    monkeypatch.setattr(release, "BUNDLE", 3)
    monkeypatch.setattr(release, "PERSONS_PER_TASK", 4)
    crashes = spark.createDataFrame([(1, 1, "Old"), (1, 2, "Travis"), (2, 1, None)], CRASHES)
    rows = [(1, 1, i, 30 + i, "MALE", "WHITE", "KILLED" if i == 0 else None) for i in range(8)]
    rows += [(1, None, None, 35, "MALE", "WHITE", "KILLED")] * 2  # one person, whose numbers are missing
    rows += [(2, 1, 1, None, None, None, None), (3, 1, 1, 200, None, None, None)]  # no county, no usable age
    rows += [(1, 2, 1, 20, "FEMALE", "ASIAN", "KILLED"), (1, 2, 2, 20, "FEMALE", "BLACK", "KILLED")]
    rows += [(1, 3, 1, 50, "X", "WHITE", None)]
    persons = spark.createDataFrame(rows * 2, PERSONS)
    out = new_scratch()
    found = Counter(map(tuple, release.person_public_release(persons, crashes, f"{out}/release", least=2).collect()))
    assert found == {
        ("Travis", 30, "MALE", "WHITE", None): 7, ("Travis", 30, "MALE", "WHITE", "KILLED"): 2,
        (None, None, None, None, None): 2, ("Travis", 20, "FEMALE", None, "KILLED"): 2,
    }
    assert len([f for f in os.listdir(f"{out}/release") if f.startswith("part-")]) > 1


def test_no_persons_give_an_empty_release(spark):
    persons, crashes = (spark.createDataFrame([], table_schema(t)) for t in ("persons", "crashes"))
    found = release.person_public_release(persons, crashes, f"{new_scratch()}/release")
    assert found.columns == [*release.PROFILE, "PRSN_INJRY_SEV_ID"] and found.count() == 0
