"""Curated tables and quality checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashkit.plans import current as cu
from crashkit.plans import jobs
from crashkit.plans import quality as qa
from crashkit.plans.profiles import CURRENT_CRASHES_SQL
from table_checks import assert_same_rows, new_scratch, rows_of_spark, rows_of_sql

CASES = [
    (jobs.exact_repeat_removal, qa.EXACT_REPEAT_REMOVAL_SQL),
    (jobs.orphan_row_check, qa.ORPHAN_ROW_CHECK_SQL),
    (jobs.domain_rule_quarantine, qa.DOMAIN_RULE_QUARANTINE_SQL),
    (jobs.crash_summary_table, qa.CRASH_SUMMARY_TABLE_SQL),
    (jobs.crash_correction_audit, qa.CRASH_CORRECTION_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, odd, job, sql):
    got = rows_of_spark(job(spark, odd))
    want = rows_of_sql(odd, sql)
    assert_same_rows(got, want)


def test_quarantine_holds_every_row_once(spark, odd):
    out = new_scratch()
    jobs.domain_rule_quarantine(spark, odd, out)
    for table in ("crashes", "units", "persons"):
        clean = spark.read.parquet(f"{out}/clean/{table}")
        bad = spark.read.parquet(f"{out}/quarantine/{table}")
        src = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        both = clean.unionByName(bad.drop("broken_rules"))
        assert both.exceptAll(src).count() == 0 and src.exceptAll(both).count() == 0


def test_exact_repeat_removal_writes_distinct_tables(spark, odd):
    out = new_scratch()
    jobs.exact_repeat_removal(spark, odd, out)
    for table in qa.CRASH_TABLES:
        kept = spark.read.parquet(f"{out}/{table}")
        assert kept.count() == kept.distinct().count()
        src = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        assert kept.exceptAll(src.distinct()).count() == 0


def test_current_upsert_daily_equals_single_pass_and_resumes(spark, small):
    crashes = spark.read.parquet(os.path.join(small, "crashes.parquet"))
    want = rows_of_sql(small, CURRENT_CRASHES_SQL)
    table = os.path.join(new_scratch(), "current")
    # A first run that stops after the batches up to an early date.
    early = crashes.where("REPORTED_TS < timestamp'2021-04-01 00:00:00'")
    cu.crash_current_upsert(early, table)
    stopped_at = cu.CurrentCrashTable(spark, table).applied_through()
    assert stopped_at is not None and stopped_at < "2021-04-01"
    # The rerun over all arrivals resumes after that date.
    got = cu.crash_current_upsert(crashes, table)
    assert_same_rows(rows_of_spark(got), want)
    # Re-applying an early batch changes nothing.
    t = cu.CurrentCrashTable(spark, table)
    again = t.merge(early, t.applied_through())
    assert_same_rows(rows_of_spark(again), want)


def test_current_table_keeps_few_parts_and_one_record_a_day(spark, tmp_path):
    """Made-up reports: five crashes a day, and a correction of the first one."""
    start = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(5 * d + i, 1, start + dt.timedelta(days=d)) for d in range(9) for i in range(5)]
    rows += [(0, d + 2, start + dt.timedelta(days=d)) for d in range(9)]
    reports = spark.createDataFrame(rows, "CRASH_ID long, VERSION_NBR int, REPORTED_TS timestamp")
    table = str(tmp_path / "current")
    for days in (1, 2, 3, 9):
        merged = cu.crash_current_upsert(reports.where(F.col("REPORTED_TS") < F.lit(start + dt.timedelta(days=days))), table)
        want = {c: 1 for c in range(5 * days)} | {0: days + 1}
        assert {r["CRASH_ID"]: r["VERSION_NBR"] for r in merged.collect()} == want
        # A new reader finds the same table.
        again = cu.CurrentCrashTable(spark, table)
        assert again.read().count() == 5 * days and again.applied_through() == f"2022-05-{days:02d}"
        assert len(again.parts()) <= 3
    records = spark.read.json(f"{table}/_progress/*.json").where("seq = first_seq").select("through").distinct()
    assert records.count() == 9


def test_current_table_rewrites_few_rows(spark, tmp_path):
    """Sixteen made-up deliveries of ten crashes: each row is written on arrival, once
    with its three neighbours, and at most once more with the whole table."""
    at = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    table = cu.CurrentCrashTable(spark, str(tmp_path / "current"))
    for batch in range(16):
        rows = [(10 * batch + i, 1, at) for i in range(10)]
        merged = table.merge(spark.createDataFrame(rows, "CRASH_ID long, VERSION_NBR int, REPORTED_TS timestamp"), str(batch))
        assert len(table.parts()) <= 6
    assert merged.count() == 160
    written = spark.read.json(f"{table.path}/_progress/*.json").agg(F.sum("rows")).first()[0]
    assert written <= 3 * 160


def test_orphans_are_found_by_keys_alone(spark):
    child = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (None, 1, "c"), (2, None, "d"), (3, 1, "e")], "CRASH_ID long, UNIT_NBR int, NOTE string"
    )
    parent = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (3, 1)], "CRASH_ID long, UNIT_NBR int")
    keys = ["CRASH_ID", "UNIT_NBR"]
    missing = qa.missing_keys(child, parent, keys)
    assert missing.columns == keys
    assert sorted(r["NOTE"] for r in qa.orphan_rows(child, missing, keys).collect()) == ["b", "b", "c", "d"]
