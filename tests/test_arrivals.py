"""Deliveries and merges that must not lose rows. All rows are made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from crashkit.functions.text import zip5
from crashkit.operators.components import shared_value_components
from crashkit.operators.quantiles import _spread_running_sums
from crashkit.plans.current import crash_current_upsert
from crashkit.sources.extracts import MissingColumnError, load_extract, write_csv_report


def _report(crash: int, hour: int):
    at = dt.datetime(2022, 5, 1, hour, tzinfo=dt.timezone.utc)
    return (crash, 1, at, at, "TRAVIS")


def test_second_part_of_a_merged_day_is_taken_in(spark, tmp_path):
    schema = "CRASH_ID long, VERSION_NBR int, CRASH_TS timestamp, REPORTED_TS timestamp, CNTY_NAME string"
    table = str(tmp_path / "current")
    crash_current_upsert(spark.createDataFrame([_report(1, 3)], schema), table)
    merged = crash_current_upsert(spark.createDataFrame([_report(2, 9)], schema), table)
    assert sorted(r["CRASH_ID"] for r in merged.collect()) == [1, 2]


def test_long_chain_is_one_component(spark):
    rows = [(i, f"v{i}") for i in range(40)] + [(i + 1, f"v{i}") for i in range(40)]
    found = shared_value_components(spark.createDataFrame(rows, "CRASH_ID long, VIN string"), "CRASH_ID", "VIN")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}


def test_files_with_other_column_order_and_quoted_empties(spark, tmp_path):
    folder = tmp_path / "damages"
    folder.mkdir()
    (folder / "a.csv").write_text('CRASH_ID,DAMAGED_PROPERTY\n1,""\n2,\n')
    (folder / "b.csv").write_text("DAMAGED_PROPERTY,CRASH_ID\nFENCE,8\n")
    loaded = load_extract(spark, "damages", str(folder))
    assert {tuple(r) for r in loaded.collect()} == {(1, ""), (2, None), (8, "FENCE")}


def test_missing_used_column_is_named(spark, tmp_path):
    (tmp_path / "c.csv").write_text("CRASH_ID\n1\n")
    with pytest.raises(MissingColumnError, match="DAMAGED_PROPERTY"):
        load_extract(spark, "damages", str(tmp_path / "c.csv"), required=["DAMAGED_PROPERTY"])


def test_report_keeps_null_rows_and_spaces(spark, tmp_path):
    out = tmp_path / "report"
    write_csv_report(spark.createDataFrame([("FORD ",), (None,)], "make string"), str(out))
    (part,) = out.glob("part-*")
    assert part.read_text() == 'make\nFORD \n""\n'


def test_zip_with_line_break_is_no_zip(spark):
    rows = spark.createDataFrame([("12345\n",), ("12345-6789",)], "z string")
    assert [r[0] for r in rows.select(zip5("z")).collect()] == [None, "12345"]


def test_null_group_keeps_its_running_sums(spark):
    hist = spark.createDataFrame([(None, 1, 2), (None, 3, 1), ("a", 1, 1)], "g string, v int, _c long")
    found = {(r["g"], r["v"]): (r["_cum"], r["_n"]) for r in _spread_running_sums(hist, ["g"], "v").collect()}
    assert found == {(None, 1): (2, 3), (None, 3): (3, 3), ("a", 1): (1, 1)}
