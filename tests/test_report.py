"""The report run: files, headers, order, failure handling, reruns."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from crashkit.plans import jobs, questions
from crashkit.plans import report as rp
from crashkit.sources.extracts import MissingColumnError, load_extract, read_csv_report, write_csv_report
from crashkit.sources.schema import REPORT_INPUTS
from table_checks import assert_same_rows, new_scratch, rows_of_spark, rows_of_sql

HEADERS = {
    "number_of_accidents_male": "description,count",
    "two_wheelers_booked_crashes": "description,count",
    "state_with_highest_crashes_by_female": "DRVR_LIC_STATE_ID,no_of_accidents",
    "veh_make_ids_5th_to_15th": "VEH_MAKE_ID,number_of_injuries_and_death",
    "top_ethnic_user_group_of_unique_body_style": "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID",
    "highest_no_of_crashes_with_alcohols": "DRVR_ZIP,no_of_accidents",
    "distinct_veh_no_prop_damage": "distinct_crash_id_with_noDamage",
    "top_5_vehicle_drivers_with_speed": "VEH_MAKE_ID",
}


def _data_files(folder):
    return [f for f in glob.glob(os.path.join(folder, "*")) if os.path.basename(f).startswith("part-")]


def test_report_run_writes_eight_one_file_reports(spark, odd):
    root = new_scratch()
    got = jobs.crash_report_run(spark, odd, root)
    assert_same_rows(rows_of_spark(got), rows_of_sql(odd, rp.CRASH_REPORT_RUN_SQL))
    for folder, header in HEADERS.items():
        files = _data_files(os.path.join(root, folder))
        assert len(files) == 1, folder
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert lines[0] == header
    zips = open(_data_files(os.path.join(root, "highest_no_of_crashes_with_alcohols"))[0]).read().splitlines()[1:]
    counts = [int(x.rsplit(",", 1)[1]) for x in zips]
    assert counts == sorted(counts, reverse=True)
    first = {f: open(_data_files(os.path.join(root, f))[0]).read() for f in HEADERS}
    jobs.crash_report_run(spark, odd, root)
    second = {f: open(_data_files(os.path.join(root, f))[0]).read() for f in HEADERS}
    assert first == second


def test_failing_report_does_not_stop_the_others(spark, odd, tmp_path):
    # One output path cannot be written: a file stands where its parent
    # folder should be.
    root = new_scratch()
    outputs = rp.report_paths(root)
    blocker = os.path.join(root, "blocked")
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    outputs["number_of_accidents_male"] = os.path.join(blocker, "inside")
    with pytest.raises(rp.ReportRunError) as err:
        rp.crash_report_run(spark, rp.extract_paths(odd), outputs)
    assert list(err.value.failures) == ["number_of_accidents_male"]
    for folder in HEADERS:
        if folder != "number_of_accidents_male":
            assert len(_data_files(outputs[folder])) == 1


def test_loader_fails_clearly_without_key(spark, tmp_path):
    path = tmp_path / "units.csv"
    path.write_text('"UNIT_NBR","VIN"\n"1","X"\n')
    with pytest.raises(MissingColumnError, match="CRASH_ID"):
        load_extract(spark, "units", str(path))


def test_loader_reads_by_name_and_keeps_text(spark, tmp_path):
    path = tmp_path / "persons.csv"
    # Made-up rows: shuffled columns, an unknown column, sentinels and a NULL.
    path.write_text(
        '"DRVR_ZIP","EXTRA","PRSN_NBR","CRASH_ID","UNIT_NBR","PRSN_ALC_RSLT_ID","PRSN_AGE"\n'
        '"00501","z","1","10","2","positive ","34"\n'
        ',"z","2","10","2","NA",\n'
    )
    df = load_extract(spark, "persons", str(path))
    rows = {r["PRSN_NBR"]: r for r in df.collect()}
    assert rows[1]["DRVR_ZIP"] == "00501" and rows[1]["PRSN_ALC_RSLT_ID"] == "positive "
    assert rows[1]["CRASH_ID"] == 10 and rows[1]["PRSN_AGE"] == 34
    assert rows[2]["DRVR_ZIP"] is None and rows[2]["PRSN_ALC_RSLT_ID"] == "NA" and rows[2]["PRSN_AGE"] is None
    assert dict(df.dtypes)["CRASH_ID"] == "bigint" and dict(df.dtypes)["UNIT_NBR"] == "int"
    assert "EXTRA" not in df.columns


def test_report_lines_from_csv_files_of_any_column_order(spark, odd, tmp_path):
    inputs = {}
    for table in REPORT_INPUTS:
        rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        for part, columns in enumerate([rows.columns, sorted(rows.columns)]):
            half = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).select(columns)
            half.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
                f"{tmp_path}/{table}/{part}"
            )
        inputs[table] = f"{tmp_path}/{table}/*"
    outputs = rp.report_paths(f"{tmp_path}/reports")
    rp.crash_report_run(spark, inputs, outputs)
    found = rp.report_lines(spark, outputs)
    assert found.where("line = 0").count() == 8
    assert_same_rows(rows_of_spark(found), rows_of_sql(odd, rp.REPORT_LINES_SQL))


def test_equal_zips_go_by_the_value_before_unknown(spark, tmp_path):
    """Made-up rows: five ZIPs and a missing one, all with one pair."""
    zips = ["11111", None, "ZZ", "UNKNOWN", "22222", ' "x", '][::-1]
    persons = spark.createDataFrame([(i, z, "NOT APPLICABLE", "Positive") for i, z in enumerate(zips)], "CRASH_ID long, DRVR_ZIP string, PRSN_HELMET_ID string, PRSN_ALC_RSLT_ID string")
    units = spark.createDataFrame([(i, "PASSENGER CAR") for i in range(6)], "CRASH_ID long, VEH_BODY_STYL_ID string")
    write_csv_report(questions.top_alcohol_zips(units, persons, k=6), str(tmp_path / "zips"))
    lines = {r["line"]: r["fields"] for r in read_csv_report(spark, str(tmp_path / "zips")).collect()}
    assert [lines[i] for i in range(7)] == [["DRVR_ZIP", "no_of_accidents"], [' "x", ', "1"], ["11111", "1"], ["22222", "1"], ["UNKNOWN", "1"], ["ZZ", "1"], ["UNKNOWN", "1"]]


def test_speeding_report_computes_its_small_tables_once(spark, small, monkeypatch):
    leaves = {}

    def write(df, path):
        leaves[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        write_csv_report(df, path)

    monkeypatch.setattr(rp, "write_csv_report", write)
    stored = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.crash_report_run(spark, small, new_scratch())
    # Persons, charges and units, and the stored offence states and colours.
    assert leaves["top_5_vehicle_drivers_with_speed"] == 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == stored
