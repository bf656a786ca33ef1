"""Monthly reports against the eight questions over what had been received."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from crashkit.plans import jobs, report
from crashkit.sources.tables import CrashTables


def test_months_equal_a_run_over_what_was_received(spark, odd, tmp_path):
    history = jobs.report_history(spark, odd, str(tmp_path / "out"))
    found: dict = {}
    for r in history.collect():
        found.setdefault((r["as_of"], r["report"]), {})[r["line"]] = r["fields"]
    tables = CrashTables(spark, odd)
    first = tables.crashes.groupBy("CRASH_ID").agg(F.min("REPORTED_TS").alias("_at"))
    dates = sorted({day for day, _ in found})
    assert len(dates) > 30
    for day in (dates[0], dates[9], dates[-1]):
        known = first.where(F.col("_at") < F.date_add(F.lit(day), 1).cast("timestamp")).select("CRASH_ID").persist()
        received = {t: tables.table(t).join(known, "CRASH_ID", "left_semi").persist() for t in ("persons", "units", "charges", "damages")}
        for name, build in report.report_frames(received).items():
            want = [["" if v is None else str(v) for v in row] for row in build().collect()]
            lines = found.get((day, name), {})
            assert [lines[i + 1] for i in range(len(lines))] == want, (day, name)
    (file,) = glob.glob(f"{tmp_path}/out/as_of={dates[-1]}/report=highest_no_of_crashes_with_alcohols/part-*")
    with open(file, encoding="utf-8") as lines:
        assert lines.readline() == "DRVR_ZIP,no_of_accidents\n" and len(lines.readlines()) == 5
