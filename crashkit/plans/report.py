"""The report run: load the six extracts, answer the eight questions and
write each answer as a one-file CSV report folder.

Each report replaces its folder whole (Spark's ``overwrite`` through the
commit protocol), so a rerun after a stop leaves neither stale nor partial
files, and the deterministic tie-breaks make reruns byte-identical in
content. A failing report does not stop the others; once all have been
tried the run raises :class:`ReportRunError` naming the failures.

The inputs are read once: the columns the questions use are persisted
(memory, spilling to disk) for the duration of the run and released after. So
are the small tables that a question reads more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashkit.plans import questions as q
from crashkit.sources.extracts import load_extract, read_csv_report, write_csv_report
from crashkit.sources.schema import REPORT_INPUTS

# Report folder name of each question, in the order the run writes them.
REPORTS: list[tuple[str, str]] = [
    ("male_fatalities", "number_of_accidents_male"),
    ("two_wheeler_count", "two_wheelers_booked_crashes"),
    ("top_female_state", "state_with_highest_crashes_by_female"),
    ("injury_makes_5_to_15", "veh_make_ids_5th_to_15th"),
    ("top_ethnicity_by_body_style", "top_ethnic_user_group_of_unique_body_style"),
    ("top_alcohol_zips", "highest_no_of_crashes_with_alcohols"),
    ("severe_insured_no_damage", "distinct_veh_no_prop_damage"),
    ("top_speeding_makes", "top_5_vehicle_drivers_with_speed"),
]
REPORT_FOLDERS = [folder for _, folder in REPORTS]

# Columns each input contributes to the eight questions.
USED_COLUMNS = {
    "persons": [
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID", "PRSN_HELMET_ID",
        "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_TYPE_ID", "DRVR_ZIP",
    ],
    "units": [
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
        "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
    ],
    "charges": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"],
    "damages": ["CRASH_ID"],
}


class ReportRunError(RuntimeError):
    """Some reports failed; the others were written."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        names = ", ".join(f"{k} ({type(v).__name__}: {v})" for k, v in failures.items())
        super().__init__(f"{len(failures)} report(s) failed: {names}")


def report_frames(
    tables: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] = lambda stage: stage
) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the eight answers keyed by report folder; each builder
    is called only when its report is written, so one failing question
    cannot stop the others from being planned. ``keep`` may store small
    tables that a question reads more than once."""
    p, u, c, d = tables["persons"], tables["units"], tables["charges"], tables["damages"]
    builders = {
        "male_fatalities": lambda: q.male_fatalities(p),
        "two_wheeler_count": lambda: q.two_wheeler_count(p, u),
        "top_female_state": lambda: q.top_female_state(p),
        "injury_makes_5_to_15": lambda: q.injury_makes_5_to_15(u, p),
        # One row for each body style, sorted in the one task that writes them.
        "top_ethnicity_by_body_style": lambda: q.top_ethnicity_by_body_style(u, p).coalesce(1).sortWithinPartitions(
            F.asc_nulls_last("VEH_BODY_STYL_ID")
        ),
        "top_alcohol_zips": lambda: q.top_alcohol_zips(u, p),
        "severe_insured_no_damage": lambda: q.severe_insured_no_damage(u, d),
        "top_speeding_makes": lambda: q.speeding_pipeline(u, p, c, keep)["top_speeding_makes"],
    }
    return {folder: builders[name] for name, folder in REPORTS}


def crash_report_run(
    spark: SparkSession,
    inputs: dict[str, str],
    outputs: dict[str, str],
) -> DataFrame:
    """Run the eight reports.

    ``inputs`` maps each of the six extract names (charges, persons, damages,
    endorsements, restrictions, units) to its location (header CSV or
    Parquet); ``outputs`` maps each report folder name to its path. Returns
    one row per report with the number of data rows written. Raises
    :class:`ReportRunError` after writing the others if any report failed.
    """
    missing = [t for t in REPORT_INPUTS if t not in inputs]
    if missing:
        raise ValueError(f"missing input path(s): {', '.join(missing)}")
    unknown = [f for f in REPORT_FOLDERS if f not in outputs]
    if unknown:
        raise ValueError(f"missing output path(s): {', '.join(unknown)}")
    loaded = {t: load_extract(spark, t, inputs[t], required=USED_COLUMNS.get(t, ())) for t in REPORT_INPUTS}
    used = {t: loaded[t].select(*cols).persist(StorageLevel.MEMORY_AND_DISK) for t, cols in USED_COLUMNS.items()}
    kept: list[DataFrame] = []

    def keep(stage: DataFrame) -> DataFrame:
        """Compute ``stage`` now, for this run only."""
        kept.append(stage.persist(StorageLevel.MEMORY_AND_DISK))
        stage.count()
        return stage

    rows: list[tuple[str, int]] = []
    failures: dict[str, BaseException] = {}
    try:
        for folder, build in report_frames(used, keep).items():
            try:
                write_csv_report(build(), outputs[folder])
                written = spark.read.option("header", "true").csv(outputs[folder]).count()
                rows.append((folder, written))
            except Exception as exc:  # keep going; the run fails at the end
                failures[folder] = exc
    finally:
        for df in [*kept, *used.values()]:
            df.unpersist()
    if failures:
        raise ReportRunError(failures)
    return spark.createDataFrame(rows, "report string, rows bigint")


CRASH_REPORT_RUN_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{folder}', (SELECT COUNT(*) FROM ({sql})))"
    for folder, sql in [
        ("number_of_accidents_male", q.MALE_FATALITIES_SQL),
        ("two_wheelers_booked_crashes", q.TWO_WHEELER_COUNT_SQL),
        ("state_with_highest_crashes_by_female", q.TOP_FEMALE_STATE_SQL),
        ("veh_make_ids_5th_to_15th", q.INJURY_MAKES_5_TO_15_SQL),
        ("top_ethnic_user_group_of_unique_body_style", q.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
        ("highest_no_of_crashes_with_alcohols", q.TOP_ALCOHOL_ZIPS_SQL),
        ("distinct_veh_no_prop_damage", q.SEVERE_INSURED_NO_DAMAGE_SQL),
        ("top_5_vehicle_drivers_with_speed", q.TOP_SPEEDING_MAKES_SQL),
    ]
) + ") AS t(report, rows)"


def report_lines(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """``report, line, fields``: every line of the written reports, the header
    being line 0."""
    return reduce(DataFrame.union, [read_csv_report(spark, outputs[f]).select(F.lit(f).alias("report"), "line", "fields") for f in REPORT_FOLDERS])


def _lines_sql(folder: str, columns: list[str], sql: str) -> str:
    header = ", ".join(f"'{c}'" for c in columns)
    fields = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in columns)
    return f"""SELECT '{folder}' AS report, 0 AS line, [{header}] AS fields
UNION ALL SELECT '{folder}', CAST(ROW_NUMBER() OVER () AS INTEGER), [{fields}] FROM ({sql})"""


REPORT_LINES_SQL = " UNION ALL ".join([
    _lines_sql("number_of_accidents_male", ["description", "count"], q.MALE_FATALITIES_SQL),
    _lines_sql("two_wheelers_booked_crashes", ["description", "count"], q.TWO_WHEELER_COUNT_SQL),
    _lines_sql("state_with_highest_crashes_by_female", ["DRVR_LIC_STATE_ID", "no_of_accidents"], q.TOP_FEMALE_STATE_SQL),
    _lines_sql("veh_make_ids_5th_to_15th", ["VEH_MAKE_ID", "number_of_injuries_and_death"], q.INJURY_MAKES_5_TO_15_SQL),
    _lines_sql(
        "top_ethnic_user_group_of_unique_body_style", ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
        f"{q.TOP_ETHNICITY_BY_BODY_STYLE_SQL} ORDER BY VEH_BODY_STYL_ID ASC NULLS LAST",
    ),
    _lines_sql("highest_no_of_crashes_with_alcohols", ["DRVR_ZIP", "no_of_accidents"], q.TOP_ALCOHOL_ZIPS_SQL),
    _lines_sql("distinct_veh_no_prop_damage", ["distinct_crash_id_with_noDamage"], q.SEVERE_INSURED_NO_DAMAGE_SQL),
    _lines_sql("top_5_vehicle_drivers_with_speed", ["VEH_MAKE_ID"], q.TOP_SPEEDING_MAKES_SQL),
])


def report_paths(root: str) -> dict[str, str]:
    """Output paths of the eight reports below one folder."""
    return {folder: f"{root.rstrip('/')}/{folder}" for folder in REPORT_FOLDERS}


def extract_paths(folder: str) -> dict[str, str]:
    """Input paths of the six extracts stored as ``<folder>/<table>.parquet``."""
    return {t: f"{folder.rstrip('/')}/{t}.parquet" for t in REPORT_INPUTS}
