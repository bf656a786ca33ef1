"""Column names and types of the eight crash extracts.

Keys are integers (``CRASH_ID`` bigint, ``UNIT_NBR`` and ``PRSN_NBR`` int);
codes, labels and ZIP codes are text so that sentinel words (``NA``,
``UNKNOWN``), leading zeros and NULL stay apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
)

TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "crashes": [
        ("CRASH_ID", _L),
        ("VERSION_NBR", _I),
        ("CRASH_TS", _TS),
        ("REPORTED_TS", _TS),
        ("CNTY_NAME", _S),
        ("CITY_NAME", _S),
        ("RPT_SPEED_LIMIT", _I),
        ("WTHR_COND_ID", _S),
        ("LIGHT_COND_ID", _S),
        ("LATITUDE", _D),
        ("LONGITUDE", _D),
        ("NARRATIVE", _S),
    ],
    "units": [
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("UNIT_DESC_ID", _S),
        ("VIN", _S),
        ("VEH_MOD_YEAR", _I),
        ("VEH_MAKE_ID", _S),
        ("VEH_MOD_ID", _S),
        ("VEH_BODY_STYL_ID", _S),
        ("VEH_COLOR_ID", _S),
        ("VEH_LIC_STATE_ID", _S),
        ("FIN_RESP_TYPE_ID", _S),
        ("VEH_DMAG_SCL_1_ID", _S),
        ("VEH_DMAG_SCL_2_ID", _S),
        ("CONTRIB_FACTR_1_ID", _S),
        ("CONTRIB_FACTR_2_ID", _S),
    ],
    "persons": [
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("PRSN_NBR", _I),
        ("PRSN_TYPE_ID", _S),
        ("PRSN_AGE", _I),
        ("PRSN_GNDR_ID", _S),
        ("PRSN_ETHNICITY_ID", _S),
        ("PRSN_INJRY_SEV_ID", _S),
        ("PRSN_HELMET_ID", _S),
        ("PRSN_ALC_RSLT_ID", _S),
        ("DRVR_LIC_TYPE_ID", _S),
        ("DRVR_LIC_STATE_ID", _S),
        ("DRVR_ZIP", _S),
    ],
    "charges": [
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("PRSN_NBR", _I),
        ("CHARGE", _S),
        ("CITATION_NBR", _S),
    ],
    "damages": [("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)],
    "endorsements": [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S)],
    "restrictions": [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S)],
    "drivers": [("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("DRVR_ID", _L)],
}

# Key columns of each table; a load fails when one is missing.
TABLE_KEYS: dict[str, list[str]] = {
    "crashes": ["CRASH_ID", "VERSION_NBR"],
    "units": ["CRASH_ID", "UNIT_NBR"],
    "persons": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
    "charges": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
    "damages": ["CRASH_ID"],
    "endorsements": ["CRASH_ID", "UNIT_NBR"],
    "restrictions": ["CRASH_ID", "UNIT_NBR"],
    "drivers": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_ID"],
}

# The six extracts the report run reads (crash headers are not among them).
REPORT_INPUTS = ["charges", "persons", "damages", "endorsements", "restrictions", "units"]

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def table_schema(name: str) -> T.StructType:
    """The typed schema of one extract."""
    return T.StructType([T.StructField(c, t, True) for c, t in TABLE_COLUMNS[name]])
