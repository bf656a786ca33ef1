"""Risk models: which persons end up killed or incapacitated, which crashes
are fatal.

Both are Spark ML pipelines (index and one-hot encode the coded attributes,
assemble with numeric counts, logistic regression), trained on the cluster
and saved so later runs can score new records without refitting. Features
come from the person, the unit, the crash's current report and charges, and
never from any injury severity. The hold-out rule is part of the analysis:
records whose CRASH_ID is divisible by 5 are scored, the others train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.functions.domain import (
    SEVERE_SEVERITIES,
    age_band,
    as_utc_date,
    is_alcohol_positive,
    is_killed,
    utc_hour,
)
from crashkit.operators.versions import current_crashes
from crashkit.plans.profiles import PERSON, UNIT
from crashkit.session import ensure_checkpoint_dir

HOLD_OUT = 5


def is_test(crash_id: str = "CRASH_ID"):
    return F.col(crash_id) % HOLD_OUT == 0


def _text(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("(missing)"))


def _pipeline(categorical: list[str], numeric: list[str], reg: float = 0.01) -> Pipeline:
    idx = [f"{c}__i" for c in categorical]
    vec = [f"{c}__v" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )


def _fit_and_score(
    rows: DataFrame, key: list[str], categorical: list[str], numeric: list[str], model_path: str | None
) -> DataFrame:
    # Fitting goes through the rows many times; they are worked out once.
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    train = rows.where(~is_test() & F.col("label").isNotNull())
    model = _pipeline(categorical, numeric).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_with(model, rows.where(is_test()), key)


def score_with(model: PipelineModel, rows: DataFrame, key: list[str]) -> DataFrame:
    """Probability of the positive class for each row of ``rows``."""
    scored = model.transform(rows)
    return scored.select(*key, vector_to_array("probability")[1].alias("score"))


# Persons -------------------------------------------------------------------

PERSON_CATEGORICAL = [
    "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_HELMET_ID", "alcohol", "DRVR_LIC_TYPE_ID", "age_band",
    "VEH_BODY_STYL_ID", "UNIT_DESC_ID", "CONTRIB_FACTR_1_ID", "speed", "LIGHT_COND_ID", "WTHR_COND_ID", "hour",
]
PERSON_NUMERIC = ["charges", "speed_charges", "units_in_crash", "persons_in_unit"]


def person_features(persons: DataFrame, units: DataFrame, crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per person: the label (1 killed or incapacitated, 0 other
    known severity, NULL when unknown) and the model's inputs. What is known of
    a crash first meets its units, and persons meet their unit: a pile-up with a
    large share of all persons is spread over its units."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    label = F.when(sev.isin(*SEVERE_SEVERITIES), 1.0).when(sev.isNotNull() & (sev != "UNKNOWN"), 0.0)
    people = persons.select(
        *PERSON, "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
        "PRSN_AGE", "PRSN_INJRY_SEV_ID",
    ).distinct()
    unit = units.select(*UNIT, "VEH_BODY_STYL_ID", "UNIT_DESC_ID", "CONTRIB_FACTR_1_ID").dropDuplicates(UNIT)
    per_unit = people.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("persons_in_unit"))
    per_crash_units = units.select(*UNIT).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units_in_crash"))
    cur = current_crashes(crashes, ["RPT_SPEED_LIMIT", "LIGHT_COND_ID", "WTHR_COND_ID", "CRASH_TS"])
    text = F.upper(F.col("CHARGE"))
    per_person_charges = charges.groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("charges"),
        F.count(F.when(text.contains("SPEED") | text.contains("VELOCIDAD"), 1)).alias("speed_charges"),
    )
    occupied = (
        per_unit.join(unit, UNIT, "left")
        .join(per_crash_units, "CRASH_ID", "left")
        .join(cur.drop("VERSION_NBR"), "CRASH_ID", "left")
    )
    rows = people.join(occupied, UNIT).join(per_person_charges, PERSON, "left")
    return rows.select(
        *PERSON,
        label.alias("label"),
        *[_text(c).alias(c) for c in ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_HELMET_ID", "DRVR_LIC_TYPE_ID"]],
        _text(F.when(is_alcohol_positive(), "positive").otherwise(F.lower(F.trim("PRSN_ALC_RSLT_ID")))).alias("alcohol"),
        age_band("PRSN_AGE").alias("age_band"),
        *[_text(c).alias(c) for c in ["VEH_BODY_STYL_ID", "UNIT_DESC_ID", "CONTRIB_FACTR_1_ID"]],
        _text("RPT_SPEED_LIMIT").alias("speed"),
        _text("LIGHT_COND_ID").alias("LIGHT_COND_ID"),
        _text("WTHR_COND_ID").alias("WTHR_COND_ID"),
        _text(utc_hour("CRASH_TS")).alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in PERSON_NUMERIC],
    )


def injury_severity_model(
    persons: DataFrame, units: DataFrame, crashes: DataFrame, charges: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Fit on persons outside the hold-out, save the model to
    ``model_path`` and return a severity score in [0, 1] per held-out
    person."""
    rows = person_features(persons, units, crashes, charges)
    return _fit_and_score(rows, PERSON, PERSON_CATEGORICAL, PERSON_NUMERIC, model_path)


# Crashes -------------------------------------------------------------------

CRASH_CATEGORICAL = ["speed", "LIGHT_COND_ID", "WTHR_COND_ID", "hour", "weekday"]
CRASH_NUMERIC = [
    "units", "persons", "motorcycles", "pedestrians", "cyclists", "heavy", "drivers_unlicensed",
    "alcohol_positive", "charges", "speed_charges", "helmet_not_worn", "old_persons", "young_drivers",
]


def crash_features(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per crash with a report: the label (1 when some person was
    killed) and the model's inputs (conditions and the make-up of units,
    persons and charges, each counted per crash first)."""
    cur = current_crashes(crashes, ["RPT_SPEED_LIMIT", "LIGHT_COND_ID", "WTHR_COND_ID", "CRASH_TS"])
    body, desc = F.col("VEH_BODY_STYL_ID"), F.col("UNIT_DESC_ID")
    u = units.select(*UNIT, "VEH_BODY_STYL_ID", "UNIT_DESC_ID").dropDuplicates(UNIT).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(body.isin("MOTORCYCLE", "MOPED"), 1)).alias("motorcycles"),
        F.count(F.when(desc == "PEDESTRIAN", 1)).alias("pedestrians"),
        F.count(F.when(desc == "PEDALCYCLIST", 1)).alias("cyclists"),
        F.count(F.when(body.isin("TRUCK TRACTOR", "MEDIUM TRUCK", "SCHOOL BUS", "TRANSIT BUS"), 1)).alias("heavy"),
    )
    people = persons.select(
        *PERSON, "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID", "PRSN_ALC_RSLT_ID", "PRSN_HELMET_ID", "PRSN_AGE"
    ).distinct()
    p = people.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("DRVR_LIC_TYPE_ID").isin("UNLICENSED", "ID CARD"), 1)).alias("drivers_unlicensed"),
        F.count(F.when(is_alcohol_positive(), 1)).alias("alcohol_positive"),
        F.count(F.when(F.col("PRSN_HELMET_ID") == "NOT WORN", 1)).alias("helmet_not_worn"),
        F.count(F.when(F.col("PRSN_AGE").between(65, 120), 1)).alias("old_persons"),
        F.count(F.when(F.col("PRSN_AGE").between(0, 20) & F.col("PRSN_TYPE_ID").startswith("DRIVER"), 1)).alias(
            "young_drivers"
        ),
    )
    text = F.upper(F.col("CHARGE"))
    c = charges.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count(F.when(text.contains("SPEED") | text.contains("VELOCIDAD"), 1)).alias("speed_charges"),
    )
    killed = persons.where(is_killed()).select("CRASH_ID").distinct().withColumn("_k", F.lit(1.0))
    rows = cur.join(u, "CRASH_ID", "left").join(p, "CRASH_ID", "left").join(c, "CRASH_ID", "left").join(
        killed, "CRASH_ID", "left"
    )
    return rows.select(
        "CRASH_ID",
        F.coalesce("_k", F.lit(0.0)).alias("label"),
        _text("RPT_SPEED_LIMIT").alias("speed"),
        _text("LIGHT_COND_ID").alias("LIGHT_COND_ID"),
        _text("WTHR_COND_ID").alias("WTHR_COND_ID"),
        _text(utc_hour("CRASH_TS")).alias("hour"),
        _text(F.dayofweek(as_utc_date("CRASH_TS"))).alias("weekday"),
        *[F.log1p(F.coalesce(F.col(n), F.lit(0)).cast("double")).alias(n) for n in CRASH_NUMERIC],
    )


def fatal_crash_model(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Fit on crashes outside the hold-out, save the model to ``model_path``
    and return a fatality score in [0, 1] per held-out crash."""
    rows = crash_features(crashes, units, persons, charges)
    return _fit_and_score(rows, ["CRASH_ID"], CRASH_CATEGORICAL, CRASH_NUMERIC, model_path)
