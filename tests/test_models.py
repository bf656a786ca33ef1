"""Risk models: held-out ranking quality and a saved, reusable model."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crashkit.plans import jobs
from crashkit.plans import models as ml
from table_checks import new_scratch


def auc(scores_and_labels: list[tuple[float, float]]) -> float:
    pos = sorted(s for s, y in scores_and_labels if y == 1)
    neg = sorted(s for s, y in scores_and_labels if y == 0)
    import bisect

    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_injury_model_ranks_held_out_persons(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    path = os.path.join(new_scratch(), "model")
    scores = jobs.injury_severity_model(spark, folder, path)
    persons = spark.read.parquet(os.path.join(folder, "persons.parquet"))
    sev = F.col("PRSN_INJRY_SEV_ID")
    labels = (
        persons.where(ml.is_test())
        .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", F.when(sev.isin("KILLED", "INCAPACITATING INJURY"), 1.0)
                .when(sev.isNotNull() & (sev != "UNKNOWN"), 0.0).alias("y"))
        .distinct()
    )
    rows = scores.join(labels, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]).where("y IS NOT NULL").select("score", "y").collect()
    n_test = persons.where(ml.is_test()).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()
    assert scores.count() == n_test
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert auc([(r["score"], r["y"]) for r in rows]) >= 0.64
    assert isinstance(PipelineModel.load(path), PipelineModel)


def test_fatal_crash_model_ranks_held_out_crashes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = jobs.fatal_crash_model(spark, folder, os.path.join(new_scratch(), "model"))
    features = ml.crash_features(
        *[spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("crashes", "units", "persons", "charges")]
    )
    rows = scores.join(features.select("CRASH_ID", "label"), "CRASH_ID").collect()
    assert len(rows) == features.where(ml.is_test()).count()
    assert auc([(r["score"], r["label"]) for r in rows]) >= 0.62
