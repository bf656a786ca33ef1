"""Circumstances that often occur together in crashes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashkit.functions.domain import is_killed
from crashkit.operators.versions import current_crashes
from crashkit.session import ensure_checkpoint_dir

RESULT = "traits string, crashes long, fatal_crashes long, fatal_rate double, lift double"


def crash_traits(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """``CRASH_ID, trait`` once for each: weather and light of the current report
    and the contributing factors of all units. NULL, ``NA`` and ``UNKNOWN`` give
    none, nor do units without a crash report."""

    def traits(*named: tuple[str, str]) -> Column:
        return F.explode(F.array(*[F.concat(F.lit(f"{kind}: "), F.when(~F.col(c).isin("NA", "UNKNOWN"), F.col(c))) for kind, c in named]))

    current = current_crashes(crashes, ["WTHR_COND_ID", "LIGHT_COND_ID"])
    conditions = current.select("CRASH_ID", traits(("weather", "WTHR_COND_ID"), ("light", "LIGHT_COND_ID")).alias("trait"))
    factors = units.select("CRASH_ID", traits(("factor", "CONTRIB_FACTR_1_ID"), ("factor", "CONTRIB_FACTR_2_ID")).alias("trait"))
    reported = factors.where("trait IS NOT NULL").distinct().join(current.select("CRASH_ID"), "CRASH_ID", "left_semi")
    return conditions.where("trait IS NOT NULL").unionByName(reported)


def fatal_factor_combinations(crashes: DataFrame, units: DataFrame, persons: DataFrame, share: int = 100) -> DataFrame:
    """Sets of two or more traits that at least one in ``share`` crashes have in
    full, with how many of these crashes were fatal and how that compares with
    all crashes.

    Traits that are rare by themselves cannot be in such a set and are dropped
    first. What remains of a crash is bounded by the number of common traits,
    however many units a pile-up has. Sets are mined by frequent-pattern growth;
    deaths are then counted on the different trait lists, each with its number of
    crashes, and a set meets only the lists that hold its first trait.
    """
    spark = crashes.sparkSession
    fatal = persons.where(is_killed()).select("CRASH_ID").distinct()
    ids = crashes.select("CRASH_ID").distinct()
    n, n_fatal = ids.count(), ids.join(fatal, "CRASH_ID", "left_semi").count()
    least = -(-n // share)
    traits = crash_traits(crashes, units)
    common = traits.groupBy("trait").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("trait")
    lists = traits.join(common, "trait").groupBy("CRASH_ID").agg(F.array_sort(F.collect_set("trait")).alias("items")).where("size(items) > 1")
    ensure_checkpoint_dir(spark)
    lists = lists.join(fatal.withColumn("fatal", F.lit(True)), "CRASH_ID", "left").select("items", "fatal").checkpoint()
    rows = lists.count()
    if rows < max(least, 1):
        return spark.createDataFrame([], RESULT)
    # Half a crash below the least number keeps the share clear of rounding.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / rows).fit(lists).freqItemsets
    found = sets.where("size(items) > 1").select(F.array_sort("items").alias("traits"), F.col("freq").alias("crashes"))
    deadly = lists.where("fatal").groupBy("items").agg(F.count("*").alias("deaths"))
    held = deadly.select("items", "deaths", F.explode("items").alias("item"))
    in_full = (F.col("traits")[0] == F.col("item")) & (F.size(F.array_except("traits", "items")) == 0)
    counted = found.join(held, in_full, "left").groupBy("traits", "crashes").agg(F.coalesce(F.sum("deaths"), F.lit(0)).alias("fatal_crashes"))
    rate = F.col("fatal_crashes") / F.col("crashes")
    return counted.select(
        F.concat_ws(" + ", "traits").alias("traits"), "crashes", "fatal_crashes", rate.alias("fatal_rate"),
        (rate / F.lit(n_fatal / n if n_fatal else None).cast("double")).alias("lift"),
    )
