"""Shards of nearly equal size, by sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together. A
sample in which a record's chance follows its size gives quantile boundaries,
and these cut the order into many ranges. Exact sizes are then taken of every
range. A range that came out too full (one text may fill it many times over) is
subdivided by a hash of the record ids. Running sums over the ranges, and over
the records within each, say where in the whole order a record lies, and the
order is cut into shards of equal size. No step needs more than one range's
records in a task, and only columns of a few bytes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashkit.session import ensure_checkpoint_dir

# Records that a range holds on average, and the least number of ranges.
RANGE_ROWS = 50_000
LEAST_RANGES = 512
# Sampled records for each range.
SAMPLE_PER_RANGE = 32
# Boundaries are looked up by the first bits of the hash.
PREFIX_BITS = 12


def _share(value: Column) -> Column:
    """A hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(value, 11) / F.lit(float(1 << 53))


def _boundaries(rows: DataFrame, ranges: int, total: int) -> DataFrame:
    """At most ``ranges`` hashes that cut the order into ranges of about equal
    size, from a sample whose size depends on ``ranges`` alone."""
    step = total / (ranges * SAMPLE_PER_RANGE)
    drawn = rows.where(_share(F.xxhash64(F.lit("sample"), "id_hash")) * step < F.col("size"))
    # A record larger than the step is always drawn and stands for its own size.
    so_far = F.sum(F.greatest("size", F.lit(step))).over(Window.orderBy("text_hash", "id_hash"))
    whole = F.sum(F.greatest("size", F.lit(step))).over(Window.partitionBy())
    return (
        drawn.select("text_hash", F.floor(so_far / whole * ranges).alias("_quantile"))
        .groupBy("_quantile").agg(F.min("text_hash").alias("bound")).select("bound").distinct()
    )


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the number of UTF-8 bytes plus 8. Shards differ in size by about
    one record. ``slot`` numbers the records of a shard from 0 without gaps.
    Equal texts share a shard unless a boundary falls among them. A null text is
    an empty one of its own kind; repeated rows are records of their own. No rows
    give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.col(id_col)).alias("id_hash"),
    ).checkpoint()
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(LEAST_RANGES, -(-n // RANGE_ROWS))

    # One row for each hash prefix: boundaries within it, and how many lie before.
    prefix = lambda c: F.shiftright(c, 64 - PREFIX_BITS)
    bounds = _boundaries(rows, ranges, max(total, 1)).withColumn("prefix", prefix(F.col("bound")))
    every = docs.sparkSession.range(-(1 << PREFIX_BITS - 1), 1 << PREFIX_BITS - 1).withColumnRenamed("id", "prefix")
    by_prefix = every.join(bounds, "prefix", "left").groupBy("prefix").agg(F.collect_list("bound").alias("bounds"))
    by_prefix = by_prefix.withColumn(
        "before", F.coalesce(F.sum(F.size("bounds")).over(Window.orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranged = rows.join(F.broadcast(by_prefix), prefix(F.col("text_hash")) == F.col("prefix")).select(
        rows["*"], (F.col("before") + F.size(F.filter("bounds", lambda b: b <= F.col("text_hash")))).alias("range")
    )

    # Overfull ranges are cut in as many parts as they are times too full.
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("_sum"))
    parts = sizes.select("range", F.greatest(F.lit(1), F.round(F.col("_sum") * ranges / max(total, 1))).cast("long").alias("parts"))
    cut = ranged.join(F.broadcast(parts), "range").select(
        "doc_id", "size", "text_crc32", "text_hash", "id_hash", "range",
        F.floor(_share(F.xxhash64(F.lit("part"), "id_hash")) * F.col("parts")).alias("part"),
    )
    in_order = Window.partitionBy("range", "part").orderBy("text_hash", "id_hash", "doc_id")
    running = cut.withColumn("_upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("range", "part").agg(F.sum("size").alias("_sum"))
        .select("range", "part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    # The middle of a record decides, so that each shard is off by half a record.
    middle = F.col("_start") + F.col("_upto") - F.col("size") / 2
    placed = running.join(F.broadcast(starts), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "text_hash", "id_hash", "range", "part",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
    ).checkpoint()

    before = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (
        placed.groupBy("shard", "range", "part").agg(F.count("*").alias("_rows"))
        .select("shard", "range", "part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    own = Window.partitionBy("range", "part", "shard").orderBy("text_hash", "id_hash", "doc_id")
    return placed.withColumn("_row", F.row_number().over(own)).join(
        F.broadcast(first_slots), ["shard", "range", "part"]
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_row") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs``, whose ids are unique, below ``path`` as Parquet with one
    folder for each shard."""
    found = assign_shards(docs, shards, id_col, text_col).select(F.col("doc_id").alias(id_col), "shard")
    docs.join(found, id_col).write.partitionBy("shard").parquet(path)
