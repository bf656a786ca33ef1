"""Document fingerprints by weighted SimHash, and the search for near ones.

The terms of a text are its pairs of neighbouring words, each weighted by its
letters, since long words are rarer. The hash of a term votes with that weight
on 64 bits, and a bit is set where more than half of the weight is for it. The
share of equal bits tells how alike two texts are.

To find fingerprints within a Hamming radius r, the 64 bits are cut into 2r
blocks. Two near fingerprints agree in all but r blocks, so there is one table for
every choice of the blocks that may differ, in which the other blocks come first;
near fingerprints stand under one lead in at least one table. A lead has 32 bits,
so few unlike fingerprints share one even among billions.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashkit.llm.stored import stored
from crashkit.operators.components import connected_components
from crashkit.session import ensure_checkpoint_dir

# Rows without an id come before all others.
NO_ID = -(1 << 63)
KEY = ["id", "text_hash"]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys, bits``: the fingerprint of each text as a signed long. ``keys``
    must tell the texts apart. A text without words has fingerprint zero; text
    without spaces between its words is one word.

    Two counters share each summed number. The letters of all pairs are at most
    twice those of the text, which fits 32 bits for every text Spark can hold.
    """
    words = F.array_remove(F.split(F.lower(text_col), r"\s+"), "")
    pairs = texts.select(*keys, words.alias("words")).select(
        *keys, F.explode_outer(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))).alias("pair")
    )
    letters = F.coalesce(F.length("pair.a"), F.lit(0)) + F.coalesce(F.length("pair.b"), F.lit(0))
    terms = pairs.select(*keys, F.xxhash64("pair.a", "pair.b").alias("hash"), letters.cast("long").alias("weight"))
    two_bits = F.lit((1 << 32) + 1)
    votes = terms.groupBy(*keys).agg(
        F.sum("weight").alias("total"),
        *[F.sum(F.col("weight") * F.shiftrightunsigned("hash", i).bitwiseAND(two_bits)).alias(f"votes_{i}") for i in range(32)],
    )
    bits = F.lit(0).cast("long")
    for i in range(32):
        for half, count in ((0, F.col(f"votes_{i}").bitwiseAND(F.lit((1 << 32) - 1))), (32, F.shiftrightunsigned(f"votes_{i}", 32))):
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("total"), F.lit(_signed(1 << i + half))).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, bits.alias("bits"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def leading_masks(radius: int) -> list[int]:
    """For every block table, the bits of its lead: half of all blocks, so leads
    have 32 bits at every radius."""
    blocks = 2 * radius
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, radius)]


def link_near(points: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``bits`` of ``points``
    that join up exactly those which chains of at most ``radius`` differing bits
    connect.

    Every fingerprint is first compared with the least one under each of its
    leads. Only pairs which that has not put together are then looked for, so a
    dense group of near copies gives few links.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("lead")) for i, m in enumerate(leading_masks(radius))])
    posted = points.select("bits", F.explode(tables).alias("entry")).select("entry.table", "entry.lead", "bits")
    least = posted.groupBy("table", "lead").agg(F.min("bits").alias("least"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("least"))) <= radius
    labelled = stored(
        posted.join(least, ["table", "lead"]).groupBy("bits").agg(F.min(F.when(near, F.col("least"))).alias("least"))
        .select("bits", F.least("bits", "least").alias("label")),
        "fingerprint_labels",
    )
    entries = labelled.select("bits", "label", F.explode(tables).alias("entry"))
    a, b = entries.alias("a"), entries.alias("b")
    found = a.join(
        b,
        (F.col("a.entry.table") == F.col("b.entry.table")) & (F.col("a.entry.lead") == F.col("b.entry.lead"))
        & (F.col("a.bits") < F.col("b.bits")) & (F.col("a.label") != F.col("b.label"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= radius),
    ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    return labelled.where("bits <> label").select(F.col("bits").alias("a"), F.col("label").alias("b")).union(found).distinct()


def ordered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, n_chars, copies, next`` for every different row: how
    often it stands in ``docs``, and the ``id, text_hash`` of the row after it
    in ascending order; the last is followed by the first."""
    texts = _keyed(docs, id_col, text_col)
    rows = texts.groupBy(*KEY, F.length("text").alias("n_chars")).agg(F.count("*").alias("copies"))
    ranges = stored(rows.repartitionByRange(*KEY).withColumn("range", F.spark_partition_id()), "ordered_texts")
    # One row for each range, each with the first row of the range after it.
    firsts = ranges.groupBy("range").agg(F.min(F.struct(*KEY)).alias("first"))
    in_order = Window.orderBy("range")
    very_first = F.first("first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = firsts.select("range", F.coalesce(F.lead("first").over(in_order), very_first).alias("after"))
    following = F.lead(F.struct(*KEY)).over(Window.partitionBy("range").orderBy(*KEY))
    return ranges.withColumn("next", following).join(after, "range").select(
        *KEY, "n_chars", "copies", F.coalesce("next", "after").alias("next")
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def fingerprint_report(docs: DataFrame, radius: int = 3, edited_part: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all rows of ``docs``, and how well they withstand edits.

    The edited text of a document has its last ``n_chars / edited_part`` code
    points replaced by as many from the start of the next document in ascending
    order of ids (or all, if that is shorter). ``near_edited`` is the likeness of
    the document to its edited text and ``near_next`` that to the next document.
    ``near_group`` is the least id that chains of fingerprints at most ``radius``
    bits apart lead to.

    A null text counts as empty. Rows without an id come first, and rows that
    share an id follow each other by a hash of their text. Repeated rows are one
    document there, and each of them gets the same result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = stored(ordered_texts(docs, id_col, text_col), "followed_texts")
    texts = _keyed(docs, id_col, text_col)
    if not order.where("copies > 1").isEmpty():
        texts = texts.dropDuplicates(KEY)
    # What each text gives to the one before it.
    wanted = order.select(
        F.col("next.id").alias("id"), F.col("next.text_hash").alias("text_hash"),
        F.struct(*KEY).alias("before"), F.floor(F.col("n_chars") / edited_part).cast("int").alias("take"),
    )
    given = texts.join(wanted, KEY).select("before.*", F.expr("left(text, take)").alias("given"), "take")
    kept = F.expr("left(text, length(text) - take)")
    pairs = texts.join(given, KEY).select(*KEY, "text", F.concat(kept, "given").alias("edited"))
    versions = F.explode(F.array(*[F.struct(F.lit(column == "edited").alias("is_edited"), F.col(column).alias("text")) for column in ("text", "edited")]))
    both = pairs.select(*KEY, versions.alias("version")).select(*KEY, "version.*")
    hashes = pairs.select(*KEY, F.sha2("edited", 256).alias("edited_sha256"))
    marked = fingerprint_texts(both, [*KEY, "is_edited"]).groupBy(*KEY).agg(
        F.max(F.when(~F.col("is_edited"), F.col("bits"))).alias("bits"), F.max(F.when(F.col("is_edited"), F.col("bits"))).alias("edited_bits")
    )
    found = stored(marked.join(hashes, KEY).join(order, KEY), "fingerprints")

    points = stored(found.groupBy("bits").agg(F.min("id").alias("first")), "distinct_fingerprints")
    groups = connected_components(link_near(points, radius), "a", "b").select(F.col("node").alias("bits"), F.col("component").alias("group"))
    grouped = points.join(groups, "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    least = grouped.groupBy("group").agg(F.min("first").alias("near_group"))
    named = grouped.join(least, "group").select("bits", "near_group")

    following = found.select(F.struct(*KEY).alias("next"), F.col("bits").alias("next_bits"))
    rows = found.join(following, "next").join(named, "bits")

    def digits(bits: str) -> Column:
        return F.lower(F.lpad(F.hex(bits), 16, "0"))

    def id_of(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(NO_ID))

    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        id_of("id").alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        digits("bits").alias("fingerprint"), digits("edited_bits").alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"), likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
        id_of("near_group").alias("near_group"),
    )
