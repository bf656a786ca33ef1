"""Near-duplicate documents by SimHash fingerprints.

The 64 bits of a fingerprint are cut into 32 segments of two bits. The number of
set bits in each gives a point in 32 dimensions, and the Manhattan distance of
two points is never more than the number of differing bits. Points within that
distance are found on grids: with 7 groups of segments and a distance of 4, at
least 3 groups agree exactly, so both points lie in one cell of the grid over
those groups. Pairs of a cell are filtered by Manhattan distance and then
verified bit by bit. More fingerprints get more groups, whose cells are finer, so
that unlike points rarely share one.

Equal fingerprints are one point. Fingerprints that agree outside one run of
four bits are linked beforehand, through the least of them, and pairs already
linked that way are not looked for again; dense groups of copies therefore
give few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashkit.llm.batches import text_slices
from crashkit.llm.stored import stored
from crashkit.operators.components import connected_components
from crashkit.session import ensure_checkpoint_dir

SEED = 42
LOW_BITS = 0x5555555555555555  # the lower bit of every segment

_LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def shingles(text: str, size: int) -> list[bytes]:
    """All runs of ``size`` words, repeats included; a shorter text is one."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    return [joined[a : b - 1] for a, b in zip(starts, ends[size - 1 :])]


def fingerprints(texts: list[str], size: int) -> np.ndarray:
    """A bit is set where more than half of a text's shingle hashes have it.
    A text without words has fingerprint zero."""
    hashes, counts = [], []
    for text in texts:
        own = [xxh64_intdigest(s, SEED) for s in shingles(text, size)]
        hashes += own
        counts.append(len(own))
    counts = np.array(counts)
    found = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(counts)[full] - counts[full]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        won = votes * 2 > counts[full][:, None]
        found[full] = np.packbits(won, axis=1, bitorder="little").view("<u8").ravel()
    return found


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, 1):
            found = fingerprints(texts, shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found)], names=["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(compute, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """The set bits of every two-bit segment, in the place of the segment."""
    low = bits.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Distance of two points of segment counts. Counts 0, 1 and 2 differ by two
    exactly where only their upper bits differ."""
    differ = a.bitwiseXOR(b)
    low = differ.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(differ, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def grid_groups(max_bits: int, count: int) -> int:
    """How many groups of segments tell ``count`` random fingerprints apart in the
    cells of one grid. Two counts of random segments agree in 3 of 8 cases."""
    groups = max_bits + 3
    while groups < 32 and (8 / 3) ** (32 * (groups - max_bits) / groups) < count:
        groups += 1
    return groups


def grid_masks(max_bits: int, groups: int) -> list[int]:
    """For every grid, the bits of the segment groups that it looks at."""
    cuts = [round(i * 32 / groups) * 2 for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, groups - max_bits)]


def link_fingerprints(points: DataFrame, max_bits: int = 4, groups: int | None = None) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``bits`` of ``points``
    that join up exactly those that chains of at most ``max_bits`` differing
    bits connect."""
    # At most 16 fingerprints share all bits outside a run of four.
    runs = [_signed(~(0xF << i) & (1 << 64) - 1) for i in range(0, 64, 4)] if max_bits >= 4 else []
    links = None
    labelled = points.select("bits", F.col("bits").alias("label"))
    if runs:
        rest = F.explode(F.array(*[F.struct(F.lit(i).alias("run"), F.col("bits").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(runs)]))
        near = points.select("bits", rest.alias("key")).withColumn(
            "least", F.min("bits").over(Window.partitionBy("key.run", "key.rest"))
        )
        labelled = near.groupBy("bits").agg(F.min("least").alias("label")).checkpoint()
        links = labelled.where("bits <> label").select(F.col("bits").alias("a"), F.col("label").alias("b"))
    counts = segment_counts(F.col("bits"))
    masks = grid_masks(max_bits, groups or grid_groups(max_bits, points.count()))
    cells = F.explode(F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    posted = labelled.select(cells.alias("cell"), "bits", "label")
    a, b = posted.alias("a"), posted.alias("b")
    found = a.join(
        b,
        (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits")) & (F.col("a.label") != F.col("b.label"))
        & (manhattan(segment_counts(F.col("a.bits")), segment_counts(F.col("b.bits"))) <= max_bits)
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits),
    ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    return (links.unionByName(found) if links is not None else found).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: the fingerprint as 16
    hex digits and the least doc_id that can be reached through fingerprints at
    most ``max_bits`` apart.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows each get a row. A null doc_id never names a component unless
    nothing else is in it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    points = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(points, max_bits), "a", "b").select(
        F.col("node").alias("bits"), F.col("component").alias("group")
    )
    grouped = points.join(groups, "bits", "left").select("bits", "first", F.coalesce("group", "bits").alias("group"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "group").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_group(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: one with the
    least id, or any if none has an id. Ids may be null or repeat."""
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    found = near_duplicates(keyed, shingle_words, max_bits, "_row", text_col).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("_id").isNull(), "_id", "_row")
    first = keyed.select("_row", F.col(id_col).alias("_id")).join(found, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)
