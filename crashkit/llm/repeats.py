"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: the place with the least hash
among all short runs of bytes inside it. Equal strings have equal anchors, so
only stretches of text around anchors that occur more than once can hold
repeats. These stretches are gathered by anchor, equal ones once with their
number, and each task indexes the stretches of a few anchors:

* Their suffixes are sorted, which gives the Burrows-Wheeler transform.
* Starting from single characters, intervals of suffixes with a common prefix
  are extended backwards, breadth first. A border between two suffixes is met
  first when the prefix is exactly as long as what they share, so common prefixes
  come out by increasing length. The search stops at ``length``.
* Suffixes without a border between them share at least ``length`` bytes: they
  are the repeats.

An anchor can stand in very many different surroundings, too many for one task.
Its strings are then told apart by how far before the anchor they start. Strings
that start within a narrow range all hold the same bytes around the anchor, so
equal ones still meet when they are gathered by these bytes. The ranges are
narrowed until every group is small.

Whole texts stay where they are; anchors, stretches and spans are all that moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashkit.llm.batches import text_slices
from crashkit.llm.stored import stored
from crashkit.session import ensure_checkpoint_dir

ANCHOR_BYTES = 32
# Bytes of text searched for anchors at once, and bytes indexed in one task.
CHUNK_BYTES = 1 << 23
INDEX_BYTES = 1 << 20
# Different stretches that are gathered by their anchor alone, in bytes.
GROUP_BYTES = 1 << 18
# Anchor places up to this number are broadcast, about 90 bytes each.
BROADCAST_PLACES = 2_000_000


def anchor_runs(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of ``raw``: its hash, the first string that has it, how
    many strings in a row do, and how far behind the start of the first it is."""
    data = np.frombuffer(raw, np.uint8)
    keys, firsts, counts, aheads = [], [], [], []
    for low in range(0, len(data) - length + 1, CHUNK_BYTES):
        part = data[low : low + CHUNK_BYTES + length - 1]
        h, size = part.astype(np.uint64) + np.uint64(1), 1
        while size < ANCHOR_BYTES:
            h = h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + h[size:]
            h ^= h >> np.uint64(29)
            size *= 2
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        # The lower bits give way to the place: ties go to the first.
        least = (h & ~np.uint64(CHUNK_BYTES * 2 - 1)) | np.arange(len(h), dtype=np.uint64)
        width, size = length - ANCHOR_BYTES + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        at = (least & np.uint64(CHUNK_BYTES * 2 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        keys.append(h[at[first]].view(np.int64))
        firsts.append(first + low)
        counts.append(np.diff(first, append=len(at)))
        aheads.append(at[first] - first)
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts), np.concatenate(aheads)


def _sorted_suffixes(symbols: np.ndarray, owner: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes of texts that end in symbol 0. ``left`` counts the
    symbols up to the end of the own text. Equal suffixes stand in text order."""
    n, places = len(symbols), np.arange(len(symbols))
    packed = np.zeros(n, np.int64)
    for k in range(7):
        packed[: n - k] |= np.where(left[: n - k] >= k, symbols[k:], 0) << (9 * (6 - k))
    texts, ahead = int(owner[-1]) + 1, 7
    order = np.argsort(packed)
    starts = np.diff(packed[order], prepend=-1) != 0  # of groups not yet told apart
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, places, 0))
    while not starts.all():
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        own = order[tied]
        behind = np.where(left[own] >= ahead, rank[np.minimum(own + ahead, n - 1)] + texts, owner[own])
        both = rank[own] * (n + texts + 1) + behind
        again = np.argsort(both)
        order[tied], both = own[again], both[again]
        starts[tied] = np.diff(both, prepend=-1) != 0
        rank[order[tied]] = np.maximum.accumulate(np.where(starts[tied], tied, 0))
        ahead *= 2
    return order


def repeated_starts(texts: list[bytes], weights: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that occur at two
    places or more; a text of weight w stands for w equal ones."""
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes) - 1
    symbols[ends] = 0
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = _sorted_suffixes(symbols, owner, ends[owner] - np.arange(len(symbols)))
    n = len(order)
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    head = symbols[order]
    before = np.where(symbols[order - 1] == 0, -1, row[order - 1])  # the same suffix with one more byte
    # A border at j parts rows j - 1 and j by a common prefix below ``length``.
    border = np.zeros(n + 1, bool)
    border[: n][np.diff(head, prepend=-1) != 0] = True
    border[: len(texts)] = border[n] = True
    low = np.flatnonzero(border[:n])
    high = np.append(low[1:], n)
    interval = np.zeros(n + 1, np.int64)
    for _ in range(1, length):
        if not len(low):
            break
        width = high - low
        own = np.repeat(np.arange(1, len(low) + 1), width)
        rows = np.arange(len(own)) + np.repeat(low - np.cumsum(width) + width, width)
        to, own = before[rows], own[before[rows] >= 0]
        to = to[to >= 0]
        interval[to] = own
        last = (interval[to + 1] != own) | (head[np.minimum(to + 1, n - 1)] != head[to])
        first = (interval[to - 1] != own) | (head[to - 1] != head[to])
        interval[to] = 0
        low, high = np.sort(to[first]), np.sort(to[last]) + 1
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
    group = np.cumsum(border[:n]) - 1
    repeated = np.bincount(group, weights=weights[owner[order]])[group] >= 2
    repeated &= ends[owner[order]] - order >= length
    places = np.sort(order[repeated])
    cuts = np.searchsorted(places, ends)
    return [p - s for p, s in zip(np.split(places, cuts[:-1]), ends - sizes + 1)]


def _ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """Sorted numbers as (first, last) of each unbroken run."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist())) if len(starts) else []


def split_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """Cuts ``anchor, digest, n, ahead, stretch`` into pieces that hold all
    strings which occur twice: ``anchor, digest, low`` (the first string of the
    piece in its stretch), ``group, kind, n, piece``. Equal strings are in pieces
    of one group, and equal pieces of a group are of one kind. The kinds of a
    group have ``GROUP_BYTES`` at most, or there is only one."""
    pieces = stretches.select("anchor", "digest", "n", "ahead", F.lit(0).alias("low"), F.lit(0).alias("near"), F.col("stretch").alias("piece"))
    width, settled = length - ANCHOR_BYTES + 1, []
    while width > 1 and not (settled and pieces.isEmpty()):
        # Strings that start ``near`` to ``near + width - 1`` bytes before the anchor.
        narrow = -(-width // 4)
        near = F.explode(F.sequence(F.col("near"), F.col("near") + F.lit(width - 1), F.lit(narrow)))
        width = narrow
        first = F.greatest(F.col("ahead") - F.col("near") - F.lit(width - 1), F.lit(0))
        last = F.least(F.col("ahead") - F.col("near"), F.length("piece") - F.lit(length))
        shared = F.substring("piece", F.col("ahead") - F.col("near") + 1, F.lit(length - width + 1))
        parts = (
            pieces.select("anchor", "digest", "n", "ahead", "low", "piece", near.alias("near"))
            .withColumns({"_first": first, "_last": last}).where("_first <= _last")
            .select(
                "anchor", "digest", "n", (F.col("ahead") - F.col("_first")).alias("ahead"), (F.col("low") + F.col("_first")).alias("low"), "near",
                F.substring("piece", F.col("_first") + 1, F.col("_last") - F.col("_first") + length).alias("piece"),
                F.xxhash64("anchor", "near", shared).alias("group"),
            )
            .withColumn("kind", F.xxhash64("piece"))
        )
        kinds = parts.groupBy("group", "kind").agg(F.sum("n").alias("n"), F.first(F.length("piece")).alias("bytes"))
        crowded = (F.count("*") > 1) & (F.sum("bytes") > GROUP_BYTES) & F.lit(width > 1)
        groups = kinds.groupBy("group").agg(F.sum("n").alias("_n"), crowded.alias("crowded")).where("_n > 1").drop("_n")
        parts = stored(parts.join(groups, "group"), "repeated_passages")
        settled.append(parts.where("NOT crowded"))
        pieces = parts.where("crowded")
    return reduce(DataFrame.unionByName, settled).select("anchor", "digest", "low", "group", "kind", "n", "piece")


def repeated_spans(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans``: for every document with repeats, (first, behind last)
    byte places of strings that start anywhere else too. Spans may overlap.
    Ids are unique; rows without one take no part. Null texts are empty."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, 1):
            found, digests = [], []
            for text in own:
                raw = text.encode("utf-8", "surrogatepass")
                found.append(anchor_runs(raw, length))
                ends = zip(found[-1][1].tolist(), (found[-1][1] + found[-1][2] + length - 1).tolist())
                digests += [xxh64_intdigest(raw[low:high]) - (1 << 63) for low, high in ends]
            keys, firsts, counts, aheads = (np.concatenate([f[k] for f in found]) for k in range(4))
            ids = np.repeat(np.array(rows.column(0).to_pylist(), np.int64), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(keys), pa.array(digests, pa.int64()), *(pa.array(c, pa.int32()) for c in (firsts, counts, aheads))],
                names=["doc_id", "anchor", "digest", "first", "strings", "ahead"],
            )

    found = stored(texts.mapInArrow(find_anchors, "doc_id long, anchor long, digest long, first int, strings int, ahead int"), "passage_anchors")
    # Counted before the join, so that Spark can split a very common anchor there.
    often = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated_anchors")
    places = stored(found.join(often, "anchor"), "repeated_passages")

    # Equal stretches are one, which counts as often as it occurs.
    stretches = places.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("at"), F.first("strings").alias("strings"), F.first("ahead").alias("ahead")
    )
    size = F.sum(F.col("strings") + F.lit(length - 1))
    sizes = stretches.groupBy("anchor").agg(((F.count("*") > 1) & (size > GROUP_BYTES)).alias("crowded"))
    stretches = stored(stretches.join(sizes, "anchor").select("anchor", "digest", "n", "at.*", "strings", "ahead", "crowded"), "repeated_passages")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, 0):
            out = []
            for text, asked in zip(own, rows.column(1).to_pylist()):
                raw = text.encode("utf-8", "surrogatepass")
                out += [(s["anchor"], s["digest"], s["n"], s["ahead"], raw[s["first"] : s["first"] + s["strings"] + length - 1]) for s in asked]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), types)], names=["anchor", "digest", "n", "ahead", "stretch"])

    def with_bytes(chosen: DataFrame, count: int) -> DataFrame:
        wanted = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "n", "first", "strings", "ahead")).alias("wanted"))
        return texts.join(F.broadcast(wanted) if count <= BROADCAST_PLACES else wanted, "doc_id").select("text", "wanted").mapInArrow(
            cut_out, "anchor long, digest long, n long, ahead int, stretch binary"
        )

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        starts = repeated_starts(rows["stretch"].tolist(), rows["n"].to_numpy(), length)
        ranges = [(a, d, *r) for a, d, s in zip(rows["anchor"], rows["digest"], starts) for r in _ranges(s)]
        return pd.DataFrame(ranges, columns=["anchor", "digest", "low", "high"])

    def indexed(rows: DataFrame, size: int) -> DataFrame:
        blocks = max(1, -(-size // INDEX_BYTES))
        return rows.select("anchor", "digest", "n", "stretch").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("_block")).applyInPandas(
            index, "anchor long, digest long, low int, high int"
        )

    gathered = stretches.where("NOT crowded")
    n_gathered, n_bytes = gathered.agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    repeated = indexed(with_bytes(gathered, n_gathered), n_bytes)
    crowded = stretches.where("crowded")
    if n_crowded := crowded.count():
        pieces = split_stretches(stored(with_bytes(crowded, n_crowded), "repeated_passages"), length)
        once = pieces.groupBy("group", "kind").agg(F.sum("n").alias("n"), F.first("piece").alias("stretch"))
        once = stored(once.withColumnsRenamed({"group": "anchor", "kind": "digest"}), "repeated_passages")
        n_bytes = once.agg(F.coalesce(F.sum(F.length("stretch")), F.lit(0))).first()[0]
        found = indexed(once, n_bytes).toDF("group", "kind", "from", "to")
        repeated = repeated.unionByName(
            pieces.join(found, ["group", "kind"]).select(
                "anchor", "digest", (F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to")).alias("high")
            )
        )
    span = F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high") + length).alias("high"))
    return places.join(repeated, ["anchor", "digest"]).groupBy("doc_id").agg(
        F.transform(F.array(F.array_sort(F.collect_list(span))), _joined)[0].alias("spans")  # sorted once
    )


def _joined(spans: Column) -> Column:
    """The first of each row of spans that overlap or touch, with the end of the
    last; spans are sorted and of similar lengths."""
    starts = F.filter(spans, lambda s, i: (i == 0) | (s["low"] > F.get(spans, i - 1)["high"]))
    ends = F.filter(spans, lambda s, i: (i == F.size(spans) - 1) | (s["high"] < F.get(spans, i + 1)["low"]))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["low"].alias("low"), b["high"].alias("high")))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row:
    the bytes of the text outside all repeated strings, and how many bytes, in
    how many unbroken runs, were taken out."""
    ensure_checkpoint_dir(docs.sparkSession)
    spans = repeated_spans(docs, length, id_col, text_col).checkpoint()
    n_spans = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    at = F.broadcast(spans) if n_spans <= BROADCAST_PLACES else spans
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, 1):
            out = []
            for doc, text, found in zip(rows.column(0).to_pylist(), own, rows.column(2).to_pylist()):
                raw, kept, at, runs = text.encode("utf-8", "surrogatepass"), [], 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in found or ()):
                    if low > at or not runs:
                        kept.append(raw[at:low])
                        runs += 1
                    at = max(at, high)
                kept = b"".join([*kept, raw[at:]])
                out.append((doc, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.join(at, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
