"""Removing lines that repeat or nearly repeat earlier lines of the corpus.

A line is the set of its runs of five words, and two lines match when the Jaccard
similarity of their sets reaches a threshold. A line of fewer words is one run, so
short lines match when they have the same words. The join is exact:

* Equal lines are one line, standing where it first occurs.
* The shingles of a line are put in one order for all lines, rarest first. Two
  matching lines must share one of their first few shingles, so only these are
  joined on (prefix filter). How rare a shingle is comes from counts over the
  whole corpus in a table of fixed size, by shingle hash; a hash shared by
  chance changes the order but never the result.
* A pair is dropped when the lengths differ too much, or when too few shingles
  are left behind the shared one (length and positional filters).
* What remains is verified on the full sets, and the later line is removed.

Lines are first compared with the earliest line of each shingle only, which
settles nearly all members of a large group of near copies in linear work. Lines
that this leaves are then compared with every earlier line.

Texts are many times larger than all that is found out about them, so whole texts
are never shuffled to look something up: a bitmap of hashes, which every task
holds, first leaves out nearly all rows that have no match.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashkit.llm.stored import stored, stored_result

SHINGLE_WORDS = 5
RARITY_BUCKETS = 1 << 17
# Rows of a few numbers up to this count are broadcast; more are shuffled.
BROADCAST_ROWS = 500_000
# Bits of a bitmap for each row in it, and at most (16 MB).
BITS_PER_ROW = 16
MOST_BITS = 1 << 27


def _may_match(rows: DataFrame, wanted: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """``rows`` with ``_may_match``: false for nearly all rows whose ``keys`` none
    of the ``count`` rows of ``wanted`` has, and true for all others."""
    bits = min(MOST_BITS, 1 << (BITS_PER_ROW * count).bit_length())
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits))
    held = (
        wanted.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bitmap"))
    )
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(held), "_bucket", "left")
    return looked_up.select(*rows.columns, found.alias("_may_match"))


def _joined(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``wanted`` on ``keys``. Rows without a match are not
    shuffled, but for a few."""
    count = wanted.count()
    if count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(wanted), keys)
    return _may_match(rows, wanted, count, keys).where("_may_match").drop("_may_match").join(wanted, keys)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(line: Column) -> Column:
    """Hashes of the lower-cased words between spaces, in order."""
    return F.transform(F.array_remove(F.split(F.lower(line), " "), ""), lambda word: F.xxhash64(word))


def _shingle(words: Column, at: Column) -> Column:
    """The hash of a run of words; behind the end of the line there are none."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _last_shingle(words: Column) -> Column:
    return F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))


def shingle_set(line: Column) -> Column:
    """Hashes of all runs of five words, or one of all words if there are fewer.
    A line without words has none."""

    def shingles(words: Column) -> Column:
        runs = F.transform(F.slice(words, 1, _last_shingle(words) + 1), lambda _, i: _shingle(words, i))
        return F.array_distinct(runs)

    return _let(_words(line), shingles)


def _bucket(shingle: Column) -> Column:
    return F.pmod(shingle, F.lit(RARITY_BUCKETS)).cast("int")


def _rarity(texts: DataFrame) -> Column:
    """How much more often than the average bucket the shingles of each bucket
    occur in the corpus, on a logarithmic scale from 0 to 127, as one binary
    value."""
    words = texts.select(F.explode(F.split("text", "\n")).alias("line")).select(_words(F.col("line")).alias("words"))
    found = (
        words.select("words", F.posexplode("words").alias("at", "word"))
        .where(F.col("at") <= _last_shingle(F.col("words")))
        .select(_bucket(_shingle(F.col("words"), F.col("at"))).alias("bucket"))
    )
    counts = found.groupBy("bucket").count().collect()
    average = sum(n for _, n in counts) / RARITY_BUCKETS
    levels = bytearray(RARITY_BUCKETS)
    for bucket, n in counts:
        levels[bucket] = min(127, max(0, round(8 * math.log2(n / average))))
    return F.lit(bytes(levels))


def _matches(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """``place`` of every later line in ``pairs`` (``first, later``) whose full
    shingle set is as similar as ``threshold`` asks."""
    pairs = stored(pairs.distinct(), "line_pairs")
    # Full shingle sets of the lines in question only.
    asked = stored(pairs.select(F.explode(F.array("first", "later")).alias("place")).distinct().select("place.*"), "lines_asked")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    sets = (
        _joined(lines, asked, ["doc_id", "line"]).dropDuplicates(["doc_id", "line"])
        .select(F.struct("doc_id", "line").alias("place"), shingle_set(F.col("words")).alias("shingles"))
    )
    sets = stored(sets, "line_shingles")
    one = sets.select(F.col("place").alias("first"), F.col("shingles").alias("s1"))
    two = sets.select(F.col("place").alias("later"), F.col("shingles").alias("s2"))
    shared = F.size(F.array_intersect("s1", "s2"))
    near = pairs.join(one, "first").join(two, "later").where(
        shared >= F.lit(threshold) * (F.size("s1") + F.size("s2") - shared) - 1e-9
    )
    return near.select(F.col("later").alias("place")).distinct()


def repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line``: every line (counted from 0) that matches an earlier one,
    in order of document id and place. Lines without words are never removed, nor
    are those of null texts or ids."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    place = F.struct("doc_id", "line")
    key = [F.xxhash64("words").alias("h1"), F.xxhash64(F.lit("line"), "words").alias("h2")]

    # Distinct lines with the shingles that they are joined on.
    rarity = _rarity(texts)

    def joined_on(shingles: Column) -> Column:
        """The number of shingles and the rarest ones, for lines that have any."""
        size = F.size(shingles)
        level = lambda s: F.ascii(F.substring(rarity, _bucket(s) + 1, 1).cast("string")).cast("long")
        # Seven bits of rarity before 56 bits of hash make one sortable number.
        ranked = F.sort_array(F.transform(shingles, lambda s: F.shiftleft(level(s), 56).bitwiseOR(F.shiftrightunsigned(s, 8))))
        own = F.struct(size.alias("size"), F.slice(ranked, 1, size - F.ceil(size * F.lit(threshold)).cast("int") + 1).alias("prefix"))
        return F.filter(F.array(own), lambda line: line["size"] > 0)

    distinct = stored(
        lines.select(place.alias("place"), *key, F.inline(_let(shingle_set(F.col("words")), joined_on)))
        .groupBy("h1", "h2")
        .agg(F.min("place").alias("place"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("prefix").alias("prefix")),
        "distinct_lines",
    )

    # Most shingles stand in one line only and join nothing.
    often = distinct.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where("count > 1").select("shingle")
    often = stored(often, "shared_shingles")
    posted = distinct.select("place", "size", F.posexplode("prefix").alias("at", "shingle"))
    posted = stored(_joined(posted, often, ["shingle"]), "posted_lines")
    earliest = posted.groupBy("shingle").agg(F.min(F.struct("place", "size", "at")).alias("e")).select("shingle", "e.*")

    def candidates(earlier: DataFrame, later: DataFrame) -> DataFrame:
        a, b = earlier.alias("a"), later.alias("b")
        shorter, longer = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
        behind = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
        needed = F.lit(threshold / (1 + threshold)) * (F.col("a.size") + F.col("b.size")) - 1e-6
        return a.join(
            b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.place") < F.col("b.place"))
            & (shorter >= F.lit(threshold) * longer - 1e-6) & (behind >= needed),
        ).select(F.col("a.place").alias("first"), F.col("b.place").alias("later"))

    def matches(earlier: DataFrame, later: DataFrame) -> DataFrame:
        return stored_result(lambda: _matches(texts, candidates(earlier, later), threshold), texts.sparkSession, "lines_matched")

    settled = matches(earliest, posted)
    rest = posted.join(settled, "place", "left_anti")
    # What the earliest line of a shingle leaves has been compared with it.
    others = posted.join(earliest.select("shingle", F.col("place").alias("earliest")), "shingle").where("place <> earliest")
    others = stored(others.drop("earliest"), "posted_lines")
    near = settled.unionByName(matches(others, rest))
    # Later copies of a line that occurs more than once.
    copied = distinct.where("n > 1").select("h1", "h2", "place")
    copies = (
        _joined(lines.select("doc_id", "line", *key), copied, ["h1", "h2"])
        .where(place != F.col("place")).select("doc_id", "line")
    )
    return copies.unionByName(near.select("place.*"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text_col``; all other
    columns and all rows stay, as does a text that loses every line (then
    empty). Rows that share an id lose the same lines."""
    def lines_by_text() -> DataFrame:
        found = repeated_lines(docs, threshold, id_col, text_col)
        return found.groupBy(F.col("doc_id").alias(id_col)).agg(F.collect_set("line").alias("_gone"))

    gone = stored_result(lines_by_text, docs.sparkSession, "repeated_lines")
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))

    def without_lines(rows: DataFrame, lost: DataFrame) -> DataFrame:
        return rows.join(lost, id_col, "left").withColumn(text_col, text).select(docs.columns)

    count = gone.count()
    if count <= BROADCAST_ROWS:
        return without_lines(docs, F.broadcast(gone))
    # Only texts that lose lines are shuffled.
    asked = _may_match(docs, gone, count, [id_col])
    return without_lines(asked.where("_may_match"), gone).unionByName(asked.where("NOT _may_match").select(docs.columns))


def line_report(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` for every row: how many lines the text
    had and lost, and what is left of it. A null text has no lines."""
    before = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.regexp_count(text_col, F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    after = remove_repeated_lines(before, threshold)
    kept = F.when(F.col("text") == "", 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1)
    return after.select("doc_id", "n_lines", kept.alias("n_kept"), "text")
