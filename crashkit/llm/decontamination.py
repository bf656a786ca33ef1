"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. The windows, as
tuples of word numbers, form a hash set that every task receives. A task turns
a document into word numbers, keeps the places where every word of a window is
a benchmark word and the window's hash is known, and verifies each against the
window itself.

A broadcast set holds at most ``BLOCK_WORDS`` benchmark words. A larger
benchmark is searched in blocks of that size, one scan of the documents each,
and the hits are merged row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import text_slices
from crashkit.llm.stored import stored

# Benchmark words in one broadcast set, about 200 MB.
BLOCK_WORDS = 1_000_000

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

HITS_SCHEMA = "row long, doc_id long, n_words long, n_hit long, spans array<array<long>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSet:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.windows[size][tuple(words[i : i + size])].add(item)
        self.windows = {size: dict(own) for size, own in self.windows.items()}
        self.hashes = {
            size: np.unique(self._hashes(np.array(list(own), np.uint64).ravel(), size)[::size])
            for size, own in self.windows.items()
        }

    @staticmethod
    def _hashes(numbers: np.ndarray, size: int) -> np.ndarray:
        """A hash of every window of ``size`` numbers."""
        mixed = np.zeros(len(numbers) - size + 1, np.uint64)
        for k in range(size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + len(mixed)]
        return mixed

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Maximal spans of hit words, as [first, behind last], and the items
        whose windows occur."""
        get = self.numbers.get
        numbers = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        found, items = [], set()
        for size, windows in self.windows.items():
            if len(words) < size:
                continue
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(at):
                continue
            at = at[np.isin(self._hashes(numbers, size)[at], self.hashes[size])]
            for i in at.tolist():
                if own := windows.get(tuple(numbers[i : i + size].tolist())):
                    items |= own
                    found.append([i, i + size])
        return merge_spans(found), items


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching [first, behind last] spans as maximal ones."""
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """Items in lists of at most ``BLOCK_WORDS`` words, or one item; read
    partition by partition, so that the driver never holds the whole table."""
    block, words = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(
        F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
    )
    for item, text in rows.toLocalIterator():
        n = len(words_of(text))
        if block and words + n > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((item, text))
        words += n
    yield block


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a benchmark window), ``spans`` (maximal runs of hit words,
    as word positions) and ``items`` (ids of the items with an occurring window,
    as sorted strings).

    An item shorter than a window is one window; an item without words, text or
    id is none. A null text has no words. An empty benchmark hits nothing.
    Ids may be null or repeat.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = _benchmark_blocks(benchmark, item_col, item_text_col)
    begun = list(islice(blocks, 2))
    if len(begun) > 1:  # every scan must see the same row numbers
        texts = stored(texts, "numbered_documents")
    hits = []
    for block in chain(begun, blocks):
        shared = spark.sparkContext.broadcast(WindowSet(block, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, own in text_slices(batches, 2):
                sizes, found = [], []
                for text in own:
                    words = words_of(text)
                    sizes.append(len(words))
                    found.append(shared.value.search(words))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0),
                    rows.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array([sum(b - a for a, b in spans) for spans, _ in found], pa.int64()),
                    pa.array([spans for spans, _ in found], pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                ], names=["row", "doc_id", "n_words", "n_hit", "spans", "items"])

        hits.append(texts.mapInArrow(scan, HITS_SCHEMA))
    return hits[0].drop("row") if len(hits) == 1 else _merge_blocks(hits)


def _merge_blocks(hits: list[DataFrame]) -> DataFrame:
    together = hits[0]
    for more in hits[1:]:
        together = together.unionByName(more)
    # Spans in order of their first word: the furthest end so far tells where a
    # span adds words that no earlier one covered.
    grown = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.array().cast("array<array<long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s[0] <= F.element_at(done, -1)[1]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], s[1]))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return (
        together.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            grown.alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .select(
            "doc_id", "n_words",
            F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
            "spans", "items",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; all other
    rows and all columns as they are. Rows without a text stay."""

    def leaks(block: list[tuple[str, str]]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet(block, window))

        @F.pandas_udf("boolean")
        def holds_window(texts: pd.Series) -> pd.Series:
            return pd.Series([bool(shared.value.search(words_of(t or ""))[0]) for t in texts], dtype=bool)

        return holds_window(F.col(text_col))

    blocks = _benchmark_blocks(benchmark, item_col, item_text_col)
    begun = list(islice(blocks, 2))
    if len(begun) == 1:
        return docs.where(~leaks(begun[0]))
    # Each block is searched by tasks of its own, which hold no other.
    numbered = stored(docs.withColumn("_leak_row", F.monotonically_increasing_id()), "numbered_documents")
    found = [numbered.where(leaks(block)).select("_leak_row") for block in chain(begun, blocks)]
    return numbered.join(reduce(DataFrame.union, found), "_leak_row", "left_anti").select(docs.columns)


def contamination_report(hits: DataFrame) -> DataFrame:
    """The rows of ``find_benchmark_words`` with the number of items, a digest of
    their ids and whether any word is hit."""
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
