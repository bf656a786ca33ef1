"""Small helpers for tasks that work through Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Characters of text handled at once inside a task. Only memory depends on it.
SLICE_CHARS = 1_000_000


def slices(texts: list[str], chars: int = SLICE_CHARS, count: int = 1 << 62) -> Iterator[list[str]]:
    """``texts`` in lists of about ``chars`` characters and at most ``count``
    texts, or one text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and (held + len(text) > chars or i - first == count):
            yield texts[first:i]
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield texts[first:]


def text_slices(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows of ``batches`` with their texts (null becomes empty), cut
    by ``slices``."""
    for batch in batches:
        first = 0
        for texts in slices([t or "" for t in batch.column(text_at).to_pylist()]):
            yield batch.slice(first, len(texts)), texts
            first += len(texts)


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[s : s + n]`` over all (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def vector_batches(batches: Iterator[pa.RecordBatch], vector_at: int, dims: int, kind: type) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors, all of ``dims`` entries and none null, as the
    rows of a matrix."""
    for batch in batches:
        yield batch, batch.column(vector_at).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, dims)
