"""Token ids of a corpus in Arrow stream files of equal-length sequences.

Documents are put in ascending order of their ids by range partitioning. Each
partition becomes one file: the ids of its documents in a row, an end id after
each, cut into sequences of equal length. A record batch holds

* ``input_ids``: fixed-size list of token ids (16 bits where the vocabulary
  allows, else 32),
* ``mask``: fixed-size list of booleans, false only in the padding behind the
  last document of a file,
* ``doc_ends``: the documents that end in the sequence, as (doc_id, end), with
  ``end`` the place just behind the document's last id.

Both lists are plain fixed-width memory, so a mapped file gives any sequence
and its mask without copying (``pyarrow.ipc.open_stream(memory_map).read_all()``).

A task writes under a name of its own and returns it. Only files named in the
returned manifest count, so repeated or failed attempts leave no wrong data.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashkit.llm.batches import text_slices
from crashkit.llm.tokens import encoder
from crashkit.session import ensure_checkpoint_dir

# Sequences in one record batch.
BATCH_SEQUENCES = 512

DOC_END = pa.struct([("doc_id", pa.int64()), ("end", pa.int32())])


def file_schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([
        ("input_ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("doc_ends", pa.list_(DOC_END)),
    ])


class SequenceWriter:
    """Writes documents, one after another, as sequences of one file."""

    def __init__(self, sink, length: int, wide: bool):
        self.length, self.schema = length, file_schema(length, wide)
        self.kind = np.uint32 if wide else np.uint16
        self.out = pa.ipc.new_stream(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.docs: list = []
        self.ends: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray, docs: list, counts: np.ndarray) -> None:
        """``ids`` of several documents, of which each has ``counts``."""
        self.ends.append(self.held + np.cumsum(counts))
        self.docs += docs
        self.ids.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._flush(self.held // self.length)

    def _flush(self, sequences: int) -> None:
        ids = np.concatenate(self.ids) if self.ids else np.empty(0, self.kind)
        ends = np.concatenate(self.ends) if self.ends else np.empty(0, np.int64)
        for first in range(0, sequences, BATCH_SEQUENCES):
            n = min(BATCH_SEQUENCES, sequences - first)
            low, high = first * self.length, (first + n) * self.length
            own = np.zeros(n * self.length, self.kind)
            real = ids[low:high]
            own[: len(real)] = real
            a, b = np.searchsorted(ends, [low, high], side="right")
            where = (ends[a:b] - 1 - low) // self.length
            pairs = pa.StructArray.from_arrays(
                [pa.array(self.docs[a:b], pa.int64()), pa.array(ends[a:b] - low - where * self.length, pa.int32())],
                fields=list(DOC_END),
            )
            offsets = np.searchsorted(where, np.arange(n + 1)).astype(np.int32)
            self.out.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(own), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(own)) < len(real)), self.length),
                pa.ListArray.from_arrays(pa.array(offsets), pairs),
            ], schema=self.schema))
        cut = min(sequences * self.length, self.held)
        done = int(np.searchsorted(ends, cut, side="right"))
        self.ids, self.ends, self.docs = [ids[cut:]], [ends[done:] - cut], self.docs[done:]
        self.held -= cut

    def close(self) -> None:
        self._flush(-(-self.held // self.length))
        self.out.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` below ``folder`` (a URI that every executor can write to)
    and return the manifest: ``file, first_doc, n_docs, n_ids, first_id``, where
    ``first_id`` counts the ids in all files before.

    A null or empty text is stored as its end id. Equal doc_ids keep a place
    each, in order of their texts; a null doc_id sorts first. No documents give
    an empty manifest.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, store, writer = encoder(tokenizer), None, None
        wide = own.tokenizer.get_vocab_size() > 1 << 16
        n_docs = n_ids = 0
        for rows, texts in text_slices(batches, 1):
            if writer is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name = f"{uuid.uuid4().hex}.arrow"
                sink = store.open_output_stream(f"{root}/{name}")
                writer, first = SequenceWriter(sink, length, wide), rows.column(0)[0].as_py()
            ids, counts = own.encode(texts)
            ends = np.cumsum(counts)
            writer.add(np.insert(ids, ends, end_id), rows.column(0).to_pylist(), counts + 1)
            n_docs, n_ids = n_docs + len(texts), n_ids + len(ids) + len(texts)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{folder}/{name}", "first_doc": first, "n_docs": n_docs, "n_ids": n_ids}],
                schema=pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
            )

    files = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "file string, first_doc long, n_docs long, n_ids long")
        .checkpoint()  # the files are written here, once
    )
    # One row for each file: small enough for one running sum.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(manifest: DataFrame) -> DataFrame:
    """The documents of the files that ``manifest`` names, from the files alone:
    ``doc_id, start, n_tokens, ids_crc32``. ``start`` counts the ids before the
    document in the whole corpus; the crc is of its ids as little-endian
    unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file, first_id in zip(files.column(0).to_pylist(), files.column(1).to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path) as source, pa.ipc.open_stream(source) as stream:
                    yield from _documents(stream, first_id)

    # With a number of its own, Spark does not merge the few rows into one task.
    spread = manifest.select("file", "first_id").repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(stream: pa.RecordBatchReader, at: int) -> Iterator[pa.RecordBatch]:
    n, crc = 0, 0  # of the document that is open
    for batch in stream:
        ids = batch.column(0).flatten().to_numpy().astype("<u4")
        length = batch.column(0).type.list_size
        ends = batch.column(2)
        pairs = ends.flatten()
        sequence = np.repeat(np.arange(len(batch)), ends.value_lengths().to_numpy())
        stops = (sequence * length + pairs.field("end").to_numpy()).tolist()
        out, low = [], 0
        for doc, stop in zip(pairs.field("doc_id").to_pylist(), stops):
            n, crc = n + stop - low, zlib.crc32(ids[low:stop], crc)
            out.append((doc, at, n, crc))
            at, n, crc, low = at + n, 0, 0, stop
        real = int(np.count_nonzero(batch.column(1).flatten().to_numpy(zero_copy_only=False)))
        n, crc = n + real - low, zlib.crc32(ids[low:real], crc)
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*out)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )
