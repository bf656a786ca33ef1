"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut. The pieces are packed as rows of a few numbers, in groups drawn by
a hash of their keys, so a group is a fair sample of all lengths and stays small
however large the corpus is. Within a group, pieces are placed largest first
where they leave the least room. A local search then works on the emptiest
sequence: it moves documents into other underfull sequences, or exchanges one
for one, two for one or one for two, whenever that raises the sum of squared
fills, until the sequence is empty or nothing helps. Sequences that stay well
under full are opened again and packed together with those of other groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import text_slices
from crashkit.llm.tokens import encoder
from crashkit.session import ensure_checkpoint_dir

# Pieces packed together in one task.
GROUP_PIECES = 50_000
# Sequences filled below this share are opened again for the next pass.
REOPEN_BELOW = 0.97

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of every document, its
    ``end_id`` included: ``doc_id, piece, start, length, ids_crc32``.

    A null or empty text has the end id alone. Rows with equal or null ids are
    documents of their own. Other columns of ``docs`` are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for rows, texts in text_slices(batches, 1):
            ids, counts = encode(texts)
            at, out = 0, []
            for doc, n in zip(rows.column(0).to_pylist(), counts.tolist()):
                own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                at += n
                for k, start in enumerate(range(0, n + 1, capacity)):
                    part = own[start : start + capacity]
                    out.append((doc, k, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*out))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES_SCHEMA)


class Sequences:
    """Sequences under construction: the lengths and numbers of their pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []  # (length, piece), sorted
        self.room: list[int] = []

    def place_largest_first(self, lengths: list[int]) -> None:
        """Best fit decreasing. Bit r of ``rooms`` tells that some sequence has
        exactly r free places."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0
        for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
            size = lengths[piece]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
            else:
                at, room = len(self.items), self.capacity
                self.items.append([])
                self.room.append(room)
            insort(self.items[at], (size, piece))
            self.room[at] = room - size
            if room > size:
                by_room[room - size].append(at)
                rooms |= 1 << (room - size)

    def exchange(self, a: int, give: list[tuple[int, int]], b: int, take: list[tuple[int, int]]) -> None:
        for here, there, moved in ((a, b, give), (b, a, take)):
            for item in moved:
                self.items[here].remove(item)
                insort(self.items[there], item)
                self.room[here] += item[0]
                self.room[there] -= item[0]

    def empty_one(self) -> bool:
        """Try to empty the emptiest sequence. Each step passes places from it
        to a sequence at least as full, which raises the squared fill."""
        a = max(range(len(self.room)), key=self.room.__getitem__)
        others = [b for b in range(len(self.room)) if b != a and self.room[b]]
        while self.items[a]:
            step = self._step(a, others)
            if step is None:
                return False
            self.exchange(a, *step)
        last = len(self.items) - 1
        self.items[a], self.room[a] = self.items[last], self.room[last]
        self.items.pop()
        self.room.pop()
        return True

    def _step(self, a: int, others: list[int]):
        source = self.items[a]
        for item in reversed(source):
            fits = [b for b in others if self.room[b] >= item[0]]
            if fits:
                return [item], min(fits, key=self.room.__getitem__), []
        for b in others:
            room, items = self.room[b], self.items[b]
            if not room:
                continue
            for item in reversed(source):  # one for one
                k = bisect_left(items, (item[0] - room, -1))
                if k < len(items) and items[k][0] < item[0]:
                    return [item], b, [items[k]]
            for item in reversed(source):  # one for two
                if pair := _pair_between(items, item[0] - room, item[0] - 1):
                    return [item], b, pair
            for item in items:  # two for one
                if pair := _pair_between(source, item[0] + 1, item[0] + room):
                    return pair, b, [item]
        return None


def _pair_between(items: list[tuple[int, int]], least: int, most: int):
    """Two of the sorted ``items`` whose lengths sum to ``least..most``."""
    i, j = 0, len(items) - 1
    while i < j:
        total = items[i][0] + items[j][0]
        if total < least:
            i += 1
        elif total > most:
            j -= 1
        else:
            return [items[i], items[j]]
    return None


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences, each a list of positions in ``lengths``. Lengths lie between
    1 and ``capacity``."""
    packed = Sequences(capacity)
    packed.place_largest_first(lengths)
    fewest = -(-sum(lengths) // capacity)
    while len(packed.items) > fewest and packed.empty_one():
        pass
    return [[piece for _, piece in reversed(items)] for items in packed.items]


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) plus ``sequence_id`` and the
    ``offset`` of each piece in its sequence, without gaps.

    Lengths lie between 1 and ``capacity``; a longer piece is an error. No
    pieces give no rows.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    left = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).checkpoint()
    columns, done, level, before = left.columns, [], 0, None

    def pack_group(level: int, last: bool):
        def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
            settled = np.ones(len(rows), bool)
            for k, own in enumerate(pack_lengths(lengths.tolist(), capacity)):
                sizes = lengths[own]
                sequence[own] = (level << 56) + (int(key[0]) << 24) + k
                offset[own] = np.cumsum(sizes) - sizes
                settled[own] = last or sizes.sum() >= REOPEN_BELOW * capacity
            return rows.assign(sequence_id=sequence, offset=offset, _settled=settled)[[*columns, "_settled"]]

        return pack

    while True:
        groups = max(1, -(-left.count() // GROUP_PIECES))
        last = groups == 1 or groups == before
        packed = (
            left.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
            .groupBy("_group")
            .applyInPandas(pack_group(level, last), left.withColumn("_settled", F.lit(True)).schema)
            .checkpoint()
        )
        done.append(packed.where("_settled").select(columns))
        if last:
            break
        left, before, level = packed.where("NOT _settled").select(columns), groups, level + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenise, cut and pack ``docs``; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
