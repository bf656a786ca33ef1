"""Token counts of whole texts, by byte-pair merging in arrays.

Counting needs no ids, only how many symbols survive the merges. New pieces of
text are split as the tokenizer file says and held as one ragged array of
symbols. In every round each sequence looks up its lowest-ranked neighbouring
pair and merges all its occurrences at once; sequences without a pair left are
done. Pieces already counted in the same task are looked up.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.llm.batches import text_slices
from crashkit.llm.tokens import REMEMBERED_BYTES, PieceTable, cut_at_white_space, cut_before_spaces, piece_text

NO_PAIR = np.iinfo(np.int32).max

# How byte-level tokenizers split text that their file gives no pattern for.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next free one from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts for one byte-pair tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.symbols = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last_symbols = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        self.width = max(vocab.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        # Joining drops the word end of the first part, which only last parts have.
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_order]
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        kinds = {s["type"] for s in steps}
        if not kinds <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unknown normalisation in {path}: {sorted(kinds)}")
        self.normalises = bool(kinds)
        splits = [s for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN)
        self.cut = cut_at_white_space if splits else cut_before_spaces
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self._forget()

    def _forget(self) -> None:
        self.table, self.counts = PieceTable(), np.empty(0, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], NO_PAIR)

    def surviving(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each word keeps when nothing more can be merged."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.symbols[raw], np.cumsum(sizes) - 1
        symbols[ends] = self.last_symbols[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        counts = np.zeros(len(words), np.int64)
        rank = np.full(len(symbols), NO_PAIR, np.int32)  # of a symbol with the next one
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(rank, first)
            counts[word[first]] = length
            if (lowest == NO_PAIR).any():
                open_ = np.repeat(lowest != NO_PAIR, length)
                symbols, word, rank = symbols[open_], word[open_], rank[open_]
                length, lowest = length[lowest != NO_PAIR], lowest[lowest != NO_PAIR]
                if not len(symbols):
                    break
            hit = rank == np.repeat(lowest, length)
            # In a run such as "aaa" with the pair "aa", every other hit counts.
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            now = at - np.arange(len(at))  # each earlier merge took one place
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.union1d(now, now[now > 0] - 1)
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return counts

    def _learn(self) -> None:
        new, self.table.new = self.table.new, []
        if not new:
            return
        counts = np.zeros(len(new), np.int64)
        words, owner = [], []
        for k, piece in enumerate(new):
            text = piece_text(piece)
            parts = [text]
            if self.special and "<" in text:
                parts = self.special.split(text)
                counts[k] = len(parts) - 1
            for part in parts:
                if self.normalises:
                    # A capital sigma is lowered alike wherever it stands.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found = self.words.findall(part)
                words += found
                owner += [k] * len(found)
        if words:
            np.add.at(counts, owner, self.surviving([w.encode("utf-8", "replace") for w in words]))
        self.counts = np.concatenate([self.counts, counts])

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if self.table.bytes > REMEMBERED_BYTES:
            self._forget()
        pieces = [self.cut(t) for t in texts]
        numbers = self.table.numbers([p for text in pieces for p in text])
        self._learn()
        before = np.concatenate([[0], np.cumsum(self.counts[numbers])])
        ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        return np.diff(before[ends])


@functools.lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    """This worker's counter for a tokenizer file."""
    return MergeCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null or empty text has no tokens. Rows with equal or null ids each get
    their own row; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer)
        for rows, texts in text_slices(batches, 1):
            tokens = own.count(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).cast("long"), text, size).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
