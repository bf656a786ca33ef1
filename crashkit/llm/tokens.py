"""Token ids of whole texts, encoding each distinct piece of text only once.

Encoding is the expensive step and most pieces of a corpus repeat. A text is
cut where the tokenizer always starts a new token whatever stands around it,
so the ids of the text are the ids of its pieces in a row. Every task keeps the
pieces it has seen, in a table whose memory is bounded. New words of Latin letters
go straight to the tokenizer's model.
"""

from __future__ import annotations

import functools
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from crashkit.llm.batches import ragged_take, slices

# Memory for the pieces that one Python worker remembers. Besides its text and
# ids, each takes about this much.
REMEMBERED_BYTES = 120_000_000
PIECE_BYTES = 200
# New pieces encoded at once, and characters of them.
ENCODED_PIECES, ENCODED_CHARS = 20_000, 1_000_000

_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# White space other than spaces and line feeds.
_OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


# A comma or full stop beside anything but white space, digits and Latin letters. One
# letter is left out: in lower case it ends in an accent, which counts as punctuation.
_BESIDE = r"[^ \t\n\r\f\v0-9A-Za-zÀ-ÖØ-öø-įı-ſ]"
_MARKS_IN_A_ROW = re.compile(rf"[.,](?:{_BESIDE}|(?<={_BESIDE}.))")


def cut_at_white_space(text: str) -> list[bytes]:
    """Pieces for tokenizers that drop white space: they never join what
    ASCII white space separates."""
    return text.encode("utf-8", "surrogatepass").split()


def cut_at_white_space_and_marks(text: str) -> list[bytes]:
    """The same for tokenizers that also part letters from punctuation. A word is
    then one piece, whether a comma or full stop follows it or not."""
    raw = text.encode("utf-8", "surrogatepass")
    return raw.split() if _MARKS_IN_A_ROW.search(text) else raw.replace(b",", b" ,").replace(b".", b" .").split()


def cut_before_spaces(text: str) -> list[str | tuple[str]]:
    """Pieces for byte-level tokenizers that keep white space. A single space
    between two other characters always begins a token, and a single line feed is
    one; longer white space is left inside a piece because its split depends on
    what follows.

    The first piece is given in a tuple, the others without their space."""
    if not text:
        return []
    ends, runs = (text[0], text[-1]), ("  ", " \n", "\n ", "\n\n")
    if " " in ends or "\n" in ends or any(run in text for run in runs) or _OTHER_SPACE.search(text):
        first, *others = _BEFORE_SINGLE_SPACE.split(text)
        return [(first,), *[p[1:] for p in others]]
    first, *others = text.replace("\n", " \n").split(" ")
    return [(first,), *others]


def piece_text(piece: bytes | str | tuple[str]) -> str:
    """The text that a piece of either cut stands for."""
    if isinstance(piece, bytes):
        return piece.decode("utf-8", "replace")
    if isinstance(piece, tuple):
        return piece[0]
    return piece if piece[0] == "\n" else " " + piece


def _parts_marks(tokenizer: Tokenizer) -> bool:
    """Whether a comma or full stop beside letters or digits is always a word of its own."""
    if tokenizer.pre_tokenizer is None or any("," in t.content or "." in t.content for t in tokenizer.get_added_tokens_decoder().values()):
        return False
    words = [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a,b.c,1.2")]
    return words == ["a", ",", "b", ".", "c", ",", "1", ".", "2"]


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer's model gets to see of each Latin letter. Empty if letters
    in a row are not always one word of these forms."""
    if any(token.content.strip().isalpha() for token in tokenizer.get_added_tokens_decoder().values()):
        return {}

    def words(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []

    forms = {i: words(chr(i)) for i in range(0x180) if chr(i).isalpha()}
    forms = {i: form[0] for i, form in forms.items() if len(form) == 1}
    row = "".join(map(chr, forms))
    whole = all(words(text) == [text.translate(forms)] for text in (row, row[::-1]))
    return forms if whole else {}


def _ids_in_a_row(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class PieceTable(dict):
    """Numbers pieces in order of first sight and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list = []
        self.bytes = 0

    def __missing__(self, piece):
        self[piece] = number = len(self)
        self.bytes += PIECE_BYTES + 2 * len(piece)
        self.new.append(piece)
        return number

    def numbers(self, pieces: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))


class PieceEncoder:
    """Ids of texts by a tokenizer file, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = self.tokenizer.encode("a b", add_special_tokens=False).tokens[-1].startswith("Ġ")
        if self.keeps_space:
            self.cut = cut_before_spaces
            vocab = self.tokenizer.get_vocab()
            self.begins = np.zeros(max(vocab.values()) + 1, bool)  # ids that only the first token of a piece has
            self.begins[[i for token, i in vocab.items() if token[0] in "ĠĊ"]] = True
        else:
            self.cut = cut_at_white_space_and_marks if _parts_marks(self.tokenizer) else cut_at_white_space
        self.model, self.letters = self.tokenizer.model, _letter_forms(self.tokenizer)
        self.word = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)")
        self._forget()

    def _forget(self) -> None:
        self.table, self.seen = PieceTable(), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep only the pieces seen again since the last time; most are rare."""
        kept, pieces = np.flatnonzero(self.seen > 1), list(self.table)
        ids, lengths = ragged_take(self.ids, self.starts[kept], self.lengths[kept]), self.lengths[kept]
        self._forget()
        self.table.numbers([pieces[i] for i in kept])
        self.table.new = []
        if self.table.bytes > REMEMBERED_BYTES // 2:
            self._forget()
            return
        self.ids, self.lengths, self.starts = ids, lengths, np.cumsum(lengths) - lengths
        self.seen = np.zeros(len(kept), np.int64)

    def _learn(self) -> None:
        new, self.table.new = self.table.new, []
        if not new:
            return
        starts, lengths, ids, at = np.empty(len(new), np.int64), np.empty(len(new), np.int64), [self.ids], len(self.ids)
        pieces = [piece_text(p) for p in new]
        ways = np.array([self._way(piece, text) for piece, text in zip(new, pieces)])
        for way, encode in enumerate((self._encode_words, self._encode_row, self._encode_each)):
            own = np.flatnonzero(ways == way)
            first = 0
            for texts in slices([pieces[i] for i in own], ENCODED_CHARS, ENCODED_PIECES):
                found, sizes = encode(texts)
                these = own[first : first + len(texts)]
                starts[these], lengths[these] = at + np.cumsum(sizes) - sizes, sizes
                ids.append(found)
                at, first = at + len(found), first + len(texts)
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate(ids)

    def _way(self, piece: bytes | str | tuple[str], text: str) -> int:
        """0 for words of common letters, 1 for pieces that can be encoded in a row, 2 for others."""
        if not self.keeps_space:
            return 0 if self.word.fullmatch(text) else 2
        if isinstance(piece, tuple):
            return 2
        if self.word.fullmatch(piece):
            return 0
        return 1 if piece.removeprefix("\n").isprintable() and " " not in piece else 2

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Straight from the tokenizer's model: with nothing to split, the steps
        before it only change letters, and they cost more than it does."""
        tokenize, forms = self.model.tokenize, self.letters | {ord(" "): "Ġ"}
        return _ids_in_a_row([[token.id for token in tokenize(text.translate(forms))] for text in texts])

    def _encode_row(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """From one call, which costs less than one for each."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, np.uint32)
        first = np.flatnonzero(self.begins[ids])
        if len(first) != len(texts):  # a special token has taken a space in
            return self._encode_each(texts)
        return ids, np.diff(first, append=len(ids))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _ids_in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), and how many belong to each text."""
        if self.table.bytes > REMEMBERED_BYTES:
            self._forget_rare()
        pieces = [self.cut(t) for t in texts]
        numbers = self.table.numbers([p for text in pieces for p in text])
        self._learn()
        seen = np.bincount(numbers, minlength=len(self.table))
        seen[: len(self.seen)] += self.seen
        self.seen = seen
        lengths = self.lengths[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        return ragged_take(self.ids, self.starts[numbers], lengths), np.diff(before[np.concatenate([[0], ends])])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; it keeps what it has learnt
    from one task to the next."""
    return PieceEncoder(path)
