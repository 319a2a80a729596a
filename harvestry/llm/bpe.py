"""Byte-level BPE encoding and decoding of whole text columns.

Encoding doesn't replay the merges. An Aho-Corasick automaton over the
vocabulary finds the longest token at every byte of a piece; the encoder takes
those greedily and steps back whenever two neighbouring tokens could not have
come out of the merges next to each other. Such pairs are looked up in a
compatibility table, filled as pairs are met. A sequence whose neighbours are
all compatible is exactly what the merges give, and every position is left at
most once per token prefix, so the time is linear in the piece's length.

Decoding gathers the bytes of all ids at once through a table of offsets into
the concatenated vocabulary.
"""

from __future__ import annotations

import array
import functools
import itertools
import json
import math
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType


def _class(kind: str) -> str:
    """The characters of a general category below U+10000, as ranges of a regular expression."""
    inside = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] == kind]
    runs = itertools.groupby(enumerate(inside), key=lambda x: x[1] - x[0])
    ends = ([c for _, c in run] for _, run in runs)
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in ends)


LETTER, NUMBER = _class("L"), _class("N")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies cut text into pieces before merging: contractions,
#: letters, numbers and other signs with a space before them, and white space.
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                   rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Entries kept by each of a worker's tables before they start afresh.
TABLE_ENTRIES = 250_000
#: Ids decoded at once; bounds the gather's index array.
DECODE_IDS = 1_000_000


class _Unsettled(Exception):
    """A piece holds a character that ``PIECE`` may put in the wrong class."""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTexts:
    """What the tokens of a byte-level vocabulary in the tokenizers library's format spell."""

    def __init__(self, text: str):
        spec = json.loads(text)
        byte = _byte_of_symbol()
        tokens = {i: bytes(map(byte.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        data = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.data = np.frombuffer(b"".join(data), np.uint8)
        self.starts = np.concatenate(([0], np.cumsum([len(d) for d in data]))).astype(np.int32)

    def decode(self, ids: np.ndarray, row_ends: np.ndarray) -> pa.Array:
        """Texts of consecutive rows of ids; ``row_ends`` are the rows' ends within ``ids``."""
        lengths = self.starts[ids + 1] - self.starts[ids]
        ends = np.cumsum(lengths, dtype=np.int64)
        shift = (self.starts[ids] - (ends - lengths)).astype(np.int32)
        data = self.data[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        offsets = np.concatenate(([0], np.concatenate(([0], ends))[row_ends])).astype(np.int32)
        rows = pa.Array.from_buffers(pa.binary(), len(row_ends),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return rows.cast(pa.string())
        except pa.ArrowInvalid:  # ids that don't spell whole characters
            return pa.array([r.as_py().decode("utf-8", "replace") for r in rows], pa.string())


class BytePairVocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, text: str):
        spec = json.loads(text)
        byte = _byte_of_symbol()
        vocab: dict[str, int] = spec["model"]["vocab"]
        latin = {i: "".join(chr(byte[c]) for c in token) for token, i in vocab.items()}
        self.id_of = {token: i for i, token in latin.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank_of = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made_of = {vocab[a + b]: (rank, vocab[a], vocab[b]) for rank, (a, b) in enumerate(merges)}
        if len(self.made_of) < len(merges) or len(self.made_of) + 256 < len(vocab):
            raise ValueError("every token of the vocabulary must come from one merge of its own")
        self.right_edge = functools.cache(lambda token: self._edge(token, 1))
        self.left_edge = functools.cache(lambda token: self._edge(token, 0))
        self.length = {i: len(token) for i, token in latin.items()}
        self.latin = latin
        self.automaton = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            if len(token) > 1:
                self.automaton.add_word(token, (len(token) - 1, i))
        self.automaton.make_automaton()
        self._shorter: dict[int, int] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._pieces = _PieceTable(self)
        self._special_split = (re.compile("(" + "|".join(map(re.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one end of a token while it is merged together: each part,
        from the single byte to the whole token, and the rank of the merge that ends it."""
        edge: list[tuple[int, float]] = []
        end = math.inf
        while True:
            edge.append((token, end))
            if token not in self.made_of:
                return edge[::-1]
            end, *parts = self.made_of[token]
            token = parts[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave this pair of tokens as it is.

        They don't if two parts meeting at the border have a merge of their own
        that comes before the merges that take either part into its token. Among
        merges of one rank the leftmost comes first.
        """
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) >= TABLE_ENTRIES:
                self._compatible.clear()
            lefts, rights = self.right_edge(left), self.left_edge(right)
            i = j = 0
            known = True
            while i < len(lefts) and j < len(rights):
                (a, a_ends), (b, b_ends) = lefts[i], rights[j]
                rank = self.rank_of.get((a, b), math.inf)
                if rank < a_ends and rank <= b_ends and rank < math.inf:
                    known = False
                    break
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            self._compatible[left, right] = known
        return known

    def shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        known = self._shorter.get(token)
        if known is None:
            text = self.latin[token]
            known = next((self.id_of[text[:n]] for n in range(len(text) - 1, 0, -1)
                          if text[:n] in self.id_of), -1)
            self._shorter[token] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        if text in self.id_of:
            return [self.id_of[text]]
        length, compatible = self.length, self.compatible
        longest = [self.id_of[c] for c in text]
        for end, (back, token) in self.automaton.iter(text):
            longest[end - back] = token  # ends ascend, so the longest stays
        open_at = bytearray(b"\1") * (len(text) + 1)  # positions from which the rest may still fit
        ids: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if open_at[end] and (not ids or compatible(ids[-1], token)):
                ids.append(token)
                if end == len(text):
                    return ids
                at, token = end, longest[end]
            else:
                while (token := self.shorter(token)) < 0:
                    open_at[at] = 0
                    token = ids.pop()
                    at -= length[token]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; a special token's string counts as that token."""
        parts = self._special_split.split(text) if self._special_split else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(_packed([self.special[part]]))
            elif part:
                try:
                    found.append(b"".join(map(self._pieces.__getitem__, PIECE.findall(part))))
                except _Unsettled:
                    found.append(self._encode_as_library(part))
        return np.frombuffer(b"".join(found), np.int32)

    def _encode_as_library(self, text: str) -> bytes:
        """For rare letters: pieces as the tokenizers library cuts them."""
        from tokenizers import pre_tokenizers

        cut = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return b"".join(_packed(self.encode_piece(text[start:end]))
                        for _, (start, end) in cut.pre_tokenize_str(text))


def _packed(ids: list[int]) -> bytes:
    return array.array("i", ids).tobytes()


class _PieceTable(dict):
    """Packed ids by piece, so that each distinct word is encoded once per worker."""

    def __init__(self, vocabulary: BytePairVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        # Letters and numbers above U+FFFF, and characters newer than this Python's tables.
        if not piece.isascii() and any((kind := unicodedata.category(c)) == "Cn" or
                                       (c > "\uffff" and kind[0] in "LN") for c in piece):
            raise _Unsettled
        ids = _packed(self.vocabulary.encode_piece(piece))
        if len(piece) <= 64:
            if len(self) >= TABLE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


@functools.lru_cache(maxsize=4)
def _loaded(kind: type, text: str) -> BytePairVocabulary | TokenTexts:
    """The vocabulary for encoding or decoding, built once per Python process."""
    return kind(text)


class BytePairEncoder:
    """Column functions for one vocabulary file.

    The driver reads ``path`` once and broadcasts its text (one to two MB, whatever
    the corpus), so executors need no copy of the file. Null texts and null id
    lists give null; an empty text gives an empty list and the reverse. Rows are
    independent of each other: repeated rows and extra columns need no care.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            shared: Broadcast[str] = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _loaded(BytePairVocabulary, shared.value)
            for texts in batches:
                parts, ends, total = [], [0], 0
                for text in texts:
                    text = text.as_py()
                    if text:
                        parts.append(vocabulary.encode(text))
                        total += len(parts[-1])
                    ends.append(total)
                ids = np.concatenate(parts) if parts else np.empty(0, np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids),
                                               mask=texts.is_null())

        @F.arrow_udf(StringType())
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _loaded(TokenTexts, shared.value)
            for rows in batches:
                ids = rows.flatten().to_numpy(zero_copy_only=False)
                sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends, texts, first, done = np.cumsum(sizes, dtype=np.int64), [], 0, 0
                while first < len(rows):
                    last = max(first + 1, int(np.searchsorted(ends, done + DECODE_IDS, "right")))
                    texts.append(vocabulary.decode(ids[done:ends[last - 1]], ends[first:last] - done))
                    first, done = last, int(ends[last - 1])
                text = pa.concat_arrays(texts) if texts else pa.array([], pa.string())
                yield pc.if_else(rows.is_null(), pa.scalar(None, pa.string()), text)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids (``array<int>``) of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of a column of token ids."""
        return self._decode(ids)
