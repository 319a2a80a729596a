"""Tokens of two vocabularies matched up within each text.

Both tokenizers read the whole text. Places where tokens of both end and both go on
with a token that begins with a space are anchors: they cut a text into windows of
a word or so. What a window's tokens have in common depends on their ids alone, so
each pair of id tuples is aligned once and looked up from then on.
"""

from __future__ import annotations

import array
import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.bpe import _byte_of_symbol

#: How byte-level vocabularies of this kind cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken can't cut runs of white space much longer than this; the tokenizers library can.
LONG_SPACE = re.compile(r"\s{50000}")
#: Windows kept by a worker before it starts afresh, and the most tokens of a kept window.
WINDOWS, WINDOW_TOKENS = 200_000, 32
#: Characters of ``groups`` after which a worker hands on its rows.
BATCH_CHARS = 8_000_000

ALIGNED = "n_a bigint, n_b bigint, groups string, links array<int>"
SCORES = "n_best bigint, count_sum bigint"


def byte_level_tokens(text: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary in the tokenizers library's format."""
    byte, vocab = _byte_of_symbol(), json.loads(text)["model"]["vocab"]
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(byte[c] for c in token if c in byte)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of ids that can end together, ascending, as ``a << 32 | b``.

    Tokens that end at one byte of a text agree up to there, so the shorter is an
    ending of the longer. That leaves fewer pairs than the tokens have bytes, however
    large the corpus.
    """
    def endings(longer: list[bytes], shorter: list[bytes]) -> Iterator[tuple[int, int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(longer):
            for start in range(len(token)):
                for other in ids.get(token[start:], ()):
                    yield i, other

    pairs = set(endings(a_tokens, b_tokens)) | {(a, b) for b, a in endings(b_tokens, a_tokens)}
    return np.array(sorted(a << 32 | b for a, b in pairs), np.int64)


class _Windows(dict):
    """Groups and links by a window's ids of both vocabularies. Ids are packed, which takes far less memory than tuples."""

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]):
        super().__init__()
        self.a_size, self.b_size = list(map(len, a_tokens)), list(map(len, b_tokens))
        self.name = list(map(str, range(max(len(a_tokens), len(b_tokens)))))
        self.number = {pair: i for i, pair in enumerate(possible_links(a_tokens, b_tokens).tolist())}

    def __missing__(self, ids: tuple[bytes, bytes]) -> tuple[str, bytes]:
        a, b = array.array("i", ids[0]), array.array("i", ids[1])
        name, a_size, b_size = self.name, self.a_size, self.b_size
        if len(a) == 1 or len(b) == 1:  # windows end together, so this is one group
            group = f"{','.join([name[t] for t in a])}|{','.join([name[t] for t in b])}"
            return self.kept(ids, (group, array.array("i", [self.number[a[-1] << 32 | b[-1]]]).tobytes()))
        groups, links, others = [], array.array("i"), iter(b)
        ahead, a_names, b_names = 0, [], []  # bytes by which b is ahead of a, and the open group
        for token in a:
            ahead -= a_size[token]
            a_names.append(name[token])
            while ahead < 0:
                other = next(others)
                ahead += b_size[other]
                b_names.append(name[other])
            if ahead == 0:
                groups.append(f"{','.join(a_names)}|{','.join(b_names)}")
                links.append(self.number[token << 32 | other])
                a_names, b_names = [], []
        return self.kept(ids, (";".join(groups), links.tobytes()))

    def kept(self, ids: tuple[bytes, bytes], found: tuple[str, bytes]) -> tuple[str, bytes]:
        if len(ids[0]) + len(ids[1]) <= 4 * WINDOW_TOKENS:
            if len(self) >= WINDOWS:
                self.clear()
            self[ids] = found
        return found


class _Aligner:
    """Both tokenizers and what is known of their vocabularies, once per Python process."""

    def __init__(self, vocabulary: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = vocabulary
        self.a_tokens, self.b_tokens = byte_level_tokens(vocabulary), piece_tokens(model)
        spec = json.loads(vocabulary)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"]["".join(m)] for m in merges]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        special = {t["id"] for t in spec.get("added_tokens", [])}
        ranks = {token: i for i, token in enumerate(self.a_tokens) if token and i not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.windows = _Windows(self.a_tokens, self.b_tokens)
        self.a_size, self.b_size = (np.array(x, np.int64) for x in (self.windows.a_size, self.windows.b_size))
        self.a_space, self.b_space = (np.array([t[:1] == b" " for t in tokens]) for tokens in (self.a_tokens, self.b_tokens))

    @functools.cached_property
    def slow_encoder(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) > 50_000 and LONG_SPACE.search(text):
            return np.array(self.slow_encoder.encode(text, add_special_tokens=False).ids, np.int32)
        return self.encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def align(self, text: str | None) -> tuple[int, int, str, bytes] | None:
        """Sizes, groups and packed links of a text, or None if the tokens don't spell it."""
        if not text:
            return None
        pieces, data = self.pieces.encode(text), b" " + text.encode()
        # Byte-level tokens spell any text; pieces may not.
        if b"".join(map(self.b_tokens.__getitem__, pieces)) != data:
            return None
        a, b = self.encode(" " + text), np.array(pieces, np.int32)
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_cuts, b_cuts = np.flatnonzero(self.a_space[a[1:]]) + 1, np.flatnonzero(self.b_space[b[1:]]) + 1
        # Where a token of each vocabulary ends and one with a space follows.
        marks = np.full(len(data) + 1, -1, np.int32)
        marks[a_ends[a_cuts - 1]] = a_cuts
        shared = marks[b_ends[b_cuts - 1]]
        a_at = [0, *(shared[shared >= 0] * 4).tolist(), 4 * len(a)]
        b_at = [0, *(b_cuts[shared >= 0] * 4).tolist(), 4 * len(b)]
        windows, a_ids, b_ids = self.windows, a.tobytes(), b.tobytes()
        found = [windows[a_ids[i:j], b_ids[k:m]] for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
        return len(a), len(b), ";".join([w[0] for w in found]), b"".join([w[1] for w in found])


@functools.lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> _Aligner:
    return _Aligner(vocabulary, model)


def _packed(rows: list[tuple[int, int, str, bytes]]) -> pa.StructArray:
    n_a, n_b, groups, links = zip(*rows, strict=True)
    ends = np.cumsum([0, *(len(x) // 4 for x in links)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int32)))
    return pa.StructArray.from_arrays([pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), lists],
                                      names=["n_a", "n_b", "groups", "links"])


class TokenAligner:
    """Alignments between a byte-level vocabulary (a) and a sentencepiece model (b).

    The driver reads both files once and broadcasts them (some MB, whatever the corpus).
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str, model_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            vocabulary = file.read()
        with open(model_path, "rb") as file:
            model = file.read()
        self.spark = spark
        self.pairs = possible_links(byte_level_tokens(vocabulary), piece_tokens(model))
        self.files = spark.sparkContext.broadcast((vocabulary, model))

    def align(self, text: Column | str) -> Column:
        """A struct for each text, read with a space before it: ``n_a`` and ``n_b``, its number
        of tokens; ``groups``, the ids between places where tokens of both end, such as
        ``a1,a2|b1;a3|b2,b3``; and ``links``, a number for each pair of tokens that end together.

        Special tokens' strings are plain text. Null and empty texts, and those that
        the tokens don't spell exactly, have no tokens, and ``groups`` is ''. Texts of any
        length are read whole, and rows don't depend on each other.
        """
        files = self.files

        @F.arrow_udf(ALIGNED)
        def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            aligner = _aligner(*files.value)
            for texts in batches:
                rows, size = [], 0
                for i, text in enumerate(texts, 1):
                    rows.append(aligner.align(text.as_py()) or (0, 0, "", b""))
                    size += len(rows[-1][2])
                    if size > BATCH_CHARS or i == len(texts):
                        yield _packed(rows)
                        rows, size = [], 0

        return aligned(text)

    def link_counts(self, links: DataFrame) -> DataFrame:
        """How often each pair of tokens is linked in a column ``links``: ``link``, ``count``.

        A link's tokens stand in ``pairs``, which has a row for each of them; its size is
        fixed by the vocabularies.
        """
        return links.select(F.explode("links").alias("link")).groupBy("link").count()

    def link_scores(self, links: Column | str, counts: DataFrame) -> Column:
        """A struct for each list of links: ``n_best``, those counted as often as any link of
        their b token in ``counts``, and ``count_sum``, the sum of their counts."""
        table = counts.select("link", "count").toArrow()  # no more rows than ``pairs``
        count = np.zeros(len(self.pairs), np.int64)
        count[table["link"].to_numpy()] = table["count"].to_numpy()
        b_token = self.pairs & 0xFFFFFFFF
        most = np.zeros(int(b_token.max()) + 1, np.int64)
        np.maximum.at(most, b_token, count)
        known = self.spark.sparkContext.broadcast((count, (count == most[b_token]).astype(np.int64)))

        @F.arrow_udf(SCORES)
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                flat = rows.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(np.append(0, rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                sums = [np.append(0, np.cumsum(x[flat]))[ends] for x in known.value]
                yield pa.StructArray.from_arrays([pa.array(np.diff(sums[1])), pa.array(np.diff(sums[0]))],
                                                 names=["n_best", "count_sum"])

        return scored(links)
