"""Stretches of a text that repeat the same words over and over.

A run of period ``q`` agrees with itself ``q`` words further on. For each power of two
``size``, texts are cut into blocks of ``size`` words, and each block is compared with all
places from ``size`` to just under ``2 * size`` words after it at once: the sums of squared
differences are a convolution, worked out with whole numbers by a number-theoretic
transform. Where a sum is zero the block occurs again. A distance at which two
neighbouring blocks occur again is then extended word by word to the whole run.

A run of at least four periods holds such a pair of blocks within its first words, and
no other distance of that scale fits both unless the true period is shorter. So the
work grows with the text's length times the square of its logarithm at most.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestry.llm.words import mixed

#: A prime with transforms of up to 2**30 numbers (texts hold fewer words), and a generator.
#: Products of two numbers below it fit into 64 bits.
PRIME, GENERATOR = np.uint64(3 * 2 ** 30 + 1), 5
#: Numbers transformed at once, and words of short texts that are searched together.
SLAB, TOGETHER = 1 << 20, 1 << 17
#: Least number of periods in a run, and least number of words.
PERIODS, WORDS = 4, 6


@functools.cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``size``, for half a turn."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        step = np.uint64(pow(root, len(powers), int(PRIME)))
        powers = np.concatenate((powers, powers * step % PRIME))
    return powers[:size // 2]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, with values in bit-reversed order."""
    n, size = rows.shape
    part = size
    while part > 1:
        x = rows.reshape(n, -1, 2, part // 2)
        low, high = x[:, :, 0], x[:, :, 1]
        rows = np.stack(((low + high) % PRIME, (low + PRIME - high) % PRIME * _roots(part, False) % PRIME), axis=2)
        part //= 2
    return rows.reshape(n, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    n, size = rows.shape
    part = 2
    while part <= size:
        x = rows.reshape(n, -1, 2, part // 2)
        low, high = x[:, :, 0], x[:, :, 1] * _roots(part, True) % PRIME
        rows = np.stack(((low + high) % PRIME, (low + PRIME - high) % PRIME), axis=2)
        part *= 2
    return rows.reshape(n, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """For each block, whether it occurs again ``size``, ``size + 1``, ... words further on.

    ``blocks`` are numbers of blocks, and ``words`` go on for ``3 * size`` words after
    the last of them.
    """
    starts = blocks[:, None] * size
    block = words[starts + np.arange(size)]
    after = words[starts + np.arange(size, 3 * size)]
    reversed_block = np.zeros((len(blocks), 2 * size), np.uint64)
    reversed_block[:, :size] = block[:, ::-1]
    products = transform_back(transform(reversed_block) * transform(after) % PRIME)[:, size - 1:2 * size - 1]
    squares = np.cumsum(np.pad(after * after % PRIME, ((0, 0), (1, 0))), axis=1)
    both = (squares[:, size:2 * size] - squares[:, :size] + (block * block % PRIME).sum(axis=1)[:, None]) % PRIME
    return both == products * np.uint64(2) % PRIME


def _agree(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, or before it if ``step`` is -1, agree with those ``period`` further on."""
    found, width = 0, 16
    while True:
        if step > 0:
            end = min(at + found + width, len(words) - period)
            same = words[at + found:end] == words[at + found + period:end + period]
        else:
            start = max(at - found - width, 0)
            same = (words[start:at - found] == words[start + period:at - found + period])[::-1]
        if not same.all():
            return found + int(np.argmin(same))
        found += len(same)
        if len(same) < width:
            return found
        width *= 2


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of at least four periods and six words as (start, length, period), by start and period.

    ``codes`` has a number for each word; equal words, and no others, have equal numbers.
    """
    n = len(codes)
    # How far each word is from where it stands next. A block can only occur again within
    # reach if all its words do.
    order = np.argsort(codes, kind="stable")
    ahead = np.full(n, n, np.int64)
    again = codes[order[1:]] == codes[order[:-1]]
    ahead[order[:-1][again]] = (order[1:] - order[:-1])[again]
    # Scrambled, so that squares add up to a multiple of the prime by chance once in 2**63 pairs
    # of blocks; extending the match shows it then.
    spread = mixed(codes.astype(np.uint64)) % PRIME
    found: dict[tuple[int, int], int] = {}
    size = 1
    while PERIODS * size <= n:
        if size > 1:
            ahead = np.maximum(ahead[:len(ahead) // 2 * 2:2], ahead[1::2])
        near = ahead < 2 * size
        pairs = np.flatnonzero(near[:-1] & near[1:])
        if len(pairs):
            padded = np.concatenate((spread, np.zeros(4 * size, np.uint64)))
        reached: dict[int, int] = {}
        for i in range(0, len(pairs), max(1, SLAB // (4 * size))):
            some = pairs[i:i + max(1, SLAB // (4 * size))]
            blocks = np.union1d(some, some + 1)
            fits = occurrences(padded, blocks, size)
            at = np.searchsorted(blocks, some)
            both = fits[at] & fits[at + 1]
            one = both.sum(axis=1) == 1  # several distances mean a shorter period
            for block, distance in zip(some[one].tolist(), (both[one].argmax(axis=1) + size).tolist()):
                start = block * size
                if start + 2 * size <= reached.get(distance, 0):
                    continue  # inside the run found last
                more = _agree(codes, start, distance, 1)
                reached[distance] = start + more
                start -= (before := _agree(codes, start, distance, -1))
                length = before + more + distance
                if length >= PERIODS * distance:
                    found.setdefault((start, length), distance)  # shorter periods come first
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items() if length >= WORDS)


def _runs_of_texts(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and the text without their repeats."""
    codes, words, starts = [], [], [0]
    for text in texts:
        own = text.split()
        numbers: dict[bytes, int] = {}
        # Texts searched together share no number, so that no run crosses from one to the next.
        codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in own), np.int64, len(own)) + starts[-1])
        words.append(own)
        starts.append(starts[-1] + len(own))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(codes)):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - starts[text], length, period))
    for own, found in zip(words, runs, strict=True):
        if found:
            drop = np.zeros(len(own) + 1, np.int64)
            for start, length, period in found:
                drop[start + period] += 1
                drop[start + length] -= 1
            own = [w for w, n in zip(own, np.cumsum(drop)) if n == 0]
        yield found, b" ".join(own)


RUNS = "runs array<struct<start: int, length: int, period: int>>, collapsed string"


def periodic_runs(text: Column | str) -> Column:
    """A struct for each text: its ``runs``, and ``collapsed``, the text with each run's first period only.

    Words are set apart by white space. A run is a stretch of words with smallest period
    ``period`` (words that far apart are equal) that can't be made longer; it has at least
    four periods and six words. Runs come by start, then period; ``start`` counts words from
    0. A word is left out of ``collapsed`` if any run has it after its first period, and
    the kept words stand one space apart. Null and empty texts have no runs and collapse
    to ''. Texts of any length are searched whole, and rows don't depend on each other.
    """
    @F.arrow_udf(RUNS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
        for texts in batches:
            runs, collapsed, waiting, size = [], [], [], 0
            for i, text in enumerate(texts.cast(pa.binary()), 1):
                waiting.append(text.as_py() or b"")
                size += len(waiting[-1]) // 4
                if size >= TOGETHER or i == len(texts):
                    for row_runs, row_text in _runs_of_texts(waiting):
                        runs.append(row_runs)
                        collapsed.append(row_text)
                    waiting, size = [], 0
            ends = pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32))
            flat = np.array([r for row in runs for r in row], np.int32).reshape(-1, 3)
            spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(run))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, spans), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             names=["runs", "collapsed"])

    return found(text)
