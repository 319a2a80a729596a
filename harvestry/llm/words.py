"""Words as 64-bit numbers that are the same in every process and run."""

from __future__ import annotations

import functools
import re

import numpy as np
import xxhash

#: Odd constants that spread neighbouring values over all 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _breaks(pattern: str) -> np.ndarray:
    """Which bytes of UTF-8 end a word: those ASCII characters that ``pattern`` matches."""
    return np.array([b < 128 and re.match(pattern, chr(b)) is not None for b in range(256)])


#: Words set apart by white space, and words of letters, digits and all beyond ASCII.
SPACES = _breaks(r"[\x20\x09-\x0D]")
SIGNS = _breaks(r"[^0-9A-Za-z]")


def ascii_lower(text: str) -> str:
    """``text`` with A to Z in lower case; no other character changes."""
    return text.encode().lower().decode()


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers, ascending."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate((numbers[:1] == numbers[:1], numbers[1:] != numbers[:-1]))]


class WordNumbers(dict):
    """Numbers of words, each worked out once. It starts afresh when it is full."""

    def __init__(self, entries: int = 500_000):
        super().__init__()
        self.entries = entries

    def __missing__(self, word: str) -> int:
        if len(self) >= self.entries:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (numbers ^ (numbers >> np.uint64(31))) * SPREAD[0]
    x = (x ^ (x >> np.uint64(29))) * SPREAD[1]
    return x ^ (x >> np.uint64(32))


#: A random-looking number for each byte.
BYTE_NUMBERS = mixed(mixed(np.arange(1, 257, dtype=np.uint64)))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = int(SPREAD[0])
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def word_numbers(text: str | None, breaks: np.ndarray) -> np.ndarray:
    """A number for each word of a text in order; A to Z count as a to z.

    A word's number is a polynomial of its bytes, taken from running sums over the
    whole text, so that all words are numbered at once.
    """
    data = np.frombuffer(f" {text or ''} ".encode().lower(), np.uint8)
    outside = breaks.take(data, mode="clip")
    edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
    powers, inverses = _powers(max(1 << 16, 1 << len(data).bit_length()))
    sums = BYTE_NUMBERS.take(data, mode="clip")
    sums *= powers[:len(data)]
    np.cumsum(sums, out=sums)
    starts, ends = edges[::2], edges[1::2]
    return (sums[ends - 1] - sums[starts - 1]) * inverses[starts]


def shingles(numbers: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` consecutive words, in text order.

    Fewer words, but not none, make one shorter run.
    """
    if len(numbers) == 0:
        return numbers
    size = min(size, len(numbers))
    count = len(numbers) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + numbers[i:i + count])
    return runs
