"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from harvestry.llm import queries
from harvestry.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words):
    """Every stretch that keeps a period and can't be longer, without those of a shorter period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words):
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("seed", range(6))
def test_random_words(seed):
    choose = random.Random(seed)
    for _ in range(150):
        words = choose.choices("abcdefgh"[:choose.randrange(1, 9)], k=choose.randrange(80))
        for _ in range(choose.randrange(3)):  # circles within circles
            at, size = choose.randrange(len(words) + 1), choose.randrange(1, 12)
            words[at:at] = words[at:at + size] * choose.randrange(2, 9)
        codes = np.array([ord(w) for w in words], np.int64)
        assert find_runs(codes) == all_runs(words)


@pytest.mark.parametrize("period", [1, 2, 63, 64, 65, 1000])
def test_long_periods(period):
    codes = np.concatenate((np.arange(-77, 0), np.resize(np.arange(period), 4 * period + 5), np.arange(-99, -88)))
    assert find_runs(codes + 100) == [(77, 4 * period + 5, period)]


def test_texts(spark):
    line = "so it goes on and on"
    texts = [None, "", " \n", "one", "no no no no no", "no no\tno\nno  no no", f"first {(line + ' ') * 7}last",
             "A a A a A a A a", "x\xa0x " * 9, "  " * 9, "word " * 100_000, f"{line} " * 4, f"{line} " * 3] * 2
    texts += [" ".join(random.Random(i).choices(["a", "b"], k=200)) for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", periodic_runs("text").alias("x"))
    for i, (runs, text) in rows.select("id", "x.*").rdd.map(lambda r: (r.id, (r.runs, r.collapsed))).collect():
        words = [w.decode() for w in (texts[i] or "").encode().split()]
        if len(words) > 10_000:
            assert ([tuple(r) for r in runs], text) == ([(0, len(words), 1)], "word")
        else:
            assert ([tuple(r) for r in runs], text) == (all_runs(words), collapsed(words))


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0


def test_report(spark):
    texts = {1: "a b c " * 5 + "d d d d d d", 2: "x y " * 6 + "z " * 12, 3: None, 4: "u " * 7 + "v " * 7, 5: "plain words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in queries.run_report(docs).collect():
        words = (texts[r.doc_id] or "").split()
        runs = all_runs(words)
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None, None, None)
        digests = [hashlib.sha256(x.encode()).hexdigest()
                   for x in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), collapsed(words))]
        assert tuple(r) == (r.doc_id, len(runs), start, length, period, 1000 * length // period if runs else None, *digests)
