"""Operators that compare texts or vectors with each other, against brute force."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations

import numpy as np
import pytest

from harvestry.llm import decontamination, jaccard_join, licences
from harvestry.llm.decontamination import find_items
from harvestry.llm.jaccard_join import detailed_profile, jaccard_classes, keep_one_of_each, least_difference
from harvestry.llm.licences import scan_licences
from harvestry.llm.nearest import nearest
from harvestry.llm.repeats import repeated_passages
from harvestry.llm.toxicity import fit_severity, score_toxicity

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, near copies of some, a passage shared by many, and odd rows."""
    choose = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    found: dict[int, str | None] = {i: " ".join(choose.choices(words, k=choose.randrange(3, 160))) for i in range(60)}
    passage = " ".join(choose.choices(words, k=55))
    for i in range(60, 110):
        base = (found[i % 7] or "").split()
        for _ in range(choose.randrange(4)):
            base[choose.randrange(len(base))] = choose.choice(words)
        found[i] = " ".join(base)
    for i in range(110, 150):
        found[i] = f"{found[i - 80]} {passage} {' '.join(choose.choices(words, k=60))}"
    return found | {150: None, 151: "", 152: " \n", 153: "one", 154: "ONE"}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in texts.items()], DOCS)


def runs(text: str | None, size: int) -> list[tuple[str, ...]]:
    words = (text or "").lower().split()
    size = min(size, len(words))
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []


def classes(texts, size, percent):
    sets = {i: set(runs(t, size)) for i, t in texts.items()}
    least = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in texts}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_jaccard_classes(spark, texts, size, percent):
    found = jaccard_classes(frame(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(texts, size, percent)


def test_texts_around_a_common_passage(spark, monkeypatch):
    """Texts that differ a little too much from each other aren't paired out, and near copies among them are found."""
    passage = " ".join(f"w{i}" for i in range(48))
    texts = {i: f"{passage} {' '.join(f'own{i}x{k}' for k in range(5))}" for i in range(300)}
    texts |= {300 + i: f"{texts[i]}s" for i in range(10)}
    compared = []

    def counted(pairs, *others, whole=jaccard_join.linked):
        compared.append(pairs.distinct().count())
        return whole(pairs, *others)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    found = {r.doc_id: r.component_id for r in jaccard_classes(frame(spark, texts), 4, 85).collect()}
    assert found == {i: i % 300 for i in texts}
    assert sum(compared) <= len(texts)


@pytest.mark.parametrize("sizes", [(0, 5), (90, 100), (1000, 1100), (4000, 9000)])
def test_profiles_never_overstate_a_difference(sizes):
    numbers = np.random.default_rng(3).integers(0, 1 << 63, 10_000).astype(np.uint64)
    for shift in (0, 7, sizes[1] // 2, sizes[1]):
        a, b = np.sort(numbers[:sizes[0]]), np.sort(numbers[shift:shift + sizes[1]])
        apart = len(np.setxor1d(a, b))
        assert least_difference(detailed_profile(a), detailed_profile(b)) <= apart


def test_one_of_each_class_stays(spark, texts):
    docs = frame(spark, texts)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, least) in classes(texts, 5, 80).items() if i == least}
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_passages(spark, texts):
    owners: dict[tuple[str, ...], set[int]] = {}
    for i, text in texts.items():
        for run in runs(text, 50):
            owners.setdefault(run, set()).add(i)
    want: dict[int, set[int]] = {}
    for i, text in texts.items():
        for at, run in enumerate(runs(text, 50)):
            if len(run) == 50 and len(owners[run]) > 1:
                want.setdefault(i, set()).update(range(at, at + 50))
    found = {r.doc_id: {w for s in r.spans for w in range(s.start, s.end)}
             for r in repeated_passages(frame(spark, texts)).collect()}
    assert found.keys() == want.keys()
    # A word next to a passage may match by chance.
    assert all(want[i] <= found[i] and len(found[i]) <= len(want[i]) + 4 for i in want)


def test_passages_around_a_frequent_line(spark):
    """Two texts share ten words and a line that all texts have, which fills several tasks."""
    choose = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    line = choose.choices(words, k=40)
    own = [choose.choices(words, k=10) for _ in range(300)]
    docs = frame(spark, {i: " ".join(own[i // 2] + line + choose.choices(words, k=30)) for i in range(600)})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = {r.doc_id: r.spans[0] for r in repeated_passages(docs).collect()}
    finally:
        spark.conf.unset(setting)
    assert len(found) == 600
    assert all(s.start == 0 and 50 <= s.end <= 53 for s in found.values())


def test_benchmark_items(spark, texts):
    items = {1: " ".join((texts[3] or "").split()[:30]), 2: "w1 w2 nowhere", 3: texts[110], 4: "", 5: None, 6: "one"}
    want = {}
    for i, text in texts.items():
        words, hit, met = (text or "").lower().split(), set(), set()
        for item, asked in items.items():
            size = min(10, len((asked or "").split()))
            windows = set(runs(asked, 10))
            for at in range(len(words) - size + 1):
                if size and tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    met.add(str(item))
        want[i] = (len(words), len(hit), sorted(met))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_items(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    assert find_items(frame(spark, texts), benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_benchmark_in_several_blocks(spark, monkeypatch):
    """Repeated rows and rows without an id stay rows of their own, however long the benchmark is."""
    rows = [(1, "one red fox", "en"), (1, "one red fox", "en"), (None, "a fox", "en"), (None, "two", "en"), (2, None, "en")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["red fox", "one red", "two", "fox", "blue"])],
                                      "item_id long, text string")

    def found():
        return sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in find_items(docs, benchmark).collect())

    whole = found()
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 5)
    assert found() == whole and len(whole) == 5 and whole[0] == ("1", 3, 3, ["0", "1", "3"])


def test_words_near_each_other(spark):
    docs = frame(spark, {1: "a red fox ran far", 2: "far ran a fox so red", 3: "a red fox"})
    benchmark = spark.createDataFrame([(1, "red fox ran far")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in find_items(docs, benchmark).collect()}
    assert found == {1: (["1"], []), 2: ([], ["1"]), 3: ([], [])}


def test_nearest_recall(spark):
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.normal(size=(1500, 32))
    vectors[7] = vectors[9] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id % 50 = 0 OR vec_id = 8"), k=10).collect()
    got: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]))
    hits = 0
    for query, pairs in got.items():
        away = np.linalg.norm(vectors - vectors[query], axis=1)
        away[query] = np.inf
        hits += len({v for _, v in pairs} & set(np.lexsort((np.arange(1500), away))[:10].tolist()))
        assert sorted(rank for rank, _ in pairs) == list(range(1, 11))
    assert len(got) == 31 and hits >= 0.9 * 310
    assert [v for _, v in sorted(got[8])[:2]] == [7, 9]
    assert nearest(table.limit(0), table).count() == 0


def test_toxicity_on_held_out_texts(spark):
    choose = random.Random(4)
    plain, foul = [f"w{i}" for i in range(300)], ["clod", "oaf", "dolt"]  # made-up insults
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        words = choose.choices(plain, k=60) + choose.choices(foul, k=3 * toxic)
        rows.append((i, " ".join(choose.sample(words, len(words))), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_severity(table.drop("toxic"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    tested = score_toxicity(table.filter("doc_id >= 400").withColumnRenamed("toxic", "label"), model).collect()
    assert sum(r.toxic == bool(r.label) for r in tested) >= 0.97 * len(tested)
    odd = score_toxicity(frame(spark, {1: None, 2: ""}), model)
    assert odd.filter("toxic").count() == 0 and odd.count() == 2
    clean = fit_severity(table.drop("toxic"), table.filter("toxic = 0").select("doc_id", "toxic"))
    assert score_toxicity(table, clean).filter("toxic").count() == 0


def test_licences(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "MIT\nReleased under the MIT License."), ("a/b/x.py", "print(1)"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/y.py", None), ("a/b/c/y.py", None), ("a/z.py", "x\nLicensed under the Apache License, Version 2.0.\n"),
        ("top.py", "x"), (None, "x")], "path string, text string")
    found = {(r.path, r.licence, r.licence_from) for r in scan_licences(files).collect()}
    assert scan_licences(files).count() == 8
    assert found == {
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/x.py", "MIT", "a"),
        ("a/b/c/COPYING", "GPL-3.0-only", "a/b/c/COPYING"), ("a/b/c/y.py", "GPL-3.0-only", "a/b/c"),
        ("a/z.py", "Apache-2.0", "a/z.py"), ("top.py", None, None), (None, None, None)}


def test_licence_words_stay_with_their_passage(spark):
    """Words of passages outweigh the passages, so they are counted and compared where the passage was dealt to."""
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.")], "path string, text string")
    plan = scan_licences(files)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(id#\d+, [a-z]", plan)


def test_whole_licence_texts(spark):
    """Headers and licence files are told apart by all of their words, however they are wrapped."""
    def comment(text, mark):
        return "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 50)) + "\nx = 1\n"

    known = {path.stem: path.read_text() for path in licences.TEXTS.glob("*.txt")}
    notices = [(name, notice) for name, notice in licences.NOTICES if len(notice) > 200]
    wanted = {f"{name}/LICENSE": name for name in known} | {f"h{i}/x.py": name for i, (name, _) in enumerate(notices)}
    rows = [(f"{name}/LICENSE", f"Copyright 2020 Someone\n\n{text}") for name, text in known.items()]
    rows += [(f"h{i}/x.py", comment(notice, "#")) for i, (_, notice) in enumerate(notices)]
    rows += [("c/x.c", "/*\n" + comment(known["BSD-2-Clause"], " *").replace("\nx = 1", "\n */\nx = 1")),
             ("d/x.py", "# under the terms of the GNU General Public License\nx = 1\n")]
    wanted |= {"c/x.c": "BSD-2-Clause", "d/x.py": None}
    found = scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == wanted


def test_programs_do_not_license_their_folder(spark):
    header = "# Released under the MIT License.\n"
    files = spark.createDataFrame([("a/license_check.py", header), ("a/license.py", header), ("a/x.py", "x = 1"), ("b/LICENSE-MIT.txt", header), ("b/x.py", "x = 1")],
                                  "path string, text string")
    found = {r.path: r.licence for r in scan_licences(files).collect()}
    assert found["a/x.py"] is None and found["b/x.py"] == found["a/license.py"] == "MIT"
