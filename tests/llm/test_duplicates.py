"""Near-duplicate documents, lines, passages and vectors against brute force on small made-up rows."""

import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from spendlens.llm.links import components, saved
from spendlens.llm.near_duplicates import near_duplicates
from spendlens.llm.passages import chains, shared_passages
from spendlens.llm.vectors import near_vectors, nearest_cells

WORDS = [f"w{i}" for i in range(400)]


def _groups(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    rows = []
    for group in range(4):
        base = list(random.choice(WORDS, 60))
        for copy in range(6):
            text = list(base)
            for at in random.integers(0, 60, copy):
                text[at] = str(random.choice(WORDS))
            rows.append((group * 10 + copy, " ".join(text)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one  TWO"), (105, rows[0][1].upper()),
             (106, "x " * 3000), (107, "x " * 2000)]
    sets = {i: _shingles(t) for i, t in rows}
    label = _groups(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 60: 60}


def test_saved_rows_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f for d in folders for f in Path(d.getPath()).rglob("shuffle_*")}
    before = files()
    rows = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("id")).count())
    for _ in range(50):  # they are removed in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == 7


def test_shared_passage_with_changed_words(spark):
    random = np.random.default_rng(5)
    text = lambda n: list(map(str, random.integers(0, 10**6, n)))
    passage = text(80)
    changed = [w if i not in (25, 50) else "changed" for i, w in enumerate(passage)]
    rows = [(1, " ".join(text(30) + passage + text(9))), (2, " ".join(text(50) + changed)), (3, " ".join(text(200))),
            (4, None), (5, ""), (None, " ".join(passage))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id) for r in found] == [(2, 1)]
    assert 50 <= found[0].start_word < 60 and 120 < found[0].end_word <= 130
    assert found[0].start_word - found[0].source_start == 20


def test_each_copy_of_a_passage_finds_its_source(spark):
    random = np.random.default_rng(6)
    text = lambda n: list(map(str, random.integers(0, 10**6, n)))
    passage = text(70)
    copies = [w for _ in range(3) for w in text(40) + passage]
    rows = [(1, " ".join(text(20) + passage)), (2, " ".join(copies)), (3, "x " * 300), (4, "y " + "x " * 200)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.start_word // 110) for r in found) == [(2, 1, 0), (2, 1, 1), (2, 1, 2), (4, 3, 0)]


def test_passage_whose_beginning_an_older_document_has(spark):
    random = np.random.default_rng(7)
    text = lambda n: list(map(str, random.integers(0, 10**6, n)))
    rows = []
    for i in range(0, 90, 3):
        passage = text(60)
        rows += [(i, " ".join(text(9) + passage[:30] + text(40))), (i + 1, " ".join(text(30) + passage)),
                 (i + 2, " ".join(text(50) + passage + text(50)))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i in range(0, 90, 3):
        own = [r for r in found if r.doc_id == i + 2]
        assert {r.source_id for r in own} == {i, i + 1}
        assert 50 <= min(r.start_word for r in own) < 60 and 100 < max(r.end_word for r in own) <= 110
    assert {r.doc_id % 3 for r in found} == {2}


def test_chains_rise_in_both_texts():
    rising = [(i, i + 5) for i in range(0, 50, 5)]
    found = list(chains(rising + [(7, 2), (12, 90)]))
    assert found[0] == rising
    assert sum(map(len, found)) == 12


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(12, 16))
    vectors = np.vstack([base + random.normal(size=base.shape) * 0.05 * k for k in range(4)])
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 12 % 2)) for i, v in enumerate(vectors)]
    rows += [(100, rows[0][1], rows[0][2]), (101, rows[0][1], None), (102, None, 0), (103, [0.0] * 16, 0),
             (104, [float("nan")] * 16, 0), (105, [None] * 16, 0), (106, [], 0)]
    good = {i: (np.array(v, float), label) for i, v, label in rows if i <= 100}

    def linked(a, b):
        if a == b or a not in good or b not in good or good[a][1] != good[b][1]:
            return False
        (x, _), (y, _) = good[a], good[b]
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    ids = [r[0] for r in rows]
    label = _groups(ids, linked)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(linked(i, j) for j in ids), label[i], label[i] == i) for i in ids}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).uniform(-2, 2, (50, 8))
    cells = nearest_cells(x)
    assert (cells.sum(1) % 2 == 0).all()
    assert (np.linalg.norm(x - cells, axis=1) <= 1 + 1e-9).all()
