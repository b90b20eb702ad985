import os
import random

import numpy as np
import pytest

from rivulet.llm import jaccard
from rivulet.llm.components import smallest_reachable


def feature_set(text, size):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(rows, size, percent):
    """Compares all pairs and follows the links."""
    sets = {i: feature_set(t, size) for i, t in rows}
    ids = sorted(sets)
    group = {i: i for i in ids}
    for x in ids:
        for y in ids:
            if x < y and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]) > 0 and group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def groups(spark, rows, size, percent):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = jaccard.similar_groups(frame, size, percent).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in got}


@pytest.mark.parametrize("size, percent", [(3, 90), (1, 80)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    draw = random.Random(percent)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "é" * 9)]
    for family in range(12):
        length = draw.choice([4, 12, 30, 80, 200])
        base = [f"w{draw.randrange(5000)}" for _ in range(length)]
        for k in range(10):  # drifting copies: distant members are linked only through others
            rows.append((draw.randrange(10**6) * 1000 + family * 20 + k, " ".join(base)))
            for _ in range(draw.choice([0, 1, max(1, length // 40), length // 15])):
                base[draw.randrange(length)] = f"v{draw.randrange(5000)}"
    assert groups(spark, rows, size, percent) == brute_force(rows, size, percent)


def test_sketches_never_overstate_differences():
    draw = np.random.default_rng(1)
    for size, apart in ((1, 1), (40, 3), (2000, 0), (2000, 150), (2000, 900)):
        pool = draw.integers(1 << 63, size=size + apart, dtype=np.uint64)
        values, owner = np.concatenate([pool[:size], pool[apart:]]), np.repeat([0, 1], size)
        bits, base = jaccard.odd_sketches(values, owner, np.array([60, 60]))
        found = int(np.bitwise_count(bits[:base[1]] ^ bits[base[1]:]).sum())
        both = len(np.intersect1d(pool[:size], pool[apart:]))
        assert found <= 2 * (size - both) and found >= 0.8 * min(2 * (size - both), 400)


def test_documents_of_the_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(spark, base).collect()}
    assert got == brute_force(rows, 3, 90)


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b", 1), (None, "a b", 1), (4, "a b", 1), (3, "a b", 2)], "doc_id long, text string, n int")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in jaccard.similar_groups(frame).collect())
    assert got == [(0, 0), (0, 0), (3, 3), (4, 3)]
    assert jaccard.similar_groups(frame.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(5, 60)] + [(100, 101), (102, 101), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 5 for i in range(5, 61)}, 100: 100, 101: 100, 102: 100}
