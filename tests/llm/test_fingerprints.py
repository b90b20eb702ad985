import hashlib
import os

import numpy as np
import pyarrow as pa

from rivulet.llm import fingerprints
from rivulet.llm.words import cut_words, shingles


def shingle_set(text, size):
    words = (text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_words_and_shingles_hash_by_content_alone():
    texts = ["b a  b\tA c", None, "", " ", "a b c", "é " * 9, "x" * 700_000 + " y " + "z" * 700_000, "c"]
    words = cut_words(pa.array(texts), lower=True)
    flat = [w for t in texts for w in (t or "").lower().split()]
    assert len(words.hashes) == len(flat) and words.first[-1] == len(flat)
    seen = {}
    for w, h in zip(flat, words.hashes.tolist()):
        assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)
    for size in (1, 2, 3, 50):
        values, first = shingles(words, size)
        sets = [set(values[a:b].tolist()) for a, b in zip(first, first[1:])]
        want = [shingle_set((t or "").lower(), size) for t in texts]
        assert [len(s) for s in sets] == [len(s) for s in want]
        for i in range(len(texts)):
            for j in range(len(texts)):
                assert len(sets[i] & sets[j]) == len(want[i] & want[j])
    part = cut_words(pa.array(texts).slice(4, 2), lower=True)
    assert part.hashes.tolist() == words.hashes[words.first[4]:words.first[6]].tolist()


def test_likeness_estimates_jaccard(spark):
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in draw.integers(5000, size=2000)]
    rows = [(k, " ".join(words), " ".join(words[k:] + [f"v{i}" for i in range(k)])) for k in (0, 100, 500, 1500)]
    pairs = spark.createDataFrame([*rows, (-1, None, "")], "k int, a string, b string")
    both = fingerprints.fingerprint(fingerprints.fingerprint(pairs, "a", "fa"), "b", "fb")
    got = {r.k: r.near for r in both.select("k", fingerprints.likeness("fa", "fb").alias("near")).collect()}
    assert got[0] == got[-1] == 1
    for k, a, b in rows:
        a, b = shingle_set(a, 5), shingle_set(b, 5)
        assert abs(got[k] - len(a & b) / len(a | b)) < 0.15


def test_long_unlike_texts_have_unlike_fingerprints():
    texts = [" ".join(f"{name}{i}" for i in range(100_000)) for name in "ab"]
    first, second = fingerprints.signatures(pa.array(texts))
    assert (first == second).mean() < 0.05


def test_next_row_crosses_ranges_and_wraps(spark):
    ids = [1, 2, 9, 10, 11, 35, 700, 701]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, ["text"], width=10).collect()}
    assert got == {i: f"t{ids[k - 1]}" for k, i in enumerate(ids)}
    assert [r.next_text for r in fingerprints.with_next(rows.filter("doc_id = 9"), ["text"]).collect()] == ["t9"]
    assert fingerprints.with_next(rows.limit(0), ["text"]).collect() == []


def test_edited_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    ids = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, base).collect()}
    assert set(got) == set(ids)
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, third = texts[i], len(texts[i]) // 3
        edited = text[:len(text) - third] + texts[after][:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text)
        assert (got[i].near_next == 1) >= (text == texts[after])


def test_fingerprint_replaces_a_clashing_column(spark):
    rows = spark.createDataFrame([(1, "a b", 5), (None, None, None), (1, "a b", 5)], "id int, t string, fingerprint int")
    got = fingerprints.fingerprint(rows, "t").collect()
    assert len({r.fingerprint for r in got}) == 2 and all(len(r.fingerprint) == 256 for r in got)
    assert fingerprints.fingerprint(rows.limit(0), "t").collect() == []


def test_near_duplicates_by_bands(spark):
    draw = np.random.default_rng(5)
    base = [[f"w{i}" for i in draw.integers(9000, size=400)] for _ in range(6)]
    rows, want = [(900, None), (901, ""), (902, "one"), (903, "ONE")], {900: 900, 901: 901, 902: 902, 903: 902}
    for family, words in enumerate(base):
        for k in range(6):  # each copy has its own three words replaced, the last one half of its words
            copy = list(words)
            for at in draw.integers(400, size=3) if k < 5 else range(0, 400, 2):
                copy[at] = f"v{draw.integers(10**9)}"
            rows.append((family * 10 + k, " ".join(copy)))
            want[family * 10 + k] = family * 10 + (k if k == 5 else 0)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in fingerprints.near_duplicates(frame).collect()} == want
    assert fingerprints.near_duplicates(frame.limit(0)).collect() == []
