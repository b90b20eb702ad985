import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from rivulet.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def brute_force(documents, target, runs, percent=10, least_words=20, buckets=10000):
    """Every run of words is joined and hashed as a whole."""
    def features(text):
        words = WORD.findall((text or "").translate(UPPER))
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % buckets for n in range(1, runs + 1) for k in range(len(words) - n + 1)]

    cut = [(doc, *features(text)) for doc, text in documents]
    source, wanted = Counter(b for *_, f in cut for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    noise = lambda doc: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296)))
    rows = [(doc, n, len(f), w := sum(map(gain, f)), w + noise(doc)) for doc, n, f in cut]
    order = sorted((-score, doc) for doc, n, *_, score in rows if n >= least_words)
    ranks = {doc: k for k, (_, doc) in enumerate(order[:percent * len(order) // 100], 1)}
    return {doc: (found, weight, score, ranks.get(doc)) for doc, _, found, weight, score in rows}


def result(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("pairs", [False, True])
@pytest.mark.parametrize("frequent", [0, 3, importance.FREQUENT])
def test_any_table_of_frequent_features_gives_the_exact_draw(spark, monkeypatch, pairs, frequent):
    monkeypatch.setattr(importance, "FREQUENT", frequent)
    monkeypatch.setattr(importance, "COUNTED", 40)
    words = [f"Word{k * k % 23}é" for k in range(400)]
    documents = [(k, " ".join(words[k:k + 3 * (k % 20)])) for k in range(90)]
    documents += [(90, None), (91, ""), (92, "...!"), (93, "x " * 200_000), (94, documents[50][1]), (95, documents[50][1])]
    target = ["word4é word9é, WORD4É", None, "", "unseen words"]
    got = importance.resample(spark.createDataFrame(documents, "doc_id long, text string"),
                              spark.createDataFrame([(t, 1) for t in target], "text string, score long"), pairs=pairs)
    assert result(got) == brute_force(documents, target, 1 + pairs)


def test_empty_tables_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "b " * 30)], "doc_id long, text string")
    drawn = importance.resample(rows, empty, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]


def test_draw_over_the_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]
    assert result(importance.benchmark_like_documents(spark, base)) == brute_force(
        read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")], 1)
