import os
import random
import re

import pytest
from pyspark.sql import functions as F

from rivulet.llm import mixing
from rivulet.llm.ranking import ranked

SIZE = re.compile(r"[^\x20\x09-\x0D]+")


def shares(sources, budget, repeats):
    """Hold one source at a time at its limit, the fullest first, and share out the rest again."""
    held = {}
    while open_ := {k: v for k, v in sources.items() if k not in held}:
        left, weights = budget - sum(held.values()), sum(w for w, _ in open_.values())
        target = {k: left * w / weights for k, (w, _) in open_.items()}
        over = [k for k, (_, size) in open_.items() if target[k] > repeats * size]
        if not over:
            return held | target
        worst = max(over, key=lambda k: open_[k][0] / max(open_[k][1], 1e-9))
        held[worst] = repeats * open_[worst][1]
    return held


def test_filling_matches_one_source_at_a_time(spark):
    draw = random.Random(3)
    for _ in range(6):
        sources = {f"s{k}": (draw.choice([1, 2, 3, 10]), draw.choice([0, 1, 5, 50, 1000])) for k in range(draw.randrange(1, 9))}
        budget = draw.choice([0.3, 1.5, 2, 3]) * sum(s for _, s in sources.values())
        rows = spark.createDataFrame([(k, w, s) for k, (w, s) in sources.items()], "source string, weight int, source_size long")
        got = {r.source: r.target for r in mixing.fill_shares(rows, budget, 2).collect()}
        assert got == pytest.approx(shares(sources, budget, 2))


def check(documents, rows, weights, total=1.5):
    size = lambda text: len(SIZE.findall(text or ""))
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((d, size(t)) for d, _, t in documents)
    by_doc = {d: s for d, s, _ in documents}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        source = by_doc[r.doc_id]
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(sizes[by_doc[r.doc_id]] == r.source_size for r in rows)
    assert target == pytest.approx(shares({s: (weights[s], n) for s, n in sizes.items()}, total * sum(sizes.values()), 2))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)


def test_mix_over_the_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    documents = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text").collect()]
    rows = mixing.weighted_mix(spark, base).collect()
    names = sorted({s for _, s, _ in documents if s is not None}) + [None]
    check(documents, rows, {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)})
    assert sorted(rows) == sorted(mixing.weighted_mix(spark, base).collect())


def test_odd_documents(spark):
    documents = [(1, "a", None), (2, "a", ""), (3, None, "x y\tz"), (4, None, "x " * 300_000), (5, "b", "one"), (6, "c", " \n"), (7, "b", "one")]
    weights = {"a": 1, "b": 5, "c": 2, None: 1}
    frame = spark.createDataFrame([(*d, 9) for d in documents], "doc_id long, source string, text string, size long")
    check(documents, mixing.mix(frame, spark.createDataFrame([*weights.items()], "source string, weight int")).collect(), weights)
    assert mixing.mix(frame.limit(0), spark.createDataFrame([], "source string, weight int")).count() == 0
    assert {r.taken for r in mixing.mix(frame, spark.createDataFrame([], "source string, weight int")).collect()} == {0}


def test_texts_of_the_mix(spark):
    documents = spark.createDataFrame([(k, f"s{k % 2}", f"w{k}  a b c") for k in range(40)], "doc_id long, source string, text string")
    taken = mixing.mix(documents, spark.createDataFrame([("s0", 3), ("s1", 2)], "source string, weight int"))
    texts = mixing.mixed_texts(documents, taken)
    words = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(F.sum(F.size(F.split("text", " +"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in taken.collect() if r.taken}
    assert sum(r.text != f"w{r.doc_id}  a b c" for r in texts.collect()) <= 2


def test_ranks_in_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("n"), F.lit(1).alias("same")).repartition(7)
    got = ranked(rows, [F.asc("same"), F.desc("n")]).collect()
    assert [r["rank"] for r in sorted(got, key=lambda r: -r.n)] == [*range(1, 5001)]
    assert sorted(r["rank"] for r in ranked(rows, [F.asc("same")]).collect()) == [*range(1, 5001)]
    assert ranked(rows.limit(0), [F.asc("n")]).count() == 0
