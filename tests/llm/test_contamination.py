import hashlib
import os
import random
import re

from rivulet.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(contamination.UPPER, contamination.LOWER)


def brute_force(documents, items):
    """Every window of every item is looked for at every place of every document."""
    cut = lambda text: tuple(WORD.findall((text or "").translate(LOWER)))
    windows = {}
    for item, text in items:
        words = cut(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1) if words else ():
            windows.setdefault(words[k:k + size], set()).add(str(item))
    result = {}
    for doc, text in documents:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if words[k:k + size] in windows:
                    hit.update(range(k, k + size))
                    found |= windows[words[k:k + size]]
        result[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(words))
    return result


def check(spark, documents, items):
    report = contamination.contaminated_words(contamination.benchmark_hits(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")))
    got = {r.doc_id: (r.n_words, r.n_hit, len(r.item_ids), hashlib.sha256(",".join(r.item_ids).encode()).hexdigest(),
                      r.contaminated) for r in report.collect()}
    assert got == brute_force(documents, items)


def test_random_passages_match_brute_force(spark):
    draw = random.Random(4)
    words = lambda n, kinds: [f"{draw.choice('aBcÉé')}{draw.randrange(kinds)}" for _ in range(n)]
    items = [(i, " ".join(words(draw.choice([3, 7, 8, 12, 13, 14, 20, 40]), 30))) for i in range(25)]
    items += [(90, "x " * 30), (91, "x y " * 20), (92, None), (93, "..."), (10, "one"), (11, items[5][1])]
    documents = []
    for i in range(60):
        text = words(draw.randrange(80), 3000)
        for _ in range(draw.randrange(4)):
            source = draw.choice(items)[1] or ""
            part = source.split()
            a = draw.randrange(len(part) + 1)
            text[draw.randrange(len(text) + 1):0] = [w.upper() if w.isascii() else w for w in part[a:a + draw.choice([5, 12, 13, 14, 30])]]
        documents.append((i, draw.choice([" ", ", ", "\n"]).join(text)))
    documents += [(70, None), (71, ""), (72, "X-" * 14), (73, "x y" * 9), (74, "y x " * 500), (75, "One")]
    check(spark, documents, items)


def test_empty_tables(spark):
    check(spark, [(1, "a b")], [])
    check(spark, [], [(1, "a b")])


def test_report_over_the_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(
        "item_id" if name == "benchmark" else "doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in contamination.contamination_report(spark, base).collect()}
    assert got == brute_force(read("documents"), [r for r in read("benchmark") if r[0] is not None])
    assert any(r[4] for r in got.values())
