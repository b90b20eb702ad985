import hashlib
import os
import random
import re

import pytest

from rivulet.llm import lines, passages


def expected_words(rows, window):
    """Files every window of every document under its words and the smallest id."""
    first, cut = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(cut):
        for k in range(len(cut[i]) - window + 1):
            first.setdefault(tuple(cut[i][k:k + window]), i)
    out = {}
    for i, words in cut.items():
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for j in range(k, k + window)}
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.mark.parametrize("window", [2, 5, 50])
def test_passages_match_brute_force(spark, window):
    draw = random.Random(window)
    word = lambda: f"{draw.choice('aé')}{draw.randrange(10_000)}"
    shared = [[word() for _ in range(draw.choice([window - 1, window, window + 1, 3 * window]))] for _ in range(6)]
    rows = [(1000, None), (1001, ""), (1002, "a " * 3 * window), (1003, "a " * 4 * window), (1004, "a\x0b b\xa0c")]
    for i in range(80):
        text = [word() for _ in range(draw.randrange(2 * window))]
        for _ in range(draw.randrange(3)):
            part = draw.choice(shared)[draw.choice([0, 0, 1]):]
            if draw.random() < 0.3:
                part = [*part[:len(part) // 2], word(), *part[len(part) // 2:]]
            text[draw.randrange(len(text) + 1):0] = part
        rows.append((i * 7 % 80, draw.choice([" ", "\n", " \t"]).join(text)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_passages(frame, window).collect()}
    assert got == expected_words(rows, window)


def test_passages_of_the_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passages(spark, base).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                   for i, (n, gone, text) in expected_words(rows, 50).items()}


def test_repeated_runs_of_lines(spark):
    rows = [(1, "head\na\nb\nc\ntail"), (2, "x\na\nb\nc\ny"), (3, "a\nz\nb\n\nc"), (4, "a\nb"), (5, "p\nq\nm\np\nq"),
            (6, "r\nr\nr"), (7, None), (8, "a"), (9, "é\r\n\r\n"), (None, "a\nb\na\nb")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed)
           for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 5, 0), 2: ("x\ny", 5, 3), 3: ("a\nz", 4, 2), 4: ("", 2, 2), 5: ("p\nq\nm", 5, 2),
                   6: ("r\nr\nr", 3, 0), 7: ("", 0, 0), 8: ("a", 1, 0), 9: ("é\r\n\r\n", 1, 0), None: ("a\nb", 4, 2)}


def test_single_repeated_lines(spark):
    long, other = "one two  three four five", "six seven eight nine ten é"
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, f"{other}\nx\n{other}\ny\n{long}"),
            (5, "one two three four"), (6, "e\none two three four\nf"), (7, f"{other}\ng"), (None, f"{long}\nh\n{long}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(frame).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("c\nd", 1), 3: ("", 1), 4: (f"{other}\nx\ny", 2), 5: (rows[4][1], 0),
                   6: (rows[5][1], 0), 7: ("g", 1), None: (f"{long}\nh", 1)}


def test_lines_of_the_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    seen, want = set(), {}
    for i, text in rows:
        cut = [line for line in re.split(r"[\n\r]+", text or "") if line]
        gone = set()
        for size in (1, 2):
            for k in range(len(cut) - size + 1):
                run = tuple(cut[k:k + size])
                if size == 1 and len(re.findall(r"[^\x20\x09-\x0D]+", run[0])) < 5:
                    continue
                if run in seen:
                    gone |= set(range(k, k + size))
                elif size == 1:
                    seen.add(run)
        own = {}
        for k in range(len(cut) - 1):
            if k - own.setdefault(tuple(cut[k:k + 2]), k) >= 2:
                gone |= {k, k + 1}
        seen |= set(own)
        want[i] = (len(cut), len(gone))
    got = {r.doc_id: (r.n_lines, r.n_removed) for r in lines.deduplicated_lines(spark, base).collect()}
    assert got == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, spans int")
    assert passages.remove_passages(empty).collect() == lines.remove_repeated_lines(empty).collect() == []


@pytest.mark.parametrize("window", [2, 3, 4, 7])
def test_passages_of_few_words(spark, window):
    """With two or three different words nearly every place branches, and passages repeat within their own text."""
    draw = random.Random(window)
    rows = [(i, " ".join(draw.choice("ab" if i % 2 else "abc") for _ in range(draw.randrange(5 * window)))) for i in range(60)]
    rows += [(100 + i, text * 2) for i, text in rows[:20]] + [(200, "a " * 5000), (201, "a " * 3000 + "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_passages(frame, window).collect()}
    assert got == expected_words(rows, window)
