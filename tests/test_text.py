from collections import Counter

import pytest

from rivulet.operators import text
from rivulet.sources.tables import TEXT_LINE_SCHEMA


def lines_df(spark, values, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], TEXT_LINE_SCHEMA)


def java_split_space(line):
    """Expected tokens: Java's line.split(" ") after dropping one trailing CR."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,tokens", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x\r", ["x"]),
    ("x\r\r", ["x\r"]),
    ("a b", ["a b"]),
])
def test_tokenizer_edge_cases(spark, line, tokens):
    got = [r.word for r in text.tokenize_lines(lines_df(spark, [line])).orderBy("pos").collect()]
    assert got == tokens


def test_word_count_keeps_case_and_empty_tokens(spark):
    lines = ["Tea  tea", "tea TEA", " milk", "tea,"]
    counts = {r.word: r.cnt for r in text.word_count(text.tokenize_lines(lines_df(spark, lines))).collect()}
    assert counts == {"Tea": 1, "": 2, "tea": 2, "TEA": 1, "milk": 1, "tea,": 1}


# Made-up lines for the test, with odd spacing, case and characters.
ODD_LINES = ["the cat  the", "", "   ", " the", "Café café CAFÉ", "the\r", "tab\tthe", "🙂 the 🙂", "ß ß"]


def test_word_count_and_running_count_match_brute_force(spark):
    files = [("b.txt", ODD_LINES), ("a.txt", ODD_LINES[::-1]), ("é.txt", ["the end"])]
    rows = [(f, i + 1, v) for f, vals in files for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, TEXT_LINE_SCHEMA).repartition(3)
    tokens = text.tokenize_lines(df)
    expected = Counter(w for _, _, v in rows for w in java_split_space(v))
    assert {r.word: r.cnt for r in text.word_count(tokens).collect()} == dict(expected)

    ordered = sorted((f, n, p, w) for f, n, v in rows for p, w in enumerate(java_split_space(v)))
    seen, running = Counter(), {}
    for f, n, p, w in ordered:
        seen[w] += 1
        running[(f, n, p)] = seen[w]
    got = {(r.file_name, r.line_no, r.pos): r.cnt for r in text.running_word_count(tokens, lines_per_block=2).collect()}
    assert got == running


def test_top_words_ties_by_code_point(spark):
    df = lines_df(spark, ["b a", "a b", "c", "B"])
    top = text.top_words(text.word_count(text.tokenize_lines(df)), n=3).collect()
    assert [(r.rank, r.word, r.cnt) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def test_distinct_estimate_within_five_percent(spark):
    words = [f"w{i}" for i in range(5000)]
    df = lines_df(spark, [" ".join(words[i:i + 50]) for i in range(0, 5000, 50)] + [""])
    est = text.distinct_words_estimate(text.tokenize_lines(df)).first().approx_distinct
    assert abs(est - 5001) / 5001 < 0.05


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimate_on_whole_tables(spark, data_root, sf):
    from rivulet.plans import batch as B
    base = f"{data_root}/{sf}"
    exact = B.batch_word_count(spark, base).count()
    est = B.distinct_words_estimate(spark, base).first().approx_distinct
    assert abs(est - exact) / exact < 0.05


def test_running_word_count_over_many_files_without_exchange_reuse(spark):
    rows = [(f"f{k:05d}", 1, "w") for k in range(3000)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        tokens = text.tokenize_lines(spark.createDataFrame(rows, TEXT_LINE_SCHEMA).repartition(5))
        got = {r.file_name: r.cnt for r in text.running_word_count(tokens).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    assert got == {name: k + 1 for k, (name, _, _) in enumerate(rows)}


def test_running_total_keeps_rows_without_a_key(spark):
    from pyspark.sql import functions as F
    from rivulet.operators.running import running_count
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, n int")
    got = running_count(rows, ["k"], ["n"], [F.col("n")]).collect()
    assert sorted((r.n, r.cnt) for r in got) == [(1, 1), (2, 2), (3, 1)]
