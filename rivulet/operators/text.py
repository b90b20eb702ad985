"""Tokenizing text lines and counting words.

The tokenizer splits a line at every single space, keeping empty tokens at the
start and between adjacent spaces and dropping those at the end (Java's
``String.split(" ")``): an empty line gives one empty word, a line of spaces
gives none.  Everything other than U+0020 - tabs, no-break spaces,
punctuation - stays inside a word, and case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpointed

from rivulet.functions.text import drop_trailing_cr, split_fields
from rivulet.operators.running import running_count

# Lines per block when running counts are spread over tasks.
LINES_PER_BLOCK = 256


def line_tokens(line):
    """Token array of a line column, after dropping one trailing carriage return."""
    return split_fields(drop_trailing_cr(line), " ")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token: ``file_name, line_no, pos, word`` (pos is 0-based)."""
    return lines.select(
        "file_name", "line_no",
        F.posexplode(line_tokens(F.col("value"))).alias("pos", "word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, cnt``: one row per distinct word.  The aggregate is partial on
    each task before the shuffle, so hot words shuffle one row per task."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code point order, ranked from 1.

    ``orderBy().limit()`` plans as a per-task top-n followed by one merge of
    ``n`` rows per task, so no task sorts the whole table.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def distinct_words_estimate(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative error ``rsd``)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))


def file_groups(tokens: DataFrame) -> DataFrame:
    """``file_name, fgroup``: files cut into ranges in file-name order, the group
    number rising with the name.  The ranges come from a sample, so the table is
    computed once and kept: every reader of it sees the same groups."""
    files = tokens.select("file_name").distinct()
    return checkpointed(files.repartitionByRange("file_name").select(
        "file_name", F.spark_partition_id().alias("fgroup")))


def running_word_count(tokens: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """For each token in reading order (file_name, line_no, pos), the count of
    its word so far, itself included.

    A word's offsets are kept per (file, block of lines), and files are grouped
    into ordered ranges, so a word found in every file never puts all its
    blocks in one window.
    """
    blocks = [F.col("file_name"), F.floor(F.col("line_no") / lines_per_block)]
    tokens = tokens.join(file_groups(tokens), "file_name")
    counted = running_count(tokens, keys=["word"], order=["file_name", "line_no", "pos"],
                            blocks=blocks, outer_blocks=[F.col("fgroup")])
    return counted.select("file_name", "line_no", "pos", "word", "cnt")
