"""Remove lines that occurred before, in an earlier document or earlier in the same one.

A line of ``LONG_LINE_WORDS`` or more words is removed wherever it occurred before. Shorter lines, such as headings
and list items, also recur in documents that copy nothing, so they only go in runs of lines.

Line hashes are winnowed: every window of ``run_lines`` lines is filed under its smallest line hash, the
fingerprint that any other copy of the window has too. Fingerprints found in several documents are joined
by position and extended to the whole windows around them. Long lines are also filed by themselves. Later copies
are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.repeats import Runs, kept_items, repeated_spans, window_starts, without_spans
from rivulet.llm.tables import read_table
from rivulet.llm.words import SPACES, Words, cut_words

RUN_LINES = 2
LONG_LINE_WORDS = 5
BREAKS = np.isin(np.arange(256), [0x0A, 0x0D])


def cut_lines(texts: pa.Array) -> Words:
    """The lines of each text that are not empty."""
    return cut_words(texts, separators=BREAKS)


def long_lines(lines: Words, words: int) -> np.ndarray:
    """True for each line of ``words`` or more words."""
    inside = ~SPACES[lines.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.starts] = inside[lines.starts]  # the text before may end in a word
    before = np.concatenate([[0], np.cumsum(begins)])
    return before[lines.ends] - before[lines.starts] >= words


def remove_repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES, id_column: str = "doc_id",
                          text_column: str = "text", carried: Sequence[str] = (),
                          long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """Delete lines that occurred before if they have ``long_line_words`` or more words or stand in a run of
    ``run_lines`` or more consecutive lines that occurred before.

    Returns ``id_column``, the ``carried`` columns, ``text`` (unchanged where nothing was deleted; else the kept lines, without empty
    ones), ``n_lines`` and ``n_removed``, counting lines that are not empty. Ids are unique; a null text
    becomes an empty one, and a row without an id is compared with itself only.
    """
    rows = documents.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"_{c}") for c in carried],
                            F.col(text_column).cast("string").alias("text"))

    def alone(lines: Words) -> np.ndarray:
        return long_lines(lines, long_line_words)

    def keep(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int, int]:
        lines = cut_lines(pa.array([text]))
        own, _ = window_starts(lines, run_lines)
        hashes, first, copy = np.unique(Runs(lines)(own, own + run_lines), return_index=True, return_inverse=True)
        again = own[own - first[copy] >= run_lines]  # a run may not count as a copy of itself
        long = np.flatnonzero(alone(lines))
        _, first, copy = np.unique(lines.hashes[long], return_index=True, return_inverse=True)
        single = long[first[copy] < np.arange(len(long))]
        kept = kept_items(len(lines.hashes), np.concatenate([starts, again, single]).astype(np.int64),
                          np.concatenate([ends, again + run_lines, single + 1]).astype(np.int64))
        if kept.all():
            return text, len(kept), 0
        data = lines.data.tobytes()
        parts = [data[a:b] for a, b in zip(lines.starts[kept], lines.ends[kept])]
        return b"\n".join(parts).decode(), len(kept), int(len(kept) - kept.sum())

    return (without_spans(rows, repeated_spans(rows, cut_lines, run_lines, 1, alone), keep)
            .toDF(id_column, *carried, "text", "n_lines", "n_removed"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
