"""Remove long word passages that an earlier document already has."""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.passage_graph import repeated_paths
from rivulet.llm.repeats import kept_items, without_spans
from rivulet.llm.tables import read_table

PASSAGE_WORDS = 50


def remove_passages(documents: DataFrame, window: int = PASSAGE_WORDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also occur in a document with a smaller id.

    Returns ``id_column``, ``text`` (the kept words with one space between them), ``n_words`` and
    ``n_removed``. Words are what lies between ASCII white space. Ids are unique; a null text has no words,
    and a row without an id is neither compared nor changed.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return (without_spans(rows, repeated_paths(rows, window), _keep_words)
            .toDF(id_column, "text", "n_words", "n_removed"))


def _keep_words(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int, int]:
    words = text.encode().split()  # bytes are cut at ASCII white space alone
    if not len(starts):
        return b" ".join(words).decode(), len(words), 0
    kept = kept_items(len(words), starts, ends)
    return b" ".join(compress(words, kept)).decode(), len(words), int(len(words) - kept.sum())


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words, how many repeat an earlier document's passage, and a digest of the rest."""
    return remove_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
