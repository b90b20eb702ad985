"""Draw the documents that look most like a target collection, by importance resampling on hashed features.

A document's features are its words and, if asked for, its pairs of neighbouring words. Each falls into a
bucket by its CRC-32. A bucket that is more common in the target than in the documents raises a document's
weight, a less common one lowers it; seeded Gumbel noise on top turns the highest scores into a random draw
in proportion to the weights.

Few words make up most of a text. The frequent ones, counted over all documents, are sent to every task with
the CRC state after them, and frequent pairs with their bucket; a pair that isn't among them continues the
state of its first word. Any other feature is hashed where it stands. Both ways give the same bucket, so totals
and weights are exact whatever the table holds.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.ranking import ranked
from rivulet.llm.tables import read_table, text_slices
from rivulet.session import checkpointed

BUCKETS = 10_000
# Features are frequent if they are one in so many of their kind, so there are no more than that; none has more bytes than this.
FREQUENT, FREQUENT_BYTES = 50_000, 64
# Distinct features that a task counts before it hands its counts on.
COUNTED = 500_000

# Word bytes: digits, letters (A-Z lower-cased) and everything beyond ASCII. All others become spaces.
_BYTES = bytes(b if b >= 0x80 or re.match(rb"[a-z0-9]", bytes([b])) else 0x20 for b in bytes(range(256)).lower())


def cut_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null."""
    return (text or b"").translate(_BYTES).split()


class WordStates(dict):
    """The CRC-32 of frequent words; that of any other word is computed when asked for, and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


@dataclass
class Features:
    """The frequent features with their hashes, and the bucket of every feature."""

    buckets: int
    words: WordStates
    pairs: dict[tuple[bytes, bytes], int] | None

    def of(self, words: list[bytes]) -> np.ndarray:
        """The buckets of a text's features, repeats included."""
        found = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.pairs is None or len(words) < 2:
            return found
        known = self.pairs.get
        paired = [b if (b := known(pair)) is not None else zlib.crc32(b" " + pair[1], self.words[pair[0]]) % self.buckets
                  for pair in zip(words, words[1:])]
        return np.concatenate([found, paired])


def _texts(documents: DataFrame, text_column: str, *columns) -> DataFrame:
    return documents.select(*columns, F.col(text_column).cast("string").cast("binary").alias("text"))


def frequent_features(documents: DataFrame, pairs: bool = False, buckets: int = BUCKETS,
                      text_column: str = "text") -> Features:
    """Count the features of all documents and keep the frequent ones, at most :data:`FREQUENT` of each kind."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["feature", "n"])
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                words = cut_words(text)
                counts.update(words)
                if pairs:
                    counts.update(map(b" ".join, zip(words, words[1:])))
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = (_texts(documents, text_column).mapInArrow(count, "feature binary, n long")
               .filter(F.octet_length("feature") <= FREQUENT_BYTES).groupBy("feature").agg(F.sum("n").alias("n")))
    repeated = checkpointed(counted.filter("n > 1"))
    paired = F.instr(F.col("feature").cast("string"), " ") > 0

    def frequent(rows: DataFrame) -> list[bytes]:
        total = rows.agg(F.sum("n")).first()[0] or 0
        return [bytes(r.feature) for r in rows.filter(F.col("n") * FREQUENT >= total).select("feature").collect()]

    features = Features(buckets, WordStates((w, zlib.crc32(w)) for w in frequent(repeated.filter(~paired))), None)
    if pairs:
        features.pairs = {tuple(p.split(b" ")): zlib.crc32(p) % buckets for p in frequent(repeated.filter(paired))}
    return features


def bucket_totals(documents: DataFrame, features, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. ``features`` is a broadcast :class:`Features`."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.value.buckets, np.int64)
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                totals += np.bincount(features.value.of(cut_words(text)), minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["bucket", "n"])

    rows = _texts(documents, text_column).mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(features.value.buckets, np.int64)
    for bucket, n in rows:
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the source, one added to each count."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(seed: int, row_id) -> int:
    h = int(hashlib.sha256(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, pairs: bool = False,
             buckets: int = BUCKETS, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by its likeness to the texts of ``target`` and draw the given percentage.

    Returns ``id_column``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for documents not
    drawn. Only documents of at least ``least_words`` words take part in the draw; ties go to the smaller id, a
    null id first. Null and empty texts have no features and weigh 0. Repeated rows are scored alike and drawn
    one by one. Without target texts only the documents' own counts set the weights. Other columns are not
    carried along.
    """
    features = documents.sparkSession.sparkContext.broadcast(frequent_features(documents, pairs, buckets, text_column))
    gains = bucket_gains(bucket_totals(documents, features, text_column), bucket_totals(target, features, text_column))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for row_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                words = cut_words(text)
                found = features.value.of(words)
                weight = int(gains[found].sum())
                rows.append((len(words) >= least_words, len(found), weight, weight + _noise(seed, row_id)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.bool_(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "long_enough", "n_features", "weight", "score"])

    texts = _texts(documents, text_column, F.col(id_column).alias("id"))
    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, long_enough boolean, n_features long, weight long, score long")
    placed = ranked(scored, [F.desc("long_enough"), F.desc("score"), F.asc("id")])
    drawn = placed.filter("long_enough").count() * percent // 100
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts, and score them all."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
