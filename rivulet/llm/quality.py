"""Document quality from preference pairs: a Bradley-Terry ranking of texts, cut at a score quantile.

Every labelled good text is preferred to every labelled bad one. The model gives a text a strength,
linear in features of its text alone, and the chance that one text is preferred to another is the
logistic function of the difference of their strengths. Fitting minimises the logistic loss over sampled
pairs' feature differences. The strength at the quantile that separates the bad share of all labelled
texts is the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, text_slices
from rivulet.llm.words import cut_words, text_bytes
from rivulet.session import checkpointed

CUT = 0.3
LABELLED_ROWS = 10_000
RIVALS = 20
BINS = 1000
# Bytes whose shares of the text are features.
CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n\r\t", ".,;:", "!", "?",
              "'\"()-", "|", "#$%&*+=@^_~", "/\\<>[]{}`")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features per text: shares of character groups, word length, repeated words and lines, size."""
    data, offsets = text_bytes(texts)
    count, sizes = len(texts), np.diff(offsets)
    owner = np.repeat(np.arange(count), sizes)
    tally = np.bincount(owner * 256 + data, minlength=256 * count).reshape(count, 256)
    groups = np.stack([tally[:, list(g.encode())].sum(axis=1) for g in CHARACTERS] + [tally[:, 128:].sum(axis=1)], axis=1)
    words = cut_words(texts, lower=True)
    n_words = np.diff(words.first)
    lines = cut_words(texts, separators=np.isin(np.arange(256), [10, 13]))
    n_lines = np.diff(lines.first)
    least = lambda n: np.maximum(n, 1)
    return np.column_stack([
        np.sqrt(groups / least(sizes)[:, None]), np.log1p(sizes / least(n_words)),
        _distinct(words) / least(n_words), _distinct(lines) / least(n_lines), np.log1p(n_words), sizes == 0])


def _distinct(words) -> np.ndarray:
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    order = np.lexsort((words.hashes, owner))
    hashes, owner = words.hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[fresh], minlength=len(words.first) - 1)


@dataclass
class Ranking:
    """Feature weights after scaling, and the strength that scores exactly ``CUT``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.spread, -8, 8) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, higher for better; ``CUT`` or more from the threshold on."""
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.threshold, -30, 30)) * (1 - CUT) / CUT)


def fit_ranking(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> Ranking:
    """Fit strengths to the preferences of good over bad texts. Without both kinds, all texts are equal and good."""
    if not len(good) or good.all() or not good.any():
        width = features.shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    ranking = Ranking(centre, spread, np.zeros(features.shape[1]), 0.0)
    scaled = np.clip((features - centre) / spread, -8, 8)
    draw = np.random.default_rng(0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    pairs = max(len(better), len(worse)) * RIVALS
    differences = scaled[draw.choice(better, pairs)] - scaled[draw.choice(worse, pairs)]
    for _ in range(30):  # Newton steps on the penalised logistic loss
        chance = 1 / (1 + np.exp(-np.clip(differences @ ranking.weights, -30, 30)))
        slope = differences.T @ (chance - 1) / pairs + penalty * ranking.weights
        bend = (differences * (chance * (1 - chance))[:, None]).T @ differences / pairs + penalty * np.eye(len(slope))
        step = np.linalg.solve(bend, slope)
        ranking.weights = ranking.weights - step
        if np.abs(step).max() < 1e-6:
            break
    ranking.threshold = float(np.quantile(ranking.strengths(features), len(worse) / len(good), method="midpoint"))
    return ranking


def _features(texts: DataFrame, extra: str) -> DataFrame:
    kind = texts.schema[extra].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(extra), rows], names=[extra, "features"])

    return texts.select(extra, "text").mapInArrow(run, f"{extra} {kind}, features array<double>")


def learn_ranking(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Ranking:
    """Fit weights on at most ``rows`` labelled documents (``doc_id``, ``quality`` 0 or 1), drawn by a hash of their id.

    A ranking has under 20 weights, so more rows hardly change them; the bound also lets the labels be broadcast.
    The threshold is taken from all labelled documents.
    """
    labels = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    drawn = (labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(drawn), "doc_id").withColumn("quality", F.col("quality").cast("int")))
    found = _features(texts, "quality").collect()
    width = text_features(pa.array([""])).shape[1]
    ranking = fit_ranking(np.array([r.features for r in found]).reshape(-1, width), np.array([r.quality == 1 for r in found], bool))
    return replace(ranking, threshold=_threshold(documents, labels, ranking))


def _threshold(documents: DataFrame, labels: DataFrame, ranking: Ranking) -> float:
    """The strength at the quantile of the bad share, over all labelled documents."""
    strengths = _scored(documents, "doc_id", "text", ranking.strengths)
    labelled = checkpointed(strengths.join(labels, "doc_id").select("score", (F.col("quality").cast("int") == 1).alias("good")))
    count, good = labelled.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < good < count:
        return ranking.threshold
    place = (count - good) * (count - 1)  # the quantile's place among the sorted strengths, times their number
    return (value_at(labelled, "score", place // count) + value_at(labelled, "score", -(-place // count))) / 2


def value_at(rows: DataFrame, column: str, place: int) -> float:
    """The value at ``place``, from 0, among the sorted numbers of ``column``.

    Each pass counts values in ``BINS`` equal ranges and goes on inside the one that holds the place.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        number = F.least(F.floor((value - low) / (high - low) * BINS), F.lit(BINS - 1))
        for r in (rows.filter(value.between(low, high)).groupBy(number.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("bin").collect()):
            if place < r.n:
                low, high = r.low, r.high
                break
            place -= r.n
    return low


def score_texts(documents: DataFrame, ranking: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` for every row, in place. Null and empty texts are scored alike."""
    return _scored(documents, id_column, text_column, ranking.scores)


def _scored(documents: DataFrame, id_column: str, text_column: str, measure: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = measure(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """True for the fifth of the ids that no model may learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a ranking learned from the labels that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    ranking = learn_ranking(documents, read_table(spark, base_dir, "labels").filter(~held_out()))
    return score_texts(documents, ranking).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
