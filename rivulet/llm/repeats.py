"""Find long passages that documents share, over sequences of words or of lines.

This is winnowing. A fingerprint is the hash of ``gram`` items. Every window of ``window`` items is filed under
its smallest fingerprint, called its edge, so equal windows are filed together wherever they occur, and
neighbouring windows of a document under the same edge form one stretch.

Edges seen in one document only are dropped. Where all occurrences of an edge lie in equal stretches, the
stretch is settled as a whole: its first document keeps it, later ones repeat it. Where they differ (the edge
branches), the first document of each distinct stretch is read again at the stretch's place, and its windows
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.tables import limited, text_slices
from rivulet.llm.words import Words, _Powers, mix
from rivulet.session import checkpointed, new_run_dir


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Runs:
    """Hashes of any runs of items of a ``Words``."""

    def __init__(self, words: Words):
        self.up, self.down = _Powers.of(len(words.hashes) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * self.up[:len(words.hashes)])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of items within one text starts, and the number of its text."""
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    return np.arange(len(owner)) - begins[owner] + words.first[owner], owner


def _stretches(words: Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Owner, place in its text, number of windows, edge and content hash of every compacted stretch."""
    starts, owner = window_starts(words, window)
    if not len(starts):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    runs = Runs(words)
    every = np.arange(len(words.hashes) - gram + 1)
    least, width = runs(every, every + gram), 1
    while width < window - gram + 1:
        step = min(width, window - gram + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    edge = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (edge[1:] != edge[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    sizes = np.diff(at, append=len(starts))
    begin = starts[at]
    return (owner[at], begin - words.first[owner[at]], sizes, edge[at], runs(begin, begin + sizes + window - 1))


def _merged(spans: DataFrame) -> DataFrame:
    """``id`` and ``spans``: the union of each id's spans, as few as possible and in order."""
    kind = spans.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for found in batch.column("spans"):
                start, end = (c.to_numpy() for c in found.values.flatten())
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                last = np.append(new[1:], len(start)) - 1
                out.append([{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[last])])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, SPANS)], names=["id", "spans"])

    lists = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return lists.mapInArrow(run, f"id {kind}, spans array<struct<start: int, end: int>>")


def _single_items(words: Words, chosen: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The chosen items as stretches of one item. Each has an edge of its own, which no window is filed under."""
    at = np.flatnonzero(chosen)
    owner = np.searchsorted(words.first, at, side="right") - 1
    content = Runs(words)(at, at + 1)
    return owner, at - words.first[owner], np.full(len(at), 2 - window), ~content, content


def repeated_spans(documents: DataFrame, cut: Callable[[pa.Array], Words], window: int, gram: int,
                   alone: Callable[[Words], np.ndarray] | None = None) -> DataFrame:
    """``id`` and ``spans`` (start and end in items) covered by windows that also occur in a document with a smaller id.

    ``documents`` has ``id`` and ``text``. ``alone`` marks items that count as a window by themselves. Only
    documents with such windows are returned.
    """
    kind = documents.schema["id"].dataType.simpleString()
    documents = documents.filter("id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = cut(batch.column("text"))
            found = _stretches(words, window, gram)
            if alone is not None:
                found = map(np.concatenate, zip(found, _single_items(words, alone(words), window)))
            owner, place, sizes, edge, content = found
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(place.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                 pa.array(edge.view(np.int64)), pa.array(content.view(np.int64))],
                names=["id", "place", "size", "edge", "content"])

    path = new_run_dir(documents.sparkSession, "repeats") + "/stretches"
    documents.mapInArrow(describe, f"id {kind}, place int, size int, edge long, content long").write.parquet(path)
    stretches = documents.sparkSession.read.parquet(path)
    edges = (stretches.groupBy("edge")
             .agg(F.min("id").alias("a"), F.max("id").alias("b"), (F.min("content") != F.max("content")).alias("branches"))
             .filter("a < b").select("edge", "branches"))
    shared = checkpointed(stretches.join(edges, "edge"))
    first = shared.groupBy("content").agg(F.min("id").alias("first"))
    shared = checkpointed(shared.join(first, "content").select("id", "place", "size", "branches", (F.col("id") > F.col("first")).alias("later")))
    whole = shared.filter("later").select("id", F.col("place").alias("start"), (F.col("place") + F.col("size") + window - 1).alias("end"))

    places = checkpointed(_merged(shared.filter("branches and not later").select(
        "id", F.col("place").alias("start"), (F.col("place") + F.col("size")).alias("end"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = cut(batch.column("text"))
            spans = batch.column("spans")
            owner = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            place, size = (c.to_numpy().astype(np.int64) for c in spans.flatten().flatten())
            size = size - place
            start = np.repeat(place - (np.cumsum(size) - size), size) + np.arange(size.sum())
            owner = np.repeat(owner, size)
            at = words.first[owner] + start
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(start.astype(np.int32)),
                 pa.array(Runs(words)(at, at + window).view(np.int64))], names=["id", "start", "content"])

    windows = (documents.join(limited(places), "id").select("id", "text", "spans")
               .mapInArrow(compare, f"id {kind}, start int, content long").repartition("content"))
    windows = checkpointed(windows)
    least = windows.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    single = (windows.join(least, "content").filter("id > first")
              .select("id", "start", (F.col("start") + window).alias("end")))
    return _merged(whole.union(single))


def without_spans(documents: DataFrame, spans: DataFrame,
                  rebuild: Callable[[str, np.ndarray, np.ndarray], tuple[str, int, int]]) -> DataFrame:
    """``documents`` with ``text`` rebuilt without the spans, and ``n_items`` and ``n_removed``.

    ``rebuild`` gets a text and its spans' starts and ends, and returns the new values of the three.
    """
    rows = documents.join(limited(checkpointed(spans)), "id", "left")
    others = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                both = found.values.flatten() if found.is_valid else [np.empty(0, np.int64)] * 2
                out.append(rebuild(text.as_py() or "", *(np.asarray(x) for x in both)))
            texts, items, removed = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(items, pa.int64()),
                 pa.array(removed, pa.int64())], names=[*others, "text", "n_items", "n_removed"])

    schema = StructType([documents.schema[c] for c in others]).add("text", "string")
    return rows.mapInArrow(run, schema.add("n_items", "long").add("n_removed", "long"))


def kept_items(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the items outside all spans."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change)[:count] == 0
