"""Find word passages that documents share, by compacting a De Bruijn graph of their words.

An edge of the graph is a run of ``window`` words. It leads from the node of its first ``window - 1`` words to
the node of its last. A node branches if the edge before it or after it differs between its occurrences; a text's
end counts as an edge of its own. Between two branching nodes all occurrences of an edge lie in equal runs of
edges, so such a path is judged once, as a whole: its first document keeps it, later ones repeat it.

The graph is built in buckets. Neighbouring edges with the same smallest ``gram`` words form a stretch and share a
bucket. A bucket of one document has no repeated edge. A bucket of equal stretches with equal neighbours has no
branching node, so paths run through it. Only the others are written out node by node, each distinct stretch once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.repeats import Runs, _merged, _stretches
from rivulet.llm.tables import limited, text_slices
from rivulet.llm.words import cut_words, mix
from rivulet.session import checkpointed, new_run_dir


def _bucketed(documents: DataFrame, window: int) -> DataFrame:
    """Every stretch's place and number of edges, its bucket, a hash of its words and both neighbours, and
    whether it touches an end of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = cut_words(batch.column("text"))
            owner, place, size, bucket, _ = _stretches(words, window, (window + 1) // 2)
            low, high = words.first[owner], words.first[owner + 1]
            begin, end = low + place, low + place + size + window - 1
            outer = (begin == low) + 2 * (end == high)
            around = Runs(words)(np.maximum(begin - 1, low), np.minimum(end + 1, high)) + outer.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(place.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(bucket.view(np.int64)), pa.array(mix(around).view(np.int64)), pa.array(outer > 0)],
                names=["id", "place", "size", "bucket", "content", "outer"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, place int, size int, bucket long, content long, outer boolean")


def _nodes(documents: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """Every node of the stretches: its step in the stretch, and the edges before and after it (0 at a text's end)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = cut_words(batch.column("text"))
            runs = Runs(words)
            lists = batch.column("stretches")
            place, size, content = (c.to_numpy() for c in lists.flatten().flatten())
            count = size.astype(np.int64) + 1
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            owner = np.repeat(np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()), count)
            low, high = words.first[owner], words.first[owner + 1]
            at = low + np.repeat(place, count) + step
            into, out = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
            inner, open_ = at > low, at + window <= high
            into[inner] = runs(at[inner] - 1, at[inner] + window - 1)
            out[open_] = runs(at[open_], at[open_] + window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(content, count)), pa.array(step.astype(np.int32)),
                 *(pa.array(x.view(np.int64)) for x in (runs(at, at + window - 1), into, out))],
                names=["content", "step", "node", "into", "out"])

    lists = stretches.groupBy("id").agg(F.collect_list(F.struct("place", "size", "content")).alias("stretches"))
    return (documents.join(limited(checkpointed(lists)), "id").select("text", "stretches")
            .mapInArrow(run, "content long, step int, node long, into long, out long"))


def repeated_paths(documents: DataFrame, window: int) -> DataFrame:
    """``id`` and ``spans`` (start and end in words) of the paths that a document with a smaller id also has.

    ``documents`` has ``id`` and ``text``. Only documents with such paths are returned. Paths that follow one
    another share words and become one span.
    """
    documents = documents.filter("id is not null")
    path = new_run_dir(documents.sparkSession, "passages") + "/stretches"
    _bucketed(documents, window).write.parquet(path)
    stretches = documents.sparkSession.read.parquet(path)
    branching = (stretches.groupBy("bucket")
                 .agg(F.min("id").alias("a"), F.max("id").alias("b"),
                      ((F.min("content") != F.max("content")) | F.max("outer")).alias("branches"))
                 .filter("a < b and branches").select("bucket"))
    stretches = checkpointed(stretches.join(branching, "bucket").select("id", "place", "size", "content"))

    # Written before it is shuffled again: a repeated task may choose another of the equal stretches.
    distinct = checkpointed(stretches.dropDuplicates(["content"]))
    nodes = checkpointed(_nodes(documents, distinct, window))
    ends = (nodes.groupBy("node")
            .agg(((F.min("into") != F.max("into")) | (F.min("out") != F.max("out"))
                  | F.max((F.col("into") == 0) | (F.col("out") == 0))).alias("branches"))
            .filter("branches").select("node"))
    ends = checkpointed(nodes.join(limited(checkpointed(ends)), "node").select("content", "step", F.col("out").alias("edge")))

    # A path is known by its first edge. Its source and its copies must also agree in length.
    starts = stretches.join(limited(ends), "content").select("id", (F.col("place") + F.col("step")).alias("start"), "edge")
    following = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    paths = checkpointed(starts.withColumn("size", following - F.col("start")).filter("size > 0"))
    sources = (paths.groupBy("edge", "size").agg(F.min("id").alias("source"), F.max("id").alias("last"))
               .filter("source < last").select("edge", "size", "source"))
    copies = paths.join(limited(checkpointed(sources)), ["edge", "size"]).filter("id > source")
    return _merged(copies.select("id", "start", (F.col("start") + F.col("size") + window - 1).alias("end")))
