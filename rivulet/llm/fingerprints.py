"""MinHash fingerprints of documents, their likeness, and near-duplicate candidates by signature bands.

A text's shingles of five words pass through many universal hash functions; the fingerprint keeps the
16 bits of a hash of each function's minimum. The share of equal positions in two fingerprints estimates the
Jaccard similarity of the texts' shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rivulet.llm.jaccard import similar_groups
from rivulet.llm.tables import SLICE_BYTES, limited, read_table, text_slices
from rivulet.llm.words import cut_words, mix, shingles
from rivulet.session import checkpointed

SHINGLE_WORDS = 5
FUNCTIONS = 128
BAND_FUNCTIONS = 4


def signatures(texts: pa.Array, functions: int = FUNCTIONS, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``functions`` big-endian 16-bit minima per text. A text without words has all ones."""
    return _minima(*shingles(cut_words(texts, lower=True), shingle_words), functions)


def _minima(values: np.ndarray, first: np.ndarray, functions: int) -> np.ndarray:
    draw = np.random.default_rng(20)
    factors = draw.integers(1 << 63, size=functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(1 << 63, size=functions, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(first))
    out = np.full((len(first) - 1, functions), 0xFFFF, ">u2")
    if len(filled):
        for k in range(functions):
            minima = np.minimum.reduceat(values * factors[k] + shifts[k], first[filled])
            # A long text's minima are all small numbers: their own top bits would not tell texts apart.
            out[filled, k] = mix(minima) >> np.uint64(48)
    return out


def fingerprint(texts: DataFrame, text_column: str, fingerprint_column: str = "fingerprint") -> DataFrame:
    """Add ``fingerprint_column`` (binary) for ``text_column``; rows stay in their partitions.

    Null and empty texts, and texts of white space, share one fingerprint. A column that already has
    the new name is replaced.
    """
    rows = texts.drop(fingerprint_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            prints = signatures(batch.column(text_column))
            column = pa.array([row.tobytes() for row in prints], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, fingerprint_column])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(fingerprint_column, BinaryType())]))


def band_signatures(values: np.ndarray, first: np.ndarray, band: np.ndarray, bands: np.ndarray,
                    percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every four neighbouring positions of each set's fingerprint as one signature, and the set's number.

    Sets only meet within the given size ``band``, as similar sets share one; the last bit tells odd from even.
    """
    filled = np.flatnonzero(np.diff(first))
    marks = np.ascontiguousarray(_minima(values, first, FUNCTIONS)[filled]).view(np.uint64)
    tag = mix((band[filled, None] << 8 | np.arange(FUNCTIONS // BAND_FUNCTIONS)).astype(np.uint64) + np.uint64(1))
    marks = mix(mix(marks) + tag) & ~np.uint64(1) | (band[filled, None] & 1).astype(np.uint64)
    return marks.ravel(), np.repeat(filled, marks.shape[1])


def near_duplicates(documents: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id``, the smallest id of its group of near copies, for every row.

    Documents that share a band of their fingerprints are joined, and a link counts only if the sets of
    shingles have a Jaccard similarity of ``percent`` or more. Of the pairs at exactly 80 percent, fewer than
    one in a million share no band; more similar ones are missed even less. Nulls, short texts and missing
    ids are treated as by ``similar_groups``.
    """
    return similar_groups(documents, SHINGLE_WORDS, percent, id_column, text_column, band_signatures)


def likeness(left: str, right: str) -> Column:
    """Share of equal positions of two binary fingerprint columns, 0 to 1; null if either is null."""
    return F.expr(f"""size(filter(sequence(0, {FUNCTIONS - 1}),
        k -> substr({left}, 2 * k + 1, 2) = substr({right}, 2 * k + 1, 2))) / {FUNCTIONS}""")


def with_next(documents: DataFrame, columns: list[str], id_column: str = "doc_id", width: int = 1024,
              ids: DataFrame | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller id; the smallest id's next is the largest.

    Ids are unique integers. Rows meet in ranges of ``width`` ids, so no window has to hold more rows than
    that. The top row of each range also goes, as a guest, to the range above, whose last row it follows.
    Only one narrow row per range is ordered as a whole. Rows without an id meet in a range of their own
    and follow one another in no set order. ``ids`` may give the same ids from where they are cheaper to read.
    """
    own = F.floor(F.col(id_column) / width)
    down = Window.orderBy(F.col("_range").desc())
    everywhere = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = ((documents if ids is None else ids).filter(F.col(id_column).isNotNull()).groupBy(own.alias("_range"))
            .agg(F.max(id_column).alias("_top"))
            .select("_top", F.coalesce(F.lag("_range").over(down), F.min("_range").over(everywhere)).alias("_host")))
    placed = (documents.join(limited(checkpointed(tops)), F.col(id_column) == F.col("_top"), "left")
              .withColumn("_place", F.explode(F.when(
                  F.col("_host").isNull(), F.array(F.struct(own.alias("at"), F.lit(False).alias("guest")))).otherwise(
                  F.array(F.struct(own.alias("at"), F.lit(False).alias("guest")),
                          F.struct(F.col("_host").alias("at"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", F.col(id_column).desc())
    following = F.lead(F.struct(*[F.col(c).alias(c) for c in columns])).over(order)
    return (placed.withColumn("_next", following).filter(~F.col("_place.guest"))
            .select(*documents.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns]))


def _print_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text and compress it for the shuffle."""
    pack = zstandard.ZstdCompressor().compress
    for batch in text_slices(batches):
        texts = batch.column("text")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([pack(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.binary()),
             pa.array([row.tobytes() for row in signatures(texts)], pa.binary())], names=["doc_id", "packed", "fingerprint"])


def _edit_and_print(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text's last third by the beginning of the next text, and fingerprint the result."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in text_slices(batches, "packed", SLICE_BYTES // 4):
        own, after = ([unpack(t).decode() if t else "" for t in batch.column(c).to_pylist()] for c in ("packed", "next_packed"))
        edited = [text[:len(text) - len(text) // 3] + other[:len(text) // 3] for text, other in zip(own, after)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t) for t in own], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), batch.column("fingerprint"),
             pa.array([row.tobytes() for row in signatures(pa.array(edited, pa.string()))], pa.binary()),
             batch.column("next_fingerprint")],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last third comes from the next document.

    Returns how alike the fingerprints of the document and its edited text are, and of the document and the
    next one: a measure of how far a fingerprint moves under a known edit.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    printed = documents.mapInArrow(_print_and_pack, f"doc_id {kind}, packed binary, fingerprint binary")
    edited = with_next(printed, ["packed", "fingerprint"], ids=documents.select("doc_id")).mapInArrow(
        _edit_and_print, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint binary, "
                         "edited_fingerprint binary, next_fingerprint binary")
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
