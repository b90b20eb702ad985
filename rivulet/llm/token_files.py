"""Token ids in compact files: canonical Huffman blocks that decode on their own.

A file set is a folder with two Parquet tables. ``code`` holds the code length of every id, from the
counts of the whole corpus and limited in length; canonical codes follow from the lengths alone.
``blocks`` holds whole documents in ascending id order, each block with its documents' ids and token
counts, the code bits of all its tokens, and a bit offset every 256 tokens. A reader decodes from all
these offsets of a block at once, one table lookup per token.

Parquet is the container because Spark commits it whole, on any file system, when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.bpe import Encoder, byte_symbols, default_vocabulary_path, load_vocabulary
from rivulet.llm.tables import read_table, text_slices
from rivulet.session import new_run_dir

LONGEST_CODE = 18
EVERY = 256
BLOCK_TOKENS = 500_000
BLOCK = "part int, block int, doc_ids array<{}>, counts array<int>, offsets array<long>, payload binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal prefix code lengths of at most ``longest`` bits, by package-merge. A count of 0 gets no code."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    row, kinds = leaves, []
    for _ in range(longest - 1):
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        kinds.append(by_weight < len(leaves))
        row = merged[by_weight]
    taken = 2 * len(leaves) - 2
    for kind in reversed(kinds):
        own = int(kind[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    lengths[order[:taken]] += 1
    return lengths


class Code:
    """Canonical codes for the given lengths, and the table that maps the next bits to an id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = np.int64(1) << (self.longest - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[order])
        self.table = np.zeros(1 << self.longest, np.int32)
        self.table[:spans.sum()] = np.repeat(order, spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' code bits, and the bit offset of every 256th id."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        begins = ends - lengths
        word, room = begins >> 6, 64 - (begins & 63) - lengths
        codes = self.codes[ids]
        over = room < 0
        parts = np.where(over, codes >> np.where(over, -room, 0).astype(np.uint64),
                         codes << np.where(over, 0, room).astype(np.uint64))
        words = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(parts, first)
        words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], begins[::EVERY]

    def unpack(self, payload: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, decoded from all offsets side by side."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = offsets.copy()
        out = np.empty((EVERY, len(offsets)), np.int32)
        shift = np.uint32(32 - self.longest)
        for k in range(EVERY):
            if k == (count - 1) % EVERY + 1:
                at = at[:-1]  # the last stretch is shorter
            found = self.table[(ahead[at >> 3] << (at & 7).astype(np.uint32)) >> shift]
            out[k, :len(at)] = found
            at = at + self.lengths[found]
        return out.T.reshape(-1)[:count]


def _library_merge(vocabulary: str):
    """Turns distinct words into ids with the tokenizers library's own model."""
    model, symbols = Tokenizer.from_str(vocabulary).model, byte_symbols()

    def merge(words: list[bytes], _) -> tuple[np.ndarray, np.ndarray]:
        found = [[t.id for t in model.tokenize("".join([symbols[b] for b in word]))] for word in words]
        return (np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64))

    return merge


def _tokenize(documents: DataFrame, vocabulary: str, end_id: int, kind: str) -> DataFrame:
    """``id`` and ``ids``, the token ids as numbers of the numpy type ``kind``.

    Each task adds a last row with what it counted instead: the ids that it ``used`` and how many ``times``.
    """
    vocab = load_vocabulary(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    key = documents.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tally, id_type = Encoder(vocab, merge=_library_merge(spec)), np.zeros(1 + max(end_id, len(vocab.tokens)), np.int64), None
        rows = lambda *columns: pa.RecordBatch.from_arrays([*columns], names=["id", "ids", "used", "times"])
        for batch in text_slices(batches):
            ids, offsets = encoder.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            tally += np.bincount(ids, minlength=len(tally))
            offsets = offsets + np.arange(len(offsets))
            packed = [ids[a:b].tobytes() for ids in [ids.astype(kind)] for a, b in zip(offsets, offsets[1:])]
            id_type = batch.column("id").type
            yield rows(batch.column("id"), pa.array(packed, pa.binary()), pa.nulls(len(packed), pa.list_(pa.int32())), pa.nulls(len(packed), pa.list_(pa.int64())))
        if id_type is not None:
            used = np.flatnonzero(tally)
            yield rows(pa.nulls(1, id_type), pa.nulls(1, pa.binary()), pa.array([used], pa.list_(pa.int32())), pa.array([tally[used]], pa.list_(pa.int64())))

    return documents.mapInArrow(run, f"id {key}, ids binary, used array<int>, times array<long>")


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every row's whole text, end it with ``end_id`` and write a new file set at ``path``.

    Texts are encoded once: their ids are kept as ``<path>/ids`` for the counts and for the ordered blocks.
    A null or empty text has the end id alone; repeated rows are all written; null ids come first.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = "<u2" if max(end_id, len(load_vocabulary(vocabulary).tokens)) < 1 << 16 else "<u4"
    _tokenize(rows, vocabulary, end_id, kind).write.parquet(f"{path}/ids")
    kept = spark.read.parquet(f"{path}/ids")
    coded = kept.filter("ids is not null").select("id", "ids")
    # One row per id of the vocabulary comes to the driver, however large the corpus.
    counted = (kept.select(F.explode(F.arrays_zip("used", "times")).alias("c")).groupBy(F.col("c.used").alias("id"))
               .agg(F.sum("c.times").alias("n")).collect())
    counts = np.zeros(1 + max((r.id for r in counted), default=0), np.int64)
    for r in counted:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    used = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    code = Code(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "ids", BLOCK_TOKENS * np.dtype(kind).itemsize)):
            lists = batch.column("ids").to_pylist()
            payload, offsets = code.pack(np.frombuffer(b"".join(lists), kind))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                "counts": pa.array([[len(ids) // np.dtype(kind).itemsize for ids in lists]], pa.list_(pa.int32())),
                "offsets": pa.array([offsets], pa.list_(pa.int64())), "payload": pa.array([payload], pa.binary())})

    (coded.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, BLOCK.format(coded.schema["id"].dataType.simpleString())).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Documents of a file set: ``id_column``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids``, the ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(1 + max((r.id for r in stored), default=0), np.uint8)
    for r in stored:
        lengths[r.id] = r.length
    code = Code(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("part", "block", F.expr("aggregate(counts, 0L, (a, c) -> a + c)").alias("size"))
    # Starts add up within each file first, so only one row per file is ordered as a whole.
    files = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("part", before(Window.orderBy("part")).alias("base"))
    starts = (sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("inner"))
              .join(files, "part").select("part", "block", (F.col("base") + F.col("inner")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                counts = block.column("counts").flatten().to_numpy().astype(np.int64)
                ends = np.cumsum(counts)
                ids = code.unpack(block.column("payload")[0].as_py(), block.column("offsets").flatten().to_numpy(),
                                  int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_ids").flatten(), pa.array(block.column("start")[0].as_py() + ends - counts),
                     pa.array(counts), pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, ["part", "block"])
            .mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column))


def token_file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token files, read them back, and give each document's place, length and checksum."""
    path = new_run_dir(spark, "token-files") + "/set"
    write_token_files(read_table(spark, base_dir, "documents"), path, default_vocabulary_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
