"""Exact Jaccard join of documents' word n-gram sets, and the groups that its links form.

Candidates come from PartEnum signatures. Sets whose sizes lie in the same or neighbouring bands and
whose Jaccard similarity reaches the threshold differ in at most ``h`` features. The feature domain is
split into somewhat more than ``h + 1`` pieces, and each set has one signature for every subset of one piece
among its fullest ``h + 1`` pieces. Of these at most ``h`` can differ, and an equal piece is as full in both
sets, so no similar pair is missed, while nearly empty pieces, which unlike sets share by chance, are left out.

Groups of copies may be large, so pairs are not all written out. First each signature's smallest document
is compared with the others. Where a signature's documents then still lie in different groups, they are
compared in blocks by odd sketches: bits that tell whether an odd number of features fell on them. A feature
that only one set has flips one bit, so sketches never differ in more bits than the sets do in features, and
only the pairs that could still be similar are verified. Links inside a group add nothing, so no group is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import smallest_reachable
from rivulet.llm.tables import limited, read_table, text_slices
from rivulet.llm.words import cut_words, mix, shingles
from rivulet.session import checkpointed, new_run_dir

BLOCK = 256


def size_bands(percent: int) -> np.ndarray:
    """Smallest set size of each band; a similar set lies in the same band or the next."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def most_differences(sizes, percent: int):
    """How many features two similar sets can have apart, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes in ascending order, one set after the other, and where each begins."""
    values, first = shingles(cut_words(texts, lower=True), size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(texts)))])


def _sums(values: np.ndarray, owner: np.ndarray, pieces: np.ndarray, salt: int) -> tuple[np.ndarray, ...]:
    """A hash and the number of the features in each piece of every set's domain, and where its pieces begin."""
    base = np.concatenate([[0], np.cumsum(pieces)])
    place = base[owner] + (mix(values + np.uint64(salt)) % pieces[owner].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(base[-1], np.uint64)
    np.add.at(sums, place, mix(values ^ np.uint64(salt)))
    return mix(sums), np.bincount(place, minlength=base[-1]), base


def _pieces(first: np.ndarray, band: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """The most differences within each set's given band; 0 where only equal sets are similar, or the set is empty."""
    return np.where(np.diff(first) > 0, most_differences(2 * (bands[band + 1] - 1), percent), 0)


def signatures(values: np.ndarray, first: np.ndarray, band: np.ndarray, bands: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets for the given band of each, and the number of the set that each belongs to."""
    apart, sizes = _pieces(first, band, bands, percent), np.diff(first)
    used = apart > 0
    owner = np.repeat(np.arange(len(band)), sizes)
    sums, counts, base = _sums(values, owner, np.where(used, (6 * (apart + 1) + 4) // 5, 1), 11)
    holder = np.repeat(np.arange(len(band)), np.diff(base))
    fullest = counts[np.lexsort((-counts, holder))]
    # A similar set in this band is no larger than the band and the threshold allow.
    own = most_differences(sizes + np.minimum(bands[band + 1] - 1, sizes * 100 // percent), percent)
    least = fullest[base[:-1] + np.where(used, own, 0)]
    at = np.flatnonzero((counts >= least[holder]) & used[holder])
    holder = holder[at]
    tag = mix((band[holder] << 40 | at - base[holder]).astype(np.uint64) + np.uint64(1))
    # The last bit tells odd from even bands.
    return mix(sums[at] + tag) & ~np.uint64(1) | (band[holder] & 1).astype(np.uint64), holder


def odd_sketches(values: np.ndarray, owner: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of every set's features, in ``words`` 64-bit words for each set, and where its words begin."""
    base = np.concatenate([[0], np.cumsum(words)])
    place = 64 * base[owner] + (mix(values + np.uint64(29)) % (64 * words[owner]).astype(np.uint64)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=64 * base[-1]) & 1).view(np.uint64), base


def _keys(values: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A key that only equal sets share; None for an empty set."""
    filled = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, 2), np.uint64)
    for k in range(2 * bool(len(filled))):
        keys[filled, k] = np.add.reduceat(mix(values + np.uint64(k + 1)), first[filled])
    return [row.tobytes() if n else None for row, n in zip(keys, np.diff(first))]


def describe_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each row's set: ``id``, ``n`` features, ``key`` (equal for equal sets), and ``sketches`` for its own band and
    the next. ``band`` is 1 for odd bands."""
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = distinct_shingles(batch.column("text"), shingle_words)
            sizes = np.diff(first)
            owner, own = np.repeat(np.arange(len(sizes)), sizes), _band(sizes, bands)
            made = []
            for band in (own, own + 1):
                # 16 bits for every difference that similar sets may have, so few differences meet on a bit.
                bits, base = odd_sketches(values, owner, _pieces(first, band, bands, percent) // 4 + 1)
                made.append([bits[a:b].tobytes() for a, b in zip(base, base[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(_keys(values, first), pa.binary()), pa.array(own & 1),
                 pa.array(list(zip(*made)), pa.list_(pa.binary()))], names=["id", "n", "key", "band", "sketches"])

    return documents.mapInArrow(run, f"id {documents.schema['id'].dataType.simpleString()}, n long, key binary, "
                                     "band long, sketches array<binary>")


def _band(sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
    return np.searchsorted(bands, np.maximum(sizes, 1), side="right") - 1


def sign_sets(documents: DataFrame, shingle_words: int, percent: int, sign: Callable = signatures) -> DataFrame:
    """``signature`` and ``id`` for every signature of the first of equal sets in each task."""
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in text_slices(batches):
            values, first = distinct_shingles(batch.column("text"), shingle_words)
            if len(seen) > 1_000_000:
                seen.clear()  # copies are then signed once more, which costs rows but changes nothing
            fresh = np.zeros(batch.num_rows, bool)
            for row, key in enumerate(_keys(values, first)):
                fresh[row] = key is not None and key not in seen
                seen.add(key)
            own = _band(np.diff(first), bands)
            for band in (own, own + 1):
                marks, holder = sign(values, first, band, bands, percent)
                marks, holder = marks[fresh[holder]], holder[fresh[holder]]
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), batch.column("id").take(pa.array(holder))],
                                                 names=["signature", "id"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.filter("id is not null").mapInArrow(run, f"signature long, id {kind}")


def verify(pairs: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``-``b`` whose documents' sets are similar enough. Only their texts are cut again."""
    pairs = checkpointed(pairs)
    wanted = limited(checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    kind = documents.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = distinct_shingles(batch.column("text"), shingle_words)
            sets = pa.array([values[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "features"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            similar = []
            for row in range(batch.num_rows):
                x, y = (np.frombuffer(c[row].as_buffer(), np.uint64) for c in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sets = checkpointed(documents.join(wanted, "id", "left_semi").mapInArrow(cut, f"id {kind}, features binary"))
    sizes = F.octet_length("left"), F.octet_length("right")
    joined = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
              .filter(100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
    return joined.select("a", "b", "left", "right").mapInArrow(compare, f"a {kind}, b {kind}")


def _possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups within a block pair whose sketches allow them to be similar."""
    kind = members.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if held and (row["signature"], row["block"]) != (held[0]["signature"], held[0]["block"]):
                yield pairs(held)
                held = []
            held.append(row)
        if held:
            yield pairs(held)

    def pairs(rows: list[dict]) -> pa.RecordBatch:
        found: list[tuple] = []
        sketches = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint64).reshape(len(rows), -1)
        sizes, groups = np.array([r["n"] for r in rows]), np.array([r["component"] for r in rows])
        for k in range(len(rows) - 1):
            rest = np.flatnonzero(groups[k + 1:] != groups[k]) + k + 1
            apart = np.bitwise_count(sketches[rest] ^ sketches[k]).sum(axis=1, dtype=np.int64)
            for j in rest[apart <= most_differences(sizes[rest] + sizes[k], percent)]:
                found.append((rows[k]["id"], rows[j]["id"]))
        return pa.RecordBatch.from_pydict({"a": pa.array([min(p) for p in found], rows_type),
                                           "b": pa.array([max(p) for p in found], rows_type)})

    rows_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return (members.repartition("signature", "block").sortWithinPartitions("signature", "block")
            .mapInArrow(run, f"a {kind}, b {kind}").distinct())


def similar_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text", sign: Callable = signatures) -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every row.

    Two documents are linked when their sets of distinct shingles have a Jaccard similarity of ``percent`` or
    more. A text of fewer words than a shingle has its word sequence as its only feature; a text without
    words is linked with nothing. Ids are unique integers or strings; a row without an id stays alone.
    ``sign`` makes the signatures that candidates share; those of this module miss no similar pair.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    spark, path = documents.sparkSession, new_run_dir(documents.sparkSession, "similar-groups")
    describe_sets(rows, shingle_words, percent).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    # Equal sets are linked to the smallest id among them by their key.
    firsts = sets.filter("key is not null").groupBy("key").agg(F.min("id").alias("first"))
    copies = sets.select("key", F.col("id").alias("a")).join(firsts, "key").filter("a != first").select("a", F.col("first").alias("b"))

    # Dealt out by signature once, for both the counts and the rows.
    marks = sign_sets(rows, shingle_words, percent, sign).repartition("signature")
    held = marks.groupBy("signature").agg(F.min("id").alias("hub"), F.count("id").alias("held")).filter("held > 1")
    marks.join(held.hint("shuffle_hash"), "signature").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    stars = shared.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = checkpointed(verify(stars, rows, shingle_words, percent).union(copies))
    groups = smallest_reachable(links)

    placed = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    # Every two blocks of a signature meet once; most signatures have a single block.
    meet = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    members = (placed.join(mixed.select("signature"), "signature")
               .join(sets.select("id", "n", "band", "sketches"), "id")
               .select("signature", "id", "n", "component",
                       F.expr("sketches[if(pmod(signature, 2) = band, 0, 1)]").alias("sketch"),
                       F.explode(meet).alias("block")))
    more = verify(_possible_pairs(members, percent), rows, shingle_words, percent)
    groups = smallest_reachable(links.union(more))
    return (sets.select("id", "n").join(groups, "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
