"""Find benchmark passages in training documents, with built-in DataFrame functions only.

A passage counts when 13 consecutive words of a benchmark item (a shorter item as a whole) occur in a
document. Winnowing finds them: of every 13-word window only the smallest 8-word hash is kept as its
fingerprint, the same one wherever the window occurs, so neighbouring windows mostly share one. Document
fingerprints are joined with those of the benchmark, and each hit is extended to the whole windows around
it by comparing their 13-word hashes, which travel with the fingerprint.

Documents are read once and their rows are not shuffled while the benchmark's fingerprints are small
enough for Spark to broadcast; beyond that both sides meet on the fingerprint. Only hits and one row per
document are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table

WINDOW = 13
GRAM = 8
MINIMA = WINDOW - GRAM + 1
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _word_hashes(text: str) -> Column:
    """Hashes of a text's words: digits, letters (A-Z lower-cased) and everything beyond ASCII."""
    words = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), NOT_WORDS), lambda w: w != "")
    plain = lambda w: F.when(F.length(w) == F.octet_length(w), F.lower(w)).otherwise(F.translate(w, UPPER, LOWER))
    return F.transform(words, lambda w: F.xxhash64(plain(w)))


def _shifted(array: str, by: int, combine) -> Column:
    """Combine each element with the one ``by`` places on; the last ``by`` results mean nothing."""
    return F.zip_with(array, F.slice(array, by + 1, F.greatest(F.size(array), F.lit(1))), lambda a, b: combine(a, b))


def _grams(rows: DataFrame) -> DataFrame:
    """Add arrays ``g2``, ``g4`` and ``g8``: the hash of the 2, 4 and 8 words from each place of ``g1`` on."""
    for size in (1, 2, 4):
        rows = rows.withColumn(f"g{2 * size}", _shifted(f"g{size}", size, F.xxhash64))
    return rows


def _gram(length: int) -> Column:
    """The hash of ``length`` words from each place on: two overlapping runs that cover them."""
    half = max(s for s in (1, 2, 4, 8) if s <= length)
    return F.col("g1") if length == 1 else _shifted(f"g{half}", length - half, F.xxhash64)


def _windows(rows: DataFrame) -> DataFrame:
    """Add ``whole``, the hash of the 13-word window at each place, and ``least``, its fingerprint."""
    rows = rows.withColumn("whole", _gram(WINDOW))
    rows = rows.withColumn("m2", _shifted("g8", 1, F.least)).withColumn("m4", _shifted("m2", 2, F.least))
    count = F.greatest(F.size("g1") - (WINDOW - 1), F.lit(0))
    return rows.withColumn("least", F.slice(_shifted("m4", MINIMA - 4, F.least), F.lit(1), count))


def _fingerprints() -> Column:
    """A mark where the fingerprint changes, and every six windows, with the windows that may follow under it."""
    marks = F.transform("least", lambda value, at: F.when(
        (at % MINIMA == 0) | (value != F.element_at("least", F.greatest(at, F.lit(1)))),
        F.struct(value.alias("key"), at.alias("at"), F.lit(WINDOW).alias("length"),
                 F.slice("whole", at + 1, F.lit(MINIMA)).alias("windows"))))
    return F.filter(marks, lambda mark: mark.isNotNull())


def _short(length: int) -> Column:
    places = F.slice(_gram(length), F.lit(1), F.greatest(F.size("g1") - (length - 1), F.lit(0)))
    return F.transform(places, lambda value, at: F.struct(
        value.alias("key"), at.alias("at"), F.lit(length).alias("length"), F.array(value).alias("windows")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Benchmark passages per document: ``id_column``, ``n_words``, ``spans`` (start and length in words of every
    occurring window, in order) and ``item_ids`` (sorted as text).

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no words and match nothing. Rows
    with equal ids count as one document; items with equal ids as one item, and items without an id mark
    words but are not listed.
    """
    items = _grams(benchmark.select("item_id", _word_hashes("text").alias("g1"))).filter("size(g1) > 0")
    # At most 12 lengths: only those that occur among the items are searched for.
    short = sorted(r.length for r in items.filter(f"size(g1) < {WINDOW}")
                   .select(F.size("g1").alias("length")).distinct().collect())
    wanted = (_windows(items.filter(f"size(g1) >= {WINDOW}"))
              .select("item_id", F.explode(F.arrays_zip("least", F.slice("whole", F.lit(1), F.size("least")).alias("whole"))).alias("w"))
              .select("item_id", F.lit(WINDOW).alias("span"), F.col("w.least").alias("mark"), F.col("w.whole").alias("window")))
    for length in short:
        whole = items.filter(F.size("g1") == length).select(
            "item_id", F.lit(length).alias("span"), F.element_at(_gram(length), 1).alias("mark"))
        wanted = wanted.unionByName(whole.withColumn("window", F.col("mark")))
    wanted = wanted.distinct()

    rows = _windows(_grams(documents.select(F.col(id_column).alias("id"), _word_hashes(text_column).alias("g1"))))
    # Every document also has a row of its own that carries its word count.
    own = F.array(F.struct(F.xxhash64("id").alias("key"), F.lit(-1).alias("at"), F.lit(0).alias("length"),
                           F.array().cast("array<bigint>").alias("windows")))
    marks = F.concat(own, _fingerprints(), *[_short(length) for length in short])
    marked = rows.select("id", F.size("g1").cast("long").alias("n_words"), F.explode(marks).alias("m")).select(
        "id", "m.*", F.when(F.col("m.at") < 0, F.col("n_words")).alias("n_words"))
    joined = (marked.join(wanted, (F.col("key") == F.col("mark")) & (F.col("length") == F.col("span")), "left")
              .filter("at < 0 or array_contains(windows, window)"))
    offsets = F.filter(F.transform("windows", lambda w, k: F.when(w == F.col("window"), k)), lambda k: k.isNotNull())
    spans = F.transform(offsets, lambda k: F.struct((F.col("at") + k).alias("start"), F.col("length").alias("length")))
    return (joined.withColumn("span", F.explode_outer(spans))
            .groupBy("id").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
                               F.sort_array(F.collect_set(F.when(F.col("at") >= 0, F.col("item_id").cast("string")))).alias("item_ids"))
            .withColumnRenamed("id", id_column))


def contaminated_words(hits: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words inside any span, and ``contaminated``: a twentieth of the words or more."""
    end = lambda s: s["start"] + s["length"]
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], end(s)).alias("end"),
        (a["n"] + F.greatest(end(s) - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")), lambda a: a["n"])
    return hits.withColumn("n_hit", covered).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its words, those from benchmark items, which items, and whether it is contaminated."""
    hits = benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return contaminated_words(hits).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
