"""From raw documents to token ids: a language check, three kinds of deduplication and cleaning, and encoding.

``STAGES`` lists the steps. Each takes ``(spark, docs, base_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last returns token ids. ``run`` applies them in turn and keeps each stage's result
as Parquet under the session's shared folder, so a later failure does not repeat earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import default_vocabulary_path, encode_texts
from rivulet.llm.contamination import benchmark_hits, contaminated_words
from rivulet.llm.jaccard import similar_groups
from rivulet.llm.language import SURE, identify_languages
from rivulet.llm.lines import remove_repeated_lines
from rivulet.llm.tables import read_table, without_ids
from rivulet.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language stays unclear, and those without any text to tell it from."""
    evidence = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                           F.col("source").alias("host"), F.lit("").alias("suffix"))
    found = identify_languages(evidence)
    return without_ids(docs.select(COLUMNS), found.filter((F.col("confidence") < SURE) | F.col("text_language").isNull()).select("id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete runs of lines that occurred before, and documents of which nothing is left."""
    kept = remove_repeated_lines(docs, carried=["lang", "source"])
    return kept.filter("n_removed = 0 or n_removed < n_lines").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_ids(docs.select(COLUMNS), similar_groups(docs).filter("doc_id != component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    hits = contaminated_words(benchmark_hits(docs, read_table(spark, base_dir, "benchmark")))
    return without_ids(docs.select(COLUMNS), hits.filter("contaminated").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, default_vocabulary_path())


STAGES = [("language", keep_known_languages), ("lines", drop_repeated_lines), ("near copies", drop_near_copies),
          ("contamination", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
