"""Mix sources of documents to target weights, with built-in DataFrame functions only.

Sources share a budget of words by weight, but none is repeated more than a given number of times. The shares
are found by filling: sources that would go over their limit are held at it, and what they leave over is shared
among the others by weight, until none is over.

A source's documents are then repeated as often as its share holds the source whole. The rest goes, once more,
to documents in a seeded random order until it is used up; the last of them is cut. The order needs no task
that holds a whole source: words before a document are summed over blocks of the order first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.ranking import ranked
from rivulet.llm.tables import BROADCAST_BYTES, read_table
from rivulet.operators.running import running_total
from rivulet.session import checkpointed

SPACES = r"[\x20\x09-\x0D]+"
# The random order of a source's documents is cut into 2**16 blocks, 256 to an outer block.
BLOCK_SHIFT, OUTER_SHIFT = 48, 56


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACES), lambda w: w != "")


def fill_shares(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources`` (``weight``, ``source_size``): each one's share of ``budget`` words.

    Shares are in proportion to the weights, but at most ``max_repeats`` times a source's size. Sources of no
    or a null weight get nothing. If all limits together are below the budget, every source is at its limit.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"), max_repeats * F.col("source_size").cast("double")
    level, held = 0.0, -1
    while True:
        over = weight * level >= limit
        # The first pass starts from an empty filling, at which only sources without words are at their limit.
        now = sources.agg(F.count_if(over).alias("held"), F.sum(F.when(over, limit)).alias("used"),
                          F.sum(F.when(~over, weight)).alias("weight")).first()
        if now.held == held or not now.weight:
            break
        level, held = (budget - (now.used or 0.0)) / now.weight, now.held
    return sources.withColumn("target", F.when(weight > 0, F.least(weight * level, limit)).otherwise(0.0)
                              if now.weight else F.when(weight > 0, limit).otherwise(0.0))


def mix(documents: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2, seed: int = 2024,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How many words of each document a mix takes: ``id_column``, ``size`` (words), ``source_size``, ``target``
    (both of its source) and ``taken``, repeats counted.

    ``weights`` has ``source`` and ``weight``, a row per source; a source that it lacks gets nothing. The mix
    holds ``share`` times all words. Each source's taken words add up to its target, rounded, and no document is
    taken more than ``max_repeats`` times. Equal input and seed give an equal mix. Documents without a source
    form one together; null and empty texts have size 0 and take nothing. Repeated rows count one by one. Other
    columns are not carried along.
    """
    sized = checkpointed(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), F.size(_words(F.col(text_column))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("place")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("name"), "weight")
    sources = checkpointed(sizes.join(weights, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"))
    all_words, width = sources.agg(F.sum("source_size"), F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()
    shares = fill_shares(sources, share * (all_words or 0), max_repeats).select(F.col("source").alias("name"), "source_size", "target")
    before = running_total(sized, ["source"], ["place", "id", "size"], [F.shiftright("place", BLOCK_SHIFT)], "size", out="upto",
                           outer_blocks=[F.shiftright("place", OUTER_SHIFT)])
    placed = before.join(F.broadcast(shares) if (width or 0) <= BROADCAST_BYTES else shares, F.col("source").eqNullSafe(F.col("name")))
    # Whole words and whole repeats, so that a source's documents add up to its target exactly.
    total = F.round("target").cast("long")
    repeats = F.coalesce(F.try_divide(total, "source_size"), F.lit(0.0)).cast("long")
    rest = total - repeats * F.col("source_size") - (F.col("upto") - F.col("size"))
    return placed.select(F.col("id").alias(id_column), "size", "source_size", "target",
                         (repeats * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).alias("taken"))


def mixed_texts(documents: DataFrame, taken: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mix itself: ``id_column``, ``copy`` (from 1) and ``text``, a row for every time that a document is taken.

    ``taken`` is the result of :func:`mix`; ids are unique. A document's last copy may be cut: it then has the
    words that are left, joined by a space.
    """
    plan = taken.filter("taken > 0").select(F.col(id_column).alias("id"), "size", "taken")
    copies = documents.join(plan, documents[id_column] == F.col("id")).select(
        F.col("id").alias(id_column), F.col(text_column).alias("text"), "size", "taken",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    return copies.select(id_column, "copy", F.when(left >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(_words(F.col("text")), F.lit(1), left), " ")).alias("text"))


def weighted_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents into one and a half times their words, sources weighing 3, 1, 2 and so on by name."""
    documents = read_table(spark, base_dir, "documents")
    names = ranked(documents.select(F.col("source").cast("string").alias("source")).distinct(), [F.asc_nulls_last("source")])
    weights = names.select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), ((F.col("rank") - 1) % 3 + 1).cast("int")).alias("weight"))
    return mix(documents, weights)
