"""Bookkeeping over landed topics: replay removal, offset ranges, key skew and
per-source running counts.

A message is named by ``(topic, partition, offset)``; rows sharing those three
are replayed copies of one message.  Producer retries - the same key and value
at another offset - are different messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json import parse_record, utf8_text
from rivulet.functions.rows import select_where
from rivulet.operators.running import BLOCKS_PER_RANGE, running_count
from rivulet.session import checkpointed

MESSAGE_ID = ["topic", "partition", "offset"]

# Width of the time blocks that spread a source's running count over tasks.
RUNNING_BLOCK_MS = 1_000


def message_dedup(messages: DataFrame) -> DataFrame:
    """One row per message: ``topic, partition, offset, key_text, value_text, timestamp``."""
    one = messages.dropDuplicates(MESSAGE_ID)
    return one.select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key_text"),
                      utf8_text(F.col("value")).alias("value_text"), "timestamp")


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, holes, copies and the next offset.

    Offsets are first counted per (topic, partition, offset), which spreads a
    hot partition over tasks by offset, then rolled up per partition.
    """
    per_offset = messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("landed"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("landed").alias("landed"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("max_offset") + 1).alias("next_offset"),
        (F.col("landed") - F.col("messages")).cast("bigint").alias("copies"))


def message_count_by_key(messages: DataFrame) -> DataFrame:
    """Messages per key and each key's share of all messages (copies removed).

    Copies of a message are equal in every column, so grouping by the message
    id together with its key removes them with a hash aggregate.  The per-key
    counts are checkpointed and the total is a scalar subquery over them, so
    the share needs neither a global window nor a join, and the counts are
    computed once.
    """
    keyed = messages.select(*MESSAGE_ID, utf8_text(F.col("key")).alias("key_text"))
    one = keyed.distinct()
    counts = checkpointed(one.groupBy("key_text").agg(F.count(F.lit(1)).alias("messages")))
    total = counts.select(F.sum("messages")).scalar()
    return counts.select("key_text", "messages", (F.col("messages") / total).cast("double").alias("share"))


def running_count_per_source(messages: DataFrame, block_ms: int = RUNNING_BLOCK_MS) -> DataFrame:
    """Each parsed record with a source, and the running count of its source in
    (timestamp, partition, offset) order; copies share a position."""
    parsed = messages.select("partition", "offset", "timestamp",
                             parse_record(utf8_text(F.col("value")))["source"].alias("source"))
    keep = select_where(parsed, F.col("source").isNotNull(), "partition", "offset", "timestamp", "source")
    blocks = [F.floor(F.unix_micros("timestamp") / (block_ms * 1000))]
    counted = running_count(keep, keys=["source"], order=["timestamp", "partition", "offset"],
                            blocks=blocks, peers_share=True, reuse_input=True,
                            outer_blocks=[F.floor(F.unix_micros("timestamp") / (block_ms * 1000 * BLOCKS_PER_RANGE))])
    return counted.select("partition", "offset", "source", "cnt")


# Offsets per block when a partition's running maximum is spread over tasks.
OFFSETS_PER_BLOCK = 4096


def late_records(messages: DataFrame, lag_ms: int = 60_000, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Messages whose producer time lies more than ``lag_ms`` before the greatest
    producer time among earlier offsets of their topic partition - late data,
    which an as-of rule filter judges by the rules of its own, older time.

    One row per late message (copies removed): ``topic, partition, offset,
    timestamp, max_seen`` (the greatest earlier time) and ``late_ms``.  The
    running maximum is taken in blocks of offsets and ranges of blocks, like the
    running counts, so a hot partition is spread over many tasks.
    """
    one = messages.select(*MESSAGE_ID, "timestamp").dropDuplicates(MESSAGE_ID)
    staged = one.select(*MESSAGE_ID, "timestamp", F.unix_micros("timestamp").alias("ts_us"),
                        F.floor(F.col("offset") / offsets_per_block).alias("blk"))
    keys = ["topic", "partition"]
    per_block = (staged.groupBy(*keys, "blk").agg(F.max("ts_us").alias("blk_max"))
                 .withColumn("rng", F.floor(F.col("blk") / BLOCKS_PER_RANGE)))
    per_range = per_block.groupBy(*keys, "rng").agg(F.max("blk_max").alias("rng_max"))
    earlier = Window.partitionBy(*keys).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys, "rng").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_range.select(*keys, "rng", F.max("rng_max").over(earlier).alias("range_max"))
    base = (per_block.withColumn("block_max", F.max("blk_max").over(before)).join(ranges, [*keys, "rng"])
            .select(*keys, "blk", F.greatest("block_max", "range_max").alias("prior_max")))
    inside = Window.partitionBy(*keys, "blk").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("local_max", F.max("ts_us").over(inside))
    joined = local.join(base, [*keys, "blk"])
    seen = F.greatest("local_max", "prior_max")
    late_by = seen - F.col("ts_us")
    return select_where(
        joined, late_by > lag_ms * 1000, *MESSAGE_ID, "timestamp",
        F.timestamp_micros(seen).alias("max_seen"), F.floor(late_by / 1000).cast("bigint").alias("late_ms"))
