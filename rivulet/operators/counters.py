"""The sensor reading counter: running counts per bucket, saved and merged on restore.

Readings fall in ``bucket = seq mod n``.  A reading's count is the number of
valid readings of its bucket up to its own ``seq``.  Saved per-bucket counts
are merged when a job restarts with a different number of tasks: old bucket
``b`` goes to new bucket ``b mod m`` and the counts it receives are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import BLOCKS_PER_RANGE, running_count

# Sequence numbers per block when a bucket's running count is spread over tasks.
SEQ_PER_BLOCK = 4096


def bucket_of(seq, buckets: int):
    return F.pmod(seq, F.lit(buckets)).cast("int")


def sensor_running_count(readings: DataFrame, buckets: int = 4, seq_per_block: int = SEQ_PER_BLOCK) -> DataFrame:
    """``seq, bucket, cnt`` for each valid reading."""
    staged = readings.select("seq", bucket_of(F.col("seq"), buckets).alias("bucket"))
    counted = running_count(staged, keys=["bucket"], order=["seq"],
                            blocks=[F.floor(F.col("seq") / seq_per_block)],
                            outer_blocks=[F.floor(F.col("seq") / (seq_per_block * BLOCKS_PER_RANGE))])
    return counted.select("seq", "bucket", "cnt")


def saved_counts(readings: DataFrame, buckets: int = 4) -> DataFrame:
    """``bucket, cnt``: the per-bucket counts a counter holds after reading all input."""
    return readings.groupBy(bucket_of(F.col("seq"), buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt"))


def merge_counts(saved: DataFrame, new_buckets: int) -> DataFrame:
    """Merge saved ``bucket, cnt`` rows into ``new_buckets`` buckets; empty ones get 0."""
    spark = saved.sparkSession
    all_new = spark.range(new_buckets).select(F.col("id").cast("int").alias("bucket"))
    moved = saved.groupBy(bucket_of(F.col("bucket"), new_buckets).alias("bucket")).agg(
        F.sum("cnt").alias("cnt"))
    return (all_new.join(moved, "bucket", "left")
            .select("bucket", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt")))
