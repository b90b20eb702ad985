"""Idempotent per-batch sinks and readers for the tables they build."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, skip_empty: bool = False) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing any earlier attempt.

    With ``skip_empty`` a batch without rows writes nothing, which keeps tables
    that rarely change (a rule-change table fed every half second) from
    growing a folder per micro-batch.
    """
    if skip_empty and df.isEmpty():
        return
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def write_unlanded(rows: DataFrame, earlier: DataFrame, root: str, batch_id: int, rising: str, same: list[str]) -> None:
    """Write the rows of a batch that are not among the ``earlier`` ones, by the columns ``same`` (a null equals a null).

    Only earlier rows within the batch's range of ``rising`` can match.  It rises with arrival, so that
    range filter lets the Parquet reader skip nearly every earlier file by its statistics.
    """
    fresh = rows.persist()
    try:
        lo, hi = fresh.agg(F.min(rising), F.max(rising)).first()
        near = earlier.where(F.col(rising).between(lo, hi) | F.col(rising).isNull()).select(*[F.col(c).alias(f"_{c}") for c in same])
        write_batch(fresh.join(near, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], "left_anti"), root, batch_id)
    finally:
        fresh.unpersist()


def fan_out(batch: DataFrame, batch_id: int, branches: dict[str, Callable[[DataFrame], DataFrame]],
            skip_empty: bool = False) -> None:
    """Write several outputs derived from one micro-batch, computing the batch once."""
    batch.persist()
    try:
        for root, derive in branches.items():
            write_batch(derive(batch), root, batch_id, skip_empty)
    finally:
        batch.unpersist()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``root``, with their ``batch_id``; empty when none were written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def landed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed folder under ``root`` (a listing, no Spark job)."""
    fs, jpath = file_system(spark, root)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                ids.append(int(name.split("=", 1)[1]))
    return ids


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For update streams: the value emitted in the latest batch for each key."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), BATCH_COLUMN).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])
