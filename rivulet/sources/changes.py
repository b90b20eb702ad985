"""Change feed sources: envelopes from a topic, and table snapshots as snapshot envelopes.

A change reader first lands the existing rows of each captured table (the
snapshot, ``op = 'r'``) and then the log from the position where the snapshot
began.  Both arrive here in the envelope form of
:data:`rivulet.sources.tables.CHANGE_SCHEMA`, with row images kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.sources.tables import CHANGE_SCHEMA


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Change envelopes from topic rows whose value is the envelope's JSON text.

    Row images stay JSON text: a string-typed field of ``from_json`` keeps a
    nested object as its compact JSON.  Tombstones (null values) give envelopes
    whose every column is null, as landed change tables hold them.

    Connectors name the server in ``source.name`` and may wrap the envelope
    beside its schema as ``{"schema": ..., "payload": ...}``; both are accepted.
    """
    source = CHANGE_SCHEMA["source"].dataType
    envelope = StructType([StructField("source", StructType([*source, StructField("name", StringType())]))
                           if f.name == "source" else f for f in CHANGE_SCHEMA])
    either = F.from_json(F.col("value").cast("string"), StructType([*envelope, StructField("payload", envelope)]))
    bare = F.struct(*[F.col(f"m.{f.name}").alias(f.name) for f in envelope])
    read = messages.select(either.alias("m")).select(F.coalesce("m.payload", bare).alias("e"))
    fields = [F.coalesce("e.source.server", "e.source.name").alias(f.name) if f.name == "server"
              else F.col(f"e.source.{f.name}").alias(f.name) for f in source]
    return read.select(*[F.when(F.col("e.source").isNotNull(), F.struct(*fields)).alias(f.name) if f.name == "source"
                         else F.col(f"e.{f.name}").alias(f.name) for f in CHANGE_SCHEMA])


def snapshot_envelopes(rows: DataFrame, server: str, db: str, table: str, file: str, pos: int,
                       commit_ms: int, connector: str = "snapshot") -> DataFrame:
    """Wrap the rows of a table snapshot as ``op = 'r'`` envelopes at the log
    position where the snapshot began; each row becomes its ``after`` image."""
    source = F.struct(
        F.lit(connector).alias("connector"), F.lit(server).alias("server"), F.lit(db).alias("db"),
        F.lit(table).alias("table"), F.lit(file).alias("file"), F.lit(pos).cast("bigint").alias("pos"),
        F.lit(0).alias("row"), F.lit(commit_ms).cast("bigint").alias("ts_ms"), F.lit("true").alias("snapshot"))
    return rows.select(
        F.lit("r").alias("op"), F.lit(commit_ms).cast("bigint").alias("ts_ms"), source.alias("source"),
        F.lit(None).cast("string").alias("before"),
        F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"}).alias("after"))


def change_feed(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """The snapshot envelopes followed by the log envelopes, as one change feed."""
    return snapshot.unionByName(log)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, partition_column: str,
                       lower: int, upper: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table for a snapshot in ``num_partitions`` parallel range queries on ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
