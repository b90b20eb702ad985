"""Batch and streaming readers for landed tables.

Each raw input lands as a Parquet table ``<base_dir>/<name>.parquet``.  Reading
through these helpers keeps the declared schema in one place, lets Catalyst
prune columns and push filters into the scan, and gives streaming jobs a file
source over the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a topic landed row by row, as Spark's Kafka source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A change envelope: the operation, its origin and both row images as JSON text.
CHANGE_SOURCE_SCHEMA = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", CHANGE_SOURCE_SCHEMA),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
])

SENSOR_LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "data_messages": TOPIC_SCHEMA,
    "triple_messages": TOPIC_SCHEMA,
    "change_events": CHANGE_SCHEMA,
    "sensor_lines": SENSOR_LINE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Most files in one micro-batch: about a terabyte where files have the usual 128 MB.
FILES_PER_TRIGGER = 8_000

# Session setting: how many partitions a record topic is dealt over before its JSON is parsed.
RECORD_PARTITIONS = "rivulet.records.partitions"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed topic for jobs that parse every message.

    A topic landed as one large row group is read, and so parsed, in one task.  For such
    a table set :data:`RECORD_PARTITIONS`; its messages are then dealt over that many
    partitions by their place in the topic.  Without the setting nothing is shuffled.
    """
    messages, partitions = read_table(spark, base_dir, name), int(spark.conf.get(RECORD_PARTITIONS, "0"))
    return messages.repartition(partitions, "partition", "offset") if partitions else messages


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Read one landed table as a file stream.

    ``base_dir`` may hold the table as one ``<name>.parquet`` file or as a folder
    ``<name>.parquet/`` of part files that grows over time; new part files become
    new micro-batches of at most ``max_files_per_trigger`` files, so a long backlog is worked off in steps.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    # A single file: stream its folder, filtered to that one file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
