"""Streaming jobs over landed tables, run to the end of the available input.

Each job takes ``(spark, base_dir)``, streams its input tables from
``base_dir`` (a new part file in a table's folder becomes a new micro-batch),
keeps checkpoints and outputs in a fresh folder under the session's shared
work folder, and returns the output table it built.  The ``*_writer``
functions they use are the building blocks for long-running deployments on
Kafka or socket sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json import parse_record, utf8_text
from rivulet.functions.rows import select_where
from rivulet.operators import changes as C
from rivulet.operators import records, sql, text
from rivulet.operators.counters import merge_counts, saved_counts
from rivulet.operators.counters import sensor_running_count as sensor_running_count_of
from rivulet.operators.topics import MESSAGE_ID, message_dedup
from rivulet.plans.reference_sql import PARSE_SENSOR_LINES_SQL
from rivulet.session import new_run_dir
from rivulet.sources.changes import parse_envelopes
from rivulet.sources.tables import read_table_stream
from rivulet.streaming import rule_filter as RF
from rivulet.streaming.runner import run_available, run_with_restarts, start_continuous
from rivulet.streaming.sinks import BATCH_COLUMN, batch_path, latest_per_key, read_batches, write_batch, write_unlanded
from rivulet.streaming.state import JUMP_SCHEMA, running_count_stream, temperature_jumps

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


# ---------------------------------------------------------------- rule filter

def run_rule_filter(spark: SparkSession, base_dir: str, mode: str = "as_of",
                    root: str | None = None) -> RF.RuleFilterPaths:
    """One cycle of the rule filter: capture rule changes up to now, then filter records up to now."""
    paths = RF.RuleFilterPaths(root or new_run_dir(spark, f"rule_filter_{mode}"))
    run_available(RF.rule_capture_writer(read_table_stream(spark, base_dir, "change_events"), paths))
    run_available(RF.record_filter_writer(read_table_stream(spark, base_dir, "data_messages"), paths, mode))
    return paths


def deploy_rule_filter(changes_stream: DataFrame, records_stream: DataFrame, root: str, mode: str = "as_of",
                       interval: str = "500 milliseconds"):
    """Start rule capture and the record filter as continuous queries over live
    streams (for example Kafka topics); returns both running queries.

    In ``as_of`` mode a record is judged exactly when rule capture has landed
    every change committed before the record's time; give the change feed the
    shorter trigger interval or run cycles with :func:`run_rule_filter`.
    """
    paths = RF.RuleFilterPaths(root)
    capture = start_continuous(RF.rule_capture_writer(changes_stream, paths), interval)
    records = start_continuous(RF.record_filter_writer(records_stream, paths, mode), interval)
    return capture, records


def dynamic_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing records of the as-of rule filter, run as streams."""
    return RF.read_passed(spark, run_rule_filter(spark, base_dir, "as_of"))


def rule_filter_stream_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing records when each micro-batch uses the rules known at its start."""
    return RF.read_passed(spark, run_rule_filter(spark, base_dir, "current"))


# ---------------------------------------------------------------- word counts

def word_count_writer(lines_stream: DataFrame, updates_root: str, checkpoint: str):
    """Per-word totals kept in checkpointed state; each micro-batch appends the
    updated totals of the words it changed to ``updates_root``."""
    counts = text.word_count(text.tokenize_lines(lines_stream))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, updates_root, batch_id))
            .option("checkpointLocation", checkpoint))


def _run_word_count(spark: SparkSession, base_dir: str) -> str:
    root = new_run_dir(spark, "stream_word_count")
    run_available(word_count_writer(read_table_stream(spark, base_dir, "text_lines"),
                                    f"{root}/updates", f"{root}/_checkpoint"))
    return f"{root}/updates"


def word_count_updates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every emission of the running word count: ``batch_id, word, cnt``."""
    updates = read_batches(spark, _run_word_count(spark, base_dir), WORD_COUNT_SCHEMA)
    return updates.select(F.col(BATCH_COLUMN).alias("batch_id"), "word", "cnt")


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final word totals of the streaming count: the latest emission per word."""
    updates = read_batches(spark, _run_word_count(spark, base_dir), WORD_COUNT_SCHEMA)
    return latest_per_key(updates, ["word"], ["cnt"])


def running_word_count_writer(lines_stream: DataFrame, out_root: str, checkpoint: str):
    """One running count per token, in reading order, with counts kept in state."""
    tokens = text.tokenize_lines(lines_stream)
    counted = running_count_stream(tokens, "word", ["file_name", "line_no", "pos"],
                                   ["file_name", "line_no", "pos", "word"])
    return (counted.writeStream.outputMode("append")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, out_root, batch_id))
            .option("checkpointLocation", checkpoint))


def running_count_per_source_writer(messages_stream: DataFrame, out_root: str, checkpoint: str):
    """Each parsed record with a source and the running count of its source, totals kept in state.

    Within a micro-batch rows are ordered by (timestamp, partition, offset), and
    copies of one message share a count; later batches continue the totals.
    """
    parsed = select_where(
        messages_stream.select("partition", "offset", "timestamp",
                               parse_record(utf8_text(F.col("value")))["source"].alias("source")),
        F.col("source").isNotNull(), "partition", "offset", "timestamp", "source")
    counted = running_count_stream(parsed, "source", ["timestamp", "partition", "offset"],
                                   ["partition", "offset", "source"], peers_share=True)
    return (counted.writeStream.outputMode("append")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, out_root, batch_id))
            .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- triples and SQL

TRIPLE_APPEND_SCHEMA = sql.APPEND_SCHEMA
TRIPLE_RETRACT_SCHEMA = T.StructType([
    T.StructField("is_add", T.BooleanType()), T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()), T.StructField("id", T.IntegerType()),
])


def triples_sql_writer(messages_stream: DataFrame, root: str, on_error: str = "quarantine",
                       query: str = sql.PROJECTION_SQL):
    """Parse triples, run ``query`` over them as a SQL table, and write the
    append form, the retract form and the quarantine from one read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = records.parse_triples(batch, on_error=on_error).select("name", "alias", "id")
            result = sql.run_sql(parsed, view="triples", query=query)
            write_batch(sql.to_append_stream(result), f"{root}/append", batch_id)
            write_batch(sql.to_retract_stream(result), f"{root}/retract", batch_id)
            write_batch(records.triple_rejects(batch), f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return (messages_stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{root}/_checkpoint"))


def deploy_topic_triples_sql(messages_stream: DataFrame, root: str, on_error: str = "quarantine",
                            interval: str = "500 milliseconds", restarts: int = 4, delay_s: float = 10.0):
    """Run the triple SQL job continuously, a micro-batch every ``interval``,
    restarting from its checkpoint after a failure up to ``restarts`` times,
    ``delay_s`` seconds apart.  Blocks until the query stops or gives up."""
    def run():
        query = start_continuous(triples_sql_writer(messages_stream, root, on_error), interval)
        query.awaitTermination()
        return query
    return run_with_restarts(run, restarts, delay_s)


def topic_triples_sql(spark: SparkSession, base_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Append rows of the triple SQL job, run as a stream with restarts."""
    root = new_run_dir(spark, "topic_triples_sql")
    stream = read_table_stream(spark, base_dir, "triple_messages")
    run_with_restarts(lambda: run_available(triples_sql_writer(stream, root, on_error)))
    return read_batches(spark, f"{root}/append", TRIPLE_APPEND_SCHEMA).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- change feed

CAPTURE_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("row_idx", T.IntegerType()), T.StructField("commit_ms", T.LongType()),
    T.StructField("capture_ms", T.LongType()), T.StructField("snapshot", T.BooleanType()),
    T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
])


def _write_unlanded(rows: DataFrame, root: str, schema: T.StructType, batch_id: int, rising: str,
                    same: list[str]) -> None:
    """Write the rows that no earlier batch under ``root`` has, by the columns ``same``."""
    earlier = read_batches(rows.sparkSession, root, schema).where(F.col(BATCH_COLUMN) < batch_id)
    write_unlanded(rows, earlier, root, batch_id, rising, same)


def change_capture_writer(changes_stream: DataFrame, root: str):
    """Land every non-tombstone change once as a typed row, one folder per micro-batch."""
    return (changes_stream.writeStream
            .foreachBatch(lambda batch, batch_id: _write_unlanded(
                C.change_feed_capture(batch), f"{root}/changes", CAPTURE_SCHEMA, batch_id, "capture_ms",
                CAPTURE_SCHEMA.names))
            .option("checkpointLocation", f"{root}/_checkpoint"))


def change_feed_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed change table, each distinct change once."""
    root = new_run_dir(spark, "change_feed_capture")
    run_available(change_capture_writer(read_table_stream(spark, base_dir, "change_events"), root))
    return read_batches(spark, f"{root}/changes", CAPTURE_SCHEMA).drop(BATCH_COLUMN)


# Row images as sorted lists of fields: unlike maps, lists can be compared.
FIELDS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))
TOPIC_CAPTURE_SCHEMA = T.StructType([T.StructField(f.name, FIELDS) if f.name in ("before", "after") else f
                                     for f in CAPTURE_SCHEMA])


def change_topic_writer(messages_stream: DataFrame, root: str):
    """Land each change of a connector's topic once, its row images read as fields; messages without a value are passed over.

    Messages may be bare or wrapped beside their schema. Two changes are the same if all columns and all fields of
    both images are, however their JSON was written.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        typed = C.typed_changes(parse_envelopes(batch.where(F.col("value").isNotNull())))
        fields = lambda image: F.array_sort(F.map_entries(parse_record(F.col(image))))
        changes = typed.withColumns({image: fields(image) for image in ("before", "after")}).dropDuplicates()
        _write_unlanded(changes, f"{root}/changes", TOPIC_CAPTURE_SCHEMA, batch_id, "capture_ms", TOPIC_CAPTURE_SCHEMA.names)

    return messages_stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoint")


def read_topic_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes landed from a connector's topic, with row images as maps from field to value text."""
    landed = read_batches(spark, f"{root}/changes", TOPIC_CAPTURE_SCHEMA).drop(BATCH_COLUMN)
    return landed.withColumns({image: F.map_from_entries(image) for image in ("before", "after")})


def rule_change_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed rule-change table, each distinct change once."""
    paths = RF.RuleFilterPaths(new_run_dir(spark, "rule_change_capture"))
    run_available(RF.rule_capture_writer(read_table_stream(spark, base_dir, "change_events"), paths))
    return RF.read_rule_changes(spark, paths)


# ---------------------------------------------------------------- topic dedup

DEDUP_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key_text", T.StringType()),
    T.StructField("value_text", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])


def message_dedup_writer(messages_stream: DataFrame, root: str):
    """Write each message once: copies within a batch are dropped here, and a
    message already written by an earlier batch is dropped by an anti join on
    its (topic, partition, offset) against the table written so far.
    """
    return (messages_stream.writeStream
            .foreachBatch(lambda batch, batch_id: _write_unlanded(
                message_dedup(batch), f"{root}/messages", DEDUP_SCHEMA, batch_id, "offset", MESSAGE_ID))
            .option("checkpointLocation", f"{root}/_checkpoint"))


# ---------------------------------------------------------------- sensor counter

SENSOR_COUNT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("bucket", T.IntegerType()),
    T.StructField("cnt", T.LongType()),
])
SAVED_COUNT_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("cnt", T.LongType())])


def sensor_counter_writers(lines_stream: DataFrame, root: str, buckets: int = 4,
                           restore_from: str | None = None):
    """Two writers over one line stream: the per-bucket running counter and the quarantine of bad lines.

    Every micro-batch continues from the counts that the one before it saved, and saves those of all
    buckets, idle ones included.  Its own readings are counted in blocks, so a bucket is spread over tasks.

    ``restore_from`` names the folder of an earlier counter job, possibly with
    another number of buckets: its saved counts are merged into this job's
    buckets (old bucket ``b`` goes to ``b mod buckets``) and every bucket's
    count continues from the sum it receives.
    """
    spark, saved = lines_stream.sparkSession, f"{root}/saved"
    if read_batches(spark, saved, SAVED_COUNT_SCHEMA).isEmpty():
        earlier = (saved_bucket_counts(spark, restore_from) if restore_from is not None
                   else spark.createDataFrame([], SAVED_COUNT_SCHEMA))
        write_batch(merge_counts(earlier, buckets), saved, -1)

    def count(batch: DataFrame, batch_id: int) -> None:
        readings = records.parse_sensor_lines(batch)
        before = batch.sparkSession.read.schema(SAVED_COUNT_SCHEMA).parquet(batch_path(saved, batch_id - 1))
        before = before.select("bucket", F.col("cnt").alias("before"))
        counted = sensor_running_count_of(readings, buckets).join(F.broadcast(before), "bucket", "left")
        write_batch(counted.select("seq", "bucket", (F.col("cnt") + F.coalesce("before", F.lit(0))).alias("cnt")),
                    f"{root}/counts", batch_id)
        after = before.join(saved_counts(readings, buckets), "bucket", "left")
        write_batch(after.select("bucket", (F.col("before") + F.coalesce("cnt", F.lit(0))).alias("cnt")), saved, batch_id)

    counter = lines_stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{root}/_checkpoints/counter")
    quarantine = (records.sensor_rejects(lines_stream).writeStream
                  .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/quarantine", batch_id))
                  .option("checkpointLocation", f"{root}/_checkpoints/quarantine"))
    return counter, quarantine


def read_sensor_counts(spark: SparkSession, root: str) -> DataFrame:
    """The running counts the sensor counter wrote under ``root``.

    A reading that arrived in a later micro-batch than one with a higher ``seq`` also counts towards that one. If
    there are such readings, all are counted anew, from the counts that the job started with.
    """
    counts = read_batches(spark, f"{root}/counts", SENSOR_COUNT_SCHEMA)
    earlier = Window.partitionBy("bucket").orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    late = (counts.groupBy("bucket", BATCH_COLUMN).agg(F.min("seq").alias("least"), F.max("seq").alias("greatest"))
            .withColumn("before", F.max("greatest").over(earlier)).filter("least < before"))
    if late.isEmpty():
        return counts.drop(BATCH_COLUMN)
    start = spark.read.schema(SAVED_COUNT_SCHEMA).parquet(batch_path(f"{root}/saved", -1))
    counted = sensor_running_count_of(counts, start.count())
    return (counted.join(F.broadcast(start.withColumnRenamed("cnt", "before")), "bucket")
            .select("seq", "bucket", (F.col("cnt") + F.col("before")).alias("cnt")))


def saved_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, cnt`` as the counter under ``root`` saved them after its last micro-batch."""
    return latest_per_key(read_batches(spark, f"{root}/saved", SAVED_COUNT_SCHEMA), ["bucket"], ["cnt"])


def sensor_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the running count of its bucket, counted and its bad lines set aside by streams."""
    root = new_run_dir(spark, "sensor_running_count")
    for writer in sensor_counter_writers(read_table_stream(spark, base_dir, "sensor_lines"), root):
        run_available(writer)
    return read_sensor_counts(spark, root)


# What the alerts of all lines are, in DuckDB's SQL.
SENSOR_TEMPERATURE_JUMPS_SQL = f"""
WITH readings AS (
  SELECT seq, name, temperature, lag(seq) OVER s AS previous_seq, lag(temperature) OVER s AS previous_temperature
  FROM ({PARSE_SENSOR_LINES_SQL}) WHERE isfinite(temperature) WINDOW s AS (PARTITION BY name ORDER BY seq))
SELECT * FROM readings WHERE abs(temperature - previous_temperature) > 10"""


def temperature_jump_writer(lines_stream: DataFrame, root: str, limit: float = 10.0):
    """Write an alert for every finite reading that differs by more than ``limit`` from its sensor's one before."""
    temperature = F.col("temperature")
    finite = select_where(records.parse_sensor_lines(lines_stream), ~F.isnan(temperature) & (F.abs(temperature) < float("inf")),
                          "seq", "name", "temperature")
    return (temperature_jumps(finite, limit).writeStream.outputMode("append")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/alerts", batch_id))
            .option("checkpointLocation", f"{root}/_checkpoint"))


def read_temperature_jumps(spark: SparkSession, root: str) -> DataFrame:
    """The alerts written so far."""
    return read_batches(spark, f"{root}/alerts", JUMP_SCHEMA).drop(BATCH_COLUMN)


def sensor_temperature_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for temperature jumps of more than ten degrees, each sensor's last reading kept as state."""
    root = new_run_dir(spark, "sensor_temperature_jumps")
    run_available(temperature_jump_writer(read_table_stream(spark, base_dir, "sensor_lines"), root))
    return read_temperature_jumps(spark, root)
