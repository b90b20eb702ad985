"""Streams that keep a current table: newest messages, mirrored and joined database tables, and grouped SQL.

Each writer merges its micro-batches into keyed tables under one folder. Every merge is numbered by its batch and
starts from the batch before, so a batch that is tried again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json import utf8_text
from rivulet.operators import changes as C
from rivulet.operators import records, sql
from rivulet.operators.history import DEVICE_FIELDS, TICKET_FIELDS
from rivulet.plans.reference_sql import MIRROR_TABLES_SQL, PARSE_TRIPLES_SQL
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.keyed_table import BUCKETS, KeyedTable
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import BATCH_COLUMN, read_batches, write_batch

# The tables as they stand when all input is read, in DuckDB's SQL over the landed tables.
LATEST_RECORD_BY_KEY_SQL = """
SELECT decode(key) AS key_text, m."partition", m."offset", m."timestamp", decode(m.value) AS value_text
FROM (SELECT key, max(struct_pack("timestamp", "partition", "offset", topic, value)) AS m
      FROM data_messages WHERE key IS NOT NULL GROUP BY key)
WHERE m.value IS NOT NULL"""

TICKETS_WITH_DEVICES_SQL = f"""
WITH mirrors AS ({MIRROR_TABLES_SQL}),
t AS (SELECT *, CAST(image->>'device_id' AS BIGINT) AS device_id FROM mirrors WHERE db = 'appdb' AND tbl = 'tickets'),
d AS (SELECT * FROM mirrors WHERE db = 'appdb' AND tbl = 'devices')
SELECT t.id AS ticket_id, t.image->>'title' AS title, t.image->>'state' AS state, CAST(t.image->>'priority' AS INT) AS priority,
       t.device_id, d.image->>'serial' AS serial, d.image->>'model' AS model, d.image->>'site' AS site, d.image->>'status' AS device_status
FROM t LEFT JOIN d ON d.id = t.device_id"""

SQL_AGGREGATE_CHANGELOG_SQL = f"""
SELECT name, count(*) AS entries, count(DISTINCT id) AS ids FROM ({PARSE_TRIPLES_SQL}) GROUP BY name"""


def _writer(stream: DataFrame, root: str, handle):
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")


# ---------------------------------------------------------------- newest message per key

def latest_messages_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    return KeyedTable(spark, f"{root}/latest", ["key_text"], {"last": F.max},
                      "key_text string, last struct<timestamp: timestamp, partition: int, offset: long, topic: string, value_text: string>", buckets)


def latest_record_writer(messages_stream: DataFrame, root: str, buckets: int = BUCKETS):
    """Keep the newest message of every key by time, then partition, offset and topic; messages without a key are passed over."""
    table = latest_messages_table(messages_stream.sparkSession, root, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("key").isNotNull()).select(
            utf8_text(F.col("key")).alias("key_text"),
            F.struct("timestamp", "partition", "offset", "topic", utf8_text(F.col("value")).alias("value_text")).alias("last"))
        table.merge(keyed, batch_id)

    return _writer(messages_stream, root, merge)


def read_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest message of every key; keys whose newest message has no value are deleted and left out."""
    last = latest_messages_table(spark, root).read()
    return last.where(F.col("last.value_text").isNotNull()).select("key_text", "last.partition", "last.offset", "last.timestamp", "last.value_text")


def latest_record_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record topic read as a table: the newest message of each key, deleted keys removed."""
    root = new_run_dir(spark, "latest_record_by_key")
    run_available(latest_record_writer(read_table_stream(spark, base_dir, "data_messages"), root))
    return read_latest_records(spark, root)


# ---------------------------------------------------------------- mirrors, merged batch by batch

def mirror_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """The last change of every row of every captured table, deletes included."""
    return KeyedTable(spark, f"{root}/mirror", ["db", "tbl", "id"], {"last": F.max},
                      "db string, tbl string, id long, last struct<commit_ms: long, file: string, pos: long, row_idx: int, "
                      "capture_ms: long, op: string, after: string, before: string>", buckets)


def mirror_writer(changes_stream: DataFrame, root: str, buckets: int = BUCKETS):
    """Merge each micro-batch of changes into the mirrors of all captured tables."""
    table = mirror_table(changes_stream.sparkSession, root, buckets)
    return _writer(changes_stream, root, lambda batch, batch_id: table.merge(C.row_changes(batch), batch_id))


def read_mirrors(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of every captured table."""
    return C.present_rows(mirror_table(spark, root).read())


# ---------------------------------------------------------------- tickets joined with their devices

TICKET_ROW = ("struct<device_id: long, title: string, state: string, priority: int, "
              "serial: string, model: string, site: string, device_status: string>")


def joined_tickets_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """A joined row per ticket, from the batch that made it last; ``row`` is null for a deleted ticket."""
    return KeyedTable(spark, f"{root}/joined", ["ticket_id"], {"made": F.max},
                      f"ticket_id long, made struct<batch: long, row: {TICKET_ROW}>", buckets)


def ticket_join_writer(changes_stream: DataFrame, root: str, db: str = "appdb", buckets: int = BUCKETS):
    """Keep tickets joined with their devices while both sides change.

    Besides both mirrors and the joined table there is an index from devices to all tickets that ever named them. A
    micro-batch makes the joined rows anew of the tickets that it changed and of those that the index has
    for its devices. An entry that a ticket has since left costs a look at that ticket and does no harm.
    """
    spark = changes_stream.sparkSession
    mirror, joined = mirror_table(spark, root, buckets), joined_tickets_table(spark, root, buckets)
    index = KeyedTable(spark, f"{root}/index", ["device_id", "ticket_id"], {"seen": F.max},
                       "device_id long, ticket_id long, seen boolean", buckets, bucket_by=["device_id"])
    of = lambda rows, table: rows.where((F.col("db") == db) & (F.col("tbl") == table))
    keyed = lambda ids, table: ids.select(F.lit(db).alias("db"), F.lit(table).alias("tbl"), "id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        mirror.merge(C.row_changes(batch.where((F.col("source.db") == db) & F.col("source.table").isin("tickets", "devices"))), batch_id)
        changed = mirror.changes(batch_id)
        tickets = of(changed, "tickets").select("id", F.from_json("last.after", TICKET_FIELDS)["device_id"].alias("device_id"))
        index.merge(tickets.where(F.col("device_id").isNotNull()).select("device_id", F.col("id").alias("ticket_id"), F.lit(True).alias("seen")), batch_id)
        named = index.matching(of(changed, "devices").select(F.col("id").alias("device_id")), batch_id)
        stale = tickets.select("id").union(named.select("ticket_id")).distinct()
        now = mirror.matching(keyed(stale, "tickets"), batch_id).select(
            F.col("id").alias("ticket_id"), (F.col("last.op") != "d").alias("present"), F.from_json("last.after", TICKET_FIELDS).alias("t"))
        devices = C.present_rows(mirror.matching(keyed(now.select(F.col("t.device_id").alias("id")), "devices"), batch_id)).select(
            F.col("id").alias("found"), F.from_json("image", DEVICE_FIELDS).alias("d"))
        row = F.struct("t.device_id", "t.title", "t.state", "t.priority", "d.serial", "d.model", "d.site", F.col("d.status").alias("device_status"))
        made = now.join(devices, F.col("t.device_id") == F.col("found"), "left").select(
            "ticket_id", F.struct(F.lit(batch_id).cast("long").alias("batch"), F.when(F.col("present"), row).alias("row")).alias("made"))
        joined.merge(made, batch_id)

    return _writer(changes_stream, root, merge)


def read_joined_tickets(spark: SparkSession, root: str) -> DataFrame:
    """All current tickets with the present state of their devices."""
    rows = joined_tickets_table(spark, root).read().where(F.col("made.row").isNotNull()).select("ticket_id", "made.row.*")
    return rows.select("ticket_id", "title", "state", "priority", "device_id", "serial", "model", "site", "device_status")


def tickets_with_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets joined with their current devices, from the change feed of both tables."""
    root = new_run_dir(spark, "tickets_with_devices")
    run_available(ticket_join_writer(read_table_stream(spark, base_dir, "change_events"), root))
    return read_joined_tickets(spark, root)


# ---------------------------------------------------------------- grouped SQL with retractions

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("is_add", T.BooleanType()), T.StructField("name", T.StringType()),
    T.StructField("entries", T.LongType()), T.StructField("ids", T.LongType()),
])
NAME_ID_SQL = "SELECT name, id, count(*) AS entries FROM {view} GROUP BY name, id"


def grouped_changelog_writer(messages_stream: DataFrame, root: str, buckets: int = BUCKETS):
    """Keep ``SELECT name, count(*), count(DISTINCT id) ... GROUP BY name`` over the triples current.

    Every change of a name's row is written to ``<root>/changelog`` as a retraction of the row before, if there
    was one, and an addition of the new row. Each micro-batch is first grouped by name and id in SQL. The ids
    seen are kept by name and id, so a frequent name is spread over buckets.
    """
    spark = messages_stream.sparkSession
    pairs = KeyedTable(spark, f"{root}/pairs", ["name", "id"], {"entries": F.sum}, "name string, id int, entries long", buckets)
    groups = KeyedTable(spark, f"{root}/groups", ["name"], {"entries": F.sum, "ids": F.sum}, "name string, entries long, ids long", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        triples = records.parse_triples(batch).select("name", "alias", "id")
        pairs.merge(sql.run_sql(triples, query=NAME_ID_SQL), batch_id)
        more = pairs.changes(batch_id).groupBy("name").agg(
            F.sum(F.col("entries") - F.coalesce("before.entries", F.lit(0))).alias("entries"), F.count_if(F.col("before").isNull()).alias("ids"))
        groups.merge(more, batch_id)
        row = lambda is_add, entries, ids: F.struct(F.lit(is_add).alias("is_add"), "name", F.col(entries).alias("entries"), F.col(ids).alias("ids"))
        changed = groups.changes(batch_id).select(F.explode(F.array_compact(F.array(
            F.when(F.col("before").isNotNull(), row(False, "before.entries", "before.ids")), row(True, "entries", "ids")))).alias("r")).select("r.*")
        write_batch(changed, f"{root}/changelog", batch_id)

    return _writer(messages_stream, root, merge)


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """All retractions and additions with their ``batch_id``; within a batch a row is retracted before its successor is added."""
    return read_batches(spark, f"{root}/changelog", CHANGELOG_SCHEMA)


def settled_rows(changelog: DataFrame) -> DataFrame:
    """What is left of a changelog once every retraction has cancelled its addition."""
    columns = [c for c in changelog.columns if c not in ("is_add", BATCH_COLUMN)]
    left = changelog.groupBy(*columns).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    return left.where("n > 0").select(*columns)


def sql_aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name of the triple topic its rows and distinct ids, as its stream of retractions and additions leaves them."""
    root = new_run_dir(spark, "sql_aggregate_changelog")
    run_available(grouped_changelog_writer(read_table_stream(spark, base_dir, "triple_messages"), root))
    return settled_rows(read_changelog(spark, root))
