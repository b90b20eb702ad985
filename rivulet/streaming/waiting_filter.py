"""The rule filter that waits: no record is judged before rule capture has passed its time.

A rule change may be captured up to ``max_lag`` after its commit. Capture has passed a record once every server
that holds rules has delivered some change committed more than ``max_lag`` after the record; no rule in force at
the record's time can then still be on its way.

Capture lands rule changes and, with them, how far each server has come. Records are landed too. A release
then takes the records between the last mark and the new one, and those that came in since and lie before it,
judges them by the rules in force at their time and writes their outcomes. Files hold the records of a short time, so
a release skips most earlier ones by their statistics. Each release notes its marks before it
reads anything, so one that was cut short is done again with the same records and rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import rules as R
from rivulet.operators.changes import scope_changes
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.rule_filter import RuleFilterPaths, land_rule_changes, read_rule_changes
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import BATCH_COLUMN, batch_path, landed_batches, read_batches, write_batch

MAX_LAG_MS = 3_600_000
PROGRESS_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("commit_ms", T.LongType()), T.StructField("has_rules", T.BooleanType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.BinaryType()),
])
RELEASE_SCHEMA = T.StructType([
    T.StructField("before_ms", T.LongType()), T.StructField("records_upto", T.LongType()), T.StructField("rules_upto", T.LongType()),
])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("outcome", T.StringType()),
])
# Before the first release: nothing from the year 1 on is judged, no batch is seen.
START = (-62_135_596_800_000, -1, -1)


def capture_writer(changes_stream: DataFrame, root: str, db: str = "ctl", table: str = "filter_rules"):
    """Land rule changes, then how far each server's changes have come; so the marks are never ahead of the rules."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_rule_changes(scope_changes(batch, db, table), batch_id, RuleFilterPaths(root))
        source = F.col("source")
        rules = (source["db"] == db) & (source["table"] == table)
        write_batch(batch.where(source["server"].isNotNull()).groupBy(source["server"].alias("server")).agg(
            F.max(source["ts_ms"]).alias("commit_ms"), F.coalesce(F.max(rules), F.lit(False)).alias("has_rules")), f"{root}/progress", batch_id)

    return changes_stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoints/capture")


def record_writer(records_stream: DataFrame, root: str):
    """Land records, to be judged by a later release."""
    return (records_stream.select(*RECORD_SCHEMA.names).writeStream
            .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/records", batch_id))
            .option("checkpointLocation", f"{root}/_checkpoints/records"))


def _capture_mark(spark: SparkSession, root: str) -> int | None:
    """The commit time that every server with rules has reached; None while a server or all are missing."""
    servers = (read_batches(spark, f"{root}/progress", PROGRESS_SCHEMA).groupBy("server")
               .agg(F.max("commit_ms").alias("commit_ms"), F.max("has_rules").alias("has_rules")).where("has_rules"))
    mark = servers.agg(F.min("commit_ms").alias("least"), F.count_if(F.col("commit_ms").isNull()).alias("unknown")).first()
    return None if mark.unknown else mark.least


def _noted(spark: SparkSession, root: str, release: int) -> tuple[int, int, int]:
    return tuple(spark.read.schema(RELEASE_SCHEMA).parquet(batch_path(f"{root}/releases", release)).first()) if release >= 0 else START


def release_records(spark: SparkSession, root: str, max_lag_ms: int = MAX_LAG_MS) -> None:
    """Judge all landed records that capture has passed and write each one's outcome once."""
    noted, done = (max(landed_batches(spark, f"{root}/{name}"), default=-1) for name in ("releases", "outcomes"))
    last = _noted(spark, root, done)
    if noted == done:
        noted += 1
        mark = _capture_mark(spark, root)
        now = (last[0] if mark is None else max(last[0], mark - max_lag_ms), max(landed_batches(spark, f"{root}/records"), default=-1),
               max(landed_batches(spark, f"{root}/rule_changes"), default=-1))
        write_batch(spark.createDataFrame([now], RELEASE_SCHEMA).coalesce(1), f"{root}/releases", noted)
    before_ms, records_upto, rules_upto = _noted(spark, root, noted)
    landed, batch = read_batches(spark, f"{root}/records", RECORD_SCHEMA), F.col(BATCH_COLUMN)
    passed = F.col("timestamp") < F.timestamp_millis(F.lit(before_ms))
    held = landed.where((batch <= last[1]) & (F.col("timestamp") >= F.timestamp_millis(F.lit(last[0]))) & passed)
    ready = held.unionByName(landed.where((batch > last[1]) & (batch <= records_upto) & passed))
    lookup = R.build_lookup(R.rule_versions(read_rule_changes(spark, RuleFilterPaths(root), rules_upto)))
    write_batch(R.judge_records(ready, lookup).select("partition", "offset", R.outcome().alias("outcome")), f"{root}/outcomes", noted)


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``partition, offset, outcome`` of every landed record; ``waiting`` for those not yet released."""
    before_ms, records_upto, _ = _noted(spark, root, max(landed_batches(spark, f"{root}/outcomes"), default=-1))
    held = (read_batches(spark, f"{root}/records", RECORD_SCHEMA)
            .where((F.col("timestamp") >= F.timestamp_millis(F.lit(before_ms))) | (F.col(BATCH_COLUMN) > records_upto)))
    judged = read_batches(spark, f"{root}/outcomes", OUTCOME_SCHEMA).drop(BATCH_COLUMN)
    return judged.unionByName(held.select("partition", "offset", F.lit("waiting").alias("outcome")))


def run_cycle(changes_stream: DataFrame, records_stream: DataFrame, root: str, max_lag_ms: int = MAX_LAG_MS) -> None:
    """Land what both streams have now, then release. A deployment repeats this; either stream may be ahead."""
    run_available(capture_writer(changes_stream, root))
    run_available(record_writer(records_stream, root))
    release_records(changes_stream.sparkSession, root, max_lag_ms)


def rule_filter_waiting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every record as the waiting rule filter has it once all input is read."""
    root = new_run_dir(spark, "rule_filter_waiting")
    run_cycle(read_table_stream(spark, base_dir, "change_events"), read_table_stream(spark, base_dir, "data_messages"), root)
    return read_outcomes(spark, root)
