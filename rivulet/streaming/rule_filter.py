"""The rule filter as two streaming queries.

1. Rule capture reads the change feed, keeps the rule table's envelopes,
   decodes them and appends the rule changes (and rejected ones, with a
   reason) to a rule-change table.
2. The record filter reads the record topic.  For each micro-batch it takes
   the rule versions of the rule-change table, judges the batch and
   writes passing records, their rendered text, and a quarantine of records
   that cannot be judged.  The versions are rebuilt only after new rule changes.

Modes: ``as_of`` judges each record by the rules in force at its timestamp
(repeatable when rule capture has caught up with the records' times; run
capture first in each cycle, as :func:`rivulet.streaming.jobs.run_rule_filter` does); ``current``
uses the rules known when the micro-batch starts - cheaper, not repeatable.

A retried micro-batch must see the same rules as its first attempt, so each
batch records the last rule-change batch it used and a retry reuses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import rules as R
from rivulet.operators.changes import decode_rule_changes, rule_change_rejects, scope_changes
from rivulet.streaming.sinks import BATCH_COLUMN, fan_out, file_system, landed_batches, read_batches

RULE_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("type", T.IntegerType()),
    T.StructField("source", T.StringType()), T.StructField("parameter", T.StringType()),
    T.StructField("operator", T.IntegerType()), T.StructField("value", T.StringType()),
    T.StructField("commit_ms", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("row_idx", T.IntegerType()),
])
PASSED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("value", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
])
TEXT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("text", T.StringType()),
])


@dataclass(frozen=True)
class RuleFilterPaths:
    """Folders of one rule filter deployment, all under ``root``."""
    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def rule_changes(self) -> str:
        return self._p("rule_changes")

    @property
    def rule_rejects(self) -> str:
        return self._p("rule_rejects")

    @property
    def passed(self) -> str:
        return self._p("passed")

    @property
    def passed_text(self) -> str:
        return self._p("passed_text")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def rules_used(self) -> str:
        return self._p("rules_used")

    def checkpoint(self, name: str) -> str:
        return self._p(f"_checkpoints/{name}")


def land_rule_changes(scoped: DataFrame, batch_id: int, paths: RuleFilterPaths, snapshot_as_insert: bool = False) -> None:
    """Write the rule changes and rejects of one micro-batch. Rules change rarely: a batch without changes writes no folder."""
    fan_out(scoped, batch_id, {
        paths.rule_changes: lambda b: decode_rule_changes(b, snapshot_as_insert=snapshot_as_insert),
        paths.rule_rejects: rule_change_rejects,
    }, skip_empty=True)


def rule_capture_writer(changes_stream: DataFrame, paths: RuleFilterPaths, db: str = "ctl",
                        table: str = "filter_rules", snapshot_as_insert: bool = False):
    """Streaming writer that lands decoded rule changes and rejects, one folder per batch."""
    scoped = scope_changes(changes_stream, db, table)
    return (scoped.writeStream.foreachBatch(lambda batch, batch_id: land_rule_changes(batch, batch_id, paths, snapshot_as_insert))
            .option("checkpointLocation", paths.checkpoint("rule_capture")))


def read_rule_changes(spark: SparkSession, paths: RuleFilterPaths, upto_batch: int | None = None) -> DataFrame:
    """The landed rule changes, redelivered copies once; optionally only batches up to ``upto_batch``."""
    landed = read_batches(spark, paths.rule_changes, RULE_CHANGE_SCHEMA)
    if upto_batch is not None:
        landed = landed.where(F.col(BATCH_COLUMN) <= upto_batch)
    return landed.drop(BATCH_COLUMN).dropDuplicates()


def current_rule_table(spark: SparkSession, paths: RuleFilterPaths) -> DataFrame:
    """The rules in force after every rule change landed so far."""
    return R.rule_table(R.rule_versions(read_rule_changes(spark, paths)))


def _rules_position(spark: SparkSession, paths: RuleFilterPaths, batch_id: int) -> int:
    """The last rule-change batch a record batch uses, fixed on its first attempt.

    The first attempt notes it in a small marker file; a retry reads the marker
    and so sees the same rules.
    """
    fs, marker = file_system(spark, f"{paths.rules_used}/{batch_id}")
    # An empty marker was left by a run that stopped before it had noted anything.
    if fs.exists(marker) and fs.getFileStatus(marker).getLen() > 0:
        stream = fs.open(marker)
        try:
            return int(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    upto = max(landed_batches(spark, paths.rule_changes), default=-1)
    out = fs.create(marker, True)
    try:
        out.write(bytearray(str(upto).encode()))
    finally:
        out.close()
    return upto


def record_filter_writer(records_stream: DataFrame, paths: RuleFilterPaths, mode: str = "as_of"):
    """Streaming writer that judges each micro-batch of records against the landed rules."""
    if mode not in ("as_of", "current"):
        raise ValueError("mode must be 'as_of' or 'current'")

    held: dict[int, R.RuleLookup] = {}  # the lookup in use, by the last rule-change batch in it

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upto = _rules_position(spark, paths, batch_id)
        if upto not in held:
            versions = R.rule_versions(read_rule_changes(spark, paths, upto))
            held.clear()
            held[upto] = (R.build_lookup(versions) if mode == "as_of"
                          else R.build_final_lookup(R.rule_table(versions)))
        judged = R.judge_records(batch, held[upto])
        fan_out(judged, batch_id, {
            paths.passed: R.passing_records,
            paths.passed_text: R.passing_text,
            paths.quarantine: R.filter_errors,
        })

    return (records_stream.writeStream.foreachBatch(judge)
            .option("checkpointLocation", paths.checkpoint(f"record_filter_{mode}")))


def read_passed(spark: SparkSession, paths: RuleFilterPaths) -> DataFrame:
    return read_batches(spark, paths.passed, PASSED_SCHEMA).drop(BATCH_COLUMN)


def read_passed_text(spark: SparkSession, paths: RuleFilterPaths) -> DataFrame:
    return read_batches(spark, paths.passed_text, TEXT_SCHEMA).drop(BATCH_COLUMN)


def read_quarantine(spark: SparkSession, paths: RuleFilterPaths) -> DataFrame:
    return read_batches(spark, paths.quarantine, QUARANTINE_SCHEMA).drop(BATCH_COLUMN)
