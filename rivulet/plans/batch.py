"""Batch jobs over a folder of landed tables, one function per job.

Parameters that a deployment sets (which table holds the rules, the instant of
an as-of view, where a replay starts) are keyword arguments with the values of
the standard deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changes as C
from rivulet.operators import counters, history, records, rule_impact, rules, sql, text, topics
from rivulet.sources.tables import read_records, read_table

RULES_DB, RULES_TABLE = "ctl", "filter_rules"
# 2026-03-05 00:00:00 UTC, the instant of the standard as-of views.
AS_OF_MS = 1772668800000


def _changes(spark, base_dir):
    return read_table(spark, base_dir, "change_events")


def _messages(spark, base_dir):
    return read_table(spark, base_dir, "data_messages")


def _records(spark, base_dir):
    """The record topic for jobs that parse every message as JSON."""
    return read_records(spark, base_dir, "data_messages")


def _scoped_rules(spark, base_dir):
    return C.scope_changes(_changes(spark, base_dir), RULES_DB, RULES_TABLE)


# ---------------------------------------------------------------- change feed

def scope_changes(spark: SparkSession, base_dir: str, db: str = RULES_DB, table: str = RULES_TABLE) -> DataFrame:
    """Envelopes of one captured table (the rule table by default), matched by exact names."""
    return C.scope_changes(_changes(spark, base_dir), db, table)


def decode_rule_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-table envelopes decoded into typed rule changes: add, update or delete."""
    return C.decode_rule_changes(_scoped_rules(spark, base_dir))


def decode_rule_changes_with_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded rule changes, snapshot rows read as additions."""
    return C.decode_rule_changes(_scoped_rules(spark, base_dir), snapshot_as_insert=True)


def rule_change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule changes that cannot be decoded, with the reason."""
    return C.rule_change_rejects(_scoped_rules(spark, base_dir))


def render_rule_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded rule change as one line of compact JSON."""
    return C.render_rule_changes(decode_rule_changes(spark, base_dir))


def rule_change_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct rule change once, as a typed row."""
    return C.rule_change_capture(_changes(spark, base_dir), RULES_DB, RULES_TABLE)


def mirror_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every captured table rebuilt from the change feed."""
    return C.mirror_tables(_changes(spark, base_dir))


def write_mirror_tables(spark: SparkSession, base_dir: str, out: str, files_per_table: int = 64) -> None:
    """Write the mirrors as one folder per captured table, ``out/db=<db>/tbl=<table>``.

    A table is split by a hash of its ids into up to ``files_per_table`` files, each written by its own task.
    ``out`` must not exist yet; a new snapshot of the mirrors goes to a new folder.
    """
    mirrors = C.mirror_tables(_changes(spark, base_dir))
    part = F.pmod(F.xxhash64("id"), F.lit(files_per_table))
    mirrors.repartition("db", "tbl", part).write.mode("errorifexists").partitionBy("db", "tbl").parquet(out)


def mirror_tables_as_of(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Rows of every captured table as they stood at a commit time."""
    return C.mirror_tables(_changes(spark, base_dir), as_of_ms=as_of_ms)


def change_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the change feed lost changes: those that do not fit the row as the change before them left it."""
    return C.change_feed_gaps(_changes(spark, base_dir))


def ticket_device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which state of its device went with which state of a ticket, from when to when."""
    return history.ticket_device_history(_changes(spark, base_dir))


def change_counts_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows, distinct changes and commit range per server, table and op."""
    return C.change_counts_by_table(_changes(spark, base_dir))


def change_resume_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per server, the log position a stopped change reader resumes after."""
    return C.change_resume_position(_changes(spark, base_dir))


def render_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change envelope as one line of JSON, row images embedded."""
    return C.render_change_events(_changes(spark, base_dir))


def change_feed_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct change of every table as a typed row."""
    return C.change_feed_capture(_changes(spark, base_dir))


def change_capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, how far capture trailed commit."""
    return C.change_capture_lag(_changes(spark, base_dir))


def change_replay_from_position(spark: SparkSession, base_dir: str, server: str = "shard-00",
                                file: str = "binlog.000101", pos: int = 50000) -> DataFrame:
    """Logged row changes of one server from a log position onward."""
    return C.change_replay_from_position(_changes(spark, base_dir), server, file, pos)


# ---------------------------------------------------------------- record topic

def topic_value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw record-topic rows with key and value decoded as UTF-8."""
    return records.decode_topic(_messages(spark, base_dir))


def parse_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-topic messages parsed as JSON objects into name -> text maps."""
    return records.parse_json_records(_records(spark, base_dir))


def json_parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-topic messages that are not a JSON object, with the reason."""
    return records.json_parse_rejects(_records(spark, base_dir))


def render_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records rendered as sorted {name=value, ...} text."""
    return records.render_records(parse_json_records(spark, base_dir))


def json_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and field: records carrying the field and how many hold null."""
    return records.json_field_inventory(parse_json_records(spark, base_dir))


def message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per topic message, replayed copies removed."""
    return topics.message_dedup(_messages(spark, base_dir))


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, holes, copies and next offset."""
    cols = ["topic", "partition", "offset"]
    both = (read_table(spark, base_dir, "data_messages").select(*cols)
            .unionByName(read_table(spark, base_dir, "triple_messages").select(*cols)))
    return topics.partition_offset_ranges(both)


def message_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per key and each key's share of all messages."""
    return topics.message_count_by_key(_messages(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str, lag_ms: int = 60_000) -> DataFrame:
    """Messages produced well before the latest time already landed in their partition."""
    return topics.late_records(_messages(spark, base_dir), lag_ms)


def running_count_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the running count of its source."""
    return topics.running_count_per_source(_records(spark, base_dir))


# ---------------------------------------------------------------- triples and SQL

def _triples(spark, base_dir):
    return read_table(spark, base_dir, "triple_messages")


def parse_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid name,alias,id lines of the triple topic as typed rows."""
    return records.parse_triples(_triples(spark, base_dir))


def triple_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triple lines the parser rejects, with the reason."""
    return records.triple_rejects(_triples(spark, base_dir))


def triples_sql_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed triples registered as a SQL table and queried with a projection."""
    parsed = records.parse_triples(_triples(spark, base_dir)).select("name", "alias", "id")
    return sql.run_sql(parsed, view="triples")


def sql_retract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL result over triples as (is_add, row) pairs."""
    return sql.to_retract_stream(triples_sql_projection(spark, base_dir))


def sql_append_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL result over triples with declared types (id widened to 64 bits)."""
    return sql.to_append_stream(triples_sql_projection(spark, base_dir))


# ---------------------------------------------------------------- sensors

def _sensor_lines(spark, base_dir):
    return read_table(spark, base_dir, "sensor_lines")


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid name,timestamp,temperature lines as typed readings."""
    return records.parse_sensor_lines(_sensor_lines(spark, base_dir))


def sensor_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor lines the parser rejects, with the first failing check."""
    return records.sensor_rejects(_sensor_lines(spark, base_dir))


def sensor_readings_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, time range and temperature range."""
    return records.sensor_readings_by_name(parse_sensor_lines(spark, base_dir))


def sensor_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the running count of its bucket (seq mod 4)."""
    return counters.sensor_running_count(parse_sensor_lines(spark, base_dir), buckets=4)


def merged_counts(spark: SparkSession, base_dir: str, old_buckets: int = 4, new_buckets: int = 3) -> DataFrame:
    """Saved per-bucket counts merged into a different number of buckets."""
    saved = counters.saved_counts(parse_sensor_lines(spark, base_dir), buckets=old_buckets)
    return counters.merge_counts(saved, new_buckets)


# ---------------------------------------------------------------- text

def _tokens(spark, base_dir):
    return text.tokenize_lines(read_table(spark, base_dir, "text_lines"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines split into tokens at single spaces, with positions."""
    return _tokens(spark, base_dir)


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct word and its number of tokens."""
    return text.word_count(_tokens(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The most frequent words with their counts and rank."""
    return text.top_words(batch_word_count(spark, base_dir), n)


def distinct_words_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct words (within about 1% typical error)."""
    return text.distinct_words_estimate(_tokens(spark, base_dir))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each token with the running count of its word in reading order."""
    lines = read_table(spark, base_dir, "text_lines")
    return text.running_word_count(text.tokenize_lines(lines))


# ---------------------------------------------------------------- rules

def _versions(spark, base_dir, snapshot_as_insert=False, retire_moved=False):
    decoded = C.decode_rule_changes(_scoped_rules(spark, base_dir), snapshot_as_insert=snapshot_as_insert,
                                    with_before_key=retire_moved)
    return rules.rule_versions(decoded, retire_moved=retire_moved)


def rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule versions with the commit-time range each is in force."""
    return _versions(spark, base_dir)


def rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules in force after all changes."""
    return rules.rule_table(_versions(spark, base_dir))


def rule_table_as_of(spark: SparkSession, base_dir: str, at_ms: int = AS_OF_MS) -> DataFrame:
    """Rules in force at an instant."""
    return rules.rule_table_as_of(_versions(spark, base_dir), at_ms)


def rule_table_retire_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final rules when a moved rule also retires its old key."""
    return rules.rule_table(_versions(spark, base_dir, retire_moved=True))


def rule_table_with_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final rules counting snapshot rows as additions."""
    return rules.rule_table(_versions(spark, base_dir, snapshot_as_insert=True))


def rule_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule change with the rule before and after it."""
    return rules.rule_change_audit(decode_rule_changes(spark, base_dir))


def judged_as_of(spark: SparkSession, base_dir: str, snapshot_as_insert: bool = False,
                 retire_moved: bool = False) -> DataFrame:
    """Every record with its as-of judgement (rules in force, verdicts, reason, passed)."""
    lookup = rules.build_lookup(_versions(spark, base_dir, snapshot_as_insert=snapshot_as_insert,
                                          retire_moved=retire_moved))
    return rules.judge_records(_records(spark, base_dir), lookup)


def rule_filter_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records passing the rules in force at their time."""
    return rules.passing_records(judged_as_of(spark, base_dir))


def rule_filter_with_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records passing the as-of rules, snapshot rules in force from the start."""
    return rules.passing_records(judged_as_of(spark, base_dir, snapshot_as_insert=True))


def rule_filter_retire_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """The as-of filter when a rule moved to another key also stops applying under its old key."""
    return rules.passing_records(judged_as_of(spark, base_dir, retire_moved=True))


def rule_filter_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records passing the final rule table, whatever their time."""
    lookup = rules.build_final_lookup(rule_table(spark, base_dir))
    return rules.passing_records(rules.judge_records(_records(spark, base_dir), lookup))


def rule_filter_final_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the final rule table cannot judge, with the reason."""
    lookup = rules.build_final_lookup(rule_table(spark, base_dir))
    return rules.filter_errors(rules.judge_records(_records(spark, base_dir), lookup))


def rule_filter_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the as-of filter cannot judge, with the reason."""
    return rules.filter_errors(judged_as_of(spark, base_dir))


def late_rule_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that a live filter judged by too old rules, because a rule change was captured late, with both outcomes."""
    changes = C.scope_changes(_changes(spark, base_dir), RULES_DB, RULES_TABLE, with_capture=True)
    known = rules.build_lookup(rules.known_versions(C.decode_rule_changes(changes)))
    return rules.late_rule_corrections(_records(spark, base_dir), rules.build_lookup(_versions(spark, base_dir)), known)


def rule_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule change, how many records it newly stopped or newly let through while it was in force."""
    return rule_impact.rule_change_impact(_records(spark, base_dir), decode_rule_changes(spark, base_dir))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record and rule in force: pass, fail, skip or error."""
    return rules.rule_verdicts(judged_as_of(spark, base_dir))


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: records checked, failed, skipped and in error."""
    return rules.rule_hit_counts(rule_verdicts(spark, base_dir))


def source_pass_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record source: records seen, passed, dropped and in error."""
    return rules.source_pass_rates(judged_as_of(spark, base_dir))


def rule_filter_output_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing records rendered as {name=value, ...} text."""
    return rules.passing_text(judged_as_of(spark, base_dir))
