import json

import pytest

from rivulet.operators import changes as C
from rivulet.sources import kafka
from rivulet.sources.changes import change_feed, parse_envelopes, snapshot_envelopes
from rivulet.sources.lines import read_numbered_lines, read_text_files
from rivulet.sources.tables import RECORD_PARTITIONS, TOPIC_SCHEMA, read_records, read_table


def test_kafka_options_from_consumer_settings():
    opts = kafka.kafka_options("broker:9092", "records", reset="earliest", group_id_prefix="filter",
                               session_timeout_ms=30000, max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "records",
                    "startingOffsets": "earliest", "failOnDataLoss": "true", "groupIdPrefix": "filter",
                    "kafka.session.timeout.ms": "30000", "maxOffsetsPerTrigger": "1000"}
    with pytest.raises(ValueError):
        kafka.kafka_options("b", "t", reset="none")


def test_envelopes_from_topic_keep_images_as_json_text(spark):
    # a made-up change envelope as a change capture agent would publish it
    env = {"op": "u", "ts_ms": 7, "source": {"server": "s1", "db": "ctl", "table": "filter_rules",
                                             "file": "binlog.000003", "pos": 10, "row": 0, "ts_ms": 5},
           "before": {"id": 1, "source": "a", "parameter": "t", "operator": 3, "value": "1"},
           "after": {"id": 1, "source": "a", "parameter": "t", "operator": 2, "value": "9"}}
    rows = [(None, json.dumps(env).encode(), "changes", 0, 0, None, 0), (None, None, "changes", 0, 1, None, 0)]
    envelopes = parse_envelopes(spark.createDataFrame(rows, TOPIC_SCHEMA))
    decoded = C.decode_rule_changes(C.scope_changes(envelopes, "ctl", "filter_rules")).collect()
    assert [(r.id, r.type, r.operator, r.value, r.commit_ms, r.file) for r in decoded] == [
        (1, 1, 2, "9", 5, "binlog.000003")]
    assert envelopes.where("op IS NULL").count() == 1


def test_connector_messages_name_their_server_and_may_be_wrapped(spark):
    # made-up messages in the two forms that a change connector publishes
    source = {"version": "2", "connector": "mysql", "name": "shard-07", "db": "app", "table": "users", "snapshot": "false",
              "file": "binlog.000002", "pos": 9, "row": 0, "ts_ms": 5}
    bare = {"op": "c", "ts_ms": 7, "source": source, "before": None, "after": {"id": 1, "name": "x"}}
    wrapped = {"schema": {"type": "struct"}, "payload": {**bare, "source": {**source, "pos": 10}, "after": {"id": 2}}}
    rows = [(None, json.dumps(m).encode(), "changes", 0, k, None, 0) for k, m in enumerate([bare, wrapped])]
    envelopes = parse_envelopes(spark.createDataFrame(rows, TOPIC_SCHEMA))
    assert [json.loads(r.after)["id"] for r in C.change_replay_from_position(envelopes, "shard-07", "binlog.000002", 0).collect()] == [1, 2]
    assert sorted(r.id for r in C.mirror_tables(envelopes).collect()) == [1, 2]


def test_snapshot_then_log_is_one_feed(spark):
    snap = snapshot_envelopes(spark.createDataFrame([(1, "a", "t", 3, "5")],
                                                    "id INT, source STRING, parameter STRING, operator INT, value STRING"),
                              "s1", "ctl", "filter_rules", "binlog.000001", 4, 100)
    feed = change_feed(snap, snap.where("false"))
    with_snap = C.decode_rule_changes(C.scope_changes(feed, "ctl", "filter_rules"), snapshot_as_insert=True)
    assert [(r.id, r.type, r.source) for r in with_snap.collect()] == [(1, 0, "a")]
    assert C.decode_rule_changes(C.scope_changes(feed, "ctl", "filter_rules")).count() == 0


def test_text_files_with_line_numbers(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one two\n\nthree\n")
    (tmp_path / "b.txt").write_text("x")
    lines = read_text_files(spark, str(tmp_path), line_numbers=True).collect()
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.value) for r in lines)
    assert got == [("a.txt", 1, "one two"), ("a.txt", 2, ""), ("a.txt", 3, "three"), ("b.txt", 1, "x")]
    assert read_text_files(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("split_bytes", ["3", "64", "128m"])
def test_numbered_lines_do_not_depend_on_where_files_are_cut(spark, tmp_path, split_bytes):
    # made-up texts with empty lines, carriage returns, characters of several bytes, invalid bytes and a byte order mark
    texts = {"a": "one\r\n\n\nzwölf \U0001f600\u2028x\n".encode() * 9 + b"\xff\xfe bad\nno newline", "b": "\ufeffmarked\n\ufeffb\n\n".encode(),
             "c": b"", "d": b"\n", "e": b"x"}
    for name, content in texts.items():
        (tmp_path / name).write_bytes(content)
    expected = []
    for name, content in texts.items():
        offset = 0
        for k, line in enumerate(content.removesuffix(b"\n").split(b"\n") if content else [], 1):
            expected.append((name, k, offset, line))
            offset += len(line) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_numbered_lines(spark, str(tmp_path))
        got = [(r.file_name.rsplit("/", 1)[-1], r.line_no, r.byte_offset, bytes(r.value))
               for r in lines.withColumn("value", lines.value.cast("binary")).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == expected


def test_records_are_dealt_out_only_when_asked(spark, sf001):
    raw = read_table(spark, sf001, "data_messages")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan(read_records(spark, sf001, "data_messages"))
    spark.conf.set(RECORD_PARTITIONS, "5")
    try:
        dealt = read_records(spark, sf001, "data_messages")
        assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == raw.count()
    finally:
        spark.conf.unset(RECORD_PARTITIONS)


def test_command_line_lists_and_runs(spark, tmp_path, capsys):
    from rivulet.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"rule_filter_as_of", "dynamic_rule_filter", "batch_word_count", "mirror_tables", "sensor_outages",
            "tickets_with_devices"} <= set(jobs)
    assert main(["list"]) == 0
    assert "rule_filter_as_of" in capsys.readouterr().out
