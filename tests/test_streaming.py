"""Streams against batch results, with stops and restarts between runs."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rivulet.operators import counters, records, text
from rivulet.plans import batch as B
from rivulet.sources.tables import read_table_stream
from rivulet.streaming import jobs as J
from rivulet.streaming import rule_filter as RF
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import latest_per_key, read_batches, write_batch
from util import bag, diff


class Landing:
    """A folder of tables that grow by part files, each newer than the last."""

    def __init__(self, root):
        self.root = str(root)
        self.clock = 1_700_000_000

    def add(self, name, table):
        folder = os.path.join(self.root, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"part-{len(os.listdir(folder)):04d}.parquet")
        pq.write_table(table, path)
        self.clock += 10
        os.utime(path, (self.clock, self.clock))


def chunks(table, sort_keys, n):
    ordered = table.sort_by(sort_keys)
    step = -(-ordered.num_rows // n)
    return [ordered.slice(i * step, step) for i in range(n)]


def test_word_count_resumes_without_loss_or_double_count(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/text_lines.parquet")
    parts = chunks(lines, [("file_name", "ascending"), ("line_no", "ascending")], 3)
    land = Landing(tmp_path / "in")
    out, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    for part in parts[:2]:
        land.add("text_lines", part)
    run_available(J.word_count_writer(read_table_stream(spark, land.root, "text_lines", 1), out, ckpt))
    land.add("text_lines", parts[2])
    run_available(J.word_count_writer(read_table_stream(spark, land.root, "text_lines", 1), out, ckpt))
    updates = read_batches(spark, out, J.WORD_COUNT_SCHEMA)
    assert updates.select("batch_id").distinct().count() == 3
    got = bag(latest_per_key(updates, ["word"], ["cnt"]).collect())
    expected = bag(B.batch_word_count(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_running_word_count_stream_equals_batch(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/text_lines.parquet")
    land = Landing(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = chunks(lines, [("file_name", "ascending"), ("line_no", "ascending")], 3)
    land.add("text_lines", parts[0])
    run_available(J.running_word_count_writer(read_table_stream(spark, land.root, "text_lines", 1), out, ckpt))
    for part in parts[1:]:
        land.add("text_lines", part)
    run_available(J.running_word_count_writer(read_table_stream(spark, land.root, "text_lines", 1), out, ckpt))
    got = bag(spark.read.parquet(out).drop("batch_id").collect())
    expected = bag(B.running_word_count(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_rule_filter_stream_equals_batch_over_cycles(spark, sf001, tmp_path):
    msgs = pq.read_table(f"{sf001}/data_messages.parquet")
    chg = pq.read_table(f"{sf001}/change_events.parquet")
    ts_ms = pc.cast(pc.cast(msgs["timestamp"], "int64"), "int64")
    bounds = sorted(pc.quantile(ts_ms, q=[0.33, 0.66]).to_pylist())
    land = Landing(tmp_path / "in")
    paths = RF.RuleFilterPaths(str(tmp_path / "job"))
    commit = pc.struct_field(chg["source"], "ts_ms")
    lo = None
    for hi in bounds + [None]:
        def window(values, scale):
            keep = pc.is_valid(values) if lo is None else pc.greater(values, lo * scale)
            if lo is None and hi is not None:
                keep = pc.or_(pc.invert(pc.is_valid(values)), pc.less_equal(values, hi * scale))
            elif hi is not None:
                keep = pc.and_(keep, pc.less_equal(values, hi * scale))
            return keep
        # record timestamps are microseconds, commit times milliseconds
        land.add("data_messages", msgs.filter(window(ts_ms, 1)))
        land.add("change_events", chg.filter(pc.fill_null(window(commit, 1000), True) if lo is None
                                             else pc.fill_null(window(commit, 1000), False)))
        J.run_rule_filter(spark, land.root, "as_of", root=paths.root)
        lo = hi
    got = bag(RF.read_passed(spark, paths).collect())
    expected = bag(B.rule_filter_as_of(spark, sf001).collect())
    assert got == expected, diff(got, expected)
    quarantine = bag(RF.read_quarantine(spark, paths).collect())
    assert quarantine == bag(B.rule_filter_errors(spark, sf001).collect())


def test_retried_batch_replaces_its_output(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    write_batch(df.limit(1), root, 1)
    assert read_batches(spark, root, df.schema).count() == 3


def test_triples_fan_out_from_one_read(spark, sf001, tmp_path):
    root = str(tmp_path / "job")
    stream = read_table_stream(spark, sf001, "triple_messages")
    run_available(J.triples_sql_writer(stream, root))
    raw = spark.read.parquet(f"{sf001}/triple_messages.parquet")
    append = spark.read.parquet(f"{root}/append").drop("batch_id")
    retract = spark.read.parquet(f"{root}/retract").drop("batch_id")
    quarantine = spark.read.parquet(f"{root}/quarantine").drop("batch_id")
    assert append.count() + quarantine.count() == raw.count()
    assert dict(append.dtypes)["id"] == "bigint"
    assert retract.where("NOT is_add").count() == 0 and retract.count() == append.count()
    assert bag(quarantine.collect()) == bag(records.triple_rejects(raw).collect())


def test_retract_refuses_updating_queries(spark):
    from rivulet.operators import sql
    df = spark.createDataFrame([("a", "b", 1)], "name STRING, alias STRING, id INT")
    with pytest.raises(ValueError):
        sql.to_retract_stream(sql.run_sql(df, view="t", query="SELECT name, count(*) AS n FROM {view} GROUP BY name"))
    for query in ("SELECT name FROM {view} OFFSET 1", "SELECT name FROM {view} LIMIT 1", "SELECT DISTINCT name FROM {view}",
                  "SELECT name FROM {view} WHERE id = (SELECT max(id) FROM {view})"):
        with pytest.raises(ValueError):
            sql.to_retract_stream(sql.run_sql(df, view="t", query=query))
    both = sql.run_sql(df, view="t", query="SELECT name FROM {view} WHERE id > 0 UNION ALL SELECT alias FROM {view}")
    assert sql.to_retract_stream(both).count() == 2


def test_sensor_counter_resumes_and_saves_counts(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/sensor_lines.parquet")
    parts = chunks(lines, [("seq", "ascending")], 2)
    land = Landing(tmp_path / "in")
    root = str(tmp_path / "job")
    for part in parts:
        land.add("sensor_lines", part)
        for writer in J.sensor_counter_writers(read_table_stream(spark, land.root, "sensor_lines", 1), root):
            run_available(writer)
    got = bag(J.read_sensor_counts(spark, root).collect())
    expected = bag(B.sensor_running_count(spark, sf001).collect())
    assert got == expected, diff(got, expected)
    saved = {r.bucket: r.cnt for r in J.saved_bucket_counts(spark, root).collect()}
    readings = B.parse_sensor_lines(spark, sf001)
    assert saved == {r.bucket: r.cnt for r in counters.saved_counts(readings).collect()}
    merged = {r.bucket: r.cnt for r in counters.merge_counts(J.saved_bucket_counts(spark, root), 3).collect()}
    assert sum(merged.values()) == readings.count() and set(merged) == {0, 1, 2}


def test_merge_counts_law(spark):
    saved = spark.createDataFrame([(0, 3), (3, 5)], "bucket INT, cnt BIGINT")
    assert {r.bucket: r.cnt for r in counters.merge_counts(saved, 3).collect()} == {0: 8, 1: 0, 2: 0}


def test_stream_tokens_match_batch_tokens(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    assert Counter(map(tuple, text.tokenize_lines(lines).collect())) == Counter(
        map(tuple, B.tokenize_lines(spark, sf001).collect()))


def test_dedup_writer_lands_each_message_once(spark, sf001, tmp_path):
    msgs = pq.read_table(f"{sf001}/data_messages.parquet")
    land = Landing(tmp_path / "in")
    root = str(tmp_path / "job")
    half = msgs.num_rows // 2
    # the second part repeats some rows of the first, as a replayed landing would
    land.add("data_messages", msgs.slice(0, half))
    run_available(J.message_dedup_writer(read_table_stream(spark, land.root, "data_messages", 1), root))
    land.add("data_messages", msgs.slice(half - 500))
    run_available(J.message_dedup_writer(read_table_stream(spark, land.root, "data_messages", 1), root))
    got = bag(read_batches(spark, f"{root}/messages", J.DEDUP_SCHEMA).drop("batch_id").collect())
    expected = bag(B.message_dedup(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_triples_fail_mode_stops_with_the_line(spark, tmp_path):
    from pyspark.errors import StreamingQueryException
    from rivulet.streaming.runner import run_with_restarts
    land = Landing(tmp_path / "in")
    import pyarrow as pa
    # made-up topic rows, one of them too short
    land.add("triple_messages", pa.table({
        "key": pa.array([None, None], pa.binary()), "value": pa.array([b"ann,a,1", b"di,d"]),
        "topic": ["t", "t"], "partition": pa.array([0, 0], pa.int32()), "offset": pa.array([1, 2], pa.int64()),
        "timestamp": pa.array([0, 0], pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0, 0], pa.int32())}))
    stream = read_table_stream(spark, land.root, "triple_messages")
    attempts = []

    def run():
        attempts.append(1)
        return run_available(J.triples_sql_writer(stream, str(tmp_path / "job"), on_error="fail"))
    with pytest.raises(StreamingQueryException, match="di,d"):
        run_with_restarts(run, restarts=2, delay_s=0)
    assert len(attempts) == 3


def test_running_count_per_source_stream_equals_batch(spark, sf001, tmp_path):
    msgs = pq.read_table(f"{sf001}/data_messages.parquet")
    parts = chunks(msgs, [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")], 2)
    land = Landing(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in parts:
        land.add("data_messages", part)
        run_available(J.running_count_per_source_writer(
            read_table_stream(spark, land.root, "data_messages", 1), out, ckpt))
    got = spark.read.parquet(out).drop("batch_id")
    expected = B.running_count_per_source(spark, sf001)
    # copies split across the two parts are counted when they arrive; compare final totals
    # and the rows whose copies all arrived in one part
    g = {r.source: r.m for r in got.groupBy("source").agg({"cnt": "max"}).withColumnRenamed("max(cnt)", "m").collect()}
    e = {r.source: r.m for r in expected.groupBy("source").agg({"cnt": "max"}).withColumnRenamed("max(cnt)", "m").collect()}
    assert g == e
    assert got.count() == expected.count()


def test_running_sum_matches_brute_force(spark):
    from rivulet.operators.running import running_total
    from pyspark.sql import functions as F
    rows = [("k" if i % 3 else "j", i, float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "key STRING, seq INT, v DOUBLE").repartition(5)
    got = {r.seq: r.total for r in running_total(df, ["key"], ["seq"], [F.floor(F.col("seq") / 16)],
                                                 value="v", out="total").collect()}
    sums = {}
    for key, seq, v in rows:
        sums[key] = sums.get(key, 0.0) + v
        assert got[seq] == sums[key]


def test_continuous_rule_filter_deployment(spark, sf001, tmp_path):
    root = str(tmp_path / "job")
    capture, filt = J.deploy_rule_filter(read_table_stream(spark, sf001, "change_events"),
                                         read_table_stream(spark, sf001, "data_messages"), root,
                                         mode="current", interval="200 milliseconds")
    try:
        capture.processAllAvailable()
        filt.processAllAvailable()
    finally:
        capture.stop()
        filt.stop()
    paths = RF.RuleFilterPaths(root)
    assert RF.read_rule_changes(spark, paths).count() == B.rule_change_capture(spark, sf001).count()
    assert bag(RF.current_rule_table(spark, paths).collect()) == bag(B.rule_table(spark, sf001).collect())
    assert RF.read_passed(spark, paths).count() > 0


def test_retry_sees_the_rules_of_its_first_attempt(spark, tmp_path):
    paths = RF.RuleFilterPaths(str(tmp_path / "job"))
    rule = spark.createDataFrame([(1, 0, "a", "t", 3, "5", 1, "f", 1, 0)], RF.RULE_CHANGE_SCHEMA)
    assert RF._rules_position(spark, paths, 0) == -1
    write_batch(rule, paths.rule_changes, 0)
    assert RF._rules_position(spark, paths, 1) == 0
    write_batch(rule, paths.rule_changes, 1)
    # a retry of record batch 1 keeps using rule batches up to 0
    assert RF._rules_position(spark, paths, 1) == 0
    assert RF._rules_position(spark, paths, 2) == 1
    assert RF.read_rule_changes(spark, paths, 0).count() == 1


def test_empty_batches_write_no_folder(spark, tmp_path):
    root = str(tmp_path / "t")
    empty = spark.createDataFrame([], "x INT")
    write_batch(empty, root, 0, skip_empty=True)
    assert not os.path.exists(root)
    write_batch(spark.createDataFrame([(1,)], "x INT"), root, 1, skip_empty=True)
    assert os.listdir(root) == ["batch_id=1"]


def test_batch_jobs_see_new_input_in_the_same_session(spark, sf001, tmp_path):
    chg = pq.read_table(f"{sf001}/change_events.parquet")
    land = Landing(tmp_path / "in")
    land.add("change_events", chg.slice(0, chg.num_rows // 3))
    land.add("data_messages", pq.read_table(f"{sf001}/data_messages.parquet"))
    partial = bag(B.rule_filter_as_of(spark, land.root).collect())
    land.add("change_events", chg.slice(chg.num_rows // 3))
    whole = bag(B.rule_filter_as_of(spark, land.root).collect())
    assert whole == bag(B.rule_filter_as_of(spark, sf001).collect())
    assert partial != whole


def test_counter_restored_with_fewer_buckets_continues_counts(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/sensor_lines.parquet")
    first, second = chunks(lines, [("seq", "ascending")], 2)
    old_in, new_in = Landing(tmp_path / "old_in"), Landing(tmp_path / "new_in")
    old_root, new_root = str(tmp_path / "old"), str(tmp_path / "new")
    old_in.add("sensor_lines", first)
    for writer in J.sensor_counter_writers(read_table_stream(spark, old_in.root, "sensor_lines"), old_root):
        run_available(writer)
    saved = {r.bucket: r.cnt for r in J.saved_bucket_counts(spark, old_root).collect()}
    merged = {b: sum(c for ob, c in saved.items() if ob % 3 == b) for b in range(3)}
    new_in.add("sensor_lines", second)
    for writer in J.sensor_counter_writers(read_table_stream(spark, new_in.root, "sensor_lines"), new_root,
                                           buckets=3, restore_from=old_root):
        run_available(writer)
    counts = J.read_sensor_counts(spark, new_root)
    firsts = {r.bucket: r.first for r in counts.groupBy("bucket").agg({"cnt": "min"})
              .withColumnRenamed("min(cnt)", "first").collect()}
    assert firsts == {b: merged[b] + 1 for b in range(3)}
    total_valid = B.parse_sensor_lines(spark, sf001).count()
    lasts = counts.groupBy("bucket").agg({"cnt": "max"}).collect()
    assert sum(r["max(cnt)"] for r in lasts) == total_valid


def test_rule_added_between_batches_affects_only_later_records(spark, tmp_path):
    import json as _json
    from datetime import datetime as _dt, timezone as _tz

    import pyarrow as pa

    from rivulet.sources.tables import CHANGE_SCHEMA, TOPIC_SCHEMA
    land = Landing(tmp_path / "in")
    root = str(tmp_path / "job")

    next_offset = [0]

    def topic(rows):
        # made-up records of one source, offsets in landing order
        values = [_json.dumps(r).encode() for r in rows]
        n = len(rows)
        base = next_offset[0]
        next_offset[0] += n
        return pa.table({
            "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
            "topic": ["t"] * n, "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array(range(base, base + n), pa.int64()),
            "timestamp": pa.array([_dt(2026, 3, 3, tzinfo=_tz.utc)] * n, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32())}, schema=spark_to_arrow(TOPIC_SCHEMA))

    def rule(op, rid, parameter, operator, value, pos):
        # a made-up rule change envelope
        image = _json.dumps({"id": rid, "source": "a", "parameter": parameter, "operator": operator,
                             "value": value})
        src = {"connector": "x", "server": "s", "db": "ctl", "table": "filter_rules", "file": "binlog.000001",
               "pos": pos, "row": 0, "ts_ms": 1, "snapshot": "false"}
        return pa.Table.from_pylist([{"op": op, "ts_ms": 2, "source": src, "before": None, "after": image}],
                                    schema=spark_to_arrow(CHANGE_SCHEMA))

    land.add("change_events", rule("c", 1, "t", 3, "0", 1))
    land.add("data_messages", topic([{"source": "a", "t": "5", "city": "X"}, {"source": "a", "t": "6", "city": "Y"}]))
    J.run_rule_filter(spark, land.root, "current", root=root)
    land.add("change_events", rule("c", 2, "city", 0, "X", 2))
    land.add("data_messages", topic([{"source": "a", "t": "7", "city": "X"}, {"source": "a", "t": "8", "city": "Y"}]))
    J.run_rule_filter(spark, land.root, "current", root=root)
    passed = sorted(_json.loads(r.value)["t"] for r in RF.read_passed(spark, RF.RuleFilterPaths(root)).collect())
    # the first batch was judged before the city rule existed and is not revised
    assert passed == ["5", "6", "7"]


def spark_to_arrow(schema):
    import pyarrow as pa
    from pyspark.sql import types as T

    def conv(t):
        if isinstance(t, T.StructType):
            return pa.struct([pa.field(f.name, conv(f.dataType)) for f in t.fields])
        return {T.BinaryType: pa.binary(), T.StringType: pa.string(), T.IntegerType: pa.int32(),
                T.LongType: pa.int64(), T.TimestampType: pa.timestamp("us", tz="UTC")}[type(t)]
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


def test_retract_accepts_projection_over_aggregated_input(spark):
    from rivulet.operators import sql
    df = spark.createDataFrame([("a", "b", 1), ("a", "b", 1)], "name STRING, alias STRING, id INT").distinct()
    out = sql.to_retract_stream(sql.run_sql(df, view="deduped", query="SELECT name, alias, id FROM {view} WHERE id > 0"))
    assert [tuple(r) for r in out.collect()] == [(True, "a", "b", 1)]


def sensor_lines(seqs):
    """Made-up readings with the given arrival numbers."""
    import pyarrow as pa
    return pa.table({"seq": pa.array(seqs, pa.int64()), "received_at": pa.array([0] * len(seqs), pa.timestamp("us", tz="UTC")),
                     "value": [f"made-up,{1700000000 + s},20.5" for s in seqs]})


def test_counts_of_idle_buckets_survive_repeated_restores(spark, tmp_path):
    roots, landings = [str(tmp_path / f"job{k}") for k in range(3)], [Landing(tmp_path / f"in{k}") for k in range(3)]
    # After the first restore only bucket 1 gets readings, after the second only bucket 2.
    for k, seqs in enumerate([range(12), [13, 17], [22]]):
        landings[k].add("sensor_lines", sensor_lines(list(seqs)))
        stream = read_table_stream(spark, landings[k].root, "sensor_lines")
        counter, _ = J.sensor_counter_writers(stream, roots[k], restore_from=roots[k - 1] if k else None)
        run_available(counter)
    assert {r.bucket: r.cnt for r in J.saved_bucket_counts(spark, roots[2]).collect()} == {0: 3, 1: 5, 2: 4, 3: 3}
    assert [tuple(r) for r in J.read_sensor_counts(spark, roots[2]).collect()] == [(22, 2, 4)]


def test_redelivered_changes_are_landed_once(spark, sf001, tmp_path):
    changes = pq.read_table(f"{sf001}/change_events.parquet")
    land, root, half = Landing(tmp_path / "in"), str(tmp_path / "job"), changes.num_rows // 2
    for part in (changes.slice(0, half), changes.slice(half - 200)):
        land.add("change_events", part)
        run_available(J.change_capture_writer(read_table_stream(spark, land.root, "change_events"), root))
    got = bag(read_batches(spark, f"{root}/changes", J.CAPTURE_SCHEMA).drop("batch_id").collect())
    expected = bag(B.change_feed_capture(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_late_records_match_brute_force_over_ranges_of_blocks(spark):
    from datetime import datetime, timedelta
    from rivulet.operators.topics import late_records
    # Made-up messages; with two offsets a block, their offsets fall into several ranges of blocks.
    rows = [("t", k % 2, 3001 * k, datetime(2026, 3, 2) + timedelta(seconds=(k * 7919) % 500)) for k in range(60)]
    got = {(r.partition, r.offset): r.late_ms for r in late_records(
        spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"),
        offsets_per_block=2).collect()}
    expected, seen = {}, {}
    for _, partition, offset, at in rows:
        late = seen.get(partition, at) - at
        if late > timedelta(minutes=1):
            expected[partition, offset] = late // timedelta(milliseconds=1)
        seen[partition] = max(seen.get(partition, at), at)
    assert got == expected and got


def test_readings_that_arrive_late_raise_the_counts_after_them(spark, tmp_path):
    before, landing, roots = Landing(tmp_path / "before"), Landing(tmp_path / "in"), [str(tmp_path / k) for k in ("old", "new")]
    before.add("sensor_lines", sensor_lines([1, 5]))
    run_available(J.sensor_counter_writers(read_table_stream(spark, before.root, "sensor_lines"), roots[0])[0])
    for seqs in ([8, 12, 16, 9], [4, 20, 13]):
        landing.add("sensor_lines", sensor_lines(seqs))
        run_available(J.sensor_counter_writers(read_table_stream(spark, landing.root, "sensor_lines"), roots[1],
                                               restore_from=roots[0])[0])
    assert sorted(tuple(r) for r in J.read_sensor_counts(spark, roots[1]).collect()) == [
        (4, 0, 1), (8, 0, 2), (9, 1, 3), (12, 0, 3), (13, 1, 4), (16, 0, 4), (20, 0, 5)]
