"""Change-feed jobs on small envelopes made up for the tests (malformed ones included)."""

import json

import pytest

from feeds import changes_df, envelope, rule_change
from rivulet.operators import changes as C
from rivulet.sources.changes import snapshot_envelopes


def scoped(spark, rows):
    return C.scope_changes(changes_df(spark, rows), "ctl", "filter_rules")


def test_decode_by_op(spark):
    rows = [
        rule_change("c", 1, "a", 1, "t", 3, "20"),
        rule_change("u", 2, "a", 1, "t", 2, "20"),
        rule_change("d", 3, "a", 1, "t", 2, "20"),
        rule_change("r", 4, "c", 3, "t", 0, "1"),
        envelope("x", 5, after='{"id": 9, "operator": 0}'),
        envelope("c", 6, after='{"id": 9, "operator": 0}', db="CTL"),
        envelope("c", 7, after='{"id": 9, "operator": 0}', table="filter_rules "),
        (None, None, None, None, None),
    ]
    plain = {r.pos: r.type for r in C.decode_rule_changes(scoped(spark, rows)).collect()}
    assert plain == {1: 0, 2: 1, 3: 2}
    snap = {r.pos: r.type for r in C.decode_rule_changes(scoped(spark, rows), snapshot_as_insert=True).collect()}
    assert snap == {1: 0, 2: 1, 3: 2, 4: 0}


def test_rejects_and_decoded_partition_the_changes(spark):
    rows = [
        envelope("c", 1, after=None),
        envelope("c", 2, after="oops"),
        envelope("c", 3, after='{"operator": 1}'),
        envelope("u", 4, after='{"id": 4, "operator": null}'),
        envelope("d", 5, before='{"id": 5, "operator": 2, "value": null}'),
        envelope("d", 5, before='{"id": 5, "operator": 2, "value": null}'),
    ]
    rejects = {r.pos: r.reason for r in C.rule_change_rejects(scoped(spark, rows)).collect()}
    assert rejects == {1: "no_image", 2: "bad_image", 3: "null_id", 4: "null_operator"}
    decoded = C.decode_rule_changes(scoped(spark, rows)).collect()
    assert [(r.pos, r.type, r.value) for r in decoded] == [(5, 2, None), (5, 2, None)]


def test_render_rule_change(spark):
    rows = [rule_change("c", 1, "a\"é", 5, "t", 3, None)]
    text = C.render_rule_changes(C.decode_rule_changes(scoped(spark, rows))).first().text
    assert text == '{"id":5,"type":0,"source":"a\\"é","parameter":"t","operator":3,"value":null}'
    assert json.loads(text)["source"] == 'a"é'


def test_mirror_applies_each_change_once(spark):
    def img(i, v):
        return json.dumps({"id": i, "v": v})
    rows = [
        envelope("r", 1, after=img(1, "a"), db="app", table="t", row=0),
        envelope("r", 1, after=img(2, "b"), db="app", table="t", row=1),
        envelope("u", 5, before=img(1, "a"), after=img(1, "a2"), db="app", table="t"),
        envelope("u", 5, before=img(1, "a"), after=img(1, "a2"), db="app", table="t"),
        envelope("d", 6, before=img(2, "b"), db="app", table="t"),
        envelope("c", 7, after=img(2, "b3"), db="app", table="t"),
        envelope("d", 8, before=img(1, "a2"), db="app", table="t"),
        envelope("c", 9, after=img(1, "z"), db="other", table="t"),
        (None, None, None, None, None),
    ]
    got = {(r.db, r.id): (r.image, r.last_op, r.commit_ms) for r in C.mirror_tables(changes_df(spark, rows)).collect()}
    assert got == {("app", 2): (img(2, "b3"), "c", 7), ("other", 1): (img(1, "z"), "c", 9)}
    as_of = {(r.db, r.id): r.last_op for r in C.mirror_tables(changes_df(spark, rows), as_of_ms=6).collect()}
    assert as_of == {("app", 1): "u"}


def test_gaps_are_found_across_blocks_of_time(spark):
    # made-up feed of rows 1 to 4, a change an hour
    hour, img = C.GAP_BLOCK_MS, lambda i, v: json.dumps({"id": i, "v": v})
    env = lambda op, n, before=None, after=None: envelope(op, n * hour, before=before, after=after, db="app", table="t")
    fits = [env("r", 0, after=img(1, "a")), env("u", 1, img(1, "a"), img(1, "b")), env("u", 1, img(1, "a"), img(1, "b")), env("u", 5, None, img(1, "c")),
            env("d", 9, img(1, "c")), env("c", 9.5, after=img(1, "d"))]
    gaps = [env("u", 2, img(2, "a"), img(2, "b")), env("u", 3, img(2, "x"), img(2, "c")), env("c", 7, after=img(2, "d")), env("d", 8, img(3, "a"))]
    feed = [(op, int(ts), (*s[:5], int(s[5]), s[6], int(s[7]), s[8]), b, a) for op, ts, s, b, a in fits + gaps]
    assert C.change_feed_gaps(changes_df(spark, feed[:len(fits)])).count() == 0
    got = {(r.id, r.pos // hour): r.reason for r in C.change_feed_gaps(changes_df(spark, feed)).collect()}
    assert got == {(2, 2): "unknown_row", (2, 3): "image_differs", (2, 7): "row_exists", (3, 8): "unknown_row"}


def test_resume_position_and_replay(spark):
    rows = [
        envelope("r", 1, after='{"id": 1}', db="app", table="t"),
        envelope("c", 10, after='{"id": 2}', db="app", table="t", file="binlog.000002"),
        envelope("c", 3, after='{"id": 3}', db="app", table="t", file="binlog.000010", row=2),
        envelope("c", 3, after='{"id": 3}', db="app", table="t", file="binlog.000010", row=2),
        envelope("u", 3, after='{"id": 3}', db="app", table="t", file="binlog.000010", row=1),
    ]
    df = changes_df(spark, rows)
    pos = C.change_resume_position(df).first()
    assert (pos.file, pos.pos, pos.row_idx, pos.changes) == ("binlog.000010", 3, 2, 3)
    replay = C.change_replay_from_position(df, "s1", "binlog.000002", 11).collect()
    assert [(r.file, r.row_idx) for r in replay] == [("binlog.000010", 1), ("binlog.000010", 2)]


def test_replay_is_in_log_order_across_partitions(spark):
    rows = [envelope("u", 1, after=f'{{"id": {k}}}', db="app", table="t", file=f"binlog.{k % 7:06d}", row=k) for k in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        replay = C.change_replay_from_position(changes_df(spark, rows), "s1", "binlog.000000", 0)
        got = [(r.file, r.pos, r.row_idx) for r in replay.collect()]
        assert replay.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 200 and got == sorted(got)


def test_counts_by_table(spark):
    rows = [envelope("c", 1, after="{}", db="a", table="t"), envelope("c", 1, after="{}", db="a", table="t"),
            envelope("c", 2, after="{}", db="a", table="t"), (None, None, None, None, None)]
    r = C.change_counts_by_table(changes_df(spark, rows)).first()
    assert (r.n_rows, r.n_changes, r.first_commit_ms, r.last_commit_ms) == (3, 2, 1, 2)


def test_snapshot_envelopes_round_trip(spark):
    table = spark.createDataFrame([(1, "x"), (2, None)], "id BIGINT, name STRING")
    env = snapshot_envelopes(table, "s1", "app", "users", "binlog.000001", 4, 1000)
    mirrored = C.mirror_tables(env).collect()
    assert sorted((r.id, json.loads(r.image)["name"]) for r in mirrored) == [(1, "x"), (2, None)]


def test_mirror_written_per_table(spark, sf001, tmp_path):
    from rivulet.plans import batch as B
    out = str(tmp_path / "mirrors")
    B.write_mirror_tables(spark, sf001, out)
    with pytest.raises(Exception):
        B.write_mirror_tables(spark, sf001, out)
    back = spark.read.parquet(out)
    expected = B.mirror_tables(spark, sf001)
    assert back.count() == expected.count()
    tables = {(r.db, r.tbl) for r in expected.select("db", "tbl").distinct().collect()}
    assert {(r.db, r.tbl) for r in back.select("db", "tbl").distinct().collect()} == tables


def test_generic_decoder_and_its_rejects_partition_the_changes(spark):
    # made-up changes: two good, one without an image, one whose image is no JSON object
    rows = [("c", 1, "f", 1, 0, None, '{"id": 1, "name": "x"}'), ("d", 1, "f", 2, 0, '{"id": 1, "name": "x"}', None),
            ("u", 1, "f", 3, 0, None, None), ("u", 1, "f", 4, 0, None, "[1]"), ("r", 1, "f", 5, 0, None, None)]
    scoped = spark.createDataFrame(rows, "op STRING, commit_ms BIGINT, file STRING, pos BIGINT, row_idx INT, before STRING, after STRING")
    assert [(r.type, r.id, r.name, r.pos) for r in C.decode_changes(scoped, "id INT, name STRING").collect()] == [
        (0, 1, "x", 1), (2, 1, "x", 2)]
    assert [(r.pos, r.reason) for r in C.change_rejects(scoped).collect()] == [(3, "no_image"), (4, "bad_image")]
    assert C.change_rejects(scoped, snapshot_as_insert=True).count() == 3
