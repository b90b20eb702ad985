"""The landed change table, folded while batches arrive, are tried again and are read; and changes from a connector's topic."""

import json

import pyarrow.parquet as pq
import pytest

from rivulet.operators import changes as C
from rivulet.plans import batch as B
from rivulet.sources.tables import TOPIC_SCHEMA, read_table_stream
from rivulet.streaming import jobs as J
from rivulet.streaming import landed_changes as L
from rivulet.streaming.runner import run_available
from test_streaming import Landing, chunks
from util import bag, diff


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_folded_table_equals_reference_and_folding_again_changes_nothing(spark, duck, request, folder):
    base = request.getfixturevalue(folder)
    got = L.change_table_compaction(spark, base).persist()
    expected = bag(duck(base).execute(L.CHANGE_TABLE_COMPACTION_SQL).fetchall())
    assert bag(got.collect()) == expected, diff(bag(got.collect()), expected)
    assert bag(C.compact_changes(got, L.CUT_MS).collect()) == expected
    assert got.count() < B.change_feed_capture(spark, base).count()


def _as_feed(spark, landed):
    """Landed changes in the envelope form that the mirrors read."""
    landed.createOrReplaceTempView("landed_for_test")
    return spark.sql("""SELECT op, capture_ms AS ts_ms, named_struct('server', server, 'db', db, 'table', tbl, 'file', file, 'pos', pos,
                        'row', row_idx, 'ts_ms', commit_ms) AS source, before, after FROM landed_for_test""")


def test_folding_between_batches_keeps_mirrors_and_few_folders(spark, sf001, tmp_path):
    changes = pq.read_table(f"{sf001}/change_events.parquet")
    land, root = Landing(tmp_path / "in"), str(tmp_path / "job")
    for part in chunks(changes, [("ts_ms", "ascending")], 6):
        land.add("change_events", part)
    # What a batch committed before the cut-off is folded after each second batch.
    run_available(L.compacting_capture_writer(read_table_stream(spark, land.root, "change_events", 1), root, lambda: L.CUT_MS, every=2))
    feed = _as_feed(spark, L.LandedChanges(spark, root).read())
    for as_of in (None, L.CUT_MS, L.CUT_MS + 90_000_000):
        expected = bag(C.mirror_tables(spark.read.parquet(f"{sf001}/change_events.parquet"), as_of).collect())
        got = bag(C.mirror_tables(feed, as_of).collect())
        assert got == expected, diff(got, expected)
    assert len(list((tmp_path / "job").glob("*/batch_id=*"))) <= 4


def test_a_batch_tried_again_is_neither_lost_nor_repeated_and_readers_go_on(spark, odd, tmp_path):
    changes = spark.read.parquet(f"{odd}/change_events.parquet")
    old, new = changes.where("source.pos % 2 = 0 or source.pos is null"), changes.where("source.pos % 2 = 1")
    table = L.LandedChanges(spark, str(tmp_path / "t"))
    table.write(old, 0)
    table.write(new, 1)
    reader, everything = table.read(), bag(C.change_feed_capture(changes).collect())
    table.write(new, 1)
    assert bag(table.read().collect()) == everything
    table.compact(L.CUT_MS)
    table.write(new, 1)
    assert bag(reader.collect()) == everything
    assert bag(table.read().collect()) == bag(C.compact_changes(C.change_feed_capture(changes), L.CUT_MS).collect())


def test_topic_changes_land_once_however_they_are_written(spark, tmp_path):
    # made-up messages of a change connector: bare, wrapped, with other spacing and field order, and without a value
    source = {"name": "s1", "db": "app", "table": "users", "snapshot": "false", "file": "binlog.000002", "pos": 9, "row": 0, "ts_ms": 5}
    change = {"op": "u", "ts_ms": 7, "source": source, "before": None, "after": {"id": 1, "size": 7.50, "tags": ["a"], "name": None}}
    turned = {**change, "after": dict(reversed(change["after"].items()))}
    other = {**change, "source": {**source, "pos": 10, "snapshot": "true"}}
    texts = [json.dumps(change), json.dumps({"schema": {}, "payload": turned}, indent=1), None, json.dumps(other), json.dumps(other)]
    rows = [(None, t and t.encode(), "changes", 0, k, None, 0) for k, t in enumerate(texts)]
    folder, root = str(tmp_path / "topic"), str(tmp_path / "job")
    for some in (rows[:3], rows[3:], rows[:1]):
        spark.createDataFrame(some, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        run_available(J.change_topic_writer(spark.readStream.schema(TOPIC_SCHEMA).parquet(folder), root))
    got = sorted(J.read_topic_changes(spark, root).collect(), key=lambda r: r.pos)
    fields = {"id": "1", "size": "7.5", "tags": '["a"]', "name": None}
    assert [tuple(r) for r in got] == [("s1", "app", "users", "u", "binlog.000002", pos, 0, 5, 7, pos == 10, None, fields) for pos in (9, 10)]
