"""Tables that streams keep current, against batch results, with changes cut into batches and out of order."""

import random
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.plans import batch as B
from rivulet.sources.tables import SENSOR_LINE_SCHEMA, read_table_stream
from rivulet.streaming import account_balances, keyed_table, sensor_outages
from rivulet.streaming import current_tables as CT
from rivulet.streaming.runner import run_available
from test_streaming import Landing
from util import bag, diff

def shuffled_parts(base, name, land, seed, n=3):
    """Land a table's rows in any order, some of them twice."""
    table, draw = pq.read_table(f"{base}/{name}.parquet"), random.Random(seed)
    order = draw.sample(range(table.num_rows), table.num_rows)
    step = -(-len(order) // n)
    return [table.take(order[k:k + step]) for k in range(0, len(order), step)]


def run_in_parts(spark, base, name, tmp_path, writer, seed, again=0):
    """Run a writer over shuffled parts, one micro-batch each, with a stop after the second; repeat the first parts."""
    land, root = Landing(tmp_path / "in"), str(tmp_path / "job")
    parts = shuffled_parts(base, name, land, seed)
    parts += parts[:again]
    for some in (parts[:2], parts[2:]):
        for part in some:
            land.add(name, part)
        run_available(writer(read_table_stream(spark, land.root, name, 1), root))
    return root


def naive(rows):
    return Counter(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_joined_tickets_equal_the_batch_join(spark, duck, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    root = run_in_parts(spark, base, "change_events", tmp_path, CT.ticket_join_writer, seed=1, again=1)
    expected = bag(duck(base).execute(CT.TICKETS_WITH_DEVICES_SQL).fetchall())
    got = bag(CT.read_joined_tickets(spark, root).collect())
    assert got == expected, diff(got, expected)
    assert sum(got.values()) == B.mirror_tables(spark, base).where("db = 'appdb' and tbl = 'tickets'").count()
    assert any(r[5] for r in got) and any(r[5] is None for r in got)


def test_mirrors_merged_in_any_order_equal_one_full_run(spark, odd, tmp_path):
    root = run_in_parts(spark, odd, "change_events", tmp_path, CT.mirror_writer, seed=2, again=1)
    got, expected = bag(CT.read_mirrors(spark, root).collect()), bag(B.mirror_tables(spark, odd).collect())
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_records(spark, duck, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    root = run_in_parts(spark, base, "data_messages", tmp_path, CT.latest_record_writer, seed=3, again=1)
    got = naive(CT.read_latest_records(spark, root).collect())
    expected = naive(duck(base).execute(CT.LATEST_RECORD_BY_KEY_SQL).fetchall())
    assert got == expected, diff(got, expected)


def test_changelog_never_retracts_what_was_not_added(spark, duck, sf001, tmp_path):
    root = run_in_parts(spark, sf001, "triple_messages", tmp_path, CT.grouped_changelog_writer, seed=4)
    expected = bag(duck(sf001).execute(CT.SQL_AGGREGATE_CHANGELOG_SQL).fetchall())
    log = CT.read_changelog(spark, root)
    assert bag(CT.settled_rows(log).collect()) == expected
    standing = {}
    for r in sorted(log.collect(), key=lambda r: (r.batch_id, r.is_add)):
        if r.is_add:
            assert r.name not in standing
            standing[r.name] = (r.entries, r.ids)
        else:
            assert standing.pop(r.name) == (r.entries, r.ids)
    assert log.where("not is_add").count() > 0


def test_keyed_table_rewrites_touched_buckets_and_forgets_old_ones(spark, tmp_path):
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, n long")
    table = keyed_table.KeyedTable(spark, str(tmp_path / "t"), ["k"], {"n": F.sum}, "k int, n long", buckets=4)
    assert table.read().collect() == []
    table.merge(rows((1, 1), (2, 5), (1, 2), (None, 7)), 0)
    for batch in range(1, 8):
        table.merge(rows((1, 1)), batch)
        table.merge(rows((1, 1)), batch)  # tried again
    table.merge(rows(), 8)
    assert {r.k: r.n for r in table.read().collect()} == {1: 10, 2: 5, None: 7}
    assert [(r.k, r.n, r.before.n) for r in table.changes(7).collect()] == [(1, 10, 9)] and table.changes(8).count() == 0
    assert {r.k: r.n for r in table.read(upto=6).collect()} == {1: 9, 2: 5, None: 7}
    assert [tuple(r) for r in table.matching(rows((2, 0), (9, 0))).collect()] == [(2, 5)]
    written = sorted(p.name for p in (tmp_path / "t" / "data").glob("*/bucket=*"))
    assert len(written) < 10
    again = keyed_table.KeyedTable(spark, str(tmp_path / "t"), ["k"], {"n": F.sum}, "k int, n long", buckets=4)
    again.merge(rows((2, 1)), 8)
    assert {r.k: r.n for r in again.read().collect()} == {1: 10, 2: 6, None: 7}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_readings_correct_outages(spark, duck, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    root = run_in_parts(spark, base, "sensor_lines", tmp_path, sensor_outages.sensor_outage_writer, seed=6, again=1)
    got = bag(sensor_outages.read_sensor_outages(spark, root).collect())
    expected = bag(duck(base).execute(sensor_outages.SENSOR_OUTAGES_SQL).fetchall())
    assert got == expected, diff(got, expected)


def test_outages_split_shrink_and_end(spark, tmp_path):
    # made-up readings of two sensors over a day, at whole hours
    at = lambda seq, hour, name, arrived=None: (seq, datetime.fromtimestamp((arrived or hour) * 3600, timezone.utc), f"{name},{hour * 3600},20.5")
    land, root = str(tmp_path / "in"), str(tmp_path / "job")
    outages = lambda: sorted((r.name, r.silent_from // 3600, r.silent_to and r.silent_to // 3600) for r in sensor_outages.read_sensor_outages(spark, root).collect())
    def arrive(*lines):
        spark.createDataFrame(lines, SENSOR_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        run_available(sensor_outages.sensor_outage_writer(spark.readStream.schema(SENSOR_LINE_SCHEMA).parquet(land), root))
    arrive(at(1, 1, "a"), at(2, 20, "a"), at(3, 14, "b"), at(4, 90, "b", 20))
    assert outages() == [("a", 1, 20)]
    arrive(at(5, 8, "a", 21))
    assert outages() == [("a", 1, 8), ("a", 8, 20), ("b", 14, None)]
    arrive(at(6, 14, "a", 21), at(7, 7, "a", 21), at(8, 20, "b", 21))
    assert outages() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_changes_correct_daily_balances(spark, duck, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    root = run_in_parts(spark, base, "change_events", tmp_path, account_balances.account_days_writer, seed=7, again=1)
    got = bag(account_balances.read_daily_balances(spark, root).collect())
    expected = bag(duck(base).execute(account_balances.DAILY_ACCOUNT_BALANCES_SQL).fetchall())
    assert got == expected, diff(got, expected)
