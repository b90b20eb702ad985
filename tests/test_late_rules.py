"""Live and waiting rule filters against plain Python and against the as-of filter."""

import os
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import model
from feeds import changes_df, record, rule_change, topic_df
from rivulet.operators import changes as C
from rivulet.operators import rules as R
from rivulet.plans import batch as B
from rivulet.sources.tables import read_table_stream
from rivulet.streaming import jobs as J
from rivulet.streaming import waiting_filter as WF
from rivulet.streaming.runner import run_available
from test_rule_filter_model import _model, _records
from test_streaming import Landing, chunks
from util import bag, diff

DECODED_WITH_CAPTURE_SQL = """
    WITH images AS (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image FROM change_events
                    WHERE op IN ('c', 'u', 'd') AND source.db = 'ctl' AND source."table" = 'filter_rules')
    SELECT DISTINCT CAST(image->>'id' AS INT), CASE op WHEN 'c' THEN 0 WHEN 'u' THEN 1 ELSE 2 END, image->>'source', image->>'parameter',
           CAST(image->>'operator' AS INT), image->>'value', source.ts_ms, source.file, source.pos, source."row", ts_ms
    FROM images WHERE json_valid(image) AND image->>'id' IS NOT NULL AND image->>'operator' IS NOT NULL"""


def outcome(attrs, rules):
    reason, passed, _ = model.judge(attrs, rules)
    return "error" if reason else "pass" if passed else "drop"


def captured_late(base, out):
    """A copy of the tables whose changes were captured up to two days after their commit, some of them never."""
    for name in ("data_messages", "triple_messages", "sensor_lines", "text_lines"):
        os.symlink(f"{base}/{name}.parquet", out / f"{name}.parquet")
    rows = pq.read_table(f"{base}/change_events.parquet")
    lag = lambda r: None if r["source"]["pos"] % 11 == 0 else r["source"]["ts_ms"] + r["source"]["pos"] % 48 * 3_600_000
    late = [lag(r) if r["source"] and None not in (r["source"]["pos"], r["source"]["ts_ms"]) else r["ts_ms"] for r in rows.to_pylist()]
    pq.write_table(rows.set_column(rows.schema.get_field_index("ts_ms"), "ts_ms", pa.array(late, pa.int64())), out / "change_events.parquet")
    return str(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("late", [False, True])
def test_late_rule_corrections(spark, duck, request, tmp_path, folder, late):
    base = request.getfixturevalue(folder)
    base = captured_late(base, tmp_path) if late else base
    by_source = {}
    for c in sorted(duck(base).execute(DECODED_WITH_CAPTURE_SQL).fetchall(), key=lambda c: c[6:10]):
        by_source.setdefault(c[2], []).append(c)
    expected = Counter()
    for part, offset, ts, _, attrs in _records(base):
        source, found = attrs.get("source") if attrs else None, []
        for known in (10, 6):  # by capture time, by commit time
            last = {c[0]: c for c in by_source.get(source, []) if c[known] is not None and c[known] <= ts}
            found.append(outcome(attrs, [(c[0], *c[3:6]) for c in last.values() if c[1] != 2]))
        expected[(part, offset, source, *found)] += found[0] != found[1]
    got = bag(B.late_rule_corrections(spark, base).collect())
    assert got == +expected, diff(got, +expected)
    assert got or not late


def test_changes_captured_at_once_correct_nothing(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/change_events.parquet").withColumn("ts_ms", F.col("source.ts_ms"))
    known = R.known_versions(C.decode_rule_changes(C.scope_changes(changes, "ctl", "filter_rules", with_capture=True)))
    right = R.rule_versions(C.decode_rule_changes(C.scope_changes(changes, "ctl", "filter_rules")))
    assert R.late_rule_corrections(spark.read.parquet(f"{sf001}/data_messages.parquet"), R.build_lookup(right), R.build_lookup(known)).count() == 0


def test_an_older_change_captured_late_is_never_in_force(spark):
    # made-up rule log: (commit, capture)
    rows = [(1, 0, "s", "f", 0, "a", 10, "x", 1, 0, 50), (1, 1, "s", "f", 0, "b", 20, "x", 2, 0, 30), (1, 2, "s", None, 0, None, 40, "x", 3, 0, 90),
            (2, 0, "s", "f", 0, "c", 10, "x", 4, 0, None), (1, 1, "s", "f", 0, "b", 20, "x", 2, 0, 35)]
    log = spark.createDataFrame(rows, "id int, type int, source string, parameter string, operator int, value string, "
                                      "commit_ms long, file string, pos long, row_idx int, capture_ms long")
    assert [(r.value, r.valid_from, r.valid_to) for r in R.known_versions(log).collect()] == [("b", 30, 90)]


def test_waiting_filter_over_the_tables(spark, duck, sf001, odd, tmp_path):
    for base in (sf001, odd):
        changes = duck(base).execute("SELECT source.server, max(source.ts_ms), bool_or(source.db = 'ctl' AND source.\"table\" = 'filter_rules') "
                                     "FROM change_events WHERE source.server IS NOT NULL GROUP BY 1").fetchall()
        passed_before = min(ms for _, ms, rules in changes if rules) - 3_600_000
        passed, errors, _ = _model(duck, base)
        passed, errors = ({k[:2] for k in some} for some in (passed, errors))
        expected = Counter((p, o, "waiting" if ts >= passed_before else "pass" if (p, o) in passed else "error" if (p, o) in errors else "drop")
                           for p, o, ts, _, _ in _records(base))
        got = bag(WF.rule_filter_waiting(spark, base).collect())
        assert got == expected, diff(got, expected)


def test_rules_that_arrive_after_their_records_change_nothing(spark, tmp_path):
    # made-up feeds: records at 1,000 to 9,000, rules that start and end at 3,000 and 6,000, a lag of at most 500
    records = [record(ms, {"source": "s", "level": "x"}) for ms in range(1000, 9001, 1000)] + [record(2500, "no object")]
    rules = [rule_change("c", 3000, "s", 1, "level", 0, "y"), rule_change("d", 6000, "s", 1, "level", 0, "y")]
    later = [rule_change("c", ms, "other", 9, "level", 0, "y") for ms in (4501, 8000, 9501)]
    expected = {1000: "pass", 2000: "pass", 2500: "error", 3000: "drop", 4000: "drop", 5000: "drop", 6000: "pass", 7000: "pass", 8000: "pass", 9000: "pass"}
    land, root = Landing(tmp_path / "in"), str(tmp_path / "job")
    feed = lambda name, frame: land.add(name, frame.toArrow())
    judged, seen = {}, []
    for some_records, some_changes in ((records[:4], later[:0]), (records[4:6], rules[:1]), ([], later[:1]), (records[6:], rules[1:]), ([], later[1:2]), ([], later[2:])):
        for name, rows, frame in (("data_messages", some_records, topic_df), ("change_events", some_changes, changes_df)):
            if rows:
                feed(name, frame(spark, rows))
        if not (tmp_path / "in" / "change_events.parquet").exists():
            feed("change_events", changes_df(spark, []))
        WF.run_cycle(read_table_stream(spark, land.root, "change_events"), read_table_stream(spark, land.root, "data_messages"), root, max_lag_ms=500)
        now = {r.offset: r.outcome for r in WF.read_outcomes(spark, root).collect()}
        assert all(now[k] == v for k, v in judged.items())
        judged = {k: v for k, v in now.items() if v != "waiting"}
        assert judged == {k: expected[k] for k in judged}
        seen.append(max(judged, default=0))
    assert judged == expected and seen == [0, 2000, 4000, 5000, 7000, 9000]


def test_temperature_jumps_whatever_the_stops(spark, duck, sf001, tmp_path):
    expected = set(duck(sf001).execute(J.SENSOR_TEMPERATURE_JUMPS_SQL).fetchall())
    land, root = Landing(tmp_path / "in"), str(tmp_path / "job")
    for part in chunks(pq.read_table(f"{sf001}/sensor_lines.parquet"), [("seq", "ascending")], 3):
        land.add("sensor_lines", part)
        run_available(J.temperature_jump_writer(read_table_stream(spark, land.root, "sensor_lines", 1), root))
    got = [tuple(r) for r in J.read_temperature_jumps(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
