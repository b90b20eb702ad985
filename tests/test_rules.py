"""The rule filter on a hand-written scenario and on random rule logs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from feeds import changes_df, record, rule_change, topic_df
from rivulet.operators import changes as C
from rivulet.operators import rules as R

# A made-up rule log and records: seq, rule change or record, expected as-of result
# (True pass, False drop).
SCENARIO = [
    (1, {"source": "a", "t": 5}, True),
    (2, ("c", "a", 1, "t", 3, "20"), None),
    (3, {"source": "a", "t": 25}, True),
    (4, {"source": "a", "t": 100}, False),
    (5, {"source": "a", "t": 9}, True),
    (6, ("c", "a", 2, "city", 0, "X"), None),
    (7, {"source": "a", "t": 25, "city": "X"}, True),
    (8, {"source": "a", "t": 25, "city": "Y"}, False),
    (9, {"source": "a"}, True),
    (10, ("u", "a", 1, "t", 2, "20"), None),
    (11, {"source": "a", "t": 100}, True),
    (12, {"source": "a", "t": 20}, False),
    (13, ("u", "b", 2, "city", 0, "X", ("a", 2)), None),
    (14, {"source": "a", "city": "Y"}, False),
    (15, {"source": "b", "city": "Y"}, False),
    (16, ("d", "b", 2, "city", 0, "X"), None),
    (17, {"source": "b", "city": "Y"}, True),
    (18, {"source": "a", "city": "Y"}, False),
    (19, ("r", "c", 3, "t", 0, "1"), None),
    (20, {"source": "c", "t": 2}, True),
    (21, ("c", "c", 4, "t", 9, "1"), None),
    (22, {"source": "c", "t": 1}, False),
    (23, {"source": "c"}, True),
    (24, ("d", "a", 99, "t", 0, "1"), None),
    (25, ("d", "a", 1, "t", 2, "20"), None),
    (26, {"source": "a", "t": 20}, True),
]


def _feeds(spark):
    changes, recs = [], []
    for seq, item, _ in SCENARIO:
        if isinstance(item, tuple):
            op, src, rid, param, oper, val, *moved = item
            changes.append(rule_change(op, seq, src, rid, param, oper, val, before_key=moved[0] if moved else None))
        else:
            recs.append(record(seq, item))
    return changes_df(spark, changes), topic_df(spark, recs)


def _versions(changes, **kw):
    scoped = C.scope_changes(changes, "ctl", "filter_rules")
    return R.rule_versions(C.decode_rule_changes(scoped, with_before_key=kw.get("retire_moved", False)), **kw)


def test_scenario_as_of(spark):
    changes, recs = _feeds(spark)
    judged = R.judge_records(recs, R.build_lookup(_versions(changes), bucket_ms=4))
    passed = {r.offset for r in R.passing_records(judged).collect()}
    assert passed == {seq for seq, item, ok in SCENARIO if ok}


def test_scenario_final_rules(spark):
    changes, recs = _feeds(spark)
    table = R.rule_table(_versions(changes))
    assert sorted((r.source, r.id) for r in table.collect()) == [("a", 2), ("c", 4)]
    passed = {r.offset for r in R.passing_records(R.judge_records(recs, R.build_final_lookup(table))).collect()}
    assert passed == {1, 3, 4, 5, 7, 9, 11, 12, 15, 17, 23, 26}


def test_scenario_retire_moved(spark):
    changes, _ = _feeds(spark)
    assert [(r.source, r.id) for r in R.rule_table(_versions(changes, retire_moved=True)).collect()] == [("c", 4)]


def test_audit(spark):
    changes, _ = _feeds(spark)
    audit = {r.pos: r for r in R.rule_change_audit(C.decode_rule_changes(
        C.scope_changes(changes, "ctl", "filter_rules"))).collect()}
    assert (audit[10].existed, audit[10].old_operator, audit[10].new_operator) == (True, 3, 2)
    assert (audit[24].existed, audit[24].old_value, audit[24].new_value) == (False, None, None)
    assert (audit[16].existed, audit[16].old_parameter, audit[16].new_parameter) == (True, "city", None)


def test_null_handling_goes_to_quarantine(spark):
    changes = changes_df(spark, [rule_change("c", 1, "a", 1, "t", 2, None), rule_change("c", 1, "b", 1, "t", 0, "x")])
    recs = topic_df(spark, [record(5, {"source": "a", "t": "1"}), record(6, {"source": "b", "t": None}),
                            record(7, {"t": 1}), record(8, "oops"), record(9, {"source": "a"}),
                            record(10, {"source": None})])
    judged = R.judge_records(recs, R.build_lookup(_versions(changes)))
    reasons = {r.offset: r.reason for r in R.filter_errors(judged).collect()}
    assert reasons == {5: "null_rule_value", 6: "null_field", 7: "no_source", 8: "parse", 10: "no_source"}
    assert {r.offset for r in R.passing_records(judged).collect()} == {9}


def test_plan_broadcasts_rules_and_stays_in_the_jvm(spark):
    changes, recs = _feeds(spark)
    out = R.passing_records(R.judge_records(recs, R.build_lookup(_versions(changes))))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_result_independent_of_partitioning(spark):
    changes, recs = _feeds(spark)
    lookup = R.build_lookup(_versions(changes), bucket_ms=3)
    one = Counter(map(tuple, R.passing_records(R.judge_records(recs.coalesce(1), lookup)).collect()))
    many = Counter(map(tuple, R.passing_records(R.judge_records(recs.repartition(7), lookup)).collect()))
    assert one == many


SOURCES = ["a", "b", "A"]
FIELDS = ["t", "city"]
VALUES = ["1", "20", "9", "X", "é", "\U0001f600", "", None]
change_st = st.tuples(st.sampled_from(["c", "u", "d", "r"]), st.sampled_from(SOURCES), st.integers(1, 3),
                      st.sampled_from(FIELDS + [None]), st.sampled_from([0, 1, 2, 3, 9]), st.sampled_from(VALUES))
record_st = st.fixed_dictionaries({"source": st.sampled_from(SOURCES + [None])},
                                  optional={"t": st.sampled_from(VALUES), "city": st.sampled_from(VALUES)})


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.booleans(), change_st, record_st), min_size=1, max_size=25),
       st.integers(1, 6))
def test_random_logs_match_sequential_model(spark, events, bucket_ms):
    change_rows, rec_rows, seq_changes, seq_records = [], [], [], []
    for seq, (is_change, ch, rec) in enumerate(events, start=1):
        if is_change:
            op, src, rid, param, oper, val = ch
            change_rows.append(rule_change(op, seq, src, rid, param, oper, val))
            if op != "r":
                seq_changes.append((rid, {"c": 0, "u": 1, "d": 2}[op], src, param, oper, val, seq, "binlog.000001",
                                    seq, 0))
        else:
            rec_rows.append(record(seq, rec))
            seq_records.append((seq, rec))
    if not rec_rows:
        return
    versions = model.rule_versions(seq_changes)
    expected = set()
    for seq, rec in seq_records:
        attrs = model.parse_record(__import__("json").dumps(rec))
        rules = [(v["id"], v["parameter"], v["operator"], v["value"]) for v in versions
                 if v["source"] == rec.get("source") and v["valid_from"] <= seq
                 and (v["valid_to"] is None or seq < v["valid_to"])]
        if model.judge(attrs, rules)[1]:
            expected.add(seq)
    changes = changes_df(spark, change_rows) if change_rows else changes_df(spark, [rule_change("c", 0, "z", 1)])
    judged = R.judge_records(topic_df(spark, rec_rows), R.build_lookup(_versions(changes), bucket_ms=bucket_ms))
    assert {r.offset for r in R.passing_records(judged).collect()} == expected


def test_long_history_widens_buckets(spark):
    # made-up rules in force for about three years each, changed every 100 days
    day = 86_400_000
    rows = []
    for k in range(12):
        rows.append(rule_change("c" if k == 0 else "u", k * 100 * day, "a", 1, "t", 3, str(k)))
    lookup = R.build_lookup(_versions(changes_df(spark, rows)), target_bucket_rows=50)
    assert lookup.bucket_ms > R.DEFAULT_BUCKET_MS
    assert lookup.closed.count() <= 50 + 2 * 11
    recs = topic_df(spark, [record(k * 100 * day + 5, {"source": "a", "t": str(k + 1)}) for k in range(12)])
    passed = {r.offset for r in R.passing_records(R.judge_records(recs, lookup)).collect()}
    # a record passes when its t sorts after the value in force, as text
    expected = {k * 100 * day + 5 for k in range(12) if str(k + 1) > str(k)}
    assert passed == expected


def test_verdicts_are_computed_once_and_long_rules_are_not_broadcast(spark):
    changes, recs = _feeds(spark)
    verdicts = R.rule_verdicts(R.judge_records(recs, R.build_lookup(_versions(changes))))
    assert "size(transform" not in verdicts._jdf.queryExecution().optimizedPlan().toString()
    shuffled = R.rule_verdicts(R.judge_records(recs, R.build_lookup(_versions(changes), broadcast_max_bytes=0)))
    assert "rightHint=(strategy=broadcast)" not in shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, verdicts.collect()))
