"""The rule filter jobs against the brute-force model on whole tables."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

import model
from rivulet.plans import batch as B
from rivulet.plans.reference_sql import DECODE_RULE_CHANGES_SQL, DECODE_RULE_CHANGES_WITH_SNAPSHOT_SQL
from util import bag, diff


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _records(base):
    rows = pq.read_table(f"{base}/data_messages.parquet").to_pylist()
    out = []
    for r in rows:
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        ts_ms = (r["timestamp"] - EPOCH) // timedelta(milliseconds=1)
        out.append((r["partition"], r["offset"], ts_ms, text, model.parse_record(text)))
    return out


def _model(duck, base, snapshot=False, final=False):
    sql = DECODE_RULE_CHANGES_WITH_SNAPSHOT_SQL if snapshot else DECODE_RULE_CHANGES_SQL
    versions = model.rule_versions(tuple(r) for r in duck(base).execute(sql).fetchall())
    if final:
        versions = [v for v in versions if v["valid_to"] is None]
    by_source = {}
    for v in versions:
        by_source.setdefault(v["source"], []).append(v)
    passed, errors, verdicts = Counter(), Counter(), Counter()
    for part, off, ts, text, attrs in _records(base):
        src = attrs.get("source") if attrs else None
        rules = [(v["id"], v["parameter"], v["operator"], v["value"]) for v in by_source.get(src, [])
                 if final or (v["valid_from"] <= ts and (v["valid_to"] is None or ts < v["valid_to"]))]
        reason, ok, vs = model.judge(attrs, rules)
        if ok:
            passed[(part, off, src, text)] += 1
        if reason:
            errors[(part, off, reason)] += 1
        if attrs is not None and src is not None:
            for rid, code in vs:
                verdicts[(part, off, src, rid, "error" if code.startswith("null_") else code)] += 1
    return passed, errors, verdicts


@pytest.fixture(scope="module")
def as_of_model(duck, sf001):
    return _model(duck, sf001)


def test_as_of_filter(spark, sf001, as_of_model):
    got = bag(B.rule_filter_as_of(spark, sf001).collect())
    assert got == as_of_model[0], diff(got, as_of_model[0])


def test_errors(spark, sf001, as_of_model):
    got = bag(B.rule_filter_errors(spark, sf001).collect())
    assert got == as_of_model[1], diff(got, as_of_model[1])


def test_verdicts(spark, sf001, as_of_model):
    got = bag(B.rule_verdicts(spark, sf001).collect())
    assert got == as_of_model[2], diff(got, as_of_model[2])


def test_final_filter(spark, duck, sf001):
    expected = _model(duck, sf001, final=True)[0]
    got = bag(B.rule_filter_final(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_snapshot_filter(spark, duck, sf001):
    expected = _model(duck, sf001, snapshot=True)[0]
    got = bag(B.rule_filter_with_snapshot(spark, sf001).collect())
    assert got == expected, diff(got, expected)


def test_odd_rows(spark, duck, odd):
    passed, errors, _ = _model(duck, odd)
    assert bag(B.rule_filter_as_of(spark, odd).collect()) == passed
    assert bag(B.rule_filter_errors(spark, odd).collect()) == errors


def test_every_row_passes_errs_or_drops(spark, sf001):
    total = spark.read.parquet(f"{sf001}/data_messages.parquet").count()
    rates = B.source_pass_rates(spark, sf001).collect()
    assert sum(r.records for r in rates) == total
    assert sum(r.passed for r in rates) == B.rule_filter_as_of(spark, sf001).count()
    assert sum(r.errors for r in rates) == B.rule_filter_errors(spark, sf001).count()
    assert all(r.dropped >= 0 for r in rates)


def test_output_text_matches_render(spark, sf001, as_of_model):
    texts = Counter(r.text for r in B.rule_filter_output_text(spark, sf001).collect())
    expected = Counter(model.render(model.parse_record(v)) for (_, _, _, v), n in as_of_model[0].items()
                       for _ in range(n))
    assert texts == expected


def test_retire_moved_filter(spark, duck, sf001):
    # With moved rules retired the filter applies exactly the retire-moved rule history.
    from rivulet.plans.reference_sql import RULE_TABLE_RETIRE_MOVED_SQL
    final = bag(B.rule_table_retire_moved(spark, sf001).collect())
    assert final == bag(duck(sf001).execute(RULE_TABLE_RETIRE_MOVED_SQL).fetchall())
    moved = bag(B.rule_filter_retire_moved(spark, sf001).collect())
    plain = bag(B.rule_filter_as_of(spark, sf001).collect())
    # retiring a rule can only let more records through
    assert not (plain - moved)


def test_hit_counts(spark, sf001, as_of_model):
    expected = Counter()
    for (part, off, src, rid, verdict), n in as_of_model[2].items():
        expected[(src, rid, "checked")] += n if verdict in ("pass", "fail") else 0
        expected[(src, rid, "failed")] += n if verdict == "fail" else 0
        expected[(src, rid, "skipped")] += n if verdict == "skip" else 0
        expected[(src, rid, "errors")] += n if verdict == "error" else 0
    keys = {(s, r) for s, r, _ in expected}
    want = bag((s, r, expected[(s, r, "checked")], expected[(s, r, "failed")], expected[(s, r, "skipped")],
                expected[(s, r, "errors")]) for s, r in keys)
    got = bag(B.rule_hit_counts(spark, sf001).collect())
    assert got == want, diff(got, want)


def test_final_errors(spark, duck, sf001):
    expected = _model(duck, sf001, final=True)[1]
    got = bag(B.rule_filter_final_errors(spark, sf001).collect())
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_change_impact(spark, duck, request, folder):
    base = request.getfixturevalue(folder)
    changes = sorted({tuple(r) for r in duck(base).execute(DECODE_RULE_CHANGES_SQL).fetchall() if r[6] is not None}, key=lambda c: c[6:10])
    by_key, periods = {}, {}
    for c in changes:
        by_key.setdefault((c[2], c[0]), []).append(c)
    rule = lambda c: [(c[0], *c[3:6])] if c is not None and c[1] in (0, 1) else []
    for (source, _), own in by_key.items():
        for before, c, after in zip([None, *own], own, [*own[1:], None]):
            periods.setdefault(source, []).append((c, c[6], after[6] if after else float("inf"), rule(c), rule(before)))
    counts = {c: [0, 0, 0] for c in changes}
    for _, _, ts, _, attrs in _records(base):
        live = [p for p in periods.get((attrs or {}).get("source"), []) if p[1] <= ts < p[2]] if attrs and attrs.get("source") is not None else []
        passes = lambda rules: model.judge(attrs, [r for some in rules for r in some])[1]
        now = passes([p[3] for p in live])
        for p in live:
            without = passes([q[4] if q is p else q[3] for q in live])
            for k, hit in enumerate((True, without and not now, now and not without)):
                counts[p[0]][k] += hit
    expected = bag((c[7], c[8], c[9], c[2], c[0], c[1], c[6], *n) for c, n in counts.items())
    got = bag(B.rule_change_impact(spark, base).collect())
    assert got == expected, diff(got, expected)
    assert sum(n[1] for n in counts.values()) and sum(n[2] for n in counts.values())
