"""Record-topic jobs that parse JSON, against the brute-force model on whole tables."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import model
from rivulet.plans import batch as B
from util import bag, diff

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def rows_of(base):
    out = []
    for r in pq.read_table(f"{base}/data_messages.parquet").to_pylist():
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        out.append((r, text, model.parse_record(text)))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, rows_of(base)


def test_parse_and_rejects(spark, case):
    base, rows = case
    parsed = Counter((r["partition"], r["offset"], tuple(sorted(a.items()))) for r, _, a in rows if a is not None)
    got = bag((p, o, tuple(sorted(m.items()))) for p, o, m in B.parse_json_records(spark, base).collect())
    assert got == parsed, diff(got, parsed)
    rejects = Counter((r["partition"], r["offset"], "null_value" if t is None else "not_object", t)
                      for r, t, a in rows if a is None)
    got = bag(B.json_parse_rejects(spark, base).collect())
    assert got == rejects, diff(got, rejects)


def test_render_records(spark, case):
    base, rows = case
    expected = Counter((r["partition"], r["offset"], model.render(a)) for r, _, a in rows if a is not None)
    got = bag(B.render_records(spark, base).collect())
    assert got == expected, diff(got, expected)


def test_field_inventory(spark, case):
    base, rows = case
    expected = Counter()
    nulls = Counter()
    for _, _, a in rows:
        if a is None:
            continue
        for field, value in a.items():
            expected[(a.get("source"), field)] += 1
            nulls[(a.get("source"), field)] += value is None
    want = Counter({(s, f, n, nulls[(s, f)]): 1 for (s, f), n in expected.items()})
    got = bag(B.json_field_inventory(spark, base).collect())
    assert got == want, diff(got, want)


def test_running_count_per_source(spark, case):
    base, rows = case
    keyed = sorted(((r["timestamp"], r["partition"], r["offset"]), a["source"])
                   for r, _, a in rows if a is not None and a.get("source") is not None)
    by_source = defaultdict(list)
    for pos, src in keyed:
        by_source[src].append(pos)
    expected = Counter()
    for src, positions in by_source.items():
        counts = Counter(positions)
        running = 0
        for pos in sorted(counts):
            running += counts[pos]
            expected[(pos[1], pos[2], src, running)] += counts[pos]
    got = bag(B.running_count_per_source(spark, base).collect())
    assert got == expected, diff(got, expected)
