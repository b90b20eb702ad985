"""Each batch job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from rivulet.plans import batch as B
from rivulet.plans.reference_sql import reference_sql
from util import bag, diff

NAMES = sorted(reference_sql())


def _exact_part(df):
    """The columns the reference SQL states exactly (approximate percentiles are checked apart)."""
    return df.drop("p95_lag_ms")


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, sf001, name):
    expected = bag(duck(sf001).execute(reference_sql()[name]).fetchall())
    got = bag(_exact_part(getattr(B, name)(spark, sf001)).collect())
    assert got == expected, diff(got, expected)


def test_capture_lag_percentile_is_within_range(spark, sf001):
    for r in B.change_capture_lag(spark, sf001).collect():
        assert r.min_lag_ms <= r.p95_lag_ms <= r.max_lag_ms


# The odd tables hold nulls, repeats and keys sharing one log position.
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, duck, odd, name):
    expected = bag(duck(odd).execute(reference_sql()[name]).fetchall())
    got = bag(_exact_part(getattr(B, name)(spark, odd)).collect())
    assert got == expected, diff(got, expected)


def test_rendered_change_events_are_json(spark, sf001):
    import json
    from collections import Counter

    def canon(image):
        return None if image is None else json.dumps(json.loads(image), sort_keys=True)

    raw = Counter(
        (r.op, r.source.server, r.source.db, r.source.table, r.source.file, r.source.pos, r.source.row,
         r.source.ts_ms, canon(r.before), canon(r.after))
        for r in spark.read.parquet(f"{sf001}/change_events.parquet").where("op IS NOT NULL").collect())
    rendered = Counter()
    for r in B.render_change_events(spark, sf001).collect():
        doc = json.loads(r.text)
        assert list(doc) == ["op", "server", "db", "table", "file", "pos", "row", "commit_ms", "before", "after"]
        assert (doc["file"], doc["pos"], doc["row"]) == (r.file, r.pos, r.row_idx)
        rendered[(doc["op"], doc["server"], doc["db"], doc["table"], doc["file"], doc["pos"], doc["row"],
                  doc["commit_ms"], None if doc["before"] is None else json.dumps(doc["before"], sort_keys=True),
                  None if doc["after"] is None else json.dumps(doc["after"], sort_keys=True))] += 1
    assert rendered == raw
