"""Histories of captured tables against the tables as they stood at single moments."""

import random
from itertools import pairwise

import pytest

from feeds import changes_df, envelope
from rivulet.operators import history
from rivulet.plans import batch as B
from rivulet.plans.reference_sql import MIRROR_TABLES_AS_OF_SQL, MIRROR_TABLES_SQL
from rivulet.streaming.current_tables import TICKETS_WITH_DEVICES_SQL
from util import bag, diff


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_gives_the_joined_tickets_of_any_moment(spark, duck, request, folder):
    base = request.getfixturevalue(folder)
    rows, con = B.ticket_device_history(spark, base).collect(), duck(base)
    times = sorted({t for r in rows for t in r[1:3] if t is not None})
    for at in [times[0] - 1, times[0], times[-1], *random.Random(8).sample(times, 12), *(t - 1 for t in random.Random(9).sample(times, 5))]:
        mirrors = MIRROR_TABLES_AS_OF_SQL.replace(str(B.AS_OF_MS), str(at))
        expected = bag(con.execute(TICKETS_WITH_DEVICES_SQL.replace(MIRROR_TABLES_SQL, mirrors)).fetchall())
        got = bag((r[0], *r[3:]) for r in rows if r.valid_from <= at and (r.valid_to is None or at < r.valid_to))
        assert got == expected, diff(got, expected)
    for a, b in pairwise(sorted(rows, key=lambda r: r[:2])):
        if a.ticket_id == b.ticket_id:
            assert a.valid_to < b.valid_from or (a.valid_to == b.valid_from and a[3:] != b[3:])


def test_periods_begin_only_when_something_shown_changes(spark):
    # a made-up ticket and its device: seen late, changed unseen, deleted, and a ticket that is deleted and comes back
    ticket = lambda state, body="": f'{{"id": 1, "title": "t", "state": "{state}", "device_id": 7, "body": "{body}"}}'
    device = lambda site, note="": f'{{"id": 7, "site": "{site}", "note": "{note}"}}'
    change = lambda op, at, table, before, after: envelope(op, at, before, after, db="appdb", table=table)
    feed = [change("c", 10, "tickets", None, ticket("open")), change("u", 15, "tickets", ticket("open"), ticket("open", "more")),
            change("c", 20, "devices", None, device("hall")), change("u", 25, "devices", device("hall"), device("hall", "dust")),
            change("u", 30, "tickets", ticket("open"), ticket("done")), change("d", 40, "devices", device("hall"), None),
            change("d", 50, "tickets", ticket("done"), None), change("c", 60, "tickets", None, ticket("done"))]
    rows = history.ticket_device_history(changes_df(spark, feed + feed[::3])).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.state, r.site) for r in rows] == [
        (10, 20, "open", None), (20, 30, "open", "hall"), (30, 40, "done", "hall"), (40, 50, "done", None), (60, None, "done", None)]
