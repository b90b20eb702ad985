"""Builders of small change feeds and record topics for tests (all rows are made up)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from rivulet.sources.tables import CHANGE_SCHEMA, TOPIC_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def rule_image(source, rid, parameter, operator, value):
    return json.dumps({"id": rid, "source": source, "parameter": parameter, "operator": operator, "value": value})


def envelope(op, seq, before=None, after=None, db="ctl", table="filter_rules", server="s1",
             file="binlog.000001", row=0, snapshot="false"):
    source = ("test", server, db, table, file, seq, row, seq, snapshot)
    return (op, seq + 5, source, before, after)


def rule_change(op, seq, source, rid, parameter=None, operator=None, value=None, before_key=None):
    image = rule_image(source, rid, parameter, operator, value)
    if op == "d":
        return envelope("d", seq, before=image)
    before = None
    if op == "u":
        bsrc, bid = before_key or (source, rid)
        before = rule_image(bsrc, bid, parameter, operator, value)
    return envelope(op, seq, before=before, after=image, snapshot="true" if op == "r" else "false")


def changes_df(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def record(seq, obj, partition=0):
    value = obj if isinstance(obj, (str, bytes)) or obj is None else json.dumps(obj)
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (None, value, "telemetry", partition, seq, EPOCH + timedelta(milliseconds=seq), 0)


def topic_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
