"""Parsing the raw inputs into typed records, with a quarantine for bad ones.

Every parser comes in two halves that partition its input: the accepted rows
and the rejected rows with a reason.  Both halves derive from one shared
parsed projection, so a caller that needs both can persist it once and write
each half (see ``rivulet.streaming.sinks.fan_out``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import parse_record, render_map, utf8_text
from rivulet.functions.numbers import parse_double, parse_int, parse_long
from rivulet.functions.rows import select_where
from rivulet.functions.text import field, split_fields


# ---------------------------------------------------------------- topic rows

def decode_topic(messages: DataFrame) -> DataFrame:
    """Raw topic rows as text: ``partition, offset, timestamp, key_text, value_text``."""
    return messages.select(
        "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"))


# ---------------------------------------------------------------- JSON records

def with_attrs(messages: DataFrame) -> DataFrame:
    """Add ``value_text`` and ``attrs`` (null when the value is not a JSON object)."""
    text = utf8_text(F.col("value"))
    return messages.withColumn("value_text", text).withColumn("attrs", parse_record(F.col("value_text")))


def parse_json_records(messages: DataFrame) -> DataFrame:
    """``partition, offset, attrs`` for every message that is one JSON object."""
    return select_where(with_attrs(messages), F.col("attrs").isNotNull(), "partition", "offset", "attrs")


def json_parse_rejects(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason, value_text`` for messages that are not a JSON object."""
    reason = F.when(F.col("value").isNull(), "null_value").otherwise("not_object")
    return select_where(with_attrs(messages), F.col("attrs").isNull(),
                        "partition", "offset", reason.alias("reason"), "value_text")


def render_records(records: DataFrame) -> DataFrame:
    """``partition, offset, text`` with each record as sorted ``{name=value, ...}``."""
    return records.select("partition", "offset", render_map(F.col("attrs")).alias("text"))


def json_field_inventory(records: DataFrame) -> DataFrame:
    """Per (record source, top-level field): records carrying the field and how
    many of them hold JSON null there.  One exploded row per field, without its
    value, aggregated partially on each task."""
    names = F.transform(F.map_entries("attrs"), lambda e: F.struct(
        e["key"].alias("field"), e["value"].isNull().alias("is_null")))
    # The outer form keeps the optimizer from computing the names twice, once to test for any.
    fields = (records.select(F.col("attrs")["source"].alias("source"), names.alias("names"))
              .select("source", F.explode_outer("names").alias("name")).where(F.col("name").isNotNull()))
    return fields.groupBy("source", F.col("name.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("name.is_null").alias("nulls"))


# ---------------------------------------------------------------- name,alias,id triples

def _triple_parts(messages: DataFrame) -> DataFrame:
    line = utf8_text(F.col("value"))
    parts = split_fields(line, ",")
    return messages.select(
        "partition", "offset", line.alias("line"), parts.alias("parts"),
        parse_int(field(parts, 2)).alias("id"))


def _triple_reason():
    return (F.when(F.col("line").isNull(), "null_value")
            .when(F.size("parts") < 3, "too_few_fields")
            .when(F.col("id").isNull(), "bad_integer"))


def parse_triples(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """``partition, offset, name, alias, id`` for each valid ``name,alias,id`` line.

    Lines split at every comma (no quoting), trailing empty fields dropped and
    extra fields ignored; ``id`` is a strict 32-bit integer.  With
    ``on_error="fail"`` the first bad line stops the job with an error quoting it;
    with ``"quarantine"`` bad lines are left to :func:`triple_rejects`.
    """
    staged = _triple_parts(messages).withColumn("__reason", _triple_reason())
    if on_error == "fail":
        # The check is part of an output column, so the optimizer cannot prune it away.
        checked_id = F.when(F.col("__reason").isNull(), F.col("id")).otherwise(
            F.raise_error(F.concat(F.lit("rejected triple ("), F.col("__reason"), F.lit("): "),
                                   F.coalesce(F.col("line"), F.lit("null")))))
        staged = staged.withColumn("id", checked_id.cast("int"))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return select_where(staged, F.col("__reason").isNull(), "partition", "offset",
                        field(F.col("parts"), 0).alias("name"), field(F.col("parts"), 1).alias("alias"), "id")


def triple_rejects(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason, line`` for lines :func:`parse_triples` rejects."""
    staged = _triple_parts(messages).withColumn("reason", _triple_reason())
    return select_where(staged, F.col("reason").isNotNull(), "partition", "offset", "reason", "line")


# ---------------------------------------------------------------- sensor lines

def _sensor_parts(lines: DataFrame) -> DataFrame:
    parts = split_fields(F.col("value"), ",")
    return lines.select(
        "seq", F.col("value").alias("line"), parts.alias("parts"),
        parse_long(field(parts, 1)).alias("ts"),
        parse_double(field(parts, 2)).alias("temperature"))


def _sensor_reason():
    return (F.when(F.size("parts") < 3, "too_few_fields")
            .when(F.col("ts").isNull(), "bad_timestamp")
            .when(F.col("temperature").isNull(), "bad_temperature"))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """``seq, name, ts, temperature`` for each valid ``name,timestamp,temperature`` line."""
    return select_where(_sensor_parts(lines), _sensor_reason().isNull(),
                        "seq", field(F.col("parts"), 0).alias("name"), "ts", "temperature")


def sensor_readings_by_name(readings: DataFrame) -> DataFrame:
    """Per sensor name: readings, first and last timestamp, least and greatest
    temperature (NaN sorts above every number, as Spark orders doubles)."""
    return readings.groupBy("name").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))


def sensor_rejects(lines: DataFrame) -> DataFrame:
    """``seq, reason, line`` for lines :func:`parse_sensor_lines` rejects, first failing check."""
    staged = _sensor_parts(lines).withColumn("reason", _sensor_reason())
    return select_where(staged, F.col("reason").isNotNull(), "seq", "reason", "line")
