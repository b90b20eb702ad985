"""What each rule change did to the record stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json import parse_record, utf8_text
from rivulet.functions.rows import select_where
from rivulet.operators.records import with_attrs
from rivulet.operators.rules import DEFAULT_BROADCAST_MAX_BYTES, RULE_KEY, RULE_ORDER
from rivulet.session import checkpointed

# Records of one source that are judged together, unless the source has more rule changes than that.
RECORDS_PER_PART = 100_000
FOREVER = np.iinfo(np.int64).max


def rule_change_impact(messages: DataFrame, decoded: DataFrame, records_per_part: int = RECORDS_PER_PART) -> DataFrame:
    """Per distinct rule change the records of its source while it was the rule's last change, and how many of them it
    newly stopped or newly let through, compared with the rule as it stood before.

    Records are not compared with every rule in force, as both grow with time. Those of a source are dealt over parts, each
    of which gets all changes of the source and counts by sorting (:func:`_part_impact`). A part has at least as many records
    as changes, so changes are copied at most once per record. Changes without a commit time are left out.
    """
    history = Window.partitionBy(*RULE_KEY).orderBy(*RULE_ORDER)
    rule = F.when(F.col("type").isin(0, 1), F.struct("parameter", "operator", "value"))
    changes = checkpointed(decoded.where(F.col("commit_ms").isNotNull()).dropDuplicates().select(
        "file", "pos", "row_idx", "source", "id", "type", "commit_ms", rule.alias("after"), F.lag(rule).over(history).alias("before"),
        F.lead("commit_ms").over(history).alias("valid_to")).withColumn("number", F.monotonically_increasing_id()))

    parsed, source = with_attrs(messages), F.col("attrs")["source"]
    # This count only sizes the parts, so most messages are searched for their source instead of parsed twice.
    text = utf8_text(F.col("value"))
    seen = messages.select(F.coalesce(F.get_json_object(text, "$.source"), parse_record(text)["source"]).alias("source")).groupBy("source").agg(F.count(F.lit(1)).alias("seen"))
    sources = checkpointed(
        changes.groupBy("source").agg(F.count(F.lit(1)).alias("changes"), F.collect_set("after.parameter").alias("parameters"))
        .join(seen, "source", "left").select("source", "parameters", F.greatest(
            F.lit(1), F.ceil(F.col("seen") / F.greatest("changes", F.lit(records_per_part)))).cast("int").alias("parts")))
    size = sources.agg(F.sum(F.octet_length("source") + F.octet_length(F.array_join("parameters", "")) + 16 * F.size("parameters") + 64)).first()[0] or 0
    dealt = F.broadcast(sources) if size <= DEFAULT_BROADCAST_MAX_BYTES else sources

    records = select_where(parsed, source.isNotNull(), source.alias("source"), F.unix_millis("timestamp").alias("ts_ms"),
                           F.map_entries("attrs").alias("fields"), F.xxhash64("partition", "offset").alias("place"))
    records = records.join(dealt, "source").select(
        "source", F.pmod("place", "parts").cast("int").alias("part"), "ts_ms",
        F.filter("fields", lambda f: F.array_contains("parameters", f["key"])).alias("fields"))
    rules = changes.join(dealt, "source").select(
        "source", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "number", F.col("commit_ms").alias("valid_from"), "valid_to",
        *[F.col(f"{which}.{c}").alias(f"{which}_{c}") for which in ("after", "before") for c in ("parameter", "operator", "value")])
    counts = (records.groupBy("source", "part").cogroup(rules.groupBy("source", "part"))
              .applyInArrow(_part_impact, "number long, records long, newly_stopped long, newly_passed long")
              .groupBy("number").agg(*[F.sum(c).alias(c) for c in ("records", "newly_stopped", "newly_passed")]))
    return changes.join(counts, "number", "left").select(
        "file", "pos", "row_idx", "source", "id", "type", "commit_ms",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "newly_stopped", "newly_passed")])


def _part_impact(records: pa.Table, rules: pa.Table) -> pa.Table:
    """The counts of every change over some records of its source.

    A field's name and value become one number, ordered by name and then value, so that a rule stops the fields in
    at most two ranges of numbers while it is in force: rectangles of time and number. The rectangles around a record's
    fields are the rules that stop it. One that none stops is newly let through by the changes whose earlier rule stops it.
    """
    times = records["ts_ms"].to_numpy()
    fields = pc.list_flatten(records["fields"]).combine_chunks()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(records["fields"]).to_numpy())]).astype(np.int64)
    owner = np.repeat(np.arange(len(times)), np.diff(ends))
    start, end = rules["valid_from"].to_numpy(), pc.fill_null(rules["valid_to"], FOREVER).to_numpy()

    cuts = np.cumsum([len(fields), len(start)])
    texts = lambda key, column: _places([pc.struct_field(fields, key), rules[f"after_{column}"], rules[f"before_{column}"]])
    (names, *rule_names), (values, *rule_values) = (np.split(texts(*c), cuts) for c in (("key", "parameter"), ("value", "value")))
    width = max(v.max(initial=0) for v in (values, *rule_values)) + 1
    number = names * width + values
    (low, high), (low_before, high_before) = (
        _stopped(name * width, value, pc.fill_null(rules[f"{which}_operator"], -1).to_numpy(), width)
        for which, name, value in zip(("after", "before"), rule_names, rule_values))

    # Each rule weighs one in the lower half of the sum and its row in the upper half, which names the rule if it is the only one.
    weight = np.tile((np.arange(len(start)) << 32) + 1, 2)
    start2, end2 = np.tile(start, 2), np.tile(end, 2)
    found = _weight_within(np.concatenate([start2, start2, end2, end2]), np.concatenate([low, high, low, high]),
                           np.concatenate([weight, -weight, -weight, weight]), times[owner], number)
    found = np.diff(np.concatenate([[0], np.cumsum(found)])[ends])
    stopping, only = found & 0xFFFFFFFF, found >> 32

    one = stopping == 1
    stopped = np.bincount(only[one], minlength=len(start))
    mine, at = only[owner[one[owner]]], number[one[owner]]
    for k in (mine, mine + len(start)):
        stopped -= np.bincount(mine[(low_before[k] <= at) & (at < high_before[k])], minlength=len(start))

    free = stopping[owner] == 0
    within = lambda time, top: _weight_within(times[owner[free]], number[free], np.ones(free.sum(), np.int64), time - 1, top - 1)
    passed = (within(end2, high_before) - within(start2, high_before) - within(end2, low_before) + within(start2, low_before)).reshape(2, -1).sum(0)
    ordered = np.sort(times)
    return pa.table({"number": rules["number"], "records": np.searchsorted(ordered, end) - np.searchsorted(ordered, start),
                     "newly_stopped": stopped, "newly_passed": passed})


def _places(columns: list[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """The place of each text among the different texts of all columns, from 1 in the order of UTF-16 code units; 0 for null."""
    coded = pa.chunked_array([chunk for c in columns for chunk in (c.chunks if isinstance(c, pa.ChunkedArray) else [c])]).combine_chunks().dictionary_encode()
    keys = [text.encode("utf-16-be", "surrogatepass") for text in coded.dictionary.to_pylist()]
    places = np.zeros(len(keys) + 1, np.int64)
    places[sorted(range(len(keys)), key=keys.__getitem__)] = np.arange(1, len(keys) + 1)
    return places[pc.fill_null(coded.indices, len(keys)).to_numpy()]


def _stopped(name: np.ndarray, value: np.ndarray, operator: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that each rule stops, as two ranges ``[low, high)``: first those of all rules, then the second ones.

    ``name`` is the number of a field with a null value, which every rule on that field stops, and ``width`` the amount of numbers
    of one field. A rule without a parameter stops nothing; one with an unknown operator, or without a value to compare with, all.
    """
    at, end, known = name + value, name + width, (name > 0) & (value > 0)
    equal, other, less, more = (known & (operator == code) for code in range(4))
    other |= operator == 1
    first = np.select([name == 0, equal, other | less, more], [name, at, name + 1, at + 1], end)
    second = np.select([name == 0, equal, other & known, less], [end, at + 1, at, at], end)
    last = np.where(other & known, at + 1, end)
    return np.concatenate([name, second]), np.concatenate([first, last])


def _weight_within(x: np.ndarray, y: np.ndarray, weight: np.ndarray, to_x: np.ndarray, to_y: np.ndarray) -> np.ndarray:
    """For each ``to_x, to_y`` the weight of all points with ``x <= to_x`` and ``y <= to_y``.

    The points, ordered by x, are split by one binary digit of their rank in y after the other, the highest first. A question
    follows its own digits and adds up the points that are smaller in a digit, so the work grows with the logarithm of the points.
    """
    by_x, by_y = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
    stop, rank_to = np.searchsorted(x[by_x], to_x, "right"), np.searchsorted(y[by_y], to_y, "right")
    rank = np.empty(len(x), np.int64)
    rank[by_y] = np.arange(len(x))
    rank, weight = rank[by_x], weight[by_x]
    start, total = np.zeros_like(stop), np.zeros(len(stop), np.int64)
    for digit in reversed(range(len(x).bit_length())):
        small = (rank >> digit) & 1 == 0
        before = np.concatenate([[0], np.cumsum(small)])
        sums = np.concatenate([[0], np.cumsum(np.where(small, weight, 0))])
        larger = (rank_to >> digit) & 1 == 1
        total += np.where(larger, sums[stop] - sums[start], 0)
        start, stop = (np.where(larger, before[-1] + p - before[p], before[p]) for p in (start, stop))
        rank, weight = (np.concatenate([a[small], a[~small]]) for a in (rank, weight))
    return total
