"""Filter rules kept by change capture, and the filter that applies them.

A rule is keyed by ``(source, id)`` and says ``<field> <operator> <value>``,
with operator codes 0 ``=``, 1 ``<>``, 2 ``<`` and 3 ``>``.  Adds and updates
both upsert; a delete removes; deleting an unknown rule does nothing; an update
that moves a rule to another key leaves the old key in force (unless
``retire_moved`` is asked for).

The filter judges each JSON record against the rules of its ``source`` field:

* a rule with a null parameter, or whose field the record lacks, is skipped;
* otherwise the field's text is compared with the rule value by UTF-16 code
  units: equal, not equal, strictly smaller, strictly greater; a null rule
  value fails ``=`` and passes ``<>``; unknown operators fail;
* a record passes when every rule passes or is skipped (or it has no rules);
* records that cannot be judged - not JSON objects, no ``source``, a tested
  field holding JSON null, an ordering rule without a value - go to a
  quarantine with a reason instead of failing the job.

Plan shape.  The rule history is small next to the records, so it is shaped
into two lookup tables keyed by source: closed versions cut into time buckets,
``(source, bucket) -> [versions]``, and the versions still in force,
``source -> [versions]``.  Each is broadcast after its size is checked; records
are never shuffled.  Every record then picks the versions in force at its time
and evaluates them with higher-order functions on its own row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json import render_map, utf16_key
from rivulet.functions.rows import select_where
from rivulet.operators.records import with_attrs
from rivulet.session import checkpointed

RULE_ORDER = ["commit_ms", "file", "pos", "row_idx"]
RULE_KEY = ["source", "id"]

# Least width of the time buckets that closed rule versions are cut into.
DEFAULT_BUCKET_MS = 3_600_000
# Bucket entries of closed versions that the bucket width is chosen for.
DEFAULT_TARGET_BUCKET_ROWS = 500_000
# Largest lookup table (bytes) that is broadcast; larger ones are joined by key.
DEFAULT_BROADCAST_MAX_BYTES = 128_000_000

VERSION_FIELDS = ["id", "parameter", "operator", "value", "valid_from", "valid_to"]


# ---------------------------------------------------------------- rule history

def _ordered(decoded: DataFrame, retire_moved: bool) -> DataFrame:
    """Distinct decoded changes with a tie-break column ``sub`` (retirements first)."""
    changes = decoded.dropDuplicates().withColumn("sub", F.lit(1))
    if not retire_moved:
        return changes
    if "before_source" not in decoded.columns:
        raise ValueError("retire_moved needs the before key: decode with with_before_key=True")
    moved = changes.where(
        (F.col("type") == 1) & F.col("before_id").isNotNull()
        & ~(F.col("before_source").eqNullSafe(F.col("source")) & (F.col("before_id") == F.col("id"))))
    retire = moved.select(
        F.col("before_id").alias("id"), F.lit(2).alias("type"),
        F.col("before_source").alias("source"), F.lit(None).cast("string").alias("parameter"),
        F.lit(None).cast("int").alias("operator"), F.lit(None).cast("string").alias("value"),
        *RULE_ORDER, F.col("before_source"), F.col("before_id"), F.lit(0).alias("sub"))
    return changes.unionByName(retire)


def rule_versions(decoded: DataFrame, retire_moved: bool = False) -> DataFrame:
    """One row per add or update: the rule and the commit-time range
    ``[valid_from, valid_to)`` in which it is in force (``valid_to`` null while it
    still is).  The window runs over the rule history only, keyed by rule."""
    changes = _ordered(decoded, retire_moved)
    w = Window.partitionBy(*RULE_KEY).orderBy(*RULE_ORDER, "sub")
    versions = changes.withColumn("valid_to", F.lead("commit_ms").over(w))
    return (versions.where(F.col("type").isin(0, 1))
            .select("source", "id", "parameter", "operator", "value",
                    F.col("commit_ms").alias("valid_from"), "valid_to", "file", "pos", "row_idx"))


def known_versions(changes: DataFrame) -> DataFrame:
    """The rules as a live filter knew them: one row per add or update, with the time in which it was the last change
    of its rule among those captured.

    ``changes`` are decoded rule changes with ``capture_ms``. A change takes effect when it is captured, unless a
    later change of the rule was captured before it, and lasts until a later one is. One that was
    never captured is never known; of repeated deliveries the first counts.
    """
    columns = [c for c in changes.columns if c != "capture_ms"]
    captured = changes.where(F.col("capture_ms").isNotNull()).groupBy(*columns).agg(F.min("capture_ms").alias("valid_from"))
    later = Window.partitionBy(*RULE_KEY).orderBy(*RULE_ORDER).rowsBetween(1, Window.unboundedFollowing)
    versions = captured.withColumn("valid_to", F.min("valid_from").over(later))
    in_force = F.col("type").isin(0, 1) & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    return versions.where(in_force).select("source", "id", "parameter", "operator", "value", "valid_from", "valid_to")


def rule_table(versions: DataFrame) -> DataFrame:
    """Rules in force after all changes: one row per (source, id)."""
    return (versions.where(F.col("valid_to").isNull())
            .select("source", "id", "parameter", "operator", "value",
                    F.col("valid_from").alias("since_ms")))


def rule_table_as_of(versions: DataFrame, at_ms: int) -> DataFrame:
    """Rules in force at ``at_ms``; a change committed exactly then is applied."""
    live = (F.col("valid_from") <= at_ms) & (F.col("valid_to").isNull() | (F.lit(at_ms) < F.col("valid_to")))
    return versions.where(live).select("source", "id", "parameter", "operator", "value",
                                       F.col("valid_from").alias("since_ms"))


def rule_change_audit(decoded: DataFrame) -> DataFrame:
    """Each distinct rule change with the rule in force before it and the rule after it."""
    changes = decoded.dropDuplicates()
    w = Window.partitionBy(*RULE_KEY).orderBy(*RULE_ORDER)
    prev = F.lag(F.struct("type", "parameter", "operator", "value")).over(w)
    staged = changes.withColumn("prev", prev)
    existed = F.coalesce(F.col("prev.type").isin(0, 1), F.lit(False))
    upsert = F.col("type").isin(0, 1)

    def old(name):
        return F.when(existed, F.col(f"prev.{name}"))

    def new(name):
        return F.when(upsert, F.col(name))

    return staged.select(
        "file", "pos", "row_idx", "source", "id", "type", "commit_ms",
        existed.alias("existed"),
        old("parameter").alias("old_parameter"), old("operator").alias("old_operator"),
        old("value").alias("old_value"),
        new("parameter").alias("new_parameter"), new("operator").alias("new_operator"),
        new("value").alias("new_value"))


# ---------------------------------------------------------------- lookup tables

@dataclass
class RuleLookup:
    """Rule versions shaped for the filter.

    ``closed``: ``source, bucket, closed_rules`` - versions that ended, listed
    in every time bucket they overlap.  ``open``: ``source, open_rules`` -
    versions still in force.  ``bucket_ms`` is the bucket width; with
    ``timeless`` every listed version applies whatever the record's time.
    """
    closed: DataFrame | None
    open: DataFrame
    bucket_ms: int
    timeless: bool = False


def _version_struct() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_FIELDS])


def _version_bytes() -> Column:
    """About how many bytes a rule version takes in a lookup table; its texts have no length limit."""
    return sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("source", "parameter", "value")), F.lit(96)).cast("double")


def _maybe_broadcast(df: DataFrame, size: float, max_bytes: int) -> DataFrame:
    """Broadcast ``df`` only when its size (or a bound on it) is within ``max_bytes``.  Beyond that records
    are joined by key, where adaptive execution splits the partitions of frequent sources."""
    return F.broadcast(df) if size <= max_bytes else df


def build_lookup(versions: DataFrame, bucket_ms: int | None = None,
                 broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
                 target_bucket_rows: int = DEFAULT_TARGET_BUCKET_ROWS) -> RuleLookup:
    """Shape rule versions into the two lookup tables of the as-of filter.

    The versions are checkpointed, and one aggregate over them sizes both
    lookup tables before either is broadcast.  Without an explicit ``bucket_ms`` the
    bucket width is at least :data:`DEFAULT_BUCKET_MS` and wide enough that the
    closed versions fill about ``target_bucket_rows`` bucket entries, so a
    long rule history never outgrows the broadcast.
    """
    real = checkpointed(versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
                        .select("source", *VERSION_FIELDS))
    closed_span = F.when(F.col("valid_to").isNotNull(), F.col("valid_to") - F.col("valid_from"))
    sizes = real.agg(
        F.coalesce(F.sum(F.when(F.col("valid_to").isNull(), _version_bytes())), F.lit(0.0)).alias("open_bytes"),
        F.coalesce(F.sum(F.when(closed_span.isNotNull(), _version_bytes())), F.lit(0.0)).alias("closed_bytes"),
        F.coalesce(F.sum(closed_span * _version_bytes()), F.lit(0.0)).alias("closed_byte_span"),
        F.coalesce(F.sum(closed_span), F.lit(0)).alias("closed_span"),
    ).first()
    if bucket_ms is None:
        bucket_ms = max(DEFAULT_BUCKET_MS, -(-int(sizes.closed_span) // target_bucket_rows))
    # A version is listed in every bucket that it overlaps, at most two more than its span fills.
    closed_bytes = sizes.closed_byte_span / bucket_ms + 2 * sizes.closed_bytes
    first = F.floor(F.col("valid_from") / bucket_ms)
    last = F.floor((F.col("valid_to") - 1) / bucket_ms)
    open_ = (real.where(F.col("valid_to").isNull()).groupBy("source")
             .agg(F.collect_list(_version_struct()).alias("open_rules")))
    closed = (real.where(F.col("valid_to").isNotNull())
              .select("source", F.explode(F.sequence(first, last)).alias("bucket"), _version_struct().alias("v"))
              .groupBy("source", "bucket").agg(F.collect_list("v").alias("closed_rules")))
    return RuleLookup(closed=_maybe_broadcast(closed, closed_bytes, broadcast_max_bytes),
                      open=_maybe_broadcast(open_, sizes.open_bytes, broadcast_max_bytes),
                      bucket_ms=bucket_ms)


def build_final_lookup(rules: DataFrame, broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> RuleLookup:
    """Lookup for a fixed rule table (``source, id, parameter, operator, value``): every rule
    applies whatever the record's time."""
    fixed = checkpointed(rules.select("source", "id", "parameter", "operator", "value",
                                      F.lit(None).cast("bigint").alias("valid_from"),
                                      F.lit(None).cast("bigint").alias("valid_to")))
    open_ = fixed.groupBy("source").agg(F.collect_list(_version_struct()).alias("open_rules"))
    size = fixed.agg(F.sum(_version_bytes()).alias("bytes")).first().bytes or 0
    return RuleLookup(closed=None, open=_maybe_broadcast(open_, size, broadcast_max_bytes),
                      bucket_ms=DEFAULT_BUCKET_MS, timeless=True)


# ---------------------------------------------------------------- judging records

def _rule_verdict(attrs: Column, rule: Column) -> Column:
    """Verdict code of one rule for one record: skip, null_field, null_rule_value, pass, fail."""
    param = rule["parameter"]
    op = rule["operator"]
    val = rule["value"]
    present = F.coalesce(F.map_contains_key(attrs, F.coalesce(param, F.lit(""))) & param.isNotNull(),
                         F.lit(False))
    fv = F.try_element_at(attrs, F.coalesce(param, F.lit("")))
    ok = (F.when(op == 0, F.coalesce(fv == val, F.lit(False)))
          .when(op == 1, F.coalesce(fv != val, F.lit(True)))
          .when(op == 2, utf16_key(fv) < utf16_key(val))
          .when(op == 3, utf16_key(fv) > utf16_key(val))
          .otherwise(F.lit(False)))
    return (F.when(~present, F.lit("skip"))
            .when(fv.isNull(), F.lit("null_field"))
            .when(op.isin(2, 3) & val.isNull(), F.lit("null_rule_value"))
            .when(ok, F.lit("pass"))
            .otherwise(F.lit("fail")))


def judge_records(messages: DataFrame, lookup: RuleLookup) -> DataFrame:
    """Every message with its judgement.

    Adds ``value_text``, ``attrs``, ``src`` (the record's source text), ``ts_ms``, ``rules``
    (versions in force, with a ``verdict`` code each), ``reason`` (null unless
    the record cannot be judged) and ``passed``.
    """
    return judge_parsed(with_attrs(messages).withColumn("src", F.col("attrs")["source"])
                        .withColumn("ts_ms", F.unix_millis("timestamp")), lookup)


def judge_parsed(recs: DataFrame, lookup: RuleLookup) -> DataFrame:
    """The judgement of records that already have ``attrs``, ``src`` and ``ts_ms``; an earlier one is replaced."""
    recs = recs.drop("rules", "reason", "passed", "open_rules", "closed_rules", "bucket")
    empty = F.array().cast(
        "array<struct<id:int,parameter:string,operator:int,value:string,valid_from:bigint,valid_to:bigint>>")
    cands = F.coalesce(F.col("open_rules"), empty)
    if lookup.closed is not None:
        recs = recs.withColumn("bucket", F.floor(F.col("ts_ms") / lookup.bucket_ms))
        recs = recs.join(lookup.closed, (recs["src"] == lookup.closed["source"])
                         & (recs["bucket"] == lookup.closed["bucket"]), "left") \
            .drop(lookup.closed["source"]).drop(lookup.closed["bucket"])
        cands = F.concat(F.coalesce(F.col("closed_rules"), empty), cands)
    recs = recs.join(lookup.open, recs["src"] == lookup.open["source"], "left").drop(lookup.open["source"])

    if lookup.timeless:
        in_force = cands
    else:
        ts = F.col("ts_ms")
        in_force = F.filter(cands, lambda r: (r["valid_from"] <= ts)
                            & (r["valid_to"].isNull() | (ts < r["valid_to"])))
    attrs = F.col("attrs")
    judged = recs.withColumn(
        "rules", F.transform(in_force, lambda r: F.struct(
            r["id"].alias("id"), _rule_verdict(attrs, r).alias("verdict"))))
    reason = (F.when(F.col("attrs").isNull(), "parse")
              .when(F.col("src").isNull(), "no_source")
              .when(F.exists("rules", lambda r: r["verdict"] == "null_field"), "null_field")
              .when(F.exists("rules", lambda r: r["verdict"] == "null_rule_value"), "null_rule_value"))
    judged = judged.withColumn("reason", reason)
    passed = F.col("reason").isNull() & ~F.exists("rules", lambda r: r["verdict"] == "fail")
    return judged.withColumn("passed", passed)


def passing_records(judged: DataFrame) -> DataFrame:
    """``partition, offset, source, value`` of records that pass."""
    return select_where(judged, F.col("passed"), "partition", "offset", F.col("src").alias("source"),
                        F.col("value_text").alias("value"))


def filter_errors(judged: DataFrame) -> DataFrame:
    """``partition, offset, reason`` of records that cannot be judged."""
    return select_where(judged, F.col("reason").isNotNull(), "partition", "offset", "reason")


def outcome() -> Column:
    """``pass``, ``error`` (cannot be judged) or ``drop`` for a judged record."""
    return F.when(F.col("reason").isNotNull(), "error").when(F.col("passed"), "pass").otherwise("drop")


def late_rule_corrections(messages: DataFrame, right: RuleLookup, known: RuleLookup) -> DataFrame:
    """``partition, offset, source, live_outcome, right_outcome`` of records whose outcome by the rules known at their
    time differs from that by the rules then in force. Each record is parsed once and judged twice where it is read."""
    # A row selection keeps the first judgement, and the parsing under it, from being computed again for the second.
    once = select_where(judge_records(messages, right), F.lit(True), "partition", "offset", "attrs", "src", "ts_ms", outcome().alias("right_outcome"))
    twice = judge_parsed(once, known).withColumn("live_outcome", outcome())
    return select_where(twice, F.col("live_outcome") != F.col("right_outcome"), "partition", "offset",
                        F.col("src").alias("source"), "live_outcome", "right_outcome")


def passing_text(judged: DataFrame) -> DataFrame:
    """``partition, offset, text``: passing records rendered as sorted ``{name=value, ...}``."""
    return select_where(judged, F.col("passed"), "partition", "offset", render_map(F.col("attrs")).alias("text"))


def rule_verdicts(judged: DataFrame) -> DataFrame:
    """One row per record and rule in force for it: pass, fail, skip or error."""
    # Records that do not parse or have no source match no rules, so their arrays are empty. The outer form
    # keeps the optimizer from computing all verdicts twice, once to test for any.
    rows = (judged.select("partition", "offset", F.col("src").alias("source"), F.explode_outer("rules").alias("r"))
            .where(F.col("r").isNotNull()))
    verdict = F.when(F.col("r.verdict").isin("null_field", "null_rule_value"), "error") \
        .otherwise(F.col("r.verdict"))
    return rows.select("partition", "offset", "source", F.col("r.id").alias("rule_id"),
                       verdict.alias("verdict"))


def rule_hit_counts(verdicts: DataFrame) -> DataFrame:
    """Per (source, rule_id): rules checked, failed, skipped and in error."""
    v = F.col("verdict")
    return verdicts.groupBy("source", "rule_id").agg(
        F.count(F.when(v.isin("pass", "fail"), 1)).alias("checked"),
        F.count(F.when(v == "fail", 1)).alias("failed"),
        F.count(F.when(v == "skip", 1)).alias("skipped"),
        F.count(F.when(v == "error", 1)).alias("errors"))


def source_pass_rates(judged: DataFrame) -> DataFrame:
    """Per record source: records seen, passed, dropped and in error."""
    src = F.when(F.col("reason").isin("parse", "no_source"), F.lit(None)).otherwise(F.col("src"))
    agg = judged.groupBy(src.alias("source")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("passed"), 1)).alias("passed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("errors"))
    return agg.select("source", "records", "passed",
                      (F.col("records") - F.col("passed") - F.col("errors")).alias("dropped"), "errors")
