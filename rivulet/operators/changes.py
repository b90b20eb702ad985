"""Reading database change feeds: scoping, decoding, replay and table mirrors.

A change envelope carries ``op`` (``c`` create, ``u`` update, ``d`` delete,
``r`` snapshot read), the capture time ``ts_ms``, its origin ``source`` (server,
db, table, log file, position, row, commit time) and the row images ``before``
and ``after`` as JSON text.  Envelopes with a null ``op`` are tombstones.

Order within a server is (file, pos, row); file names sort in log order.
Redelivered envelopes are exact copies, so "distinct changes" means rows equal
in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json import append_raw_members, parse_record, to_json_keep_nulls
from rivulet.functions.rows import select_where

ROW_CHANGE_OPS = ("c", "u", "d")
ALL_OPS = ("c", "r", "u", "d")

# The decoded form of a rule-table image.
RULE_IMAGE_SCHEMA = "id INT, source STRING, parameter STRING, operator INT, value STRING"
# Change types of decoded rule changes.
ADD, UPDATE, DELETE = 0, 1, 2


def not_tombstone(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("op").isNotNull())


def position_columns() -> list:
    """``commit_ms, file, pos, row_idx`` taken from the envelope's origin."""
    return [F.col("source.ts_ms").alias("commit_ms"), F.col("source.file").alias("file"),
            F.col("source.pos").alias("pos"), F.col("source.row").alias("row_idx")]


def scope_changes(changes: DataFrame, db: str, table: str, with_capture: bool = False) -> DataFrame:
    """Envelopes of one table, matched exactly (case-sensitive, untrimmed).

    Columns: ``op, commit_ms, file, pos, row_idx, before, after`` and, if asked for, ``capture_ms``.  The filter on
    nested fields reaches the Parquet reader as a pushed filter.
    """
    scoped = changes.where((F.col("source.db") == db) & (F.col("source.table") == table))
    return scoped.select("op", *position_columns(), "before", "after", *([F.col("ts_ms").alias("capture_ms")] if with_capture else []))


# ---------------------------------------------------------------- rule-table changes

def _chosen_image():
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def _rule_type(snapshot_as_insert: bool):
    t = (F.when(F.col("op") == "c", ADD).when(F.col("op") == "u", UPDATE)
         .when(F.col("op") == "d", DELETE))
    if snapshot_as_insert:
        t = t.when(F.col("op") == "r", ADD)
    return t


def _staged_rule_changes(scoped: DataFrame, snapshot_as_insert: bool) -> DataFrame:
    ops = list(ROW_CHANGE_OPS) + (["r"] if snapshot_as_insert else [])
    staged = scoped.where(F.col("op").isin(ops)).withColumn("image", _chosen_image())
    # A struct-typed from_json returns a struct of nulls for text that is not
    # JSON, so object-ness is decided by the record parser.
    return staged.withColumn(
        "rule", F.when(parse_record(F.col("image")).isNotNull(), F.from_json("image", RULE_IMAGE_SCHEMA)))


def decode_rule_changes(scoped: DataFrame, snapshot_as_insert: bool = False,
                        with_before_key: bool = False) -> DataFrame:
    """Typed rule changes from the envelopes of the rule table.

    ``c`` gives type 0 and ``u`` type 1, read from ``after``; ``d`` gives type 2,
    read from ``before``.  Snapshot rows (``r``) are dropped unless
    ``snapshot_as_insert``, which reads them as additions - needed when rules
    existed before capture began.  Images without an id or operator are left to
    :func:`rule_change_rejects`.  Repeated rows stay repeated.  With
    ``with_before_key`` updates also carry ``before_source`` and ``before_id``,
    the key of their ``before`` image, so that a move can retire the old key.
    """
    staged = _staged_rule_changes(scoped, snapshot_as_insert)
    good = staged.where(F.col("rule.id").isNotNull() & F.col("rule.operator").isNotNull())
    cols = [
        F.col("rule.id").alias("id"), _rule_type(snapshot_as_insert).cast("int").alias("type"),
        F.col("rule.source").alias("source"), F.col("rule.parameter").alias("parameter"),
        F.col("rule.operator").alias("operator"), F.col("rule.value").alias("value"),
        "commit_ms", "file", "pos", "row_idx", *(["capture_ms"] if "capture_ms" in scoped.columns else [])]
    if with_before_key:
        before = F.from_json(F.when(F.col("op") == "u", F.col("before")), "id INT, source STRING")
        cols += [before["source"].alias("before_source"), before["id"].alias("before_id")]
    return good.select(*cols)


def rule_change_rejects(scoped: DataFrame) -> DataFrame:
    """``file, pos, row_idx, op, reason, image`` for rule changes that cannot be
    decoded: no image, an image that is not a JSON object, a null id, a null
    operator (first that applies)."""
    staged = _staged_rule_changes(scoped, snapshot_as_insert=False)
    reason = (F.when(F.col("image").isNull(), "no_image")
              .when(F.col("rule").isNull(), "bad_image")
              .when(F.col("rule.id").isNull(), "null_id")
              .when(F.col("rule.operator").isNull(), "null_operator"))
    return (staged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file", "pos", "row_idx", "op", "reason", "image"))


def render_rule_changes(decoded: DataFrame) -> DataFrame:
    """``file, pos, row_idx, text``: each rule change as one line of compact JSON."""
    text = to_json_keep_nulls(F.struct("id", "type", "source", "parameter", "operator", "value"))
    return decoded.select("file", "pos", "row_idx", text.alias("text"))


def rule_change_capture(changes: DataFrame, db: str = "ctl", table: str = "filter_rules") -> DataFrame:
    """One typed row per distinct rule change (redelivered copies landed once)."""
    return decode_rule_changes(scope_changes(changes, db, table)).dropDuplicates()


# ---------------------------------------------------------------- whole feed

def typed_changes(changes: DataFrame) -> DataFrame:
    """Every non-tombstone change of every table as a typed row, repeats kept."""
    return not_tombstone(changes).select(
        F.col("source.server").alias("server"), F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"), "op",
        F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
        F.col("source.row").alias("row_idx"), F.col("source.ts_ms").alias("commit_ms"),
        F.col("ts_ms").alias("capture_ms"),
        (F.col("source.snapshot") == "true").alias("snapshot"),
        "before", "after")


def change_feed_capture(changes: DataFrame) -> DataFrame:
    """Every distinct non-tombstone change of every table as a typed row."""
    return typed_changes(changes).dropDuplicates()


def render_change_events(changes: DataFrame) -> DataFrame:
    """``file, pos, row_idx, text``: each envelope as one line of JSON, row images embedded as received."""
    head = to_json_keep_nulls(F.struct(
        F.col("op"), F.col("source.server").alias("server"), F.col("source.db").alias("db"),
        F.col("source.table").alias("table"), F.col("source.file").alias("file"),
        F.col("source.pos").alias("pos"), F.col("source.row").alias("row"),
        F.col("source.ts_ms").alias("commit_ms")))
    text = append_raw_members(head, [("before", F.col("before")), ("after", F.col("after"))])
    return not_tombstone(changes).select(
        F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
        F.col("source.row").alias("row_idx"), text.alias("text"))


def change_replay_from_position(changes: DataFrame, server: str, file: str, pos: int) -> DataFrame:
    """Distinct logged row changes of ``server`` at or after (``file``, ``pos``), in log order."""
    start = (F.col("source.file") > file) | ((F.col("source.file") == file) & (F.col("source.pos") >= pos))
    picked = changes.where((F.col("source.server") == server) & F.col("op").isin(*ROW_CHANGE_OPS) & start)
    return (picked.select(
        F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
        F.col("source.row").alias("row_idx"), F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"), "op", F.col("source.ts_ms").alias("commit_ms"),
        "before", "after").dropDuplicates()
        .orderBy("file", "pos", "row_idx"))


def change_counts_by_table(changes: DataFrame) -> DataFrame:
    """Per (server, db, table, op): landed rows, distinct changes, commit time range.

    Copies are folded by a first aggregation on the whole row (partial on each
    task), whose per-row copy count then feeds the per-table totals.
    """
    rows = not_tombstone(changes).select(
        F.col("source.server").alias("server"), F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"), "op", "ts_ms", "source", "before", "after")
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("server", "db", "tbl", "op").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_changes"),
        F.min("source.ts_ms").alias("first_commit_ms"),
        F.max("source.ts_ms").alias("last_commit_ms"))


def change_resume_position(changes: DataFrame) -> DataFrame:
    """Per server, the greatest logged position (file, pos, row) and the number
    of distinct row changes; a reader resumes just after that position."""
    logged = changes.where(F.col("op").isin(*ROW_CHANGE_OPS)).dropDuplicates()
    agg = logged.groupBy(F.col("source.server").alias("server")).agg(
        F.max(F.struct(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                       F.col("source.row").alias("row_idx"))).alias("last"),
        F.count(F.lit(1)).alias("changes"))
    return agg.select("server", "last.file", "last.pos", "last.row_idx", "changes")


# ---------------------------------------------------------------- table mirrors

def row_changes(changes: DataFrame, *carried: str) -> DataFrame:
    """``db, tbl, id, last`` and the columns ``carried``: the row that each change names, and the change as a struct that orders a row's changes.

    The order is that of the log: commit time, file, position and row. Distinct changes that share all four (a
    malformed feed) follow by capture time, op and both images as text. Tombstones and changes without a
    database, table or id name no row.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    keyed = changes.where(F.col("op").isin(*ALL_OPS)).select(
        F.col("source.db").alias("db"), F.col("source.table").alias("tbl"),
        F.get_json_object(image, "$.id").try_cast("bigint").alias("id"),
        F.struct(*position_columns(), F.col("ts_ms").alias("capture_ms"), "op", "after", "before").alias("last"), *carried)
    return select_where(keyed, F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("id").isNotNull(), *keyed.columns)


def present_rows(last_changes: DataFrame) -> DataFrame:
    """``db, tbl, id, image, last_op, commit_ms`` of the rows whose last change is not a delete."""
    return (last_changes.where(F.col("last.op") != "d")
            .select("db", "tbl", "id", F.col("last.after").alias("image"), F.col("last.op").alias("last_op"), "last.commit_ms"))


def mirror_tables(changes: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Rebuild every captured table: the last change per (db, table, id), keys
    whose last change is a delete removed.

    The greatest change is taken partially on each task first, so a
    hot row key shuffles one row per task, and redelivered copies - identical
    in order and content - need no separate dedup.  With ``as_of_ms`` only
    changes committed at or before that time are applied.
    """
    if as_of_ms is not None:
        changes = changes.where(F.col("source.ts_ms") <= as_of_ms)
    return present_rows(row_changes(changes).groupBy("db", "tbl", "id").agg(F.max("last").alias("last")))


def compact_changes(landed: DataFrame, cut_ms: int) -> DataFrame:
    """Landed changes (as :func:`change_feed_capture` gives them) with the history up to a commit time folded.

    Of the changes that a row saw up to ``cut_ms`` only the last stays, and none if that one is a delete. A change
    without a commit time counts as one before. Later changes stay, and so do those that name no row or have
    an unknown op. Mirrors of the tables, now or as of any time from ``cut_ms`` on, come out the same.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    names_row = F.col("op").isin(*ALL_OPS) & F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("id").isNotNull()
    folds = F.coalesce(names_row & (F.coalesce("commit_ms", F.lit(cut_ms)) <= cut_ms), F.lit(False))
    order = ["commit_ms", "file", "pos", "row_idx", "capture_ms", "op", "after", "before", "server", "snapshot"]
    keyed = landed.withColumn("id", F.get_json_object(image, "$.id").try_cast("bigint"))
    last = keyed.where(folds).groupBy("db", "tbl", "id").agg(F.max(F.struct(*order)).alias("last"))
    last = last.where(F.col("last.op") != "d").select("db", "tbl", "last.*")
    return keyed.where(~folds).select(*landed.columns).unionByName(last.select(*landed.columns))


# A row's changes are compared in blocks of this many milliseconds of commit time.
GAP_BLOCK_MS = 3_600_000


def change_feed_gaps(changes: DataFrame) -> DataFrame:
    """Changes that do not fit the row as the change before them left it, with the ``reason``: changes between are missing.

    ``unknown_row`` is an update or delete of a row that does not exist, ``row_exists`` a creation of one that does,
    ``image_differs`` an update or delete whose before image is not the row as it was. Snapshot rows always fit.

    A row's changes are compared inside blocks of commit time. The first of a block is compared with the last
    change of the block before, which comes from a table with one change per row and block, so
    a row that changes all the time is spread over tasks.
    """
    row, block = ["db", "tbl", "id"], "block"
    keyed = (row_changes(changes.withColumn("server", F.col("source.server")), "server").distinct()
             .withColumn(block, F.coalesce(F.floor(F.col("last.commit_ms") / GAP_BLOCK_MS), F.lit(-(1 << 62)))))
    ends = keyed.groupBy(*row, block).agg(F.max("last").alias("end"))
    handed_on = ends.select(*row, block, F.lag("end").over(Window.partitionBy(*row).orderBy(block)).alias("handed_on"))
    inside = keyed.withColumn("previous", F.lag("last").over(Window.partitionBy(*row, block).orderBy("last", "server")))
    previous = F.coalesce("previous", "handed_on")
    known = F.when(previous["op"] != "d", previous["after"])
    op, before = F.col("last.op"), F.col("last.before")
    reason = (F.when(op.isin("u", "d") & known.isNull(), "unknown_row").when((op == "c") & known.isNotNull(), "row_exists")
              .when(op.isin("u", "d") & (before != known), "image_differs"))
    return select_where(inside.join(handed_on, [*row, block]), reason.isNotNull(), "server", *row, "last.file", "last.pos", "last.row_idx",
                        op.alias("op"), reason.alias("reason"))


def decode_changes(scoped: DataFrame, row_schema: str, snapshot_as_insert: bool = False) -> DataFrame:
    """Decode the envelopes of any table into typed rows of ``row_schema``
    (a DDL string): ``type`` 0 add, 1 update, 2 delete, the row's fields read
    from ``after`` (``before`` for deletes), and the change position.  Changes
    whose image is missing or not a JSON object are left to :func:`change_rejects`."""
    staged = scoped.where(F.col("op").isin(*(list(ROW_CHANGE_OPS) + (["r"] if snapshot_as_insert else []))))
    row = F.when(parse_record(_chosen_image()).isNotNull(), F.from_json(_chosen_image(), row_schema))
    typed = staged.select(_rule_type(snapshot_as_insert).cast("int").alias("type"), row.alias("row"),
                          "commit_ms", "file", "pos", "row_idx")
    return typed.where(F.col("row").isNotNull()).select("type", "row.*", "commit_ms", "file", "pos", "row_idx")


def change_rejects(scoped: DataFrame, snapshot_as_insert: bool = False) -> DataFrame:
    """``file, pos, row_idx, op, reason, image`` for changes that :func:`decode_changes` cannot
    decode: no image, or an image that is not a JSON object."""
    staged = scoped.where(F.col("op").isin(*ROW_CHANGE_OPS, *(["r"] if snapshot_as_insert else [])))
    reason = F.when(F.col("image").isNull(), "no_image").when(parse_record(F.col("image")).isNull(), "bad_image")
    return (staged.withColumn("image", _chosen_image()).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file", "pos", "row_idx", "op", "reason", "image"))


def change_capture_lag(changes: DataFrame) -> DataFrame:
    """Per (server, db, table): landed log changes and how far capture trailed
    commit, ``capture_ms - commit_ms``: least, mean, greatest and approximate
    95th percentile.  Snapshot rows, whose commit time is the snapshot's start,
    and tombstones are left out."""
    logged = changes.where(F.col("op").isin(*ROW_CHANGE_OPS)).select(
        F.col("source.server").alias("server"), F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"), (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag_ms"))
    return logged.groupBy("server", "db", "tbl").agg(
        F.count(F.lit(1)).alias("changes"), F.min("lag_ms").alias("min_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.percentile_approx("lag_ms", 0.95, 10000).alias("p95_lag_ms"))
