"""A landed change table that stays small: old history is folded while readers, the writer and retries go on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import changes as C
from rivulet.plans.reference_sql import CHANGE_FEED_CAPTURE_SQL
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.jobs import CAPTURE_SCHEMA
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import batch_path, file_system, landed_batches, write_unlanded


# 2026-03-05 00:00:00 UTC, up to which the standard deployment folds its history.
CUT_MS = 1772668800000

# The folded table in DuckDB's SQL over the landed change feed.
CHANGE_TABLE_COMPACTION_SQL = f"""
WITH landed AS ({CHANGE_FEED_CAPTURE_SQL}),
keyed AS (SELECT *, TRY_CAST(json_extract_string(CASE WHEN op = 'd' THEN "before" ELSE "after" END, '$.id') AS BIGINT) AS id FROM landed),
split AS (SELECT *, coalesce(op IN ('c', 'r', 'u', 'd') AND db IS NOT NULL AND tbl IS NOT NULL AND id IS NOT NULL
                             AND coalesce(commit_ms, 0) <= {CUT_MS}, false) AS folds FROM keyed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY folds, db, tbl, id ORDER BY commit_ms DESC NULLS LAST, file DESC NULLS LAST,
             pos DESC NULLS LAST, row_idx DESC NULLS LAST, capture_ms DESC NULLS LAST, op DESC, "after" DESC NULLS LAST,
             "before" DESC NULLS LAST, server DESC NULLS LAST, snapshot DESC NULLS LAST) AS rn FROM split)
SELECT server, db, tbl, op, file, pos, row_idx, commit_ms, capture_ms, snapshot, "before", "after"
FROM ranked WHERE NOT folds OR (rn = 1 AND op <> 'd')"""


class LandedChanges:
    """The distinct changes of a feed under ``root``: one folder per micro-batch, and folded ones that each replace all batches before.

    A folded folder counts from the moment it is complete, so a reader sees either the batches or what they were folded into.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.batches, self.folded = spark, f"{root}/changes", f"{root}/folded"
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _paths(self, upto: int | None) -> tuple[list[str], int]:
        """The folders to read, up to a batch, and the newest batch among them that is not folded (-1: none)."""
        known = lambda root: [b for b in landed_batches(self.spark, root) if upto is None or b <= upto]
        folded = max(known(self.folded), default=-1)
        recent = [b for b in known(self.batches) if b > folded]
        return ([batch_path(self.folded, folded)] * (folded >= 0) + [batch_path(self.batches, b) for b in recent]), max(recent, default=-1)

    def read(self, upto: int | None = None) -> DataFrame:
        """All landed changes, or those up to a batch."""
        paths, _ = self._paths(upto)
        return self.spark.read.schema(CAPTURE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], CAPTURE_SCHEMA)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Land the changes of a micro-batch that no earlier one has. A batch that is complete or folded stays as it is when tried again."""
        if batch_id in landed_batches(self.spark, self.batches) or batch_id <= max(landed_batches(self.spark, self.folded), default=-1):
            return
        write_unlanded(C.change_feed_capture(changes), self.read(batch_id - 1), self.batches, batch_id, "capture_ms", CAPTURE_SCHEMA.names)
        self._made.add(batch_path(self.batches, batch_id))

    def compact(self, cut_ms: int, upto: int | None = None) -> None:
        """Fold what was committed up to ``cut_ms`` in all batches up to ``upto`` (default: all complete ones) into one change per row.

        Choose a cut-off
        older than any change that the feed may still deliver again: a folded change is no longer known. Without
        a new batch since the last time nothing happens. Folders that this object wrote are removed one
        compaction after they were replaced, when their readers are done.
        """
        paths, newest = self._paths(upto)
        if newest < 0:
            return
        target = batch_path(self.folded, newest)
        C.compact_changes(self.read(upto), cut_ms).write.mode("overwrite").parquet(target)
        for path in self._replaced:
            fs, jpath = file_system(self.spark, path)
            fs.delete(jpath, True)
            self._made.discard(path)
        self._replaced = [path for path in paths if path in self._made]
        self._made.add(target)


def compacting_capture_writer(changes_stream: DataFrame, root: str, cut: Callable[[], int], every: int = 100):
    """Land each change once and, after every ``every`` micro-batches, fold the history up to the commit time that ``cut`` gives."""
    table = LandedChanges(changes_stream.sparkSession, root)

    def land(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        if batch_id % every == every - 1:
            table.compact(cut())

    return changes_stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoint")


def change_table_compaction(spark: SparkSession, base_dir: str, cut_ms: int = CUT_MS) -> DataFrame:
    """The landed change table once its history up to the cut-off is folded into one change per row."""
    root = new_run_dir(spark, "change_table_compaction")
    run_available(compacting_capture_writer(read_table_stream(spark, base_dir, "change_events"), root, lambda: cut_ms))
    table = LandedChanges(spark, root)
    table.compact(cut_ms)
    return table.read()
