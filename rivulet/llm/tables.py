"""Reading landed tables, and walking Arrow batches of texts in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rivulet.session import checkpointed

BROADCAST_BYTES = 32_000_000
SLICE_BYTES = 250_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table ``<base_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def limited(frame: DataFrame) -> DataFrame:
    """Mark a checkpointed table of numbers for broadcasting if it has at most about 32 MB; else Spark shuffles both sides."""
    lists = [f.name for f in frame.schema if isinstance(f.dataType, ArrayType)]
    elements = sum((F.coalesce(F.size(c), F.lit(0)) for c in lists), F.lit(0))
    size = frame.agg(F.sum(32 + 16 * elements).alias("bytes")).first().bytes or 0
    return F.broadcast(frame) if size <= BROADCAST_BYTES else frame


def without_ids(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` without the rows whose id is in the first column of ``ids``. Rows without an id stay."""
    return documents.join(limited(checkpointed(ids.toDF(id_column).distinct())), id_column, "left_anti").select(documents.columns)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of the batches in order, cut so that a slice holds about ``limit`` of ``column`` or one long row.

    The limit counts bytes of a text or elements of a list. Working arrays of a slice are several times its
    text, so this bounds a Python worker's memory whatever the session's Arrow batch size. Arrow would keep the
    memory of finished batches, and workers live on after their tasks, so it is given back.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        start = size = 0
        for row, length in enumerate(pc.fill_null(measure(values), 0).to_pylist()):
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()
