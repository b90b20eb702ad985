"""Numbering all rows of a table in order without bringing them together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpointed

ROWS_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits


def ranked(rows: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """``rows`` with ``out``: 1, 2, 3, ... in ``order``. Rows that tie in all of it are numbered in any order.

    Rows are shuffled once, into ranges, and sorted inside them; a range's first number comes from the sizes
    of the ranges before it, one row each.
    """
    placed = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("_place", ROWS_BITS).alias("_range")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << ROWS_BITS) - 1))
    return (placed.join(F.broadcast(starts), F.shiftright("_place", ROWS_BITS) == F.col("_range"))
            .select(*rows.columns, (F.col("_start") + within + 1).alias(out)))
