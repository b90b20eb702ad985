"""Row selection that keeps each expensive expression evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *cols: Column | str) -> DataFrame:
    """``df.where(condition).select(*cols)``, with every expression evaluated once per row.

    The optimizer pushes a filter on a computed column beneath the projection
    that computes it, and beneath any exchange below that: a parsed JSON
    record, say, is then parsed once to filter and again to project, the first
    time before the rows are spread over tasks.  Here each row is turned into
    an array of zero or one struct and inlined; a generator is not pushed
    down, so the expressions are evaluated once, where they are written.
    """
    packed = F.when(condition, F.struct(*cols))
    return df.select(F.inline(F.array_compact(F.array(packed))))
