"""String splitting with the semantics of Java's ``String.split(sep)``.

Java keeps leading and inner empty fields but drops trailing ones, so
``"a,,b,,".split(",")`` is ``["a", "", "b"]``, ``"".split(",")`` is ``[""]`` and
``",,".split(",")`` is ``[]``.  Spark's ``split`` keeps trailing empty fields,
so the trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(col: Column, sep: str) -> Column:
    """Split ``col`` at every occurrence of the one-character ``sep``, Java style.

    Null stays null.  An empty string gives one empty field; a string made only
    of separators gives no fields.
    """
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(col, f"{sep_re}+\\z", "")
    return (F.when(col.isNull(), F.lit(None))
            .when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_re, -1)))


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    return F.regexp_replace(col, "\r\\z", "")


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split result, or null when there are fewer fields."""
    return F.get(parts, i)
