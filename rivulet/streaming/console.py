"""Printing a stream for inspection, with an optional label per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_stream(df: DataFrame, label: str | None = None, output_mode: str = "append"):
    """A console writer; the label, when given, is the first column of every row."""
    shown = df.select(F.lit(label).alias("label"), "*") if label is not None else df
    return shown.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
