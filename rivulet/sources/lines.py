"""Line sources: text files and socket streams."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """Lines of text files as ``file_name, value`` (plus ``line_no`` on request), each file split across tasks."""
    if line_numbers:
        return read_numbered_lines(spark, path).select("file_name", "line_no", "value")
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def _place_in_split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """For lines in reading order, with their split and size: the line's number in its split and where it ends there."""
    split, line, end = None, 0, 0
    for splits, sizes in batches:
        nth = (splits != splits.shift(fill_value=split if split is not None else ~splits.iloc[0])).cumsum()
        goes_on = nth == 0
        lines = sizes.groupby(nth).cumcount() + 1 + goes_on * line
        ends = sizes.groupby(nth).cumsum() + goes_on * end
        split, line, end = splits.iloc[-1], lines.iloc[-1], ends.iloc[-1]
        yield pd.DataFrame({"line": lines, "end": ends})


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, byte_offset, value`` of uncompressed text files of any size.

    ``line_no`` counts from 1 and ``byte_offset`` from 0 through each file. Only a newline ends a line, and nothing
    follows the last one; all other characters stay in ``value``, a carriage return or byte order mark too.

    Files are read twice in splits, and no line is shuffled. The first pass sums the lines and bytes of every split;
    the second adds the sums of the splits before to each line's place inside its own. Only the sums, one row for
    each split, are broadcast. A file that holds a byte order mark and nothing else has no lines.
    """
    split, place = ["file_name", "split"], F.pandas_udf(_place_in_split, "line long, end long")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"), "value", (F.octet_length("value") + 1).cast("long").alias("size"))
    sums = lines.groupBy(*split, "file_size").agg(F.count(F.lit(1)).alias("lines"), F.sum("size").alias("bytes"))
    file = Window.partitionBy("file_name")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte order mark at the start of a file; the file is then three bytes longer than its lines.
    sums = sums.select(*split, F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       (F.col("file_size") - F.sum("bytes").over(file) > 1).alias("marked"))
    placed = lines.select(*split, "value", "size", place(F.xxhash64(*split), "size").alias("place"))
    line_no = F.col("lines_before") + F.col("place.line")
    offset = F.col("bytes_before") + F.col("place.end") - F.col("size")
    return placed.join(F.broadcast(sums), split).select(
        "file_name", line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no > 1), offset + 3).otherwise(offset).alias("byte_offset"),
        F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")).alias("value"))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """New text files in ``folder`` as a stream of ``file_name, value`` lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``received_at, value``.  A socket cannot be
    replayed, so a job that must survive restarts reads a topic or files instead."""
    df = (spark.readStream.format("socket").option("host", host).option("port", port)
          .option("includeTimestamp", "true").load())
    return df.select(F.col("timestamp").alias("received_at"), "value")
