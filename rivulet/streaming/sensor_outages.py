"""Periods in which a sensor measured nothing, corrected by readings that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import records
from rivulet.plans.reference_sql import PARSE_SENSOR_LINES_SQL
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.keyed_table import BUCKETS, KeyedTable
from rivulet.streaming.runner import run_available

LIMIT_S = 6 * 3600

# The outages of all lines, in DuckDB's SQL over the landed table.
SENSOR_OUTAGES_SQL = f"""
WITH readings AS (
  SELECT DISTINCT name, ts FROM ({PARSE_SENSOR_LINES_SQL}) JOIN sensor_lines USING (seq)
  WHERE CAST(ts AS HUGEINT) * 1000000 <= epoch_us(received_at)),
w AS (SELECT name, ts AS silent_from, lead(ts) OVER (PARTITION BY name ORDER BY ts) AS silent_to FROM readings)
SELECT * FROM w
WHERE CASE WHEN silent_to IS NULL THEN (SELECT max(epoch_us(received_at)) FROM sensor_lines) - CAST(silent_from AS HUGEINT) * 1000000 > {LIMIT_S * 1_000_000}
           ELSE CAST(silent_to AS HUGEINT) - silent_from > {LIMIT_S} END"""


def _tables(spark: SparkSession, root: str, buckets: int) -> tuple[KeyedTable, KeyedTable]:
    """The first and last reading of every sensor and period, and the latest arrival of any line."""
    return (KeyedTable(spark, f"{root}/periods", ["name", "period"], {"first": F.min, "last": F.max},
                       "name string, period long, first long, last long", buckets),
            KeyedTable(spark, f"{root}/clock", ["feed"], {"latest_s": F.max}, "feed int, latest_s long", 1))


def sensor_outage_writer(lines_stream: DataFrame, root: str, limit_s: int = LIMIT_S, buckets: int = BUCKETS):
    """Keep what outages follow from: each sensor's first and last reading in every period of ``limit_s`` seconds.

    No outage fits inside a period, so the readings between these two don't matter. Order of arrival doesn't
    either: a late reading moves an end or adds a period. A reading from after its line's arrival has a
    wrong clock and is left out.
    """
    periods, clock = _tables(lines_stream.sparkSession, root, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("seq", F.unix_seconds("received_at").alias("arrived"))
        readings = records.parse_sensor_lines(batch).join(arrivals, "seq").where(F.col("ts") <= F.col("arrived"))
        # Readings within a limit of the least number have no start of their own and share the null period.
        start = F.try_subtract(F.col("ts"), F.pmod(F.col("ts"), F.lit(limit_s)))
        periods.merge(readings.select("name", start.alias("period"), F.col("ts").alias("first"), F.col("ts").alias("last")), batch_id)
        clock.merge(batch.select(F.lit(0).alias("feed"), F.ceil(F.unix_micros("received_at") / F.lit(1_000_000)).alias("latest_s")), batch_id)

    return lines_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint")


def read_sensor_outages(spark: SparkSession, root: str, limit_s: int = LIMIT_S) -> DataFrame:
    """``name, silent_from, silent_to``: neighbouring readings more than ``limit_s`` seconds apart.

    ``silent_to`` is null for a sensor that had still not measured anything when the latest line arrived.
    """
    periods, clock = _tables(spark, root, BUCKETS)
    latest = next((r.latest_s for r in clock.read().collect()), None)
    following = F.lead("first").over(Window.partitionBy("name").orderBy("period"))
    ends = periods.read().select("name", F.col("last").alias("silent_from"), following.alias("silent_to"))
    return ends.where(F.try_subtract(F.coalesce("silent_to", F.lit(latest)), F.lit(limit_s)) > F.col("silent_from"))


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period of more than six hours in which a sensor measured nothing."""
    root = new_run_dir(spark, "sensor_outages")
    run_available(sensor_outage_writer(read_table_stream(spark, base_dir, "sensor_lines"), root))
    return read_sensor_outages(spark, root)
