"""Accounts and balances per tier at the end of every day, kept current from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import changes as C
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.keyed_table import BUCKETS, KeyedTable
from rivulet.streaming.runner import run_available

DAY_MS = 86_400_000

# The report in DuckDB's SQL: for each day the last change of every account up to its end.
DAILY_ACCOUNT_BALANCES_SQL = rf"""
WITH changes AS (
  SELECT DISTINCT op, ts_ms, source.ts_ms AS commit_ms, source.file AS file, source.pos AS pos, source."row" AS row_idx, "before", "after",
         TRY_CAST(json_extract_string(CASE WHEN op = 'd' THEN "before" ELSE "after" END, '$.id') AS BIGINT) AS id
  FROM change_events WHERE op IN ('c', 'r', 'u', 'd') AND source.db = 'appdb' AND source."table" = 'accounts' AND source.ts_ms IS NOT NULL),
named AS (SELECT *, CAST(floor(commit_ms / {DAY_MS}) AS BIGINT) AS d FROM changes WHERE id IS NOT NULL),
days AS (SELECT DISTINCT d FROM named),
ranked AS (
  SELECT days.d, op, "after", row_number() OVER (PARTITION BY days.d, id ORDER BY commit_ms DESC, file DESC NULLS LAST, pos DESC NULLS LAST,
           row_idx DESC NULLS LAST, ts_ms DESC NULLS LAST, op DESC, "after" DESC NULLS LAST, "before" DESC NULLS LAST) AS rn
  FROM days JOIN named ON named.d <= days.d),
present AS (SELECT d, "after"->>'tier' AS tier, "after"->>'balance' AS balance FROM ranked WHERE rn = 1 AND op <> 'd')
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, tier, count(*) AS accounts,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(balance, '-?[0-9]{{1,18}}(\.[0-9]{{1,2}})?') THEN CAST(balance AS DECIMAL(20, 2)) END), 0)
            AS DECIMAL(38, 2)) AS total_balance
FROM present GROUP BY d, tier"""


def account_days_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """The last change of every account on every day on which it changed."""
    return KeyedTable(spark, f"{root}/account_days", ["id", "day"], {"last": F.max},
                      "id long, day long, last struct<commit_ms: long, file: string, pos: long, row_idx: int, "
                      "capture_ms: long, op: string, after: string, before: string>", buckets, bucket_by=["id"])


def account_days_writer(changes_stream: DataFrame, root: str, db: str = "appdb", table: str = "accounts", buckets: int = BUCKETS):
    """Keep each account's last change of every day; late changes correct the day they belong to."""
    days = account_days_table(changes_stream.sparkSession, root, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = C.row_changes(batch.where((F.col("source.db") == db) & (F.col("source.table") == table) & F.col("source.ts_ms").isNotNull()))
        days.merge(rows.select("id", F.expr(f"(last.commit_ms - pmod(last.commit_ms, {DAY_MS})) div {DAY_MS}").alias("day"), "last"), batch_id)

    return changes_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint")


def read_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """``day, tier, accounts, total_balance`` for every day on which some account changed.

    An account adds to its tier on the day of a change and is taken off on the day of its next one. These steps are
    summed by day and tier before they run up to balances, so accounts are never copied for the days
    on which they stay as they were. A balance that is no amount with at most two decimals adds nothing.
    """
    by_day = Window.partitionBy("id").orderBy("nth")
    stored = account_days_table(spark, root).read()
    # Days with changes, numbered: one row for each calendar day.
    days = stored.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("nth"))
    text = F.get_json_object("last.after", "$.balance")
    amount = F.when(text.rlike(r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"), text.try_cast("decimal(20,2)"))
    states = stored.join(F.broadcast(days), "day").select(
        "nth", F.lead("nth").over(by_day).alias("until"), F.col("last.op").alias("op"),
        F.get_json_object("last.after", "$.tier").alias("tier"), F.coalesce(amount, F.lit(0)).cast("decimal(20,2)").alias("balance"))
    step = lambda nth, sign: F.struct(F.col(nth).alias("nth"), F.lit(sign).alias("accounts"), (F.col("balance") * sign).cast("decimal(20,2)").alias("balance"))
    steps = states.where("op != 'd'").select("tier", F.explode(F.array(step("nth", 1), step("until", -1))).alias("s")).where("s.nth IS NOT NULL")
    steps = steps.groupBy("tier", "s.nth").agg(F.sum("s.accounts").alias("accounts"), F.sum("s.balance").cast("decimal(38,2)").alias("balance"))
    tier = Window.partitionBy("tier").orderBy("nth")
    standing = steps.select("tier", "nth", F.lead("nth").over(tier).alias("until"), F.sum("accounts").over(tier).alias("accounts"),
                            F.sum("balance").over(tier).cast("decimal(38,2)").alias("total_balance")).where("accounts > 0")
    last = F.lit(days.count())
    held = standing.withColumn("nth", F.explode(F.sequence("nth", F.coalesce(F.col("until") - 1, last))))
    return held.join(F.broadcast(days), "nth").select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "tier", "accounts", "total_balance")


def daily_account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts each tier held at the end of every day, and their total balance."""
    root = new_run_dir(spark, "daily_account_balances")
    run_available(account_days_writer(read_table_stream(spark, base_dir, "change_events"), root))
    return read_daily_balances(spark, root)
