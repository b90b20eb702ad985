"""Histories of captured tables: which state of a row held from when to when, alone and joined with another table's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.changes import row_changes

TICKET_FIELDS = "title string, state string, priority int, device_id long"
DEVICE_FIELDS = "serial string, model string, site string, status string"


def row_history(changes: DataFrame, db: str, table: str) -> DataFrame:
    """``id, valid_from, valid_to, image`` for every state of every row of a table, ``image`` null while it is deleted.

    Times are commit times in ms; ``valid_to`` is null for what still holds. Of several changes in one ms only the
    state after the last counts. Changes without a commit time are left out.
    """
    rows = row_changes(changes.where((F.col("source.db") == db) & (F.col("source.table") == table) & F.col("source.ts_ms").isNotNull()))
    states = rows.groupBy("id", F.col("last.commit_ms").alias("valid_from")).agg(F.max("last").alias("last"))
    return states.select("id", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"),
                         F.when(F.col("last.op") != "d", F.col("last.after")).alias("image"))


def merge_equal_periods(periods: DataFrame, key: str, shown: Sequence[str]) -> DataFrame:
    """Join neighbouring periods of a key into one where the columns ``shown`` are equal, null being equal to null."""
    order, state = Window.partitionBy(key).orderBy("valid_from"), F.struct(*shown)
    goes_on = (F.lag("valid_to").over(order) == F.col("valid_from")) & F.lag(state).over(order).eqNullSafe(state)
    # The sum of beginnings numbers the merged periods of a key; grouping by it needs no further shuffle.
    numbered = periods.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("nth", F.sum("begins").over(order))
    merged = numbered.groupBy(key, "nth").agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
                                              F.min_by(state, "valid_from").alias("s"))
    return merged.select(key, "valid_from", "valid_to", "s.*")


def ticket_device_history(changes: DataFrame, db: str = "appdb") -> DataFrame:
    """Every state of every ticket with the state that its device had meanwhile, in as few rows as possible.

    Both tables' histories are reduced to changes of the columns shown before they are joined by device and
    overlapping time. A device's history begins with the time before it was known, so a ticket finds a period for every moment.
    """
    parsed = lambda table, fields: row_history(changes, db, table).withColumn("s", F.from_json("image", fields))
    tickets = parsed("tickets", TICKET_FIELDS).where(F.col("image").isNotNull()).select(F.col("id").alias("ticket_id"), "valid_from", "valid_to", "s.*")
    tickets = merge_equal_periods(tickets, "ticket_id", ["title", "state", "priority", "device_id"])
    device = ["serial", "model", "site", "device_status"]
    devices = parsed("devices", DEVICE_FIELDS).select("id", "valid_from", "valid_to", "s.serial", "s.model", "s.site", F.col("s.status").alias("device_status"))
    devices = merge_equal_periods(devices, "id", device)
    unknown = devices.groupBy("id").agg(F.min("valid_from").alias("valid_to")).withColumn("valid_from", F.lit(None).cast("long"))
    periods = devices.unionByName(unknown, allowMissingColumns=True).select(
        F.col("id"), F.col("valid_from").alias("since"), F.col("valid_to").alias("until"), *device)
    meets = F.coalesce(F.col("since") < F.col("valid_to"), F.lit(True)) & F.coalesce(F.col("valid_from") < F.col("until"), F.lit(True))
    # greatest and least pass over nulls, which stand for an open end here.
    joined = tickets.join(periods, (F.col("device_id") == F.col("id")) & meets, "left").select(
        "ticket_id", F.greatest("valid_from", "since").alias("valid_from"), F.least("valid_to", "until").alias("valid_to"),
        "title", "state", "priority", "device_id", *device)
    return merge_equal_periods(joined, "ticket_id", ["title", "state", "priority", "device_id", *device])
