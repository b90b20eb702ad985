"""What rule changes did to the records, with as many rules in force as there are records."""

import time

import pytest
from pyspark.sql import functions as F

from rivulet.operators.rule_impact import rule_change_impact


# The second case has more records than changes, so they are dealt over four parts.
@pytest.mark.parametrize("n, times, per_part", [(20_000, 1, 100_000), (1_000, 4, 500)])
def test_many_rules_in_force(spark, n, times, per_part):
    # Made-up rules: each blocks one user. All are added, every user sends records, all are deleted, every user sends more.
    k = F.col("id")
    users = spark.range(n)
    rule = lambda kind, at: users.select(
        k.cast("int").alias("id"), F.lit(kind).alias("type"), F.lit("gate").alias("source"), F.lit("user").alias("parameter"),
        F.lit(1).alias("operator"), k.cast("string").alias("value"), (k + at).alias("commit_ms"), F.lit("log").alias("file"),
        (k + at).alias("pos"), F.lit(0).alias("row_idx"))
    sent = lambda at: users.crossJoin(spark.range(times).toDF("again")).select(
        F.col("again").cast("int").alias("partition"), (k + at).alias("offset"), F.timestamp_millis(k + at).alias("timestamp"),
        F.format_string('{"source":"gate","user":%d}', k).cast("binary").alias("value"))
    began = time.monotonic()
    impact = rule_change_impact(sent(n).union(sent(3 * n)), rule(0, 0).union(rule(2, 2 * n)), per_part)
    got = impact.groupBy("type", "records", "newly_stopped", "newly_passed").count().collect()
    assert sorted(map(tuple, got)) == [(0, n * times, times, 0, n), (2, n * times, 0, times, n)]
    # Judging every record by every rule in force takes many minutes.
    assert time.monotonic() - began < 60
