"""A table with one row per key that a stream keeps current.

Rows lie in buckets by a hash of their key. A micro-batch rewrites only the buckets whose keys it touches and
then publishes a version: a small list that says for every bucket which batch wrote it last. Readers follow the
newest list, so they see a batch whole or not at all, and a batch that is tried again starts from the version
before it. Values are combined with functions such as ``max`` or ``sum`` for which the order of rows does not
matter, so neither does the order of arrival. Deleted keys stay as rows, which keeps late rows from reviving them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.streaming.sinks import batch_path, file_system, landed_batches, write_batch

BUCKETS = 16
# Versions that stay readable after a newer one, for readers that began with them.
KEPT_VERSIONS = 3


class KeyedTable:
    """The table under ``root``: ``keys``, and ``values`` by column with the function that combines them.

    ``schema`` gives the types of all columns. ``bucket_by`` names the key columns that decide the bucket (all by
    default), for look-ups by a part of the key. Choose ``buckets`` so that one task can rewrite a bucket: thousands
    for a large table. The number is fixed with the first batch. No two writers may merge into one table at a time.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], values: dict[str, Callable[[Column], Column]],
                 schema: str, buckets: int = BUCKETS, bucket_by: Sequence[str] = ()):
        self.spark, self.root, self.keys, self.values, self.buckets = spark, root.rstrip("/"), [*keys], values, buckets
        self.bucket_by = [*(bucket_by or keys)]
        fields = {f.name: f for f in T.StructType.fromDDL(schema)}
        self.schema = T.StructType([fields[name] for name in (*keys, *values)])
        before = T.StructType([fields[name] for name in values])
        self._stored = T.StructType([*self.schema, T.StructField("before", before), T.StructField("touched", T.BooleanType())])
        self._made: set[str] = set()
        self._replaced: list[list[str]] = []
        self._last: int | None = None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _version(self, upto: int | None) -> dict[int, int]:
        """For every bucket the batch that wrote it last, as published up to a batch."""
        published = [b for b in landed_batches(self.spark, f"{self.root}/versions") if upto is None or b <= upto]
        if not published:
            return {}
        rows = self.spark.read.parquet(batch_path(f"{self.root}/versions", max(published))).collect()
        self.buckets = rows[0].buckets
        return {r.bucket: r.written for r in rows}

    def _data(self, batch_id: int, bucket: int) -> str:
        return f"{batch_path(f'{self.root}/data', batch_id)}/bucket={bucket}"

    def _read(self, version: dict[int, int]) -> DataFrame:
        paths = [self._data(written, bucket) for bucket, written in version.items()]
        return self.spark.read.schema(self._stored).parquet(*paths) if paths else self.spark.createDataFrame([], self._stored)

    def read(self, upto: int | None = None) -> DataFrame:
        """All rows of the newest version, or of the newest one up to a batch."""
        return self._read(self._version(upto)).select(*self.schema.names)

    def matching(self, rows: DataFrame, upto: int | None = None) -> DataFrame:
        """The table's rows whose bucketing columns are equal to some row of ``rows``; other buckets are not read."""
        version, wanted = self._version(upto), rows.select(*self.bucket_by).distinct()
        hit = {r[0] for r in wanted.select(self._bucket()).distinct().collect()} if version else set()
        found = self._read({bucket: written for bucket, written in version.items() if bucket in hit})
        return found.select(*self.schema.names).join(wanted, self.bucket_by, "left_semi")

    def changes(self, batch_id: int) -> DataFrame:
        """The keys that a batch touched, with their values after it and, in ``before``, those before it (null if new)."""
        return self._read({bucket: written for bucket, written in self._version(batch_id).items() if written == batch_id}).where("touched").drop("touched")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine a batch's rows into the table and publish the result. A batch without rows changes nothing."""
        names, version = self.schema.names, self._version(batch_id - 1)
        own = (rows.select(*names).groupBy(*self.keys).agg(*[combine(F.col(c)).alias(c) for c, combine in self.values.items()])
               .withColumn("bucket", self._bucket()).persist())
        try:
            hit = {r.bucket for r in own.select("bucket").distinct().collect()}
            if not hit:
                return
            old = self._read({bucket: written for bucket, written in version.items() if bucket in hit}).select(*names, self._bucket().alias("bucket"))
            both = old.withColumn("new", F.lit(False)).unionByName(own.withColumn("new", F.lit(True)))
            combined = both.repartition(min(len(hit), self.buckets), "bucket").groupBy("bucket", *self.keys).agg(
                *[combine(F.col(c)).alias(c) for c, combine in self.values.items()],
                F.max(F.when(~F.col("new"), F.struct(*self.values))).alias("before"), F.max("new").alias("touched"))
            # What a row was before matters only where this batch touched it.
            kept = combined.select("bucket", *names, F.when(F.col("touched"), F.col("before")).alias("before"), "touched")
            kept.write.mode("overwrite").partitionBy("bucket").parquet(batch_path(f"{self.root}/data", batch_id))
        finally:
            own.unpersist()
        published = self.spark.createDataFrame([(*item, self.buckets) for item in (version | dict.fromkeys(hit, batch_id)).items()],
                                               "bucket int, written long, buckets int")
        write_batch(published.coalesce(1), f"{self.root}/versions", batch_id)
        self._made |= {self._data(batch_id, bucket) for bucket in hit} | {batch_path(f"{self.root}/versions", batch_id)}
        self._forget([self._data(version[bucket], bucket) for bucket in hit if bucket in version]
                     + [batch_path(f"{self.root}/versions", self._last)] * (self._last is not None))
        self._last = batch_id

    def _forget(self, replaced: list[str]) -> None:
        """Remove what this object wrote and has replaced, once a few newer versions are published."""
        self._replaced.append([path for path in replaced if path in self._made])
        while len(self._replaced) > KEPT_VERSIONS:
            for path in self._replaced.pop(0):
                fs, jpath = file_system(self.spark, path)
                fs.delete(jpath, True)
                self._made.discard(path)
