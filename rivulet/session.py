"""Session settings and the shared work folder.

Streaming checkpoints, landed tables and lineage cuts live under one shared
folder.  On a cluster that folder is ``spark.checkpoint.dir`` (a path on a
distributed file system every executor can reach); it is read from the session
and never replaced.  Only a local-mode session without that setting gets a fresh
temporary folder, which keeps unit tests self-contained.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC timestamps; adaptive execution that
# coalesces small shuffle partitions (also inside cached plans, such as the
# cached rule history) and splits skewed join partitions; RocksDB state; no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (word totals, per-key counts) in RocksDB: off the JVM
    # heap, spilled to local disk and checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files of intermediate tables are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "rivulet",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is also handed to the SparkContext, so that ``checkpoint()``
    writes there.  A local session without the setting gets its own temporary
    folder, which is then recorded in the session.  A cluster session without
    it is an error: a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, S3, ...) "
            "that every executor can reach")
    local = tempfile.mkdtemp(prefix="rivulet-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut.

    Used for small intermediate tables that a job reads more than once (the
    rule history, per-key counts, a narrow parsed projection).  Unlike a cache,
    the result belongs to this DataFrame alone - a later job over new input
    never reads it - and it survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
