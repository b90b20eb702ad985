"""Kafka topics as streams of raw message rows.

Spark's Kafka source delivers ``key, value, topic, partition, offset,
timestamp, timestampType`` - the same columns as a landed topic table - so
every job here runs unchanged on a live topic.  Offsets are kept in the
query's checkpoint, not in a consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Consumer reset policies and the starting position they mean for a new query.
_RESET_TO_STARTING = {"earliest": "earliest", "latest": "latest"}


def kafka_options(bootstrap_servers: str, topic: str, reset: str = "earliest",
                  group_id_prefix: str | None = None, session_timeout_ms: int | None = None,
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True,
                  extra: dict | None = None) -> dict[str, str]:
    """Reader options for one topic, values only, from a consumer-style configuration.

    A query fails when offsets it still needs have expired, unless ``fail_on_data_loss`` is off.
    """
    if reset not in _RESET_TO_STARTING:
        raise ValueError(f"reset must be one of {sorted(_RESET_TO_STARTING)}")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": _RESET_TO_STARTING[reset],
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if session_timeout_ms is not None:
        opts["kafka.session.timeout.ms"] = str(session_timeout_ms)
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def read_topic_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """A topic as a stream of raw message rows; see :func:`kafka_options` for the arguments."""
    return spark.readStream.format("kafka").options(**kafka_options(**kwargs)).load()


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Everything currently in a topic as a batch DataFrame."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load())
