"""Starting, finishing and restarting streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now in as many micro-batches as the source
    limits allow, then stop.  Progress is in the writer's checkpoint, so the
    next run continues where this one ended."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_continuous(writer: DataStreamWriter, interval: str = "500 milliseconds") -> StreamingQuery:
    """Run a micro-batch every ``interval`` until stopped."""
    return writer.trigger(processingTime=interval).start()


def run_with_restarts(run: Callable[[], StreamingQuery], restarts: int = 4,
                      delay_s: float = 10.0) -> StreamingQuery:
    """Run a streaming job, restarting it from its checkpoint after a failure,
    up to ``restarts`` times ``delay_s`` seconds apart, then give up."""
    for _ in range(restarts):
        try:
            return run()
        except StreamingQueryException:
            time.sleep(delay_s)
    return run()
