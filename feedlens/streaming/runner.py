"""Starting streaming queries with a checkpoint and a trigger.

``trigger`` is either an interval such as ``"1 second"`` (a live job that runs
until stopped) or ``"available_now"`` (process everything the source holds,
in as many micro-batches as its rate limits ask for, then stop). Either way the
query resumes from its checkpoint folder after a stop or a crash, so no input
is counted twice and none is lost.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start the queries inside this block with ``n`` state partitions per
    stateful operator (default: one per core of the cluster).

    A query fixes its state partition count when it first starts and keeps it in
    its checkpoint; later restarts reuse it whatever the session says. The
    session's shuffle setting is restored on leaving the block.
    """
    n = n or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str = AVAILABLE_NOW,
          name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: str = AVAILABLE_NOW,
        name: str | None = None) -> StreamingQuery:
    """Start a query; with ``available_now`` wait until it has drained its source."""
    query = start(writer, checkpoint, trigger, name)
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query
