"""Running, windowed and joined counts over streams of decoded records.

Sinks write through ``foreachBatch`` to ``folder/batch_id=N`` with overwrite,
so a micro-batch that is replayed after a failure replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.relational import broadcast_if_small
from feedlens.sources.sinks import write_snapshot
from feedlens.streaming import runner


def running_counts(stream: DataFrame, key: str, out_name: str = "n") -> DataFrame:
    """Count per key over the whole history; counts never expire."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias(out_name))


def snapshot_each_batch(agg: DataFrame, out: str, checkpoint: str,
                        trigger: str = runner.AVAILABLE_NOW, skip_empty: bool = False,
                        post=None):
    """Run an aggregate in complete mode and store the full table after every batch.

    ``post`` may reshape each snapshot (a filter or extra columns) before it is
    written. With ``skip_empty`` a batch whose snapshot is empty stores nothing.
    """
    def write(batch: DataFrame, batch_id: int):
        write_snapshot(post(batch) if post else batch, batch_id, out, skip_empty=skip_empty)

    return runner.run(agg.writeStream.outputMode("complete").foreachBatch(write),
                      checkpoint, trigger)


def updates_each_batch(agg: DataFrame, out: str, checkpoint: str,
                       trigger: str = runner.AVAILABLE_NOW):
    """Run an aggregate in update mode, storing each batch's changed rows.

    The stored output holds, per key, its latest value in the latest batch that changed it
    (``feedlens.sources.sinks.latest_per_key`` reads that back).
    """
    def write(batch: DataFrame, batch_id: int):
        write_snapshot(batch, batch_id, out)

    return runner.run(agg.writeStream.outputMode("update").foreachBatch(write),
                      checkpoint, trigger)


def append_rows(rows: DataFrame, out: str, checkpoint: str,
                trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet"):
    """Append a stream's rows to a file table (exactly once via the sink's log)."""
    return runner.run(rows.writeStream.outputMode("append").format(fmt).option("path", out),
                      checkpoint, trigger)


def window_parts_each_batch(stream: DataFrame, time_col: str, keys: list[str], out: str, checkpoint: str,
                            interval: str = "1 second", slide: str | None = None,
                            sums: dict[str, str] | None = None, trigger: str = runner.AVAILABLE_NOW):
    """Count a stream's rows per key in tumbling (or, with ``slide``, sliding) windows.

    Each batch stores the counts of its own rows, and sums of the columns in ``sums``
    (new name to column), under its batch id. ``window_totals`` adds them up. Late rows
    count however late they come, no state is kept, and a replayed batch replaces its part.
    """
    window = F.window(time_col, interval, slide) if slide else F.window(time_col, interval)
    totals = [F.sum(column).alias(name) for name, column in (sums or {}).items()]

    def write(batch: DataFrame, batch_id: int):
        parts = batch.groupBy(window.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"), *totals)
        write_snapshot(parts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                    *keys, "n", *(sums or {})), batch_id, out)

    return runner.run(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def window_totals(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The windows stored so far by ``window_parts_each_batch``, all batches added up."""
    parts = spark.read.parquet(out).drop("batch_id")
    by = ["window_start", "window_end", *keys]
    return parts.groupBy(*by).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in by])


def tag_and_union(feeds: dict[int, DataFrame], tag: str = "feed") -> DataFrame:
    """One stream from several, each row tagged with its feed number."""
    tagged = [df.withColumn(tag, F.lit(n)) for n, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def two_feed_counts(rows: DataFrame, key: str, tag: str = "feed") -> DataFrame:
    """Running counts per key of feeds 1 and 2, told apart by ``tag``.

    Joining two running aggregates is not possible on streams; counting both
    sides in a single aggregate gives the same numbers with one state store.
    """
    return rows.groupBy(key).agg(F.count_if(F.col(tag) == 1).alias("n1"),
                                 F.count_if(F.col(tag) == 2).alias("n2"))


def left_joined_totals(counts: DataFrame, key: str) -> DataFrame:
    """Keys seen on feed 1, feed 2's count (null when none) and the null-skipping total."""
    return (counts.where(F.col("n1") > 0)
            .select(key, "n1", F.nullif(F.col("n2"), F.lit(0)).alias("n2"))
            .withColumn("total", F.col("n1") + F.coalesce(F.col("n2"), F.lit(0))))


def distinct_id_counts(stream: DataFrame, key: str, id_col: str,
                       within: tuple[str, str] | None = None) -> DataFrame:
    """Count per key where records sharing a non-null id count once.

    By default every seen ``(key, id)`` pair stays in the checkpointed state
    store for good, which is exact over the whole history (use the RocksDB state
    store provider for large id sets). When redeliveries are known to arrive
    within a bounded delay, ``within=(time_col, delay)`` keeps each id only until
    the watermark on ``time_col`` passes it, bounding the state. Records without
    an id always count.
    """
    ided = stream.where(F.col(id_col).isNotNull())
    if within:
        time_col, delay = within
        with_id = (ided.withWatermark(time_col, delay)
                   .dropDuplicatesWithinWatermark([key, id_col]).select(key))
    else:
        with_id = ided.select(key, id_col).dropDuplicates([key, id_col]).select(key)
    without_id = stream.where(F.col(id_col).isNull()).select(key)
    return running_counts(with_id.unionByName(without_id), key)


def enrich(stream: DataFrame, lookup: DataFrame, key: str,
           max_broadcast_rows: int = 1_000_000,
           max_broadcast_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Inner join of a stream with a static lookup table on ``key``.

    A lookup within ``max_broadcast_rows`` rows and ``max_broadcast_bytes``
    (checked by a bounded read) is broadcast, so a hot key in the stream never
    lands in one task; a larger lookup is joined by shuffling both sides.
    """
    return stream.join(broadcast_if_small(lookup, max_broadcast_rows, max_broadcast_bytes), key)
