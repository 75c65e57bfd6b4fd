"""A stored table of current ratings, kept up to date from a live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.sinks import write_snapshot
from feedlens.streaming import runner


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and movie: the latest rating, the highest of several at one time.

    A rating without a time is older than any with one.
    """
    best = F.max(F.struct("rated_at", "rating"))
    return ratings.groupBy("userId", "movieId").agg(best.alias("b")).select(
        "userId", "movieId", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at"))


def keep_current(live: DataFrame, start: DataFrame, table: str, checkpoint: str,
                 trigger: str = runner.AVAILABLE_NOW):
    """Store ``start`` in ``table`` unless it is there, then add every batch of ``live``.

    A batch adds only its own latest ratings, under its batch id: nothing stored before is
    rewritten, and a replayed batch replaces itself. ``current_ratings`` reads the table.
    """
    latest_ratings(start).write.mode("ignore").parquet(f"{table}/batch_id=-1")

    def write(batch: DataFrame, batch_id: int):
        write_snapshot(latest_ratings(batch), batch_id, table)

    return runner.run(live.writeStream.foreachBatch(write), checkpoint, trigger)


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current rating of every user and movie in a table kept by ``keep_current``."""
    return latest_ratings(spark.read.parquet(table))
