"""Keeping the recommender current from a live rating feed.

Every non-empty micro-batch of decoded ratings is appended to the stored ratings table under
its batch id, already split into training and test ratings. A replayed batch overwrites its own
folder, so nothing is appended twice, and a refit rewrites none of the ratings held. The model is
fitted from scratch on the whole table, saved under the batch id, and only then published by a
one-row pointer of that batch. Empty batches do nothing.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import recommend as rec
from feedlens.streaming import runner


def append_ratings(ratings: DataFrame, table: str, batch_id: int) -> None:
    """Add a batch of ratings to the stored table, each in the part the split gives it."""
    (rec.label_split(ratings).select("userId", "movieId", "rating", "part")
     .write.mode("overwrite").partitionBy("part").parquet(f"{table}/batch_id={batch_id}"))


def refit_from_table(spark: SparkSession, table: str, model_path: str) -> DataFrame:
    """Fit on all stored training ratings, save the model and report
    ``n_ratings, n_train, n_test, n_scored, rmse``."""
    stored = spark.read.schema("userId int, movieId int, rating float, batch_id long, part string").parquet(table)
    train, test = (stored.where(F.col("part") == part) for part in ("train", "test"))
    metrics = rec.evaluate(train, test, rec.fit(train, model_path))
    return metrics.select((F.col("n_train") + F.col("n_test")).alias("n_ratings"), "*")


def publish(run_dir: str, batch_id: int, model_path: str, metrics: DataFrame) -> None:
    """Point readers at a fully saved model (and record its error).

    Every batch has a pointer of its own, so a reader never meets a moment without one.
    """
    (metrics.select(F.lit(model_path).alias("model_path"), "*")
     .write.mode("overwrite").parquet(f"{run_dir}/published/batch_id={batch_id}"))


def published(spark: SparkSession, run_dir: str) -> DataFrame:
    """The pointer to the newest model: one row with its batch, its path and its error."""
    return spark.read.parquet(f"{run_dir}/published").orderBy(F.col("batch_id").desc()).limit(1)


def published_model(spark: SparkSession, run_dir: str) -> ALSModel:
    """The newest model that was fully saved."""
    return ALSModel.load(published(spark, run_dir).first()["model_path"])


def continual_refit(ratings: DataFrame, start: DataFrame | None, run_dir: str,
                    interval: str = "2 seconds", window: str | None = None,
                    slide: str | None = None, checkpoint: str | None = None):
    """Refit after every non-empty batch of ``ratings`` (typed rows with userId,
    movieId, rating).

    ``start`` (the stored ratings to begin with) is written once as the table's
    first folder. ``slide``, when given, is the trigger interval; ``window`` is
    accepted for callers of the windowed form, but each record is appended
    exactly once whatever the window, instead of once per overlapping window.
    """
    spark = ratings.sparkSession
    table = f"{run_dir}/ratings"
    if start is not None:
        append_ratings(start, table, -1)

    def each_batch(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return
        append_ratings(batch, table, batch_id)
        model_path = f"{run_dir}/models/batch_id={batch_id}"
        publish(run_dir, batch_id, model_path, refit_from_table(spark, table, model_path))

    trigger = interval if slide is None else slide
    writer = ratings.writeStream.foreachBatch(each_batch)
    return runner.run(writer, checkpoint or f"{run_dir}/checkpoint", trigger)
