"""Recommendation lists that follow live ratings between two fits of the model.

The movies' factors stay as they were fitted. Given those, a user's own vector is the solution
of a small least-squares problem, whose terms are plain sums over the user's ratings. Sums of
old and new ratings just add up, so a new rating needs neither the old ones nor a new fit, and
a user the model never met is served like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.sinks import latest_per_key
from feedlens.streaming import runner

#: Movies scored at once; their factors go to every task.
MOVIES = 100_000
#: Scores that a task holds at once, of some users for all movies of a block.
SCORES = 1_000_000


def rating_sums(ratings: DataFrame, factors: DataFrame, rank: int) -> DataFrame:
    """Per user, the ratings of known movies (``n``) and the terms of the least-squares problem.

    ``sums`` holds the upper triangle of the sum of v times v transposed, row by row, then the
    sum of rating times v, over the factors v of the movies rated.
    """
    known = ratings.join(factors.select(F.col("id").alias("movieId"), "features"), "movieId")
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    terms = [v[i] * v[j] for i in range(rank) for j in range(i, rank)] + [F.col("rating") * x for x in v]
    return known.groupBy("userId").agg(F.count("*").alias("n"), F.array(*map(F.sum, terms)).alias("sums"))


def _added_up(parts: DataFrame, rank: int) -> DataFrame:
    terms = [F.sum(F.col("sums")[i]) for i in range(rank * (rank + 1) // 2 + rank)]
    return parts.groupBy("userId").agg(F.sum("n").alias("n"), F.array(*terms).alias("sums"))


def user_vectors(n: np.ndarray, sums: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """The vectors u that minimise the sum of (rating - u v)^2, plus reg * n * |u|^2, one per row."""
    rows, columns = np.triu_indices(rank)
    left = np.zeros((len(n), rank, rank))
    left[:, rows, columns] = left[:, columns, rows] = sums[:, :len(rows)]
    left += reg * n[:, None, None] * np.eye(rank)
    return np.linalg.solve(left, sums[:, len(rows):, None])[:, :, 0]


def _top(movies: np.ndarray, factors: np.ndarray, reg: float, k: int) -> Callable:
    """A function giving the best ``k`` of some movies for each user's sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users = max(1, SCORES // len(movies))
        for whole in batches:
            for at in range(0, whole.num_rows, users):
                batch = whole.slice(at, users)
                n = batch.column("n").to_numpy()
                sums = batch.column("sums").flatten().to_numpy().reshape(len(n), -1)
                scores = user_vectors(n, sums, factors.shape[1], reg) @ factors.T
                # only scores as high as the last one wanted are put in order, equal ones by movie
                each = min(k, len(movies))
                user, movie = np.nonzero(scores >= np.partition(scores, -each, axis=1)[:, -each, None])
                movie = movie[np.lexsort((-scores[user, movie], user))]
                best = movie[np.searchsorted(user, np.arange(len(n)))[:, None] + np.arange(each)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column("userId").to_numpy(), each), pa.int32()),
                     pa.array(movies[best].ravel(), pa.int32()),
                     pa.array(np.take_along_axis(scores, best, axis=1).ravel(), pa.float32()),
                     pa.array(np.repeat(n, each), pa.int64())], ["userId", "movieId", "score", "n_ratings"])

    return run


def top_movies(users: DataFrame, factors: DataFrame, reg: float = 0.01, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest scores for each user, from ``n`` and ``sums``.

    Movies are scored in blocks of limited size, then the best of all blocks are taken.
    """
    blocks = math.ceil(factors.count() / MOVIES)
    parts = []
    for block in range(blocks):
        rows = factors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        movies, matrix = np.array([r["id"] for r in rows]), np.array([r["features"] for r in rows], np.float64)
        parts.append(users.mapInArrow(_top(movies, matrix, reg, k), "userId int, movieId int, score float, n_ratings long"))
    order = Window.partitionBy("userId").orderBy(F.col("score").desc(), "movieId")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("userId", "rank", "movieId", "score", "n_ratings"))


def keep_lists(live: DataFrame, train: DataFrame, factors: DataFrame, out: str, checkpoint: str, reg: float = 0.01,
               k: int = 10, trigger: str = runner.AVAILABLE_NOW):
    """Renew the lists of everyone who rates, with every batch of ``live`` ratings.

    ``train`` holds the ratings the model was fitted on and ``factors`` its movies. Below
    ``out``, each batch stores the sums of its own ratings and the new lists of its users, under
    its batch id, so a batch that is tried again replaces itself. After a stop the run goes on
    from ``checkpoint``. Start anew, with another ``out``, once the model was fitted again.
    """
    rank = len(factors.first()["features"])
    rating_sums(train, factors, rank).write.mode("ignore").parquet(f"{out}/sums/batch_id=-1")

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        rating_sums(batch, factors, rank).write.mode("overwrite").parquet(f"{out}/sums/batch_id={batch_id}")
        sums = spark.read.parquet(f"{out}/sums")
        served = _added_up(sums.join(sums.where(F.col("batch_id") == batch_id).select("userId"), "userId", "left_semi"), rank)
        top_movies(served, factors, reg, k).write.mode("overwrite").parquet(f"{out}/lists/batch_id={batch_id}")

    return runner.run(live.writeStream.foreachBatch(write), checkpoint, trigger)


def current_lists(spark: SparkSession, out: str) -> DataFrame:
    """The newest list of every user served so far."""
    return latest_per_key(spark, f"{out}/lists", ["userId", "rank"]).select("userId", "rank", "movieId", "score", "n_ratings")
