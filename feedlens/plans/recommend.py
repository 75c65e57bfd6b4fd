"""Recommender jobs: fit, evaluate, inspect, recommend and refit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.operators import recommend as rec
from feedlens.plans.ratings import complete_file_ratings, stream_ratings
from feedlens.session import new_run_dir
from feedlens.sources.tables import stream_table
from feedlens.streaming.live_lists import current_lists, keep_lists
from feedlens.streaming.refit import append_ratings, refit_from_table


def _split(spark, folder, run_dir=None):
    run_dir = run_dir or new_run_dir(spark, "ratings_split")
    return rec.stored_split(complete_file_ratings(spark, folder), f"{run_dir}/split")


def als_train_evaluate(spark: SparkSession, folder: str, run_dir: str | None = None
                       ) -> DataFrame:
    """Fit ALS on the training split (null ratings dropped), save the model and
    report ``n_train, n_test, n_scored, rmse`` on the held-out split."""
    run_dir = run_dir or new_run_dir(spark, "als_train_evaluate")
    train, test = _split(spark, folder, run_dir)
    model_path = f"{run_dir}/model"
    model = rec.fit(train, model_path)
    return rec.evaluate(train, test, model)


def als_model_selection(spark: SparkSession, folder: str, ranks: tuple[int, ...] = (5, 10, 20),
                        regs: tuple[float, ...] = (0.01, 0.1)) -> DataFrame:
    """Validation error of every rank and regularisation, and the test error of the best.

    Candidates learn from 60 % of the ratings and are compared on 20 %. The best is fitted
    again on both, saved, and only then measured on the rest.
    """
    run_dir = new_run_dir(spark, "als_model_selection")
    bucket = rec.split_bucket(F.col("userId"), F.col("movieId"))
    part = F.when(bucket < 60, "fit").when(bucket < 80, "validate").otherwise("test")
    (complete_file_ratings(spark, folder).select("userId", "movieId", "rating", part.alias("part"))
     .write.partitionBy("part").parquet(f"{run_dir}/ratings"))
    stored = spark.read.parquet(f"{run_dir}/ratings")
    fitting, validation, test = (stored.where(F.col("part") == p).drop("part") for p in ("fit", "validate", "test"))
    tried = []
    for rank in sorted(ranks):
        for reg in sorted(regs):
            scored = rec.predictions(rec.fit(fitting, rank=rank, reg_param=reg), validation)
            tried.append((rank, reg, *rec.rmse(scored).first()))
    best = min(tried, key=lambda t: (t[3] is None, t[3] or 0.0, t[0], t[1]))
    model = rec.fit(stored.where("part <> 'test'"), f"{run_dir}/model", rank=best[0], reg_param=best[1])
    error = rec.rmse(rec.predictions(model, test)).first()["rmse"]
    return spark.createDataFrame([(*t, t is best, error if t is best else None) for t in tried],
                                 "rank int, reg double, n_scored long, rmse double, chosen boolean, test_rmse double")


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    return rec.factors(rec.fit(train))


def als_predictions(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    return rec.predictions(rec.fit(train), test)


def rmse_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the per-movie mean rating, on the rows ALS would score."""
    train, test = _split(spark, folder)
    return rec.item_mean_baseline(train, test)


def als_recommend_subset(spark: SparkSession, folder: str, n_users: int = 3, n: int = 10
                         ) -> DataFrame:
    """Top-``n`` movies for the ``n_users`` smallest training user ids."""
    train, _ = _split(spark, folder)
    users = train.select("userId").distinct().orderBy("userId").limit(n_users)
    return rec.recommend_for(rec.fit(train), users, n)


def als_recommend_all(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    train, _ = _split(spark, folder)
    return rec.recommend_all(rec.fit(train), n)


def als_recommend_users_for_movies(spark: SparkSession, folder: str, movies: DataFrame | None = None,
                                   n: int = 10) -> DataFrame:
    """The ``n`` users expected to like each movie most, to choose whom to tell about it.

    ``movies`` has a ``movieId`` column; None serves every movie in training.
    """
    train, _ = _split(spark, folder)
    return rec.recommend_users(rec.fit(train), movies, n)


def als_ranking_quality(spark: SparkSession, folder: str, n: int = 10, liked: float = 4.0) -> DataFrame:
    """Whether top-``n`` lists find what users go on to like, and beat a plain list of popular movies.

    A movie is liked by a user who rates it ``liked`` or more in the test ratings.
    """
    train, test = _split(spark, folder)
    relevant = (test.where(F.col("rating") >= liked).select("userId", "movieId").distinct()
                .join(train.select("movieId").distinct(), "movieId", "left_semi")
                .join(train.select("userId").distinct(), "userId", "left_semi"))
    return rec.ranking_quality(rec.unseen_lists(rec.fit(train), train, relevant, n), relevant, n)


def als_live_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top-``n`` movies for everyone who rates live, new users included, without a new fit."""
    run_dir = new_run_dir(spark, "als_live_recommendations")
    train, _ = _split(spark, folder, run_dir)
    factors = rec.fit(train, f"{run_dir}/model").itemFactors
    live = decode.decode_rating_lines(stream_table(spark, folder, "rating_lines"))[0]
    keep_lists(live, train, factors, f"{run_dir}/live", f"{run_dir}/checkpoint", k=n)
    return current_lists(spark, f"{run_dir}/live")


def als_refit_append(spark: SparkSession, folder: str, run_dir: str | None = None
                     ) -> DataFrame:
    """Store the file ratings, append the live-feed ratings, refit and evaluate."""
    run_dir = run_dir or new_run_dir(spark, "als_refit_append")
    table = f"{run_dir}/ratings"
    append_ratings(complete_file_ratings(spark, folder), table, 0)
    append_ratings(stream_ratings(spark, folder), table, 1)
    return refit_from_table(spark, table, f"{run_dir}/model")
