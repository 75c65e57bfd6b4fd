"""The recommender jobs over stored tables, and refits that survive retries and restarts."""

import os
import time

import pytest
from pyspark.sql.types import StructType

from feedlens.operators import recommend as rec
from feedlens.plans import ratings, recommend
from feedlens.sources.tables import stream_folder
from feedlens.streaming import refit

RATING = StructType().add("userId", "integer").add("movieId", "integer").add("rating", "float")


def some(spark, users, add=0.0):
    rows = [(u, m, float(1 + (u * m + add) % 4)) for u in users for m in range(12)]
    return spark.createDataFrame(rows, RATING)


def test_refits_count_each_batch_once_over_retry_and_restart(spark, scratch):
    def run():
        refit.continual_refit(stream_folder(spark, f"{scratch}/in", RATING, 1), some(spark, range(20)), f"{scratch}/run",
                              "available_now")
        return refit.published(spark, f"{scratch}/run").first()

    some(spark, range(20, 25)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    first = run()
    assert (first.batch_id, first.n_ratings, first.n_train + first.n_test) == (0, 300, 300)
    spark.createDataFrame([], RATING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    time.sleep(1)  # files are read in the order of their times
    some(spark, range(25, 30)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    second = run()
    assert second.n_ratings == 360
    # a batch whose end was never recorded is run again
    for name in (f"{second.batch_id}", f".{second.batch_id}.crc"):
        os.remove(f"{scratch}/run/checkpoint/commits/{name}")
    again = run()
    assert (again.batch_id, again.n_ratings, again.n_train) == (second.batch_id, 360, second.n_train)
    model = refit.published_model(spark, f"{scratch}/run")
    assert again.model_path.startswith(f"{scratch}/run/models/") and model.userFactors.count() == 30


def test_appended_ratings_are_split_like_all_together(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    row = recommend.als_refit_append(spark, folder).first()
    train, test = rec.split(ratings.all_ratings(spark, folder))
    assert (row.n_ratings, row.n_train, row.n_test) == (train.count() + test.count(), train.count(), test.count())
    assert 0 < row.n_scored <= row.n_test and row.rmse > 0


def test_lists_for_some_users_and_for_movies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    train = ratings.ratings_split(spark, folder).where("part = 'train'")
    movies, users = ({r[0] for r in train.select(c).distinct().collect()} for c in ("movieId", "userId"))
    got = recommend.als_recommend_subset(spark, folder, 3, 5).collect()
    assert {r.userId for r in got} == set(sorted(users)[:3]) and len(got) == 15 and {r.movieId for r in got} <= movies
    for one in (recommend.als_recommend_users_for_movies(spark, folder, None, 4),
                recommend.als_recommend_users_for_movies(spark, folder, train.select("movieId").where("movieId < 20"), 4)):
        rows = sorted(one.collect(), key=lambda r: (r.movieId, r["rank"]))
        assert {r.movieId for r in rows} in (movies, {m for m in movies if m < 20})
        assert [r["rank"] for r in rows] == [1, 2, 3, 4] * (len(rows) // 4) and {r.userId for r in rows} <= users
        assert all(a.movieId != b.movieId or a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_the_chosen_model_has_the_least_validation_error(spark, data_dir):
    rows = recommend.als_model_selection(spark, os.path.join(data_dir, "sf0.001"), (2, 4), (0.1, 1.0)).collect()
    assert [(r["rank"], r.reg) for r in rows] == [(2, 0.1), (2, 1.0), (4, 0.1), (4, 1.0)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].rmse == pytest.approx(min(r.rmse for r in rows)) and chosen[0].test_rmse > 0
    assert all(r.test_rmse is None for r in rows if not r.chosen)
