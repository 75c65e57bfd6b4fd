"""The recommender on planted low-rank ratings built by the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import recommend as rec


@pytest.fixture(scope="module")
def planted(spark):
    rows = [(u, i, float(1 + (u % 5) * (i % 5) / 4)) for u in range(100) for i in range(60)]
    ratings = spark.createDataFrame(rows, "userId int, movieId int, rating float")
    train, test = rec.split(ratings)
    # one user and one movie seen only in the test rows
    extra = spark.createDataFrame([(500, 1, 3.0), (1, 500, 3.0)],
                                  "userId int, movieId int, rating float")
    test = test.unionByName(extra)
    model = rec.fit(train, max_iter=10, rank=10, reg_param=0.01)
    return train, test, model


def test_split_is_stable_and_near_80_percent(spark):
    rows = [(u, i, 1.0) for u in range(200) for i in range(50)]
    base = rec.label_split(spark.createDataFrame(rows, "userId int, movieId int, rating float"))
    more = rec.label_split(spark.createDataFrame(rows + [(999, 1, 2.0)] * 5,
                                                 "userId int, movieId int, rating float"))
    joined = base.join(more.distinct(), ["userId", "movieId", "rating"])
    assert joined.where(base.part != more.part).count() == 0
    share = base.where(F.col("part") == "train").count() / base.count()
    assert 0.77 < share < 0.83
    dup = more.where(F.col("userId") == 999).select("part").distinct().count()
    assert dup == 1


def test_cold_rows_are_dropped_and_scores_are_dot_products(planted):
    train, test, model = planted
    preds = rec.predictions(model, test)
    assert preds.where((F.col("userId") == 500) | (F.col("movieId") == 500)).count() == 0
    assert preds.count() == test.count() - 2
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in preds.limit(50).collect():
        assert r.prediction == pytest.approx(float(users[r.userId] @ items[r.movieId]),
                                             rel=1e-4, abs=1e-4)


def test_model_beats_the_item_mean(planted):
    train, test, model = planted
    als_err = rec.rmse(rec.predictions(model, test)).first().rmse
    base_err = rec.item_mean_baseline(train, test).first().rmse
    assert als_err < base_err


def test_top_n_equals_brute_force(spark, planted):
    train, _, model = planted
    users = spark.createDataFrame([(0,), (7,), (13,), (12345,)], "userId int")
    recs = rec.recommend_for(model, users, 10).collect()
    assert {r.userId for r in recs} == {0, 7, 13}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    ufac = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    for u in (0, 7, 13):
        mine = sorted((r for r in recs if r.userId == u), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        scores = sorted(((float(ufac[u] @ v), i) for i, v in items.items()), reverse=True)
        assert [r.score for r in mine] == pytest.approx([s for s, _ in scores[:10]], rel=1e-4)
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))


def test_lists_hold_only_unseen_movies_and_are_measured_by_hits(spark, planted):
    _, _, model = planted
    rng = np.random.default_rng(2)
    seen = {u: set(rng.choice(60, size, replace=False).tolist()) for u, size in enumerate([1, 5, 20, 58, 60, 40])}
    rows = [(u, m, 1.0) for u, movies in seen.items() for m in movies]
    schema = "userId int, movieId int, rating float"
    train = spark.createDataFrame(rows + rows[:30], schema)
    lists = {r.userId: r for r in rec.unseen_lists(model, train, train.where("userId <> 2"), 10).collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    counts = {m: sum(m in s for s in seen.values()) for m in range(60)}
    assert set(lists) == {0, 1, 3, 4, 5}
    for u, r in lists.items():
        new = set(range(60)) - seen[u]
        assert r.popular == sorted(new, key=lambda m: (-counts[m], m))[:10]
        assert len(set(r.model)) == len(r.model) == min(10, len(new)) and set(r.model) <= new
        best = sorted((float(users[u] @ items[m]) for m in new), reverse=True)[:10]
        assert [float(users[u] @ items[m]) for m in r.model] == pytest.approx(best, rel=1e-4)
    liked = [(0, lists[0].model[0]), (0, lists[0].popular[0]), (0, 777), (1, 888), (1, 888)]
    got = rec.ranking_quality(rec.unseen_lists(model, train, train, 10),
                              spark.createDataFrame(liked, "userId int, movieId int"), 10).first()
    hits = {name: len(set(lists[0][name]) & {m for _, m in liked[:3]}) for name in ("model", "popular")}
    for name, n in hits.items():
        assert got[f"precision_{name}"] == pytest.approx(n / 10 / 2)
        assert got[f"recall_{name}"] == pytest.approx(n / len({m for _, m in liked[:3]}) / 2)
    none = rec.ranking_quality(rec.unseen_lists(model, train.limit(0), train.limit(0)), train.limit(0)).first()
    assert tuple(none) == (0, None, None, None, None)
