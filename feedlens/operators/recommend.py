"""Collaborative filtering: a stable split, ALS fits, scoring and recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def split_bucket(user: Column, movie: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of ``md5('seed:user:movie')``.

    A pure function of the pair: repeated pairs fall on the same side and adding
    rows never moves existing ones, unlike a random split redrawn per run.
    """
    text = F.concat_ws(":", F.lit(str(seed)), user.cast("string"), movie.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def label_split(ratings: DataFrame, seed: int = SPLIT_SEED,
                train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``part`` = 'train' or 'test' to each rating."""
    bucket = split_bucket(F.col("userId"), F.col("movieId"), seed)
    return ratings.withColumn("part", F.when(bucket < train_percent, "train").otherwise("test"))


def split(ratings: DataFrame, seed: int = SPLIT_SEED,
          train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    labelled = label_split(ratings, seed, train_percent)
    train = labelled.where(F.col("part") == "train").drop("part")
    test = labelled.where(F.col("part") == "test").drop("part")
    return train, test


def stored_split(ratings: DataFrame, path: str, seed: int = SPLIT_SEED,
                 train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Write the labelled ratings once as a Parquet table partitioned by part, and
    return (train, test) read back from it.

    Fitting, counting and scoring then read compact typed rows instead of
    re-parsing the raw input each time, and a lost executor costs a re-read of
    stored files rather than a recomputation from the raw lines.
    """
    (label_split(ratings, seed, train_percent)
     .select("userId", "movieId", "rating", "part")
     .write.mode("overwrite").partitionBy("part").parquet(path))
    stored = ratings.sparkSession.read.parquet(path)
    return (stored.where(F.col("part") == "train").drop("part"),
            stored.where(F.col("part") == "test").drop("part"))


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings usable for fitting: user, movie and rating all present."""
    return ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                         & F.col("rating").isNotNull())


def als(rank: int = 10, max_iter: int = 5, reg_param: float = 0.01, seed: int = SPLIT_SEED,
        blocks: int = 10) -> ALS:
    """Explicit-feedback ALS; test pairs with an unseen user or movie are dropped."""
    return ALS(userCol="userId", itemCol="movieId", ratingCol="rating", rank=rank,
               maxIter=max_iter, regParam=reg_param, coldStartStrategy="drop",
               implicitPrefs=False, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks)


def default_blocks(spark) -> int:
    """Factor blocks per side: one per core of the cluster, at least two."""
    return max(2, spark.sparkContext.defaultParallelism)


def fit(train: DataFrame, model_path: str | None = None, **params) -> ALSModel:
    """Fit on complete training ratings; save the model when a path is given."""
    params.setdefault("blocks", default_blocks(train.sparkSession))
    model = als(**params).fit(complete_ratings(train).select("userId", "movieId", "rating"))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predictions(model: ALSModel, test: DataFrame) -> DataFrame:
    """Scores for the test rows whose user and movie were both trained."""
    return model.transform(test.select("userId", "movieId", "rating"))


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction"
         ) -> DataFrame:
    """One row: ``n_scored`` and the root-mean-square error."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_scored"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def evaluate(train: DataFrame, test: DataFrame, model: ALSModel) -> DataFrame:
    """One row: ``n_train, n_test, n_scored, rmse``."""
    counts = train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(
        test.agg(F.count(F.lit(1)).alias("n_test")))
    return counts.crossJoin(rmse(predictions(model, test)))


def factors(model: ALSModel) -> DataFrame:
    """``(kind, id, features)`` for every trained user and movie."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def _flatten(recs: DataFrame) -> DataFrame:
    return recs.select("userId", F.posexplode("recommendations").alias("pos", "r")).select(
        "userId", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.movieId").alias("movieId"), F.col("r.rating").alias("score"))


def recommend_for(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` movies for each listed user: ``(userId, rank, movieId, score)``."""
    return _flatten(model.recommendForUserSubset(users.select("userId"), n))


def recommend_users(model: ALSModel, movies: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Top-``n`` users for each listed movie (all trained ones when None):
    ``(movieId, rank, userId, score)``. Movies unknown to the model give no row."""
    found = (model.recommendForAllItems(n) if movies is None
             else model.recommendForItemSubset(movies.select("movieId").distinct(), n))
    return found.select("movieId", F.posexplode("recommendations").alias("pos", "r")).select(
        "movieId", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.userId").alias("userId"), F.col("r.rating").alias("score"))


def recommend_all(model: ALSModel, n: int = 10) -> DataFrame:
    return _flatten(model.recommendForAllUsers(n))


def item_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of predicting a test rating by its movie's mean training rating,
    over the test rows whose user and movie both occur in training."""
    means = train.groupBy("movieId").agg(F.avg("rating").alias("prediction"))
    users = train.select("userId").distinct()
    scored = (test.join(users, "userId", "left_semi")
              .join(means, "movieId"))
    return rmse(scored)


def unseen_lists(model: ALSModel, train: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Two lists of ``k`` training movies that each user has not rated in training.

    Returns ``userId``, ``model`` (highest scores first) and ``popular`` (most users first). A user
    who rated s movies finds k new ones among the first k + s. So users are taken in classes of
    similar activity, and each class asks for as many as its most active user could need.
    """
    rated = train.select("userId", "movieId").distinct()
    seen = rated.join(users.select("userId").distinct(), "userId").groupBy("userId").agg(
        F.collect_list("movieId").alias("seen"))
    most = seen.agg(F.max(F.size("seen"))).first()[0] or 0
    popular = [row["movieId"] for row in rated.groupBy("movieId").count().orderBy(F.col("count").desc(), "movieId")
               .limit(k + most).collect()]
    parts, least, upto = [], 0, 16
    while not parts or least < most:
        some = seen.where((F.size("seen") > least) & (F.size("seen") <= upto))
        found = model.recommendForUserSubset(some.select("userId"), k + upto).join(some, "userId")
        new = lambda movies: F.slice(F.array_except(movies, "seen"), 1, k)
        first = F.from_json(F.lit(str(popular[:k + upto])), "array<int>")
        parts.append(found.select("userId", new(F.col("recommendations.movieId")).alias("model"), new(first).alias("popular")))
        least, upto = upto, 4 * upto
    return reduce(DataFrame.union, parts)


def ranking_quality(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision and recall of the two lists, given each user's relevant movies.

    One row: ``n_users``, then ``precision_`` and ``recall_`` of ``model`` and ``popular``.
    """
    liked = relevant.groupBy("userId").agg(F.collect_set("movieId").alias("liked"))
    both = lists.join(liked, "userId")
    hits = {name: F.size(F.array_intersect(name, "liked")) for name in ("model", "popular")}
    return both.agg(F.count("*").alias("n_users"), *[
        F.avg(n / by).alias(f"{measure}_{name}") for name, n in hits.items()
        for measure, by in (("precision", F.lit(k)), ("recall", F.size("liked")))])
