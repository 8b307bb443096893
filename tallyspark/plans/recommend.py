"""Rating models: item similarity, rating prediction and recommendations.

* :func:`similar_movies`: exact cosine similarity of per-user scores (sparse products, see
  :mod:`tallyspark.operators.similarity`), top ``k`` partners per movie.
* :func:`rating_prediction`: a baseline of global mean plus shrunk user and movie biases,
  optionally corrected by ALS factors on the residuals.  The shrinkage and whether the
  factors help are chosen on a held-out, time-ordered validation split of the training rows,
  so the model never does worse on validation than its simplest candidate.
* :func:`movie_recommendations`: for each member, the movies with the best predicted rating
  among all that the member has not rated.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.relational import number_rows
from tallyspark.operators.similarity import cosine_similarity
from tallyspark.plans.members import parse_members
from tallyspark.plans.movies import parse_movies
from tallyspark.session import ensure_checkpoint_dir, materialize
from tallyspark.sources.tables import read_table

# 2019-01-01T00:00:00Z: ratings before it train the model, later ones are predicted.
TRAIN_CUTOFF = 1546300800
MIN_RATING, MAX_RATING = 0.5, 5.0


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def user_movie_scores(ratings: DataFrame) -> DataFrame:
    """A user's score for a movie: the mean of their non-null ratings of it."""
    return _rated(ratings).groupBy("user_id", "movie_id").agg(F.avg("rating").alias("score"))


def similar_movies(ratings: DataFrame, min_common: int = 10, k: int = 10) -> DataFrame:
    """Per movie, its ``k`` most similar other movies (similarity descending, then id).

    The per-user scores are written once to the shared work folder, as they are read several times.
    """
    scores = materialize(user_movie_scores(ratings), "movie_scores")
    sims = cosine_similarity(scores, user="user_id", item="movie_id", score="score",
                             min_common=min_common)
    ranked = sims.withColumn("similarity", F.round("similarity", 12)).withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("other_item_id"))
        ),
    )
    return ranked.where(F.col("_rn") <= k).select(
        F.col("item_id").alias("movie_id"), F.col("other_item_id").alias("other_movie_id"),
        F.col("common_users").cast("bigint").alias("common_users"), "similarity",
    )


# --------------------------------------------------------------------------- prediction


def time_split(ratings: DataFrame, cutoff: int = TRAIN_CUTOFF, known_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Training rows before ``cutoff``; test rows from it on whose user and movie both occur
    in training.  Without ``known_only`` all later rows are test rows, for callers that join them
    with the bias tables, which hold just the users and movies of the training rows."""
    rated = _rated(ratings)
    train = rated.where(F.col("rated_at") < cutoff)
    test = rated.where(F.col("rated_at") >= cutoff)
    if known_only:
        # Written first, so that Spark can split the rows of a busy user or movie in the join.
        users = materialize(train.select("user_id").distinct(), "known-users")
        movies = materialize(train.select("movie_id").distinct(), "known-movies")
        test = test.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
    return train, test


def fit_biases(train: DataFrame, shrinks, iterations: int = 2):
    """Global mean and, for every shrinkage in ``shrinks``, user and movie biases shrunk
    toward zero by that many pseudo-ratings, fitted by alternating per-user and per-movie
    aggregates.  All candidates are computed side by side in the same aggregations
    (columns ``bu<i>`` and ``bm<i>``), so a grid costs no more jobs than one fit.  Each
    bias table (one row per user or movie) is written to the shared work folder, so results
    that use it do not depend on the training rows any more.  Users and movies are numbered
    from 1 there (``user_no``, ``movie_no``), as the factor model takes small integers only."""
    mu = train.agg(F.avg("rating")).first()[0] or 0.0
    movie_bias = materialize(train.groupBy("movie_id").agg(*[
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + s)).alias(f"bm{i}")
        for i, s in enumerate(shrinks)
    ]), "movie_bias")
    user_bias = None
    for _ in range(iterations):
        user_bias = (
            train.join(movie_bias, "movie_id")
            .groupBy("user_id")
            .agg(*[
                (F.sum(F.col("rating") - mu - F.col(f"bm{i}")) / (F.count(F.lit(1)) + s)).alias(f"bu{i}")
                for i, s in enumerate(shrinks)
            ])
        )
        user_bias = materialize(user_bias, "user_bias")
        movie_bias = (
            train.join(user_bias, "user_id")
            .groupBy("movie_id")
            .agg(*[
                (F.sum(F.col("rating") - mu - F.col(f"bu{i}")) / (F.count(F.lit(1)) + s)).alias(f"bm{i}")
                for i, s in enumerate(shrinks)
            ])
        )
        movie_bias = materialize(movie_bias, "movie_bias")
    user_bias = materialize(number_rows(user_bias, ["user_id"], "user_no"), "user_bias")
    movie_bias = materialize(number_rows(movie_bias, ["movie_id"], "movie_no"), "movie_bias")
    return mu, user_bias, movie_bias


def pick_biases(user_bias: DataFrame, movie_bias: DataFrame, i: int):
    """The ``i``-th candidate of :func:`fit_biases` as ``(user_id, user_no, bu)`` and
    ``(movie_id, movie_no, bm)``."""
    return (user_bias.select("user_id", "user_no", F.col(f"bu{i}").alias("bu")),
            movie_bias.select("movie_id", "movie_no", F.col(f"bm{i}").alias("bm")))


def _with_baseline(rows: DataFrame, mu: float, user_bias, movie_bias) -> DataFrame:
    """The rows whose user and movie both have a bias, with the prediction of the biases."""
    return (
        rows.join(user_bias, "user_id").join(movie_bias, "movie_id")
        .withColumn("baseline", F.lit(mu) + F.col("bu") + F.col("bm")).drop("bu", "bm")
    )


def _clip(c):
    return F.least(F.lit(MAX_RATING), F.greatest(F.lit(MIN_RATING), c))


def _rmse(df: DataFrame, prediction: str) -> float:
    value = df.agg(F.sqrt(F.avg((F.col("rating") - F.col(prediction)) ** 2))).first()[0]
    return math.inf if value is None else value


def _fit_factors(train: DataFrame, mu: float, user_bias, movie_bias, rank: int, reg: float, seed: int):
    """ALS factors of what the biases leave unexplained."""
    residuals = _with_baseline(train, mu, user_bias, movie_bias).withColumn(
        "residual", F.col("rating") - F.col("baseline"))
    als = ALS(userCol="user_no", itemCol="movie_no", ratingCol="residual", rank=rank,
              regParam=reg, maxIter=10, seed=seed, coldStartStrategy="nan",
              checkpointInterval=5)
    return als.fit(residuals)


def _add_factors(rows: DataFrame, factors) -> DataFrame:
    """``rows`` with ``prediction``: their ``baseline`` plus what the factors add, if there are any."""
    if factors is not None:
        rows = factors.transform(rows).withColumn(
            "baseline", F.col("baseline") + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
        ).drop("prediction")
    return rows.withColumn("prediction", _clip(F.col("baseline"))).drop("baseline")


def fit_rating_model(train: DataFrame, shrinks=(2.0, 20.0, 200.0, 2000.0), rank: int = 8,
                     reg: float = 0.1, validation_share: float = 0.15, seed: int = 7):
    """Choose the bias shrinkage and whether ALS factors help on the latest
    ``validation_share`` of the training rows, then refit on all training rows.

    The factors for the validation and those of all training rows are fitted side by side, as one
    fit alone leaves cores idle between its many short stages."""
    ensure_checkpoint_dir(train.sparkSession)
    train = materialize(train.select("user_id", "movie_id", "rating", "rated_at"), "training-ratings")
    v_cut = train.approxQuantile("rated_at", [1.0 - validation_share], 0.001)[0]
    fit_part, valid = time_split(train, int(v_cut), known_only=False)
    mu, bu_all, bm_all = fit_biases(fit_part, shrinks)
    valid = materialize(valid.join(bu_all, "user_id").join(bm_all, "movie_id").select(
        "user_no", "movie_no", "rating",
        *[(F.lit(mu) + F.col(f"bu{i}") + F.col(f"bm{i}")).alias(f"baseline{i}") for i in range(len(shrinks))],
    ), "validation-ratings")
    errors = valid.agg(*[
        F.avg((F.col("rating") - _clip(F.col(f"baseline{i}"))) ** 2).alias(f"e{i}") for i in range(len(shrinks))
    ]).first()
    best = min(range(len(shrinks)), key=lambda i: errors[f"e{i}"] if errors[f"e{i}"] is not None else math.inf)
    best_rmse = math.sqrt(errors[f"e{best}"]) if errors[f"e{best}"] is not None else math.inf

    def factors_help() -> bool:
        factors = _fit_factors(fit_part, mu, *pick_biases(bu_all, bm_all, best), rank, reg, seed)
        rows = valid.select("user_no", "movie_no", "rating", F.col(f"baseline{best}").alias("baseline"))
        return _rmse(_add_factors(rows, factors), "prediction") < best_rmse

    with ThreadPoolExecutor(1) as pool:
        validation = pool.submit(factors_help)
        final_mu, bu, bm = fit_biases(train, (shrinks[best],))
        bu, bm = pick_biases(bu, bm, 0)
        factors = _fit_factors(train, final_mu, bu, bm, rank, reg, seed)
        return final_mu, bu, bm, factors if validation.result() else None


def rating_prediction(ratings: DataFrame, cutoff: int = TRAIN_CUTOFF) -> DataFrame:
    """Predict every later rating of a known user and movie from the earlier ratings."""
    train, test = time_split(ratings, cutoff, known_only=False)
    mu, user_bias, movie_bias, factors = fit_rating_model(train)
    rows = _with_baseline(test.select("user_id", "movie_id", "rated_at", "rating"), mu, user_bias, movie_bias)
    return _add_factors(rows, factors).select("user_id", "movie_id", "rated_at", "rating", "prediction")


# --------------------------------------------------------------------------- recommendations


def movie_recommendations(ratings: DataFrame, members: DataFrame, movies: DataFrame,
                          k: int = 10, shrink: float = 20.0) -> DataFrame:
    """The ``k`` movies with the best predicted rating among all that a member has not rated.

    A prediction is the mean rating plus the shrunk effects of the member and of the movie
    (:func:`fit_biases`), 0 for those without ratings.  All members thus order the movies
    alike, and one who rated r of them finds the best ``k`` others among the first ``k + r``.
    Only those places are looked up: the work grows with the ratings, not with members x movies.
    """
    rated = _rated(ratings)
    mu, user_bias, movie_bias = fit_biases(rated, (shrink,))
    user_bias, movie_bias = pick_biases(user_bias, movie_bias, 0)
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    every = titles.join(movie_bias, "movie_id", "full").where(F.col("movie_id").isNotNull())
    every = every.select("movie_id", "title", F.coalesce("bm", F.lit(0.0)).alias("bm"))
    order = materialize(number_rows(every, [F.col("bm").desc(), "movie_id"], "place"), "movie-order")
    seen = materialize(rated.select("user_id", "movie_id").distinct(), "rated-movies")
    n_seen = seen.groupBy("user_id").agg(F.count("movie_id").alias("r"))
    places = (
        members.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .join(n_seen, "user_id", "left").join(user_bias, "user_id", "left")
        .select("user_id", F.coalesce("bu", F.lit(0.0)).alias("bu"),
                F.explode(F.sequence(F.lit(1), F.coalesce("r", F.lit(0)) + k)).alias("place"))
    )
    best = Window.partitionBy("user_id").orderBy("place")
    return (
        places.join(order, "place").join(seen, ["user_id", "movie_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("user_id", "movie_id", "title",
                _clip(F.lit(mu) + F.col("bu") + F.col("bm")).alias("score"), "rank")
    )


# --------------------------------------------------------------------------- runners


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings", ["user_id", "movie_id", "rating", "rated_at"])


def run_similar_movies(spark: SparkSession, root: str, min_common: int = 10, k: int = 10) -> DataFrame:
    return similar_movies(_ratings(spark, root), min_common, k)


def run_rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the later ratings of ``viewer_ratings``, learnt from its earlier ones."""
    return rating_prediction(read_table(spark, root, "viewer_ratings", ["user_id", "movie_id", "rating", "rated_at"]))


def run_movie_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    members = parse_members(read_table(spark, root, "member_lines", ["line"]))
    movies = parse_movies(read_table(spark, root, "movie_lines", ["line"]))
    return movie_recommendations(_ratings(spark, root), members, movies, k)


# --------------------------------------------------------------------------- result SQL
# Brute force over a view ``ratings``: pairs of movies through every common user.  It
# states the exact result for small tables; the job itself never lists pairs per user.

SIMILAR_MOVIES_SQL = """
WITH s AS (
  SELECT user_id, movie_id, avg(rating) AS score FROM ratings
  WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
p AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*)::BIGINT AS common_users,
         round(sum(a.score * b.score) / (sqrt(sum(a.score * a.score)) * sqrt(sum(b.score * b.score))), 12)
           AS similarity
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 10),
r AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS rn
  FROM p)
SELECT movie_id, other_movie_id, common_users, similarity FROM r WHERE rn <= 10"""
