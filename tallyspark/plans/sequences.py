"""Viewing sequences that many viewers share: which movies people go on to watch after others.

Frequent sequences grow one movie at a time.  For each sequence and viewer who follows it only the time of
its last movie is kept; the movies that this viewer watched later are the ways to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

PATTERN = "history array<bigint>, next_movie_id bigint, viewers bigint, probability double"


def next_movie_patterns(ratings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """``history, next_movie_id, viewers, probability`` of all sequences of two or more different movies that at least
    ``min_share`` of the viewers followed.

    A viewer (``user_id``) watched a movie at their earliest ``rated_at`` for it, and follows a sequence if each
    movie came strictly later than the one before, with any others between.  ``probability`` is the share of those who
    follow ``history`` that went on to ``next_movie_id``.  A viewer has at most one row for each frequent
    sequence, whatever else they watched.
    """
    spark = ratings.sparkSession
    watched = ratings.where("user_id is not null and movie_id is not null").groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("at"))
    watched = materialize(watched, "watched-movies")
    enough = min_share * watched.select("user_id").distinct().count()

    def frequent(*keys: str):
        # The small difference keeps shares that only rounding puts below the minimum.
        return lambda rows: materialize(rows.groupBy(*keys).agg(F.count("*").alias("viewers")).where(F.col("viewers") >= enough - 1e-6), "frequent-sequences")

    movies = frequent("movie_id")(watched)
    watched = materialize(watched.join(movies.select("movie_id"), "movie_id", "left_semi"), "frequent-movies")
    later = watched.select("user_id", F.col("movie_id").alias("next_movie_id"), F.col("at").alias("next_at"))
    followed = watched.select("user_id", F.array("movie_id").alias("history"), "at")
    known = movies.select(F.array("movie_id").alias("history"), F.col("viewers").alias("before"))
    found, pairs = spark.createDataFrame([], PATTERN), None
    while True:
        longer = followed.join(later, "user_id").where("next_at > at")
        if pairs is not None:  # the last two movies of a frequent sequence are frequent too
            longer = longer.withColumn("last", F.element_at("history", -1)).join(pairs, ["last", "next_movie_id"], "left_semi")
        patterns = frequent("history", "next_movie_id")(longer)
        if patterns.isEmpty():
            return found
        if pairs is None:
            pairs = patterns.select(F.element_at("history", -1).alias("last"), "next_movie_id")
        found = found.unionByName(patterns.join(known, "history").select("history", "next_movie_id", "viewers", (F.col("viewers") / F.col("before")).alias("probability")))
        whole = F.concat("history", F.array("next_movie_id")).alias("history")
        known = patterns.select(whole, F.col("viewers").alias("before"))
        kept = longer.join(patterns.select("history", "next_movie_id"), ["history", "next_movie_id"], "left_semi")
        followed = materialize(kept.select("user_id", whole, F.col("next_at").alias("at")), "followed-sequences")


def run_next_movie_patterns(spark: SparkSession, root: str) -> DataFrame:
    return next_movie_patterns(read_table(spark, root, "viewer_ratings", ["user_id", "movie_id", "rated_at"]))


# DuckDB statement over a view ``viewer_ratings``, for sequences of any length.
NEXT_MOVIE_PATTERNS_SQL = """
WITH RECURSIVE watched AS (SELECT user_id, movie_id, min(rated_at) AS seen FROM viewer_ratings GROUP BY ALL),
least AS (SELECT 0.02 * count(DISTINCT user_id) - 1e-6 AS n FROM watched),
common AS (SELECT * FROM watched WHERE movie_id IN (SELECT movie_id FROM watched GROUP BY ALL HAVING count(*) >= (SELECT n FROM least))),
followed AS (
  SELECT user_id, [movie_id] AS seq, seen, (SELECT n FROM least)::DOUBLE AS viewers FROM common
  UNION ALL
  SELECT user_id, seq, seen, viewers FROM (
    SELECT f.user_id, list_append(f.seq, c.movie_id) AS seq, c.seen, count(*) OVER (PARTITION BY list_append(f.seq, c.movie_id))::DOUBLE AS viewers
    FROM followed f JOIN common c ON c.user_id = f.user_id AND c.seen > f.seen)
  WHERE viewers >= (SELECT n FROM least)),
counts AS (SELECT seq, count(*) AS viewers FROM followed GROUP BY seq)
SELECT a.seq[:-2] AS history, a.seq[-1] AS next_movie_id, a.viewers::BIGINT AS viewers, a.viewers / b.viewers AS probability
FROM counts a JOIN counts b ON b.seq = a.seq[:-2] WHERE len(a.seq) > 1"""
