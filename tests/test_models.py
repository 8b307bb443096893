"""Similarity, prediction and recommendation jobs on small invented ratings."""

import math
import random
import threading

from pyspark.sql import functions as F

from tallyspark.operators.similarity import cosine_pairs, cosine_similarity, routed_scores
from tallyspark.plans import members, movies, recommend
from tests.conftest import table_dir


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")


def _brute_force(rows, min_common):
    scores = {}
    for u, m, r, _ in rows:
        if r is not None:
            scores.setdefault((u, m), []).append(r)
    by_user = {}
    for (u, m), rs in scores.items():
        by_user.setdefault(u, {})[m] = sum(rs) / len(rs)
    sums = {}
    for items in by_user.values():
        for a, sa in items.items():
            for b, sb in items.items():
                if a != b:
                    d = sums.setdefault((a, b), [0.0, 0.0, 0.0, 0])
                    d[0] += sa * sb
                    d[1] += sa * sa
                    d[2] += sb * sb
                    d[3] += 1
    return {k: (v[3], v[0] / (math.sqrt(v[1]) * math.sqrt(v[2])))
            for k, v in sums.items() if v[3] >= min_common}


def test_blocked_similarity_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(40), rng.randrange(25), rng.choice([0.5, 1.0, 3.5, 5.0, None]), 0)
            for _ in range(600)]
    rows += [(0, m, 4.0, 0) for m in range(25)]  # one user who rated everything
    scores = recommend.user_movie_scores(_ratings(spark, rows))
    got = cosine_similarity(scores, item="movie_id", min_common=2, block_size=7).collect()
    expected = _brute_force(rows, 2)
    assert len(got) == len(expected)
    for r in got:
        common, sim = expected[(r.item_id, r.other_item_id)]
        assert r.common_users == common and math.isclose(r.similarity, sim, rel_tol=1e-9)


def test_similar_movies_ranks_and_limits(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(30), rng.randrange(12), float(rng.randint(1, 5)), 0) for _ in range(400)]
    got = recommend.similar_movies(_ratings(spark, rows), min_common=3, k=4).collect()
    expected = _brute_force(rows, 3)
    per_movie = {}
    for (a, b), (common, sim) in expected.items():
        per_movie.setdefault(a, []).append((-round(sim, 12), b, common))
    want = {(a, b) for a, lst in per_movie.items() for _, b, _ in sorted(lst)[:4]}
    assert {(r.movie_id, r.other_movie_id) for r in got} == want


def test_rating_prediction_rows_and_range(spark):
    root = table_dir("sf0.001")
    got = recommend.run_rating_prediction(spark, root)
    ratings = spark.read.parquet(f"{root}/viewer_ratings.parquet")
    _, test = recommend.time_split(ratings)
    assert got.count() == test.count()
    bounds = got.agg(F.min("prediction"), F.max("prediction")).first()
    assert 0.5 <= bounds[0] <= bounds[1] <= 5.0
    assert got.where(F.col("rated_at") < recommend.TRAIN_CUTOFF).count() == 0


def test_recommendations_skip_rated_movies(spark):
    root = table_dir("sf0.001")
    recs = recommend.run_movie_recommendations(spark, root, k=5)
    ratings = spark.read.parquet(f"{root}/ratings.parquet").where(F.col("rating").isNotNull())
    assert recs.join(ratings, ["user_id", "movie_id"], "inner").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_user.where((F.col("n") > 5) | (F.col("r") > 5)).count() == 0
    member_ids = members.parse_members(spark.read.parquet(f"{root}/member_lines.parquet")).select(
        "user_id").where(F.col("user_id").isNotNull()).distinct()
    assert recs.join(member_ids, "user_id", "left_anti").count() == 0
    assert member_ids.join(recs, "user_id", "left_anti").count() == 0


def test_recommended_movies_are_rated_highly_later(spark):
    # made-up ratings: movies differ in quality, members in mood; every other rating is held out
    rng = random.Random(3)
    rows = [(u, m, min(5.0, max(0.5, 1.5 + m % 5 * 0.6 + u % 3 * 0.3 + rng.gauss(0, 0.3))), 0)
            for u in range(40) for m in range(30)]
    rng.shuffle(rows)
    known, later = rows[::2], {(u, m): r for u, m, r, _ in rows[1::2]}
    member_rows = spark.createDataFrame([(u,) for u in range(40)], "user_id bigint")
    titles = spark.createDataFrame([(m, f"T{m}") for m in range(30)], "movie_id bigint, title string")
    recs = recommend.movie_recommendations(_ratings(spark, known), member_rows, titles, k=3).collect()
    assert len(recs) == 120
    found = [later[r.user_id, r.movie_id] for r in recs]  # fails if a known rating is recommended
    assert sum(found) / len(found) > sum(later.values()) / len(later) + 0.8


def test_every_unrated_movie_can_be_recommended(spark):
    # made-up ratings; member 9 has none, movie 13 has none, member 1 rated the best movie
    ratings = _ratings(spark, [(1, 10, 5.0, 0), (1, 10, 4.0, 0), (2, 10, 4.0, 0), (2, 12, 3.0, 0), (3, 11, 1.0, 0)])
    member_rows = spark.createDataFrame([(1,), (9,), (9,), (None,)], "user_id bigint")
    titles = spark.createDataFrame([(m, f"T{m}") for m in (10, 11, 12, 13)], "movie_id bigint, title string")
    recs = recommend.movie_recommendations(ratings, member_rows, titles, k=10).orderBy("user_id", "rank").collect()
    assert sorted(r.movie_id for r in recs if r.user_id == 1) == [11, 12, 13]
    assert sorted(r.movie_id for r in recs if r.user_id == 9) == [10, 11, 12, 13]
    assert [r.movie_id for r in recs if r.user_id == 9][0] == 10


def test_rating_prediction_takes_large_ids(spark):
    # made-up ratings with ids beyond 32 bits
    rng, big = random.Random(4), 1 << 40
    rows = [(big + u, big + m, float(1 + (u + m) % 5), recommend.TRAIN_CUTOFF + rng.randint(-900, 100))
            for u in range(20) for m in range(20)]
    got = recommend.rating_prediction(_ratings(spark, rows))
    assert got.count() == sum(r[3] >= recommend.TRAIN_CUTOFF for r in rows)
    assert got.where("prediction IS NULL OR user_id < 1000").count() == 0


def test_factor_models_are_fitted_side_by_side(spark, monkeypatch):
    # made-up ratings; user 98 and movie 99 have later ratings only
    rng, cut = random.Random(6), recommend.TRAIN_CUTOFF
    rows = [(u, m, float(1 + (u + m) % 5), cut + rng.randint(-900, 100)) for u in range(20) for m in range(20)]
    both, fit = threading.Barrier(2), recommend._fit_factors

    def fit_when_both_are_here(*args):
        both.wait(timeout=60)
        return fit(*args)

    monkeypatch.setattr(recommend, "_fit_factors", fit_when_both_are_here)
    got = recommend.rating_prediction(_ratings(spark, [*rows, (98, 1, 3.0, cut), (1, 99, 3.0, cut)])).collect()
    assert sorted(r[:2] for r in got) == sorted(r[:2] for r in rows if r[3] >= cut)


def test_similarity_copies_scores_only_to_blocks_that_share_a_user(spark):
    """Each pair of movies has users of its own, so more movies don't copy a score more often."""
    rows = [(pair * 10 + u, 2 * pair + m, float(1 + (u + m) % 5)) for pair in range(60) for u in range(3) for m in (0, 1)]
    scores = spark.createDataFrame(rows, "user_id long, item_id long, score double")
    groups = []
    for upto in (30, 60):
        part = scores.where(F.col("item_id") < 2 * upto)
        pairs = cosine_pairs(part, min_common=3, block_size=6)
        assert {(r.item_a, r.item_b, r.common) for r in pairs.collect()} == {(2 * p, 2 * p + 1, 3) for p in range(upto)}
        groups.append(routed_scores(part, "user_id", "item_id", "score", 6).count())
    assert groups[0] <= 2 * 30 * 6 and groups[1] <= 2 * 60 * 6
