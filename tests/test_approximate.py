"""Sketch-based jobs checked against exact brute-force answers within their promises."""

import math

import duckdb
from tallyspark.plans import movies, text, visits, weather
from tests.conftest import table_dir

SF = table_dir("sf0.01")


def _duck(name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{SF}/{name}.parquet')")
    return con


def test_approx_vocabulary_within_five_percent(spark):
    approx = text.run_approx_vocabulary_size(spark, SF).first().n
    exact = text.run_vocabulary_size(spark, SF).first().n
    assert abs(approx - exact) <= 0.05 * exact


def test_heavy_hitters_cover_every_word_above_share(spark):
    share = 0.001
    got = {r.word: r.n for r in text.run_approx_frequent_words(spark, SF, share).collect()}
    lines = spark.read.parquet(f"{SF}/text_lines.parquet")
    exact = text.tokens(lines, lower=True, keep_empty=False).groupBy("word").count().collect()
    total = sum(r["count"] for r in exact)
    for r in exact:
        if r["count"] > share * total:
            assert abs(got[r.word] - r["count"]) <= 0.1 * share * total
        elif r["count"] < 0.9 * share * total:
            assert r.word not in got


def test_approx_distinct_visitors_close_to_exact(spark):
    approx = {r.site: r.visitors for r in visits.run_approx_distinct_visitors(spark, SF).collect()}
    exact = {r.site: (r.visitors, r.visits) for r in visits.run_distinct_visitors_by_site(spark, SF).collect()}
    assert set(approx) == set(exact)
    good = 0
    for site, (n, n_visits) in exact.items():
        ok = abs(approx[site] - n) <= (2 if n_visits < 40 else 0.05 * n)
        good += ok
    assert good >= 0.95 * len(exact)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(0.01 * n, 0)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_temperature_quantiles_within_rank_tolerance(spark):
    got = weather.run_approx_temperature_quantiles(spark, SF).collect()
    con = _duck("weather_records")
    temps = {}
    sql = "WITH " + weather._PARSED + " SELECT year, temp_tenths / 10.0 FROM v"
    for year, t in con.execute(sql).fetchall():
        temps.setdefault(year, []).append(t)
    assert {r.year for r in got} == set(temps)
    for r in got:
        assert r.n == len(temps[r.year])
        assert _rank_ok(temps[r.year], r.p50, 0.5)
        assert _rank_ok(temps[r.year], r.p90, 0.9)


def test_median_rating_within_rank_tolerance(spark):
    got = movies.run_approx_median_rating_per_movie(spark, SF).collect()
    con = _duck("ratings")
    ratings = {}
    for movie, rating in con.execute("SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL").fetchall():
        ratings.setdefault(movie, []).append(rating)
    assert {r.movie_id for r in got} == set(ratings)
    for r in got:
        values = sorted(ratings[r.movie_id])
        n = len(values)
        target = math.ceil(n / 2)
        tol = max(0.01 * n, 1)
        assert any(abs(i + 1 - target) <= tol for i, v in enumerate(values) if v == r.median)
