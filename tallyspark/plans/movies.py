"""Movies and ratings (``movie_lines``: raw CSV ``movie_id,title,genres``; ``ratings``).

Two movie readers give different answers and both are kept:

* :func:`parse_movies` is quote-aware CSV: titles keep commas, doubled quotes and line breaks;
* :func:`parse_movies_naive` splits every line at every comma, so a quoted title holding a
  comma spills into ``genres``.

Genre patterns match the *whole* genres string: ``.*Adventure*.`` accepts ``Action|Adventure``
but not ``Adventure|Comedy``.

Ratings can be heavily skewed toward a few movies, so every job that joins ratings to
movies first reduces ratings per movie with a partial aggregate; a hot movie then costs one
row per task instead of its whole share of the table in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark.functions.parsing import integer_or_null, matches_whole, starts_with_any
from tallyspark.functions.tokens import first_field
from tallyspark.operators.relational import rank_within
from tallyspark.plans.members import parse_members
from tallyspark.session import fresh_path
from tallyspark.sinks.files import write_csv, write_delimited
from tallyspark.sources.records import csv_split, read_csv, read_delimited, split_fields
from tallyspark.sources.tables import read_table

# Default whole-string genre pattern, and the marker of a movie without genres.
ADVENTURE = ".*Adventure*."
NO_GENRES = "(no genres listed)"


def _movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_lines", ["line"])


def _ratings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "ratings", list(columns) or None)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Quote-aware CSV records: ``movie_id bigint, title, genres``; an empty unquoted field
    stays an empty string, a missing field is null."""
    fields = csv_split(F.col("line"))
    return lines.select(
        integer_or_null(F.get(fields, 0), "bigint").alias("movie_id"),
        F.get(fields, 1).alias("title"),
        F.get(fields, 2).alias("genres"),
    )


def parse_movies_naive(lines: DataFrame) -> DataFrame:
    """Each physical line split at every comma; quotes are ordinary characters."""
    physical = lines.select(F.explode(F.split(F.col("line"), r"\r\n|\r|\n", -1)).alias("line"))
    parts = split_fields(F.col("line"), ",")
    return physical.select(
        integer_or_null(F.get(parts, 0), "bigint").alias("movie_id"),
        F.get(parts, 1).alias("title"),
        F.get(parts, 2).alias("genres"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` for every listed genre; no-genre markers and empty
    pieces give no genre."""
    return (
        movies.where(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
        .select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
        .where((F.col("genre") != "") & (F.col("genre") != NO_GENRES))
        .distinct()
    )


def first_genre_counts(movies: DataFrame, prefixes=("a", "A")) -> DataFrame:
    """Titles starting with one of the prefixes, counted by their first listed genre."""
    return (
        movies.where(starts_with_any(F.col("title"), prefixes) & F.col("genres").isNotNull())
        .select(first_field(F.col("genres"), "|").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("genre")
    )


def top_rated_titles(movies: DataFrame, ratings: DataFrame, regex: str = ADVENTURE,
                     rating: float = 5, k: int = 20) -> DataFrame:
    """The ``k`` lowest ``(movie_id, genres)`` among genre-matching movies with a rating of
    ``rating``, joined back to the matching movie rows for their titles.

    Ratings are reduced to the distinct ids that carry the rating before meeting the
    movies, and the ``k`` winners (a bounded side) are broadcast for the join back.
    """
    matching = movies.where(matches_whole(F.col("genres"), regex))
    rated_ids = ratings.where(F.col("rating") == rating).select("movie_id").distinct()
    top = (
        matching.join(rated_ids, "movie_id", "left_semi")
        .select("movie_id", "genres")
        .distinct()
        .orderBy("movie_id", "genres")
        .limit(k)
    )
    back = matching.select("movie_id", "title").join(F.broadcast(top), "movie_id", "inner")
    return back.select("movie_id", "genres", F.lit(int(rating)).alias("rating"), "title")


def audience_count(movies: DataFrame, ratings: DataFrame, members: DataFrame,
                   regex: str = ADVENTURE, gender: str = "M", occupation: str = "programmer",
                   k: int = 20) -> DataFrame:
    """Distinct members of a role who rated any movie among the first ``k`` five-star rating
    rows of genre-matching movies (ordered by movie id, duplicates kept).

    The join of matching movie rows and five-star ratings is never materialised: per movie
    id it has ``matching rows x five-star rows`` rows, so both sides are counted per id
    (partial aggregates), the ``k`` smallest ids are kept (at most ``k`` can be reached),
    and a running total over those ``k`` rows finds the ids inside the first ``k`` rows.
    """
    matching = (
        movies.where(matches_whole(F.col("genres"), regex) & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    fives = (
        ratings.where(F.col("rating") == 5)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_fives"))
    )
    first_ids = (
        matching.join(fives, "movie_id", "inner")
        .select("movie_id", (F.col("_rows") * F.col("_fives")).alias("_pairs"))
        .orderBy("movie_id")
        .limit(k)
    )
    before = F.sum("_pairs").over(
        Window.orderBy("movie_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    selected = first_ids.withColumn("_before", F.coalesce(before, F.lit(0))).where(
        F.col("_before") < k
    ).select("movie_id")
    audience = (
        ratings.join(F.broadcast(selected), "movie_id", "left_semi").select("user_id").distinct()
    )
    role = members.where(
        (F.col("gender") == gender) & (F.col("occupation") == occupation)
        & F.col("user_id").isNotNull()
    ).select("user_id")
    return audience.join(role, "user_id", "left_semi").agg(F.count(F.lit(1)).alias("n"))


def genre_counts_all(movies: DataFrame) -> DataFrame:
    """Distinct movies per genre, every listed genre counted."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def per_movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: count, sum and five-star count of non-null ratings (partial aggregate)."""
    return _rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("_sum"),
        F.count(F.when(F.col("rating") == 5, 1)).alias("n_five"),
    )


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: rating count, mean, five-star count, and the smallest title."""
    titles = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.min("title").alias("title")
    )
    return per_movie_rating_totals(ratings).join(titles, "movie_id", "left").select(
        "movie_id",
        "title",
        "n_ratings",
        (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"),
        "n_five",
    )


def genre_mean_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and rating count per genre; a rating counts for every genre of its movie.

    Ratings are first reduced to per-movie sums and counts, so the genre join handles one
    row per movie.  Ratings are multiples of one half, so these sums are exact.
    """
    per_movie = per_movie_rating_totals(ratings)
    return (
        movie_genres(movies)
        .join(per_movie, "movie_id", "inner")
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("_sum").alias("_sum"))
        .select("genre", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))
    )


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Rating activity per UTC calendar year of ``rated_at`` (seconds since 1970)."""
    year = F.year(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")))
    return ratings.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("users"),
    )


def approx_median_rating(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median rating per movie from mergeable quantile summaries; rank error is
    at most ``n / accuracy``, and no movie's ratings are ever sorted in one task."""
    return _rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median"),
    )


def top_movies_per_occupation(ratings: DataFrame, members: DataFrame, k: int = 3) -> DataFrame:
    """Per occupation, the movies rated most often by its members (ties kept, rank <= k).

    Ratings are reduced to ``(user_id, movie_id, count)`` before the member join, so a
    member who rates far more than others contributes one row per movie and task.
    """
    roles = members.where(
        F.col("user_id").isNotNull() & F.col("occupation").isNotNull()
    ).select("user_id", "occupation").distinct()
    per_user = _rated(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_user.join(roles, "user_id", "inner")
        .groupBy("occupation", "movie_id")
        .agg(F.sum("_n").alias("n"))
    )
    return rank_within(counts, "occupation", [F.col("n").desc()], k)


# --------------------------------------------------------------------------- runners


def run_parse_movie_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_movies(_movie_lines(spark, root))


def run_parse_movie_records_naive(spark: SparkSession, root: str) -> DataFrame:
    return parse_movies_naive(_movie_lines(spark, root))


def run_first_genre_counts(spark: SparkSession, root: str, prefixes=("a", "A")) -> DataFrame:
    return first_genre_counts(parse_movies(_movie_lines(spark, root)), prefixes)


TOP_RATED_SCHEMA = StructType([
    StructField("movie_id", LongType()),
    StructField("genres", StringType()),
    StructField("rating", LongType()),
    StructField("title", StringType()),
])


def run_top_rated_titles_naive(spark: SparkSession, root: str, regex: str = ADVENTURE,
                               out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Naive-reader job written as tab-separated text sorted by movie id; rows read back."""
    out = out or fresh_path(spark, "top_rated_titles")
    rows = top_rated_titles(parse_movies_naive(_movie_lines(spark, root)),
                            _ratings(spark, root, "movie_id", "rating"), regex)
    write_delimited(rows.orderBy("movie_id", "genres", "title"), out, "\t", mode)
    # Every written row has a title and genres (possibly empty), so empty reads back as "".
    back = read_delimited(spark, out, TOP_RATED_SCHEMA, "\t", empty_as_null=False)
    return back.select("movie_id", "genres", F.col("rating").cast("int").alias("rating"), "title")


def run_top_rated_titles_csv(spark: SparkSession, root: str, regex: str = ADVENTURE,
                             out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Quote-aware job written as CSV headed ``MovieId,Genres,Rating,Title``; rows read back."""
    out = out or fresh_path(spark, "top_rated_titles_csv")
    rows = top_rated_titles(parse_movies(_movie_lines(spark, root)),
                            _ratings(spark, root, "movie_id", "rating"), regex)
    named = rows.orderBy("movie_id", "genres", "title").select(
        F.col("movie_id").alias("MovieId"), F.col("genres").alias("Genres"),
        F.col("rating").alias("Rating"), F.col("title").alias("Title"),
    )
    write_csv(named, out, header=True, mode=mode)
    schema = StructType([
        StructField("MovieId", LongType()), StructField("Genres", StringType()),
        StructField("Rating", LongType()), StructField("Title", StringType()),
    ])
    back = read_csv(spark, out, schema, header=True, multiline=True)
    return back.select(
        F.col("MovieId").alias("movie_id"), F.col("Genres").alias("genres"),
        F.col("Rating").cast("int").alias("rating"), F.col("Title").alias("title"),
    )


def run_audience_count(spark: SparkSession, root: str, regex: str = ADVENTURE,
                       gender: str = "M", occupation: str = "programmer", k: int = 20) -> DataFrame:
    members = parse_members(read_table(spark, root, "member_lines", ["line"]))
    return audience_count(parse_movies_naive(_movie_lines(spark, root)),
                          _ratings(spark, root, "user_id", "movie_id", "rating"), members,
                          regex, gender, occupation, k)


def run_genre_counts_all(spark: SparkSession, root: str) -> DataFrame:
    return genre_counts_all(parse_movies(_movie_lines(spark, root)))


def run_movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return movie_rating_summary(_ratings(spark, root, "movie_id", "rating"),
                                parse_movies(_movie_lines(spark, root)))


def run_genre_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return genre_mean_rating(_ratings(spark, root, "movie_id", "rating"),
                             parse_movies(_movie_lines(spark, root)))


def run_ratings_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_year(_ratings(spark, root, "user_id", "rating", "rated_at"))


def run_approx_median_rating_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_rating(_ratings(spark, root, "movie_id", "rating"))


def run_top_movies_per_occupation(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    members = parse_members(read_table(spark, root, "member_lines", ["line"]))
    return top_movies_per_occupation(_ratings(spark, root, "user_id", "movie_id", "rating"),
                                     members, k)


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over views ``movie_lines``, ``ratings`` and ``member_lines``.  The
# quote-aware CSV split is stated with a field regex: a quoted field (doubled quotes inside)
# or a run of non-commas.

_CSV_MOVIES = r"""
cf AS (
  SELECT regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM movie_lines),
mv AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
         CASE WHEN f[2] LIKE '"%' THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END AS title,
         CASE WHEN f[3] LIKE '"%' THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END AS genres
  FROM cf)"""

_NAIVE_MOVIES = r"""
nl AS (SELECT unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM movie_lines),
nv AS (
  SELECT CASE WHEN regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[1] AS BIGINT) END AS movie_id,
         string_split(line, ',')[2] AS title, string_split(line, ',')[3] AS genres
  FROM nl)"""

_GENRES = r""",
mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM mv
        WHERE movie_id IS NOT NULL AND genres IS NOT NULL)
  WHERE g <> '' AND g <> '(no genres listed)')"""

PARSE_MOVIE_RECORDS_SQL = "WITH " + _CSV_MOVIES + "\nSELECT movie_id, title, genres FROM mv"

PARSE_MOVIE_RECORDS_NAIVE_SQL = "WITH " + _NAIVE_MOVIES + "\nSELECT movie_id, title, genres FROM nv"

FIRST_GENRE_COUNTS_SQL = "WITH " + _CSV_MOVIES + r"""
SELECT split_part(genres, '|', 1) AS genre, count(*)::BIGINT AS n FROM mv
WHERE (starts_with(title, 'a') OR starts_with(title, 'A')) AND genres IS NOT NULL
GROUP BY 1"""

_TOP_RATED = r""",
matching AS (SELECT * FROM {src} WHERE regexp_full_match(genres, '.*Adventure*.')),
top AS (
  SELECT DISTINCT m.movie_id, m.genres FROM matching m
  WHERE m.movie_id IN (SELECT movie_id FROM ratings WHERE rating = 5)
  ORDER BY movie_id, genres LIMIT 20)
SELECT t.movie_id, t.genres, 5 AS rating, m.title
FROM top t JOIN matching m ON t.movie_id = m.movie_id"""

TOP_RATED_TITLES_NAIVE_SQL = "WITH " + _NAIVE_MOVIES + _TOP_RATED.format(src="nv")

TOP_RATED_TITLES_CSV_SQL = "WITH " + _CSV_MOVIES + _TOP_RATED.format(src="mv")

AUDIENCE_COUNT_SQL = "WITH " + _NAIVE_MOVIES + r""",
members AS (
  SELECT CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         p[3] AS gender, p[4] AS occupation
  FROM (SELECT string_split(line, '|') AS p FROM member_lines WHERE line <> '')),
firstk AS (
  SELECT n.movie_id FROM nv n JOIN ratings r ON n.movie_id = r.movie_id
  WHERE regexp_full_match(n.genres, '.*Adventure*.') AND r.rating = 5
  ORDER BY n.movie_id LIMIT 20),
audience AS (
  SELECT DISTINCT user_id FROM ratings WHERE movie_id IN (SELECT movie_id FROM firstk))
SELECT count(*)::BIGINT AS n FROM audience
WHERE user_id IN (SELECT user_id FROM members
                  WHERE gender = 'M' AND occupation = 'programmer' AND user_id IS NOT NULL)"""

GENRE_COUNTS_ALL_SQL = "WITH " + _CSV_MOVIES + _GENRES + """
SELECT genre, count(*)::BIGINT AS movies FROM mg GROUP BY genre"""

MOVIE_RATING_SUMMARY_SQL = "WITH " + _CSV_MOVIES + r"""
SELECT r.movie_id, t.title, count(*)::BIGINT AS n_ratings, avg(r.rating) AS mean_rating,
       count(*) FILTER (WHERE r.rating = 5)::BIGINT AS n_five
FROM ratings r
LEFT JOIN (SELECT movie_id, min(title) AS title FROM mv WHERE movie_id IS NOT NULL GROUP BY movie_id) t
  ON r.movie_id = t.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, t.title"""

GENRE_MEAN_RATING_SQL = "WITH " + _CSV_MOVIES + _GENRES + r"""
SELECT mg.genre, count(*)::BIGINT AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
WHERE r.rating IS NOT NULL
GROUP BY mg.genre"""

RATINGS_BY_YEAR_SQL = r"""
SELECT year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INTEGER AS year,
       count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, avg(rating) AS mean_rating,
       count(DISTINCT user_id)::BIGINT AS users
FROM ratings GROUP BY 1"""

TOP_MOVIES_PER_OCCUPATION_SQL = r"""
WITH members AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         p[4] AS occupation
  FROM (SELECT string_split(line, '|') AS p FROM member_lines WHERE line <> '')),
counts AS (
  SELECT m.occupation, r.movie_id, count(*)::BIGINT AS n
  FROM ratings r JOIN members m ON r.user_id = m.user_id
  WHERE r.rating IS NOT NULL AND m.user_id IS NOT NULL AND m.occupation IS NOT NULL
  GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY occupation ORDER BY n DESC)::INTEGER AS rank FROM counts)
SELECT occupation, movie_id, n, rank FROM ranked WHERE rank <= 3"""
