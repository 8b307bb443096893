"""Site users and visits (``site_users``: user_name, age; ``site_visits``: user_name, site).

Names and sites compare exactly (case, trailing ``/`` and the empty name count as given)
and null keys never match.  A few users may account for a large share of all visits, so
visits are reduced to ``(user_name, site, count)`` before any join on the user name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.graph import connected_components
from tallyspark.operators.relational import without
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_users", ["user_name", "age"])


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_visits", ["user_name", "site"])


def top_sites_by_age_band(users: DataFrame, visits: DataFrame, lo: int = 18, hi: int = 25,
                          k: int = 5) -> DataFrame:
    """Most visited sites among users aged ``lo``..``hi``; visits, not visitors, are counted,
    and a user listed twice counts each visit twice."""
    band = users.where(F.col("age").between(lo, hi)).select("user_name")
    per_user = (
        visits.where(F.col("site").isNotNull() & F.col("user_name").isNotNull())
        .groupBy("user_name", "site")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = per_user.join(band, "user_name", "inner").groupBy("site").agg(F.sum("_n").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("site").asc()).limit(k)


def distinct_visitors_by_site(visits: DataFrame) -> DataFrame:
    return (
        visits.where(F.col("site").isNotNull() & F.col("user_name").isNotNull())
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_name").alias("visitors"))
    )


def approx_distinct_visitors(visits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ visitor estimate per site: a fixed-size sketch per site and task
    instead of shuffling every distinct (site, user) pair."""
    return (
        visits.where(F.col("site").isNotNull() & F.col("user_name").isNotNull())
        .groupBy("site")
        .agg(F.approx_count_distinct("user_name", rsd).cast("bigint").alias("visitors"))
    )


def unknown_visitors(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits whose name is not in the user list (null names included), duplicates kept."""
    return without(visits, users.where(F.col("user_name").isNotNull()), "user_name").select(
        "user_name", "site"
    )


def co_visit_components(visits: DataFrame) -> DataFrame:
    """Communities of users linked through shared sites.

    Every visitor of a site is linked to that site's smallest visitor (a partial ``min``
    per site), which connects exactly the same users as linking all pairs of visitors but
    adds one edge per distinct visit instead of one per pair.  The user graph is then
    contracted to its components; users without any link form their own component.
    """
    named = visits.where(F.col("user_name").isNotNull())
    pairs = named.where(F.col("site").isNotNull()).select("user_name", "site").distinct()
    # Written first, so that Spark can split the visitors of a busy site in the join.
    site_min = materialize(pairs.groupBy("site").agg(F.min("user_name").alias("first_visitor")), "first-visitors")
    edges = (
        pairs.join(site_min, "site", "inner")
        .where(F.col("user_name") != F.col("first_visitor"))
        .select(F.col("user_name").alias("src"), F.col("first_visitor").alias("dst"))
    )
    labels = connected_components(edges)
    users = named.select(F.col("user_name").alias("node")).distinct()
    return users.join(labels, "node", "left").select(
        F.col("node").alias("user_name"),
        F.coalesce(F.col("component"), F.col("node")).alias("component"),
    )


# --------------------------------------------------------------------------- runners


def run_top_sites_by_age_band(spark: SparkSession, root: str, lo: int = 18, hi: int = 25,
                              k: int = 5) -> DataFrame:
    return top_sites_by_age_band(_users(spark, root), _visits(spark, root), lo, hi, k)


def run_distinct_visitors_by_site(spark: SparkSession, root: str) -> DataFrame:
    return distinct_visitors_by_site(_visits(spark, root))


def run_approx_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_visitors(_visits(spark, root))


def run_unknown_visitors(spark: SparkSession, root: str) -> DataFrame:
    return unknown_visitors(_users(spark, root), _visits(spark, root))


def run_co_visit_components(spark: SparkSession, root: str) -> DataFrame:
    return co_visit_components(_visits(spark, root))


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over views ``site_users`` and ``site_visits``.

TOP_SITES_BY_AGE_BAND_SQL = """
SELECT v.site, count(*)::BIGINT AS n
FROM site_users u JOIN site_visits v ON u.user_name = v.user_name
WHERE u.age BETWEEN 18 AND 25 AND v.site IS NOT NULL
GROUP BY v.site ORDER BY n DESC, v.site ASC LIMIT 5"""

DISTINCT_VISITORS_BY_SITE_SQL = """
SELECT site, count(*)::BIGINT AS visits, count(DISTINCT user_name)::BIGINT AS visitors
FROM site_visits WHERE site IS NOT NULL AND user_name IS NOT NULL GROUP BY site"""

UNKNOWN_VISITORS_SQL = """
SELECT user_name, site FROM site_visits v
WHERE user_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM site_users u WHERE u.user_name = v.user_name)"""

# Components by fixed-point label propagation over the bipartite user-site graph; states
# the same result as the distributed contraction, for small tables.
CO_VISIT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_name, site FROM site_visits
  WHERE user_name IS NOT NULL AND site IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.user_name AS u, b.user_name AS v FROM e a JOIN e b ON a.site = b.site),
walk(u, v) AS (
  SELECT u, v FROM pairs
  UNION
  SELECT w.u, p.v FROM walk w JOIN pairs p ON w.v = p.u),
nodes AS (SELECT DISTINCT user_name FROM site_visits WHERE user_name IS NOT NULL)
SELECT n.user_name, coalesce(min(w.v), n.user_name) AS component
FROM nodes n LEFT JOIN walk w ON w.u = n.user_name
GROUP BY n.user_name"""
