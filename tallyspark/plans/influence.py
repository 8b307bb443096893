"""Scores of sites by who visits them: visitors of high-scoring sites count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.tables import read_table


def influential_sites(visits: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = 200) -> DataFrame:
    """``site, visitors, score`` for ``visits`` (``user_name, site``; rows with a null are left out).

    A user weighs as much as the scores of all sites they visited, and a site's support is the weight of all its
    visitors.  Its score is ``(1 - damping) / sites + damping * support / all support``; the scores add up to 1.
    Rounds repeat until one moves no score by more than the share ``tolerance``; every fourth is checked.

    Users who visited the same sites always weigh the same, so they are counted as one first.  Sums are partial
    before each shuffle, and scores and weights are written before they are joined, so the links of a site with a large
    part of all visitors are split among tasks.
    """
    links = visits.where("user_name is not null and site is not null").select("user_name", "site").distinct()
    # The two hashes of a user's sites add up in any order, so no list of sites is gathered.
    hashes = [F.sum(F.xxhash64(F.lit(seed), "site").cast("decimal(20,0)")).alias(name) for seed, name in ((0, "h1"), (1, "h2"))]
    links = materialize(links, "site-links")
    alike = materialize(links.groupBy("user_name").agg(*hashes), "visited-sites")
    groups = materialize(alike.groupBy("h1", "h2").agg(F.min("user_name").alias("user_name"), F.count("*").alias("users")), "alike-users")
    links = materialize(links.join(groups.select("user_name", "users"), "user_name"), "alike-links")
    n = links.select("site").distinct().count()
    scores = links.groupBy("site").agg(F.sum("users").alias("visitors"), F.lit(1.0 / max(n, 1)).alias("score"))
    for step in range(1, max_rounds + 1):
        weights = links.join(scores.select("site", "score"), "site").groupBy("user_name").agg(F.sum("score").alias("weight"))
        support = links.join(materialize(weights, "user-weights"), "user_name").groupBy("site").agg(
            F.sum("users").alias("visitors"), F.sum(F.col("weight") * F.col("users")).alias("support")
        )
        support = materialize(support, "site-support")
        total = support.agg(F.sum("support")).first()[0]
        if total is None:
            return scores
        before, scores = scores, support.select("site", "visitors", ((1 - damping) / n + damping * F.col("support") / total).alias("score"))
        if step % 4 == 0:
            moved = before.select("site", F.col("score").alias("before")).join(scores, "site")
            if moved.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] <= tolerance:
                return scores
    raise RuntimeError(f"scores have not settled after {max_rounds} rounds")


def run_influential_sites(spark: SparkSession, root: str) -> DataFrame:
    return influential_sites(read_table(spark, root, "site_visits", ["user_name", "site"]))
