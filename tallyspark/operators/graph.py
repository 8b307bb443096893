"""Connected components of an undirected graph given as an edge DataFrame.

Alternating *large-star* and *small-star* contractions (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).  Each
step is a partial ``min`` aggregate per node and a join back to that node's edges, so the
work per round is linear in the number of edges: no group is ever collected and no pairs
are formed among a node's neighbours.  The minima are written before they are joined back, so
Spark can split the edges of a node with millions of neighbours among tasks.  The number of rounds is logarithmic in the number of nodes.

After convergence every edge joins a node to the smallest node of its component.
Every round is written to the shared work folder and read back, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import fresh_path, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of ``u`` to the smallest node of ``N(u) + u``."""
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    m = materialize(m, "component-minima")
    return (
        d.where(F.col("b") > F.col("a"))
        .join(m, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and every smaller neighbour of ``u`` to the smallest of them."""
    d = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = materialize(d.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
    star = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    keep_u = m.select("a", F.col("m").alias("b"))
    return star.unionByName(keep_u).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Converged: no node is both a leaf (``a``) and a centre (``b``), and no leaf has two
    centres.  Every edge points from a larger node to a smaller one, so each star's centre
    is then its component's smallest node."""
    centres = edges.select(F.col("b").alias("a"))
    leaf_is_centre = edges.select("a").join(centres, "a", "left_semi").limit(1).count()
    if leaf_is_centre:
        return False
    return edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", work_path: str | None = None,
    max_rounds: int = 200,
) -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is the smallest
    node of its component.  Isolated nodes must be added by the caller.

    Each round's edge set is written as Parquet under ``work_path`` (by default a fresh
    folder in the session's shared work folder) and read back: the lineage stays one round
    long, the round is computed once, and a lost executor costs at most one round.
    """
    spark = edges.sparkSession
    base = (work_path or fresh_path(spark, "components")).rstrip("/")
    e = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    e.write.parquet(f"{base}/round=0")
    e = spark.read.parquet(f"{base}/round=0")
    for rounds in range(1, max_rounds + 1):
        path = f"{base}/round={rounds}"
        _small_star(_large_star(e)).write.parquet(path)
        e = spark.read.parquet(path)
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components have not converged after {max_rounds} rounds")
    # Converged: every edge joins a node (a) to its component's smallest node (b).
    labels = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
