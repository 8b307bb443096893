"""Approximate nearest neighbours by counting collisions of single projections.

Each block of vectors keeps one sorted array per random projection.  A query opens a window
around its own value in every array and widens all windows step by step (virtual rehashing:
wider buckets without new hashes).  A vector that lies in enough windows is verified with its
exact cosine.  A query stops once a vector as near as its current last result would have been
counted often enough with high probability.
"""

from __future__ import annotations

from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

PROJECTIONS = 48
# Share of the projections whose window must hold a vector before it is verified.
COLLISIONS = 0.5
# Standard deviations between the expected collisions of a result and that share.
CERTAINTY = 1.6
FIRST_WINDOW, WIDER = 0.3, 1.3
# Vectors of one block are indexed in one task; queries of one block meet them together.
BLOCK_VECTORS, BLOCK_QUERIES, LEAST_BLOCKS = 1 << 16, 1 << 16, 16


class ProjectionIndex:
    """Sorted projections of the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 7) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        places = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.astype(np.int32).copy()
        self.sorted = np.sort(places, axis=0).T.copy()
        self.least = ceil(COLLISIONS * projections)

    def cosines(self, query: np.ndarray, norm: float, rows: np.ndarray) -> np.ndarray:
        """Exact cosine to some rows, each computed alone so that equal vectors tie."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, nearest first, without the query's own."""
        query = query.astype(np.float64)
        norm = sqrt(float((query ** 2).sum()))
        centre = (query / norm) @ self.lines
        n, lines = len(self.ids), len(self.sorted)
        verified = self.ids == query_id
        rows, scores, half = np.zeros(0, np.int64), np.zeros(0), FIRST_WINDOW
        while True:
            bounds = [(s.searchsorted(c - half), s.searchsorted(c + half, "right")) for s, c in zip(self.sorted, centre)]
            inside = np.concatenate([o[a:b] for o, (a, b) in zip(self.order, bounds)])
            found = np.flatnonzero((np.bincount(inside, minlength=n) >= self.least) & ~verified)
            if len(found):
                verified[found] = True
                rows, scores = np.r_[rows, found], np.r_[scores, self.cosines(query, norm, found)]
                best = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            if len(inside) == n * lines:
                break
            if len(rows) == k:
                distance = sqrt(max(1e-12, 2 - 2 * scores[-1]))
                p = erf(half / (distance * sqrt(2)))
                if lines * p - CERTAINTY * sqrt(lines * p * (1 - p)) >= self.least:
                    break
            half *= WIDER
        return self.ids[rows], scores


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by cosine for each row of ``queries`` (both
    ``vec_id, embedding``): ``query_id, rank, vec_id, score``; ties go to the smaller id.

    Vectors without a direction take no part, and only vectors of equal length meet.  A query
    is never its own neighbour.  Every block of vectors is searched for every query; blocks are
    filled row by row, so equal vectors or ids don't gather in one.
    """
    base, asked = (d.select("vec_id", "embedding").where(usable(F.col("embedding"))) for d in (vectors, queries))
    n, q = base.count(), asked.count()
    blocks, parts = max(LEAST_BLOCKS, ceil(n / BLOCK_VECTORS)), max(1, ceil(q / BLOCK_QUERIES))
    row = F.monotonically_increasing_id()
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("embedding").alias("size")
    base = base.select("*", size, F.pmod(F.xxhash64(row), F.lit(blocks)).cast("int").alias("block")).select("*", each(parts).alias("part"))
    asked = asked.select("*", size, F.pmod(F.xxhash64(row), F.lit(parts)).cast("int").alias("part")).select("*", each(blocks).alias("block"))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = rows.column("embedding").combine_chunks()
        return rows.column("vec_id").to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if len(held) and len(wanted):
            index = ProjectionIndex(*matrix(held))
            for query_id, query in zip(*matrix(wanted)):
                ids, scores = index.search(query_id, query, k)
                out += [(int(query_id), int(i), float(s)) for i, s in zip(ids, scores)]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, types)], names=["query_id", "vec_id", "score"])

    keys = ["size", "block", "part"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
