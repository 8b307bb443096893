"""Exact item-item cosine similarity over user scores, computed as sparse matrix products.

For items ``i`` and ``j`` and the users that scored both:

    dot = sum(a * b),  na = sum(a * a),  nb = sum(b * b),  common = count,
    similarity = dot / (sqrt(na) * sqrt(nb))

Items are hashed into blocks of about ``block_size`` scores, and each pair of blocks is one group.  A score
goes to those groups only in whose other block its user has a score too, so a score of a user with few
items is copied a few times however many items there are.  A group has all scores of its pairs of items: it
sums them with NumPy, a bounded number of products at a time, and returns only pairs with enough common
users.  Neither pairs of items per user nor partial sums are written.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize

# Ship this module's functions by value, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = "item_a bigint, item_b bigint, dot double, na double, nb double, common bigint"
# Products summed at a time, and counters that tell rare pairs among them.
PRODUCTS = 1 << 20


def _products(left: tuple, right: tuple, within: bool, min_common: int) -> Iterator[dict[str, np.ndarray]]:
    """Sums of the pairs of an item on the left and one on the right with ``min_common`` common users; ``within``
    one block only pairs in ascending order.  Each side has the arrays user, item and score."""
    order = np.lexsort((left[0], left[1]))
    user, item, score = (c[order] for c in left)
    by_user = np.argsort(right[0], kind="stable")
    users, items, scores = (c[by_user] for c in right)
    start, end = np.searchsorted(users, user, "left"), np.searchsorted(users, user, "right")
    size = end - start
    total = np.r_[0, np.cumsum(size)]
    first = np.flatnonzero(np.r_[True, item[1:] != item[:-1], True])  # rows where an item begins
    at = 0
    while at < len(first) - 1:
        # Whole items with up to PRODUCTS products, one at least.
        upto = max(at + 1, int(np.searchsorted(total[first], total[first[at]] + PRODUCTS, "right")) - 1)
        rows = slice(first[at], first[upto])
        at = upto
        row = np.repeat(np.arange(rows.start, rows.stop), size[rows])
        other = np.arange(len(row)) - np.repeat(total[rows] - total[rows.start] - start[rows], size[rows])
        a, b = item[row], items[other]
        keep = a < b if within else np.ones(len(a), bool)
        if min_common > 1:
            slot = (a * 0x9E3779B1 + b * 0x85EBCA77) & (PRODUCTS - 1)
            keep &= np.bincount(slot[keep], minlength=PRODUCTS)[slot] >= min_common
        a, b, x, y = a[keep], b[keep], score[row[keep]], scores[other[keep]]
        if len(a):
            order = np.lexsort((b, a))
            a, b, x, y = a[order], b[order], x[order], y[order]
            pair = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            common = np.diff(np.r_[pair, len(a)])
            sums = [np.add.reduceat(v, pair) for v in (x * y, x * x, y * y)]
            found = dict(zip(("item_a", "item_b", "dot", "na", "nb", "common"), (a[pair], b[pair], *sums, common), strict=True))
            yield {name: values[common >= min_common] for name, values in found.items()}


def routed_scores(scores: DataFrame, user: str, item: str, score: str, block_size: int) -> DataFrame:
    """``user, item, score, block`` for each group ``lo, hi`` of item blocks that needs the score."""
    n_blocks = max(1, math.ceil(scores.count() / block_size))
    rows = scores.select(
        F.col(user).alias("user"), F.col(item).cast("long").alias("item"), F.col(score).cast("double").alias("score"),
        F.pmod(F.xxhash64(F.col(item)), F.lit(n_blocks)).cast("int").alias("block"),
    )
    partners = rows.select("user", F.col("block").alias("partner")).distinct()
    return rows.join(partners, "user").select(
        "user", "item", "score", "block",
        F.least("block", "partner").alias("lo"), F.greatest("block", "partner").alias("hi"),
    )


def cosine_pairs(scores: DataFrame, user: str = "user_id", item: str = "item_id", score: str = "score",
                 min_common: int = 1, block_size: int = 1 << 19) -> DataFrame:
    """Summed ``dot, na, nb, common`` for every item pair ``item_a < item_b`` with at least ``min_common`` common
    users, at least one.  ``scores`` holds one row per (user, item)."""

    def multiply(group: pa.Table) -> pa.Table:
        lo, hi = group["lo"][0].as_py(), group["hi"][0].as_py()
        block = group["block"].to_numpy()
        columns = [group[c].to_numpy() for c in ("user", "item", "score")]
        left, right = ([c[block == side] for c in columns] for side in (lo, hi))
        found = list(_products(left, right, lo == hi, min_common))
        types = [("item_a", pa.int64()), ("item_b", pa.int64()), ("dot", pa.float64()), ("na", pa.float64()), ("nb", pa.float64()), ("common", pa.int64())]
        sums = pa.schema(types).empty_table() if not found else pa.table(
            {name: pa.array(np.concatenate([f[name] for f in found]), kind) for name, kind in types})
        if lo == hi:
            return sums
        # Blocks are in no order of items: the smaller item comes first.
        turned = pc.greater(sums["item_a"], sums["item_b"])
        swap = {"item_a": "item_b", "item_b": "item_a", "na": "nb", "nb": "na"}
        return pa.table({name: pc.if_else(turned, sums[swap.get(name, name)], sums[name]) for name, _ in types})

    return routed_scores(scores, user, item, score, block_size).groupBy("lo", "hi").applyInArrow(multiply, PAIR_SCHEMA)


def prune_scores(scores: DataFrame, user: str, item: str, min_common: int) -> DataFrame:
    """Drop rows that cannot take part in a pair with ``min_common`` common users: items
    scored by fewer than ``min_common`` users, then users left with fewer than two items.
    The result is unchanged and the blocked products see less data."""
    items = scores.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common)
    kept = scores.join(items.select(item), item, "left_semi")
    users = kept.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return kept.join(users.select(user), user, "left_semi")


def cosine_similarity(scores: DataFrame, user: str = "user_id", item: str = "item_id",
                      score: str = "score", min_common: int = 1, block_size: int = 1 << 19) -> DataFrame:
    """Both directions of every item pair with at least ``min_common`` common users:
    ``item_id, other_item_id, common_users, similarity``."""
    scores = materialize(prune_scores(scores, user, item, max(min_common, 1)), "shared-scores")
    pairs = cosine_pairs(scores, user, item, score, min_common, block_size)
    # A user set whose scores are all zero has no direction: its similarity is null.
    sim = F.try_divide(F.col("dot"), F.sqrt("na") * F.sqrt("nb"))
    both = [F.struct(F.col(a).alias("item_id"), F.col(b).alias("other_item_id"), F.col("common").alias("common_users"), sim.alias("similarity"))
            for a, b in (("item_a", "item_b"), ("item_b", "item_a"))]
    return pairs.select(F.inline(F.array(*both)))
