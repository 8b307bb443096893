"""Relational building blocks.

Where an operator is a single DataFrame call (``select``, ``between``, ``isin``, ``join``,
``distinct``, ``orderBy``) the jobs use that call directly; the functions here capture the
multi-step patterns and their exact semantics (ties kept, duplicates kept, null handling).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

Cols = str | Sequence[str]


def _list(cols: Cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def where_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Conjunction of exact (case-sensitive) equalities."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def count_by(df: DataFrame, keys: Cols, name: str = "n", counted: str | None = None) -> DataFrame:
    """Rows per key (``counted`` counts only rows where that column is not null).

    Planned as a partial aggregate before the shuffle, so a hot key costs one row per task.
    """
    agg = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(*_list(keys)).agg(agg.alias(name))


def count_rows(df: DataFrame, name: str = "n", counted: str | None = None) -> DataFrame:
    """One row with the number of rows; 0 for empty input."""
    agg = F.count(counted) if counted else F.count(F.lit(1))
    return df.agg(agg.alias(name))


def having_count(df: DataFrame, threshold: int, op: str = ">=", column: str = "n") -> DataFrame:
    """Filter on an aggregate: ``>=``, ``>``, ``<=`` or ``<`` the threshold."""
    c = F.col(column)
    cond = {">=": c >= threshold, ">": c > threshold, "<=": c <= threshold, "<": c < threshold}
    return df.where(cond[op])


def scaled_mean_by(
    df: DataFrame, keys: Cols, value: str, scale: float = 1.0, total: str = "total", n: str = "n",
    mean: str = "mean",
) -> DataFrame:
    """Mean from an exact 64-bit integer sum and a count, divided once at the end:
    ``double(sum) / scale / count``.  The result does not depend on partitioning."""
    return (
        df.groupBy(*_list(keys))
        .agg(F.sum(F.col(value).cast("bigint")).alias(total), F.count(value).alias(n))
        .withColumn(mean, F.col(total).cast("double") / F.lit(float(scale)) / F.col(n))
    )


def top_per_group(df: DataFrame, keys: Cols, value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (ties and repeats all kept).

    The maximum is a partial aggregate, written and then joined back on the keys: no group is
    sorted in one task, and Spark can split the rows of a hot group in the join.
    """
    key_list = _list(keys)
    best = df.where(F.col(value).isNotNull()).groupBy(*key_list).agg(F.max(value).alias("_best"))
    return (
        df.join(materialize(best, "group-maxima"), key_list, "inner")
        .where(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def rank_within(
    df: DataFrame, keys: Cols, order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked ``<= k`` within their group, equal values sharing a rank
    (``rank = 1 + number of rows ranked strictly before``), so ties at the limit are kept.

    Spark inserts a per-task group limit before the shuffle for this filter shape.
    """
    w = Window.partitionBy(*_list(keys)).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 1, as bigint column ``name``.

    The rows are sorted across tasks and written; a place is the row's place in its part plus
    the number of rows in the parts before it, so no task holds all rows.
    """
    rows = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = materialize(rows, "sorted-rows").withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(parts), "_part").select(*df.columns, place.alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Sort then limit; a fully specified order makes the result deterministic."""
    return df.orderBy(*order).limit(k)


def arg_max(df: DataFrame, by: str, column: str) -> DataFrame:
    """``column`` of the row with the highest ``by`` (smallest ``column`` among ties);
    no row for empty input."""
    return (
        df.where(F.col(by).isNotNull())
        .orderBy(F.col(by).desc(), F.col(column).asc())
        .limit(1)
        .select(column)
    )


def without(left: DataFrame, right: DataFrame, key: Cols) -> DataFrame:
    """Remove every left row whose key occurs on the right; duplicates of the remaining
    rows are kept (unlike ``subtract`` or ``exceptAll``)."""
    return left.join(right.select(*_list(key)), _list(key), "left_anti")


def semi_join(left: DataFrame, keys: DataFrame, key: Cols) -> DataFrame:
    """Left rows whose key occurs on the other side, each kept once."""
    return left.join(keys.select(*_list(key)), _list(key), "left_semi")


def join_back(top: DataFrame, details: DataFrame, key: Cols) -> DataFrame:
    """Join a top-k result (bounded by its ``k``) back to a large table for more columns.

    The top-k side has at most ``k`` rows, so broadcasting it is always safe.
    """
    return details.join(F.broadcast(top), _list(key), "inner")
