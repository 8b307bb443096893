"""Reusable DataFrame -> DataFrame operators."""

from tallyspark.operators.relational import (
    arg_max,
    count_by,
    count_rows,
    having_count,
    join_back,
    rank_within,
    scaled_mean_by,
    semi_join,
    top_k,
    top_per_group,
    where_equal,
    without,
)

__all__ = [
    "arg_max",
    "count_by",
    "count_rows",
    "having_count",
    "join_back",
    "rank_within",
    "scaled_mean_by",
    "semi_join",
    "top_k",
    "top_per_group",
    "where_equal",
    "without",
]
