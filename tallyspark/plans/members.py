"""Member records (``member_lines``: raw ``user_id|age|gender|occupation|zip_code`` lines).

Parsing splits at every ``|`` with quotes as ordinary characters; integer fields that do not
read become null and the row survives.  Text fields are kept exactly (case and spaces), so
role filters compare exactly: ``m`` or `` Lawyer`` do not match ``M`` / ``lawyer``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import integer_or_null
from tallyspark.operators.relational import arg_max, count_rows, where_equal
from tallyspark.session import fresh_path
from tallyspark.sources.catalog import recreate_family_table
from tallyspark.sources.records import split_fields
from tallyspark.sources.tables import read_table

MEMBER_FIELDS = ("user_id", "age", "gender", "occupation", "zip_code")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_lines", ["line"])


def member_fields(lines: DataFrame) -> DataFrame:
    """Raw text of the five fields of every non-empty line (absent fields are null)."""
    parts = split_fields(F.col("line"), "|")
    return lines.where(F.col("line") != "").select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(MEMBER_FIELDS)]
    )


def parse_members(lines: DataFrame) -> DataFrame:
    """Typed members: ``user_id bigint, age int, gender, occupation, zip_code int``."""
    raw = member_fields(lines)
    return raw.select(
        integer_or_null(F.col("user_id"), "bigint").alias("user_id"),
        integer_or_null(F.col("age"), "int").alias("age"),
        "gender",
        "occupation",
        integer_or_null(F.col("zip_code"), "int").alias("zip_code"),
    )


def member_rejection_reason(line: Column) -> Column:
    """First failing validation rule of a member line, null when the line is accepted."""
    parts = split_fields(line, "|")

    def field(i: int) -> Column:
        return F.get(parts, i)

    return (
        F.when(line == "", "empty")
        .when(F.size(parts) != 5, "field_count")
        .when(~field(0).rlike(r"^[0-9]+\z"), "bad_id")
        .when(~field(1).rlike(r"^[0-9]+\z"), "bad_age")
        .when(~field(2).isin("M", "F"), "bad_gender")
        .when(~field(3).rlike(r"^[a-z]+\z"), "bad_occupation")
        .when(~field(4).rlike(r"^[0-9]{5}\z"), "bad_zip")
    )


def count_users_by_role(lines: DataFrame, gender: str = "M", occupation: str = "lawyer") -> DataFrame:
    members = where_equal(parse_members(lines), {"gender": gender, "occupation": occupation})
    return count_rows(members, counted="user_id")


def oldest_user_by_role(lines: DataFrame, gender: str = "M", occupation: str = "lawyer") -> DataFrame:
    """Id of the oldest matching member; the smallest id among equal ages."""
    members = where_equal(parse_members(lines), {"gender": gender, "occupation": occupation})
    return arg_max(members.where(F.col("user_id").isNotNull()), "age", "user_id")


def family_rows(lines: DataFrame) -> DataFrame:
    """One row per member id for the two-family member table.

    Each qualifier holds the UTF-8 bytes of the field text as written; empty or absent
    fields give no entry, and differing lines of one id keep the greatest value in byte
    order.  The aggregation is a partial ``max`` per qualifier, so a repeated member costs
    one row per task.
    """
    raw = member_fields(lines).withColumn(
        "uid", integer_or_null(F.col("user_id"), "bigint")
    ).where(F.col("uid").isNotNull())

    def nonempty(name: str) -> Column:
        return F.max(F.when(F.col(name) != "", F.col(name))).alias(name)

    grouped = raw.groupBy("uid").agg(*[nonempty(n) for n in ("age", "gender", "zip_code", "occupation")])

    def family(*names: str) -> Column:
        entries = []
        for n in names:
            entries += [F.lit(n), F.encode(F.col(n), "UTF-8")]
        return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())

    return grouped.select(
        F.col("uid").cast("string").alias("row_key"),
        family("age", "gender", "zip_code").alias("personal_details"),
        family("occupation").alias("prof_details"),
    )


# --------------------------------------------------------------------------- runners


def run_parse_member_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_members(_lines(spark, root))


def run_quarantine_member_records(spark: SparkSession, root: str, out: str | None = None,
                                  mode: str = "errorifexists") -> DataFrame:
    """Route every line in one pass to ``outcome=accepted`` (typed member) or
    ``outcome=rejected`` (line and reason); returns the quarantine read back."""
    out = out or fresh_path(spark, "member_quarantine")
    line = F.col("line")
    parts = split_fields(line, "|")
    reason = member_rejection_reason(line)
    routed = _lines(spark, root).select(
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"),
        line,
        reason.alias("reason"),
        integer_or_null(F.get(parts, 0), "bigint").alias("user_id"),
        integer_or_null(F.get(parts, 1), "int").alias("age"),
        F.get(parts, 2).alias("gender"),
        F.get(parts, 3).alias("occupation"),
        F.get(parts, 4).alias("zip_code"),
    )
    routed.write.mode(mode).partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).where(F.col("outcome") == "rejected").select("line", "reason")


def run_count_users_by_role(spark: SparkSession, root: str, gender: str = "M",
                            occupation: str = "lawyer") -> DataFrame:
    return count_users_by_role(_lines(spark, root), gender, occupation)


def run_oldest_user_by_role(spark: SparkSession, root: str, gender: str = "M",
                            occupation: str = "lawyer") -> DataFrame:
    return oldest_user_by_role(_lines(spark, root), gender, occupation)


def run_member_family_rows(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recreate the family table empty, write the member rows into it, read it back."""
    table = table or f"member_family_{uuid.uuid4().hex[:10]}"
    recreate_family_table(spark, table, ("personal_details", "prof_details"))
    family_rows(_lines(spark, root)).write.insertInto(table)
    return spark.table(table)


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over a view ``member_lines``.

_FIELDS = r"""
f AS (
  SELECT line, string_split(line, '|') AS parts FROM member_lines WHERE line <> ''),
m AS (
  SELECT CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS age,
         parts[3] AS gender, parts[4] AS occupation,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS INTEGER) END AS zip_code,
         parts
  FROM f)"""

PARSE_MEMBER_RECORDS_SQL = "WITH " + _FIELDS + """
SELECT user_id, age, gender, occupation, zip_code FROM m"""

COUNT_USERS_BY_ROLE_SQL = "WITH " + _FIELDS + """
SELECT count(user_id)::BIGINT AS n FROM m WHERE gender = 'M' AND occupation = 'lawyer'"""

OLDEST_USER_BY_ROLE_SQL = "WITH " + _FIELDS + """
SELECT user_id FROM m
WHERE gender = 'M' AND occupation = 'lawyer' AND user_id IS NOT NULL AND age IS NOT NULL
ORDER BY age DESC, user_id ASC LIMIT 1"""

QUARANTINE_MEMBER_RECORDS_SQL = r"""
WITH f AS (SELECT line, string_split(line, '|') AS p FROM member_lines),
r AS (
  SELECT line,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(p) <> 5 THEN 'field_count'
              WHEN NOT regexp_full_match(p[1], '[0-9]+') THEN 'bad_id'
              WHEN NOT regexp_full_match(p[2], '[0-9]+') THEN 'bad_age'
              WHEN p[3] NOT IN ('M', 'F') THEN 'bad_gender'
              WHEN NOT regexp_full_match(p[4], '[a-z]+') THEN 'bad_occupation'
              WHEN NOT regexp_full_match(p[5], '[0-9]{5}') THEN 'bad_zip' END AS reason
  FROM f)
SELECT line, reason FROM r WHERE reason IS NOT NULL"""
