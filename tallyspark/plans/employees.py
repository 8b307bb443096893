"""Employee CSV records (``employee_csv``: file_name, record_no, record).

Record 1 of every file is the header.  Records are quote-aware CSV: names such as
``"LAST,  FIRST M"`` keep their comma, doubled quotes stand for one quote and a title may
hold a line break.  Numbers are validated before conversion: ``forty`` hours or a
``$85,000`` salary become null (and are reasons for quarantine).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.functions.parsing import DECIMAL2_TEXT, INTEGER_TEXT, decimal_or_null, integer_or_null
from tallyspark.operators.relational import top_per_group
from tallyspark.session import fresh_path
from tallyspark.sources.catalog import register_csv_table, register_files, register_table
from tallyspark.sources.records import csv_split
from tallyspark.sources.tables import read_table

# The header record of the employee extracts.
HEADER = "Name,Job Titles,Department,Full or Part-Time,Salary or Hourly,Typical Hours,Annual Salary,Hourly Rate"
EMPLOYEE_COLUMNS = ("name", "job_title", "department", "full_or_part_time", "salary_or_hourly",
                    "typical_hours", "annual_salary", "hourly_rate")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_csv", ["file_name", "record_no", "record"])


def parse_employees(records: DataFrame) -> DataFrame:
    """Typed employee rows; header records skipped, empty fields null, unreadable numbers
    null, text kept exactly."""
    fields = csv_split(F.col("record"))
    f = [F.nullif(F.get(fields, i), F.lit("")) for i in range(8)]
    return records.where(F.col("record") != HEADER).select(
        "file_name",
        "record_no",
        *[f[i].alias(EMPLOYEE_COLUMNS[i]) for i in range(5)],
        integer_or_null(f[5], "int").alias("typical_hours"),
        decimal_or_null(f[6]).alias("annual_salary"),
        decimal_or_null(f[7]).alias("hourly_rate"),
    )


def employee_rejection_reason(record: Column) -> Column:
    """First failing rule of a non-header record, null when accepted."""
    fields = csv_split(record)
    f = [F.get(fields, i) for i in range(8)]
    exactly_eight = F.size(fields) == 8

    def bad_number(c: Column, pattern: str) -> Column:
        return (c != "") & ~c.rlike(pattern)

    return (
        F.when(~exactly_eight, "field_count")
        .when(bad_number(f[5], INTEGER_TEXT), "bad_hours")
        .when(bad_number(f[6], DECIMAL2_TEXT), "bad_salary")
        .when(bad_number(f[7], DECIMAL2_TEXT), "bad_rate")
        .when(((f[4] == "Salary") & (f[6] == "")) | ((f[4] == "Hourly") & (f[7] == "")), "pay_mismatch")
    )


def department_pay_summary(employees: DataFrame) -> DataFrame:
    """Means are the exact decimal sum as a double over the count of values; a department
    without values gets a null mean."""
    return employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("salary_or_hourly") == "Salary", 1)).alias("n_salaried"),
        F.count(F.when(F.col("salary_or_hourly") == "Hourly", 1)).alias("n_hourly"),
        F.try_divide(F.sum("annual_salary").cast("double"), F.count("annual_salary")).alias("mean_annual_salary"),
        F.try_divide(F.sum("hourly_rate").cast("double"), F.count("hourly_rate")).alias("mean_hourly_rate"),
    )


def top_paid_per_department(employees: DataFrame) -> DataFrame:
    """Every record earning its department's highest annual salary (ties and repeats kept)."""
    paid = employees.where(F.col("department").isNotNull() & F.col("annual_salary").isNotNull())
    return top_per_group(paid, "department", "annual_salary").select(
        "department", "name", "job_title", "annual_salary"
    )


def employee_files_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register the employee CSV files at ``path`` as catalog table ``table`` (all columns text)
    and return its typed rows: empty fields and unreadable numbers are null.

    Titles may hold line breaks, so a file is read by one task; parallelism comes from the
    number of files.
    """
    text = StructType([StructField(c, StringType()) for c in EMPLOYEE_COLUMNS])
    rows = register_csv_table(spark, table, path, text, multiline=True)
    return rows.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in EMPLOYEE_COLUMNS[:5]],
        integer_or_null(F.col("typical_hours"), "int").alias("typical_hours"),
        decimal_or_null(F.col("annual_salary")).alias("annual_salary"),
        decimal_or_null(F.col("hourly_rate")).alias("hourly_rate"),
    )


def payroll_cost_report(employees: DataFrame, weeks: int = 52) -> DataFrame:
    """Yearly payroll cost per department and job title, per department, and in all.

    A record costs its annual salary or else its hours times rate times ``weeks``; records
    without either are counted in ``n_unpriced``.  ``level`` tells subtotals from groups whose
    department or title is null.  Subtotals add up the titles, not the records again.
    """
    cost = F.coalesce("annual_salary", F.col("typical_hours") * F.col("hourly_rate") * weeks).cast("decimal(20,2)")
    titles = employees.groupBy("department", "job_title").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(cost.isNull()).alias("unpriced"), F.sum(cost).alias("cost")
    )
    return (
        titles.rollup("department", "job_title")
        .agg(
            F.grouping_id().alias("above"), F.sum("records").alias("n_records"),
            F.sum("unpriced").alias("n_unpriced"), F.sum("cost").cast("decimal(20,2)").alias("annual_cost"),
        )
        .select(
            F.when(F.col("above") == 0, "title").when(F.col("above") == 1, "department").otherwise("all").alias("level"),
            "department", "job_title", "n_records", "n_unpriced", "annual_cost",
        )
    )


# --------------------------------------------------------------------------- runners


def run_register_employee_table(spark: SparkSession, root: str, table: str | None = None,
                                location: str | None = None) -> DataFrame:
    """Parse the records and register them as a named catalog table over Parquet files."""
    table = table or f"employees_{uuid.uuid4().hex[:10]}"
    location = location or fresh_path(spark, table)
    return register_table(spark, parse_employees(_records(spark, root)), table, location)


def run_department_pay_summary(spark: SparkSession, root: str) -> DataFrame:
    return department_pay_summary(parse_employees(_records(spark, root)))


def run_top_paid_per_department(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_per_department(parse_employees(_records(spark, root)))


def run_quarantine_employee_records(spark: SparkSession, root: str, out: str | None = None,
                                    mode: str = "errorifexists", table: str | None = None,
                                    quarantine: str | None = None) -> DataFrame:
    """Route every non-header record in one pass: accepted ones to the employee table
    ``table``, rejected ones with their reason to the table ``quarantine``.

    Both are catalog tables over files below ``out``.  Returns the quarantine table's rows.
    """
    name = uuid.uuid4().hex[:10]
    table, quarantine = table or f"employees_{name}", quarantine or f"rejected_employees_{name}"
    out = out or fresh_path(spark, "employee_quarantine")
    records = _records(spark, root)
    reason = employee_rejection_reason(F.col("record"))
    routed = (
        records.where(F.col("record") != HEADER)
        .withColumn("reason", reason)
        .withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    )
    fields = csv_split(F.col("record"))
    f = [F.nullif(F.get(fields, i), F.lit("")) for i in range(8)]
    routed = routed.select(
        "file_name", "record_no", "outcome", "reason",
        *[f[i].alias(EMPLOYEE_COLUMNS[i]) for i in range(5)],
        integer_or_null(f[5], "int").alias("typical_hours"),
        decimal_or_null(f[6]).alias("annual_salary"),
        decimal_or_null(f[7]).alias("hourly_rate"),
    )
    routed.write.mode(mode).partitionBy("outcome").parquet(out)
    accepted = routed.drop("outcome", "reason").schema
    register_files(spark, table, f"{out}/outcome=accepted", accepted)
    rejected = routed.select("file_name", "record_no", "reason").schema
    return register_files(spark, quarantine, f"{out}/outcome=rejected", rejected)


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over a view ``employee_csv``; the quote-aware split is stated with a
# field regex (a quoted field with doubled quotes inside, or a run of non-commas).
# Means are the exact decimal sum as a double divided by the count.

_FIELDS = r"""
raw AS (
  SELECT file_name, record_no,
         regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM employee_csv
  WHERE record <> 'Name,Job Titles,Department,Full or Part-Time,Salary or Hourly,Typical Hours,Annual Salary,Hourly Rate'),
txt AS (
  SELECT file_name, record_no, len(f) AS n_fields,
         list_transform(f, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS t
  FROM raw),
emp AS (
  SELECT file_name, record_no, n_fields, t,
         nullif(t[1], '') AS name, nullif(t[2], '') AS job_title, nullif(t[3], '') AS department,
         nullif(t[4], '') AS full_or_part_time, nullif(t[5], '') AS salary_or_hourly,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS typical_hours,
         CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t[7] AS DECIMAL(12,2)) END AS annual_salary,
         CASE WHEN regexp_full_match(t[8], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t[8] AS DECIMAL(12,2)) END AS hourly_rate
  FROM txt)"""

REGISTER_EMPLOYEE_TABLE_SQL = "WITH " + _FIELDS + """
SELECT file_name, record_no, name, job_title, department, full_or_part_time, salary_or_hourly,
       typical_hours, annual_salary, hourly_rate FROM emp"""

DEPARTMENT_PAY_SUMMARY_SQL = "WITH " + _FIELDS + """
SELECT department, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE salary_or_hourly = 'Salary')::BIGINT AS n_salaried,
       count(*) FILTER (WHERE salary_or_hourly = 'Hourly')::BIGINT AS n_hourly,
       sum(annual_salary)::DOUBLE / count(annual_salary) AS mean_annual_salary,
       sum(hourly_rate)::DOUBLE / count(hourly_rate) AS mean_hourly_rate
FROM emp GROUP BY department"""

TOP_PAID_PER_DEPARTMENT_SQL = "WITH " + _FIELDS + """
SELECT department, name, job_title, annual_salary FROM emp e
WHERE department IS NOT NULL AND annual_salary IS NOT NULL
  AND annual_salary = (SELECT max(annual_salary) FROM emp m WHERE m.department = e.department)"""

PAYROLL_COST_REPORT_SQL = "WITH " + _FIELDS + """,
priced AS (
  SELECT department, job_title, coalesce(annual_salary, typical_hours * hourly_rate * 52)::DECIMAL(20,2) AS cost FROM emp)
SELECT CASE grouping(department, job_title) WHEN 0 THEN 'title' WHEN 1 THEN 'department' ELSE 'all' END AS level,
       department, job_title, count(*)::BIGINT AS n_records, (count(*) - count(cost))::BIGINT AS n_unpriced,
       sum(cost)::DECIMAL(20,2) AS annual_cost
FROM priced GROUP BY ROLLUP (department, job_title)"""

QUARANTINE_EMPLOYEE_RECORDS_SQL = "WITH " + _FIELDS + r""",
r AS (
  SELECT file_name, record_no,
         CASE WHEN n_fields <> 8 THEN 'field_count'
              WHEN t[6] <> '' AND NOT regexp_full_match(t[6], '[+-]?[0-9]+') THEN 'bad_hours'
              WHEN t[7] <> '' AND NOT regexp_full_match(t[7], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_salary'
              WHEN t[8] <> '' AND NOT regexp_full_match(t[8], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_rate'
              WHEN (t[5] = 'Salary' AND t[7] = '') OR (t[5] = 'Hourly' AND t[8] = '') THEN 'pay_mismatch'
         END AS reason
  FROM emp)
SELECT file_name, record_no, reason FROM r WHERE reason IS NOT NULL"""
