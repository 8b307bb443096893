"""JDBC round trips on a private in-memory database, and catalog tables."""

import datetime
import os
import uuid

import pytest
from pyspark.sql.types import (
    DecimalType, FloatType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from tallyspark import cli
from tallyspark.plans import employees
from tallyspark.sources.catalog import recreate_family_table, register_csv_table

QUOTE_SCHEMA = StructType([
    StructField("id", LongType(), False), StructField("symbol", StringType()),
    StructField("quote_date", TimestampNTZType()), StructField("open_price", FloatType()),
    StructField("high_price", FloatType()), StructField("low_price", FloatType()),
])


def _quotes(spark):
    # made-up stock quotes
    rows = [
        (1, "ABC", datetime.datetime(2020, 1, 2), 1.5, 2.0, 1.0),
        (2, None, None, None, None, None),
        (3, "abc", datetime.datetime(2020, 1, 3, 14), 3.25, 4.0, 3.0),
    ]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_recreating_family_table_empties_it(spark, scratch_dir):
    name = f"family_{uuid.uuid4().hex[:8]}"
    recreate_family_table(spark, name, ("personal_details", "prof_details"))
    spark.sql(f"INSERT INTO {name} VALUES ('1', map('age', X'3330'), map('occupation', X'41'))")
    assert spark.table(name).count() == 1
    table = recreate_family_table(spark, name, ("personal_details", "prof_details"))
    assert table.count() == 0
    assert [f.dataType.simpleString() for f in table.schema.fields] == [
        "string", "map<string,binary>", "map<string,binary>"]


def test_register_csv_table_reads_quoted_records(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "emp")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        # made-up employee records for the test
        f.write('Name,Title,Salary\n"DOE,  JANE",CLERK,100.50\n"ROE,  RICH","ENGINEER, CIVIL",\n')
    schema = StructType([StructField("name", StringType()), StructField("title", StringType()),
                         StructField("salary", DecimalType(12, 2))])
    table = register_csv_table(spark, f"emp_{uuid.uuid4().hex[:8]}", folder, schema)
    rows = sorted(map(tuple, table.collect()))
    assert [r[:2] for r in rows] == [("DOE,  JANE", "CLERK"), ("ROE,  RICH", "ENGINEER, CIVIL")]
    assert rows[1][2] is None


def test_quarantine_fills_the_employee_table(spark, scratch_dir):
    # made-up employee records for the test
    good, bad = '"DOE,  JANE",CLERK,LAW,F,Salary,,100.50,', "ROE,CLERK,LAW,F,Salary,,,"
    name = uuid.uuid4().hex[:8]
    for k, records in enumerate([[good, bad], [bad], [good]]):
        rows = [("a", i, r) for i, r in enumerate([employees.HEADER, *records], 1)]
        spark.createDataFrame(rows, "file_name string, record_no int, record string").write.parquet(f"{scratch_dir}/{k}/employee_csv.parquet")
        rejected = employees.run_quarantine_employee_records(
            spark, f"{scratch_dir}/{k}", f"{scratch_dir}/{k}/out", table=f"emp_{name}", quarantine=f"bad_{name}")
        assert [r.reason for r in rejected.collect()] == ["pay_mismatch"] * records.count(bad)
        assert [r.name for r in spark.table(f"emp_{name}").collect()] == ["DOE,  JANE"] * records.count(good)


def test_command_line_ingests_a_spool_folder(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/spool")
    with open(f"{scratch_dir}/spool/a.log", "w") as f:
        f.write("one\ntwo\n")
    settings = [f"spool_dir={scratch_dir}/spool", f"out={scratch_dir}/out", f"checkpoint_root={scratch_dir}/ckpt"]
    assert cli.main(["ingest_spool", *sum([["--set", s] for s in settings], [])]) == 0
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/out/events").collect()) == ["one", "two"]
