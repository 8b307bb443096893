"""Reports over files of their own format and over quotes, on small made-up rows."""

import math
import os
from datetime import date, datetime

import pytest

from tallyspark.plans.employees import HEADER, employee_files_table, payroll_cost_report
from tallyspark.plans.text import key_terms_of_files
from tallyspark.plans.weather import temperature_anomalies


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_payroll_cost_adds_up_over_real_csv_files(spark, scratch_dir):
    write(scratch_dir, "a.csv", HEADER + '\n"A,  ONE",CLERK,WATER,F,Salary,,1000.50,\n"B ""B""","CLERK\nII",WATER,P,Hourly,10,,2.00\n')
    write(scratch_dir, "b.csv", HEADER + "\nC,CLERK,WATER,F,Salary,,$85,\nD,,,F,Hourly,forty,,3.00\nD,,,F,Hourly,1,,3.00\n")
    rows = payroll_cost_report(employee_files_table(spark, scratch_dir, "payroll_files")).collect()
    found = {(r.level, r.department, r.job_title): (r.n_records, r.n_unpriced, None if r.annual_cost is None else float(r.annual_cost)) for r in rows}
    assert found == {
        ("title", "WATER", "CLERK"): (2, 1, 1000.5),
        ("title", "WATER", "CLERK\nII"): (1, 0, 1040.0),
        ("title", None, None): (2, 1, 156.0),
        ("department", "WATER", None): (3, 1, 2040.5),
        ("department", None, None): (2, 1, 156.0),
        ("all", None, None): (5, 2, 2196.5),
    }


def test_key_terms_prefer_words_that_other_documents_lack(spark, scratch_dir):
    write(scratch_dir, "doc_id=1/x.txt", "The cat, THE CAT\rcat é\n\nzebra_1\n")
    write(scratch_dir, "doc_id=2/x.txt", "the dog\n")
    write(scratch_dir, "doc_id=3/x.txt", " ... \n")
    rows = key_terms_of_files(spark, scratch_dir, 3).orderBy("doc_id", "rank").collect()
    log2 = round(math.log(2), 6)
    assert [(r.doc_id, r["rank"], r.word, r.n, r.n_docs, r.score) for r in rows] == [
        (1, 1, "cat", 3, 1, round(3 * math.log(2), 6)), (1, 2, "1", 1, 1, log2), (1, 3, "zebra", 1, 1, log2),
        (2, 1, "dog", 1, 1, log2), (2, 2, "the", 1, 2, 0.0),
    ]


def test_key_terms_read_many_small_files_in_few_tasks(spark, scratch_dir):
    for i in range(120):
        write(scratch_dir, f"doc_id={i}/x.txt", f"shared shared own{i}\n" if i % 40 else "\n")
    write(scratch_dir, "doc_id=1/y.txt", "own1\n")  # a document may have more files than one
    limit, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8m")
    spark.sparkContext.setJobGroup("key-terms", "key terms of small files")
    try:
        rows = key_terms_of_files(spark, scratch_dir, 1).collect()
        tracker = spark.sparkContext.statusTracker()
        stages = {s for j in tracker.getJobIdsForGroup("key-terms") for s in tracker.getJobInfo(j).stageIds}
        tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    finally:
        spark.conf.set(limit, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.doc_id, r.word, r.n) for r in rows} == {(i, f"own{i}", 2 if i == 1 else 1) for i in range(120) if i % 40}
    assert tasks and max(tasks) <= 40
    assert spark.conf.get(cost, None) is None


def weather_line(station, year, month, tenths):
    return f"{'0' * 4}{station}{year}{month:02d}010000".ljust(87, "x") + f"{tenths:+05d}1".ljust(18, "y")


def test_anomalies_ignore_how_warm_a_station_is(spark):
    def yearly(shift):
        cold = [weather_line("00000100001", y, 1, y - 1960) for y in range(1961, 1973)]
        warm = [weather_line("00000200002", y, 1, y - 1960 + shift) for y in range(1966, 1981)]
        young = [weather_line("00000300003", y, 1, 0) for y in range(1985, 1992)]
        lines = cold + warm + young + cold[:3]
        rows = temperature_anomalies(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
        return {r.year: (r.n_stations, r.n_anomalies, r.anomaly) for r in rows}

    found = yearly(0)
    assert found[1961] == (1, 1, pytest.approx(-0.55)) and found[1970][:2] == (2, 2) and found[1990] == (0, 0, None)
    assert {y: v[2] for y, v in yearly(250).items()} == {y: None if v[2] is None else pytest.approx(v[2], abs=1e-9) for y, v in found.items()}
