"""Employee records matched between two extracts.  All people below are made up."""

import random
from decimal import Decimal

from tallyspark.plans.linkage import LEVELS, NO_AGREEMENT, learn_agreement, match_employees

SCHEMA = """file_name string, record_no int, name string, job_title string, department string, full_or_part_time string,
    salary_or_hourly string, typical_hours int, annual_salary decimal(12,2), hourly_rate decimal(12,2)"""


def people(n):
    pick = random.Random(4)
    word = lambda k: "".join(pick.choices("ABCDEFGHIKLMNOPRSTU", k=k))
    surnames, titles = [word(6) for _ in range(n // 4)], [word(9) for _ in range(8)]
    return [
        ["a.csv", i, f"{pick.choice(surnames)},  {word(5)}", pick.choice(titles), pick.choice(["FIRE", "POLICE", "WATER"]), "F", "Salary", None, Decimal(pick.randint(400, 999) * 100), None]
        for i in range(n)
    ]


def changed(row):
    row = ["b.csv", *row[1:]]
    kind = row[1] % 6
    if kind == 0:
        row[2] = row[2][0] + row[2][2:]
    elif kind == 1:
        row[2] = row[2].split(",")[0]
    elif kind == 2:
        row[4] = None
    elif kind == 3:
        row[8] = row[8] * 105 / 100
    elif kind == 4:
        row[3] = "PROMOTED"
    else:
        row[2] = row[2][:3] + "X" + row[2][4:]  # another letter
    return row


def test_changed_records_are_recognised_and_strangers_are_not(spark):
    rows = people(600)
    first = spark.createDataFrame(rows[:400], SCHEMA)
    second = spark.createDataFrame([changed(r) for r in rows[200:]], SCHEMA)  # half of them are in both
    found = match_employees(first, second).collect()
    right = [r for r in found if r.record_no == r.match_record_no]
    assert len(right) >= 0.95 * 200 and len(right) >= 0.95 * len(found)
    assert all(0.5 <= r.probability <= 1 for r in found)


def test_repeated_nameless_and_missing_records(spark):
    rows = people(40)
    nameless = ["a.csv", 90, None, *rows[0][3:]]
    first = spark.createDataFrame([*rows, ["a.csv", 50, *rows[3][2:]], nameless], SCHEMA)
    second = spark.createDataFrame([["b.csv", *r[1:]] for r in (rows[3], rows[3], nameless, ["", 91, *[None] * 8])], SCHEMA)
    assert [(r.record_no, r.match_file_name, r.match_record_no) for r in match_employees(first, second).collect()] == [(3, "a.csv", 3)] * 2
    assert match_employees(first.limit(0), second).count() == match_employees(first, second.limit(0)).count() == 0


def test_agreement_is_learnt_without_known_matches():
    chances = {f: {**{level: 0.01 for level, _ in levels}, NO_AGREEMENT: 1 - 0.01 * len(levels)} for f, levels in LEVELS.items()}
    equal = {f: "equal" for f in LEVELS}
    patterns = [(equal, 60.0), ({**equal, "department": NO_AGREEMENT}, 20.0), ({f: NO_AGREEMENT for f in LEVELS}, 20.0)]
    learnt = learn_agreement(patterns, chances)
    assert abs(learnt["department"]["equal"] - 0.75) < 0.01 and learnt["name"]["equal"] > 0.99
