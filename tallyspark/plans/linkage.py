"""The same employees in two staff extracts that share no key.

Two records are compared if they agree on all but one of name, job title, department and pay, or
on all but a letter or the given names of the name.  What an agreement is worth is learnt from the
records: its share among pairs of one person by expectation maximisation, its share among
strangers from how often values occur.  A record's possible partners then compete for it.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.employees import EMPLOYEE_COLUMNS
from tallyspark.session import materialize

# Levels of agreement of each field, from the best.  The value whose frequency tells how often
# strangers reach the level stands beside it.  The last level, no agreement, takes the rest.
LEVELS = {
    "name": [("equal", "name"), ("one letter", "name"), ("without given names", "surname")],
    "job_title": [("equal", "job_title")],
    "department": [("equal", "department")],
    "full_or_part_time": [("equal", "full_or_part_time")],
    "typical_hours": [("equal", "typical_hours")],
    "pay": [("equal", "pay"), ("within a tenth", "pay_range")],
}
NO_AGREEMENT = "none"
ROUNDS = 50


def _people(records: DataFrame) -> DataFrame:
    """Distinct contents of employee records, with the first record that holds each."""
    pay = F.coalesce("annual_salary", "hourly_rate").cast("double")
    return (
        records.groupBy(*EMPLOYEE_COLUMNS).agg(F.min(F.struct("file_name", "record_no")).alias("record"))
        .select(
            _content().alias("person"), "record", "name", F.substring_index("name", ",", 1).alias("surname"), "job_title", "department",
            "full_or_part_time", "typical_hours", pay.alias("pay"), F.when(pay > 0, F.floor(F.log(pay) / F.log(F.lit(1.1)))).alias("pay_range"),
        )
    )


def _content() -> Column:
    return F.md5(F.to_json(F.struct(*EMPLOYEE_COLUMNS)))


def _meeting_points(people: DataFrame, first: bool) -> DataFrame:
    """``person, point``: two records with a common point are compared.

    A name without given names meets full names of the other extract only, so people of one
    surname, title, department and pay do not all meet each other.
    """
    title, department, pay = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("job_title", "department", "pay"))
    point = lambda kind, *parts: F.xxhash64(F.lit(kind), *parts)
    short = F.col("surname") == F.col("name")
    one_less = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))),
        lambda i: point("letter", F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)), title, department, pay),
    )
    points = F.concat(
        F.array(
            point("pay", "name", title, department), point("department", "name", title, pay), point("title", "name", department, pay),
            point("letter", "name", title, department, pay),
            F.when(short == F.lit(first), point("short first", "surname", title, department, pay)).otherwise(point("short second", "surname", title, department, pay)),
        ),
        one_less,
    )
    return people.where("name is not null").select("person", F.explode(F.array_distinct(points)).alias("point"))


def _agreement(a: str, b: str) -> list[Column]:
    """The level of each field for the records in the structs ``a`` and ``b``; null if a value is missing."""
    def level(field: str, *tests: Column) -> Column:
        found = F.when(F.col(f"{a}.{field}").isNull() | F.col(f"{b}.{field}").isNull(), F.lit(None).cast("string"))
        for (name, _), test in zip(LEVELS[field], tests):
            found = found.when(test, name)
        return found.otherwise(NO_AGREEMENT).alias(field)

    same = lambda x, y: F.col(f"{a}.{x}") == F.col(f"{b}.{y}")
    near_name = F.levenshtein(F.col(f"{a}.name"), F.col(f"{b}.name"), 1) >= 0
    near_pay = F.abs(F.col(f"{a}.pay") - F.col(f"{b}.pay")) <= F.greatest(f"{a}.pay", f"{b}.pay") / 10
    tests = {"name": (same("name", "name"), near_name, same("surname", "name") | same("name", "surname")), "pay": (same("pay", "pay"), near_pay)}
    return [level(field, *tests.get(field, (same(field, field),))) for field in LEVELS]


def chance_agreement(people: DataFrame) -> dict[str, dict[str, float]]:
    """How often two strangers reach each level of each field, from the frequencies of all values."""
    values = sorted({value for levels in LEVELS.values() for _, value in levels})
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("field"), F.col(v).cast("string").alias("value")) for v in values]))
    counts = people.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    found = {r.field: r.same / r.total**2 for r in counts.groupBy("field").agg(F.sum(F.col("n") * F.col("n")).alias("same"), F.sum("n").alias("total")).collect()}
    chances = {}
    for field, levels in LEVELS.items():
        chances[field] = {level: min(max(found.get(value, 0.5), 1e-12), 0.99) for level, value in levels}
        chances[field][NO_AGREEMENT] = max(1 - sum(chances[field].values()), 0.01)
    return chances


def learn_agreement(patterns: list[tuple[dict[str, str | None], float]], chances: dict[str, dict[str, float]]) -> dict[str, dict[str, float]]:
    """How often two records of one person reach each level, by expectation maximisation over
    ``patterns`` (the level of each field, and the weight of the pairs that have them)."""
    ours = {field: {level: (0.9 if k == 0 else 0.1 / (len(levels) - 1)) for k, level in enumerate(levels)} for field, levels in chances.items()}
    share = 0.5
    for _ in range(ROUNDS):
        sums = {field: dict.fromkeys(levels, 1e-3) for field, levels in chances.items()}
        matched = 0.0
        for levels, weight in patterns:
            known = [(f, v) for f, v in levels.items() if v is not None]
            same = share * prod(ours[f][v] for f, v in known)
            belief = weight * same / (same + (1 - share) * prod(chances[f][v] for f, v in known))
            matched += belief
            for f, v in known:
                sums[f][v] += belief
        share = min(max(matched / max(sum(w for _, w in patterns), 1e-9), 1e-6), 1 - 1e-6)
        ours = {f: {v: n / sum(levels.values()) for v, n in levels.items()} for f, levels in sums.items()}
    return ours


def match_employees(first: DataFrame, second: DataFrame, least: float = 0.5) -> DataFrame:
    """The best match in ``first`` of each record of ``second`` that has one with a probability of at
    least ``least``: ``file_name, record_no, match_file_name, match_record_no, probability``.

    Both hold ``file_name, record_no`` and the columns of parsed employee records.  Records with
    equal contents are one person: the first of them is given as the match, and each of them is
    matched.  Of equally likely matches the first record wins.  Records without a name are never
    matched.
    """
    ours, theirs = materialize(_people(first), "people"), materialize(_people(second), "people")
    met = _meeting_points(ours, True).withColumnRenamed("person", "a_person").join(_meeting_points(theirs, False).withColumnRenamed("person", "b_person"), "point")
    whole = lambda people, side: people.select(F.col("person").alias(f"{side}_person"), F.struct(*people.columns).alias(side))
    pairs = (
        met.select("a_person", "b_person").distinct()
        .join(whole(ours, "a"), "a_person").join(whole(theirs, "b"), "b_person")
        .select("b_person", F.col("a.record").alias("record"), *_agreement("a", "b"))
    )
    pairs = materialize(pairs, "compared-people")
    # The pairs of a person count as one together.  There are at most a few hundred patterns.
    partners = pairs.groupBy("b_person").agg((1 / F.count("*")).alias("weight"))
    patterns = pairs.join(partners, "b_person").groupBy(*LEVELS).agg(F.sum("weight").alias("weight")).collect()
    chances = chance_agreement(ours)
    learnt = learn_agreement([({f: r[f] for f in LEVELS}, r["weight"]) for r in patterns], chances)

    odds = F.lit(1 / max(ours.count(), 1))
    for field, levels in chances.items():
        worth = F.lit(1.0)
        for level, chance in levels.items():
            worth = F.when(F.col(field) == level, learnt[field][level] / chance).otherwise(worth)
        odds = odds * worth
    best = (
        pairs.select("b_person", "record", odds.alias("odds")).groupBy("b_person")
        .agg(F.sum("odds").alias("all"), F.max("odds").alias("most"), F.min(F.struct((-F.col("odds")).alias("back"), "record")).alias("best"))
        .select("b_person", F.col("best.record").alias("match"), (F.col("most") / (1 + F.col("all"))).alias("probability"))
        .where(F.col("probability") >= least)
    )
    return second.select("file_name", "record_no", _content().alias("b_person")).join(materialize(best, "matched-people"), "b_person").select(
        "file_name", "record_no", F.col("match.file_name").alias("match_file_name"), F.col("match.record_no").alias("match_record_no"), "probability"
    )
