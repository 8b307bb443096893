"""Member, movie and visit rules on small invented rows."""

import random

from pyspark.sql import functions as F

from tallyspark.operators.graph import connected_components
from tallyspark.plans import members, movies, visits


def _lines(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def test_member_parsing_and_roles(spark):
    # made-up member records
    lines = _lines(spark, [
        "1|40|M|lawyer|07605", "2|55|M|lawyer|V3N4P", "3|55|M|lawyer|12345", "4|60|m|lawyer|1",
        "5|70|M| Lawyer|1", "6||M|lawyer|1", "x7|80|M|lawyer|1", "", "8|30|M", "9|30|M|lawyer|1|extra",
    ])
    parsed = {r.user_id: r for r in members.parse_members(lines).collect()}
    assert parsed[1].zip_code == 7605 and parsed[2].zip_code is None
    assert parsed[6].age is None and None in parsed and parsed[8].occupation is None
    assert members.count_users_by_role(lines).first().n == 5
    assert members.oldest_user_by_role(lines).first().user_id == 2
    assert members.oldest_user_by_role(lines, occupation="nobody").count() == 0
    assert members.count_users_by_role(lines, occupation="nobody").first().n == 0


def test_member_quarantine_reasons(spark):
    lines = _lines(spark, ["", "1|2|M", "a|2|M|x|12345", "1|2x|M|x|12345", "1|2|m|x|12345",
                           "1|2|M| X|12345", "1|2|M|x|1234A", "1|2|F|x|12345"])
    got = [r.reason for r in lines.select(members.member_rejection_reason(F.col("line")).alias("reason")).collect()]
    assert got == ["empty", "field_count", "bad_id", "bad_age", "bad_gender", "bad_occupation",
                   "bad_zip", None]


def test_family_rows_take_greatest_value_and_skip_empty(spark):
    # made-up member records
    lines = _lines(spark, ["7|30|M|writer|", "7|31|M||00123", "8||F|artist|11111"])
    rows = {r.row_key: r for r in members.family_rows(lines).collect()}
    assert dict(rows["7"].personal_details) == {"age": b"31", "gender": b"M", "zip_code": b"00123"}
    assert dict(rows["7"].prof_details) == {"occupation": b"writer"}
    assert "age" not in dict(rows["8"].personal_details)


def test_two_movie_readers_differ_on_quoted_titles(spark):
    # made-up movie records
    lines = _lines(spark, ['2,"Ramble On, The (1994)",Comedy', '3,"Say ""Hi""\nAgain",Drama|Action',
                           "4,Plain,", "x,Bad Id,Drama"])
    quoted = {r.movie_id: r for r in movies.parse_movies(lines).collect()}
    assert quoted[2].title == "Ramble On, The (1994)" and quoted[2].genres == "Comedy"
    assert quoted[3].title == 'Say "Hi"\nAgain'
    assert quoted[4].genres == "" and quoted[None].title == "Bad Id"
    naive = movies.parse_movies_naive(lines).collect()
    first = [r for r in naive if r.movie_id == 2][0]
    assert first.title == '"Ramble On' and first.genres == ' The (1994)"'
    assert len(naive) == 5


def test_genre_pattern_matches_whole_string(spark):
    lines = _lines(spark, ["1,a,Action|Adventure", "2,b,Adventure|Comedy", "3,c,Adventure"])
    ratings = spark.createDataFrame([(1, i, 5.0, 0) for i in (1, 2, 3)],
                                    "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    got = movies.top_rated_titles(movies.parse_movies(lines), ratings).collect()
    assert sorted(r.movie_id for r in got) == [1, 3]


def test_audience_keeps_duplicate_rating_rows_before_the_limit(spark):
    lines = _lines(spark, ["1,a,Adventure", "2,b,Adventure"])
    rows = [(u, 1, 5.0, 0) for u in range(100, 125)] + [(7, 2, 5.0, 0), (8, 2, 1.0, 0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    member_lines = _lines(spark, [f"{u}|30|M|programmer|12345" for u in (7, 8, 100, 101)])
    got = movies.audience_count(movies.parse_movies_naive(lines), ratings,
                                members.parse_members(member_lines)).first().n
    assert got == 2  # movie 1 fills all twenty rows, so only its raters count


def test_top_sites_counts_visits_and_duplicate_users(spark):
    users = spark.createDataFrame([("a", 17), ("b", 18), ("b", 18), ("c", 25), ("d", 26), ("e", None)],
                                  "user_name string, age int")
    vis = spark.createDataFrame(
        [("a", "s1"), ("b", "s1"), ("c", "s2"), ("c", "s2"), ("d", "s3"), ("B", "s3"), (None, "s1"),
         ("c", None)], "user_name string, site string")
    got = [tuple(r) for r in visits.top_sites_by_age_band(users, vis, 18, 25, 5).collect()]
    assert got == [("s1", 2), ("s2", 2)]
    unknown = sorted((r.user_name or "", r.site) for r in visits.unknown_visitors(users, vis).collect())
    assert unknown == [("", "s1"), ("B", "s3")]


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark, scratch_dir):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df, work_path=scratch_dir).collect()}
    expected = _union_find(edges, nodes)
    linked = {n for e in edges for n in e if e[0] != e[1]}
    assert got == {n: expected[n] for n in linked}


def test_co_visit_components_include_lonely_users(spark):
    vis = spark.createDataFrame(
        [("c", "s1"), ("b", "s1"), ("b", "s2"), ("a", "s2"), ("z", "s9"), ("y", None), (None, "s1")],
        "user_name string, site string")
    got = {r.user_name: r.component for r in visits.co_visit_components(vis).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "z": "z", "y": "y"}


def test_family_rows_match_brute_force_on_tables(spark):
    from tests.conftest import table_dir

    root = table_dir("sf0.001")
    lines = [r.line for r in spark.read.parquet(f"{root}/member_lines.parquet").collect()]
    expected = {}
    for line in lines:
        if line == "":
            continue
        f = line.split("|")
        f += [None] * (5 - len(f))
        if f[0] is None or not f[0].lstrip("+-").isdigit() or f[0][0] in "+-" and len(f[0]) == 1:
            continue
        key = str(int(f[0]))
        entry = expected.setdefault(key, {"personal": {}, "prof": {}})
        for fam, name, value in (("personal", "age", f[1]), ("personal", "gender", f[2]),
                                 ("personal", "zip_code", f[4]), ("prof", "occupation", f[3])):
            if value:
                raw = value.encode("utf-8")
                entry[fam][name] = max(entry[fam].get(name, raw), raw)
    got = members.run_member_family_rows(spark, root).collect()
    assert {r.row_key: {"personal": dict(r.personal_details), "prof": dict(r.prof_details)}
            for r in got} == expected
