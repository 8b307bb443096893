"""Log templates, viewing sequences and site scores against brute force and a dense solution."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyspark.plans import influence, logs, sequences


def test_templates_depend_on_neither_order_nor_files(spark):
    pick, rows = random.Random(2), []
    names = ["".join(pick.choice("abcde") for _ in range(6)) for _ in range(40)]
    for i in range(600):
        rows.append(pick.choice([
            f"User {pick.choice(names)} logged in", f"User {pick.choice(names)} logged out", f"Took {i} ms", "Ready.", "", "a  b",
            f"Disk /dev/sd{i % 3} is full: {i}%",
        ]))
    expected = Counter()
    for r in rows:
        first, *rest = r.split(" ")
        expected[{"User": " ".join(["User <*>", *rest[1:]]), "Took": "Took <*> ms", "Disk": "Disk <*> is full: <*>"}.get(first, r)] += 1
    for order in (rows, sorted(rows)):
        for parts in (1, 7):
            messages = spark.createDataFrame([(r,) for r in [*order, None]], "message string").repartition(parts)
            assert {r.template: r.n for r in logs.log_templates(messages).collect()} == expected
    cut = Counter()
    for at in range(0, 600, 50):
        cut.update(logs.merge_templates(Counter(rows[at:at + 50]), 10))
    assert logs.merge_templates(cut, 10) == logs.merge_templates(Counter(rows), 10)


def test_sequences_equal_brute_force(spark):
    pick = random.Random(5)
    rows = [(u, pick.randint(1, 7), pick.randint(1, 9), pick.choice([None, 4.0])) for u in range(40) for _ in range(pick.randint(1, 9))]
    watched = {}
    for user, movie, at, _ in rows:
        mine = watched.setdefault(user, {})
        mine[movie] = min(at, mine.get(movie, at))
    counts = Counter()
    for mine in watched.values():
        order = sorted(mine, key=lambda m: (mine[m], m))
        for k in range(1, 8):
            counts.update(c for c in combinations(order, k) if all(mine[a] < mine[b] for a, b in zip(c, c[1:])))
    least = 0.05 * len(watched)
    expected = {(s[:-1], s[-1], n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= least}
    ratings = spark.createDataFrame(rows + rows[:9], "user_id long, movie_id long, rated_at long, rating double")
    found = sequences.next_movie_patterns(ratings, 0.05).collect()
    assert {(tuple(r.history), r.next_movie_id, r.viewers, r.probability) for r in found} == expected
    assert len(found) == len(expected) and max(len(r.history) for r in found) > 1
    assert sequences.next_movie_patterns(ratings.limit(0)).count() == 0


def test_site_scores_equal_a_dense_solution(spark):
    pick = random.Random(8)
    visits = [(f"u{u}", pick.choice("abcdefgh")) for u in range(60) for _ in range(pick.randint(1, 3))] + [("u1", ""), ("alone", "island"), ("twin", "island")]
    sites, users = sorted({s for _, s in visits}), sorted({u for u, _ in visits})
    links = np.zeros((len(sites), len(users)))
    for user, site in visits:
        links[sites.index(site), users.index(user)] = 1
    score = np.full(len(sites), 1 / len(sites))
    for _ in range(2000):
        support = links @ (links.T @ score)
        score = 0.15 / len(sites) + 0.85 * support / support.sum()
    rows = influence.influential_sites(spark.createDataFrame(visits * 2 + [(None, "a"), ("u1", None)], "user_name string, site string")).collect()
    assert {r.site: r.visitors for r in rows} == dict(zip(sites, links.sum(1)))
    assert {r.site: r.score for r in rows} == pytest.approx(dict(zip(sites, score)), rel=1e-3)
    assert sum(r.score for r in rows) == pytest.approx(1)
    assert influence.influential_sites(spark.createDataFrame([], "user_name string, site string")).count() == 0
