"""Spelling variants against a comparison of every word with every other."""

import random

import pytest

from tallyspark.llm import variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


@pytest.mark.parametrize("tile", [variants.TILE, 40])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(variants, "TILE", tile)
    pick = random.Random(4)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(7, 9))): pick.choice([2, 3, 30, 40, 500]) for _ in range(300)}
    counts |= {"x" * 5000: 2, "x" * 5001: 20, "x" * 5002: 200}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    occurrences = words.selectExpr("explode(array_repeat(word, n)) word", "n").unionByName(
        spark.createDataFrame([("once" * 2, 1), ("short", 1), ("short", 1), (None, 1), ("", 1)], "word string, n int")
    )
    found = variants.group_variants(occurrences).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert len(found) == len(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Größere, GRÖSSERE größere-x ÀÉÎÕÜÝß abcdefg1"), (2, None), (3, "")], "doc_id int, text string")
    found = variants.word_occurrences(docs).collect()
    assert sorted(r.word for r in found) == sorted(["größere", "grÖssere", "größere", "ÀÉÎÕÜÝß", "abcdefg"])
    assert variants.group_variants(variants.word_occurrences(docs.limit(0))).count() == 0
