"""Phrase search against a scan of all words."""

import random
import re

import pytest

from tallyspark.plans import phrases


@pytest.mark.parametrize("chunk", [phrases.CHUNK_LINES, 2])
def test_phrases_are_found_as_by_a_full_scan(spark, scratch_dir, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_LINES", chunk)
    pick = random.Random(1)
    rows = [(d, i, " ".join(pick.choice(["a", "B,", "b", "É1", "-", "c's"]) for _ in range(pick.randint(0, 7)))) for d in range(9) for i in range(1, 13)]
    lines = spark.createDataFrame(rows + rows[:20], "doc_id long, line_no int, line string")
    phrases.build_phrase_index(lines, f"{scratch_dir}/index", buckets=4)
    asked = ["a", "A b", "b b", "b, a? b", "é1 c s b", "s s", "b b b b", "a zebra", "zebra", "", "--", None, "a  B", "c s a b a b"]
    found = phrases.find_phrases(spark, f"{scratch_dir}/index", spark.createDataFrame([(p,) for p in asked], "phrase string")).collect()
    expected = set()
    for doc in range(9):
        words = [(w, i) for d, i, line in rows if d == doc for w in re.findall(r"\w+", line.lower())]
        for phrase in {tuple(re.findall(r"\w+", p.lower())) for p in asked if p} - {()}:
            at = [i for i in range(len(words)) if tuple(w for w, _ in words[i:i + len(phrase)]) == phrase]
            if at:
                expected.add((" ".join(phrase), doc, len(at), words[at[0]][1]))
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 30


def test_three_words_are_looked_up_at_once(spark, scratch_dir):
    """However common their pairs are: the index is joined with the phrases once, and no place is checked again."""
    lines = spark.createDataFrame([(1, 1, "a b a b a b"), (1, 2, "c"), (2, 1, "b c a")], "doc_id long, line_no int, line string")
    phrases.build_phrase_index(lines, f"{scratch_dir}/index", buckets=2)
    found = phrases.find_phrases(spark, f"{scratch_dir}/index", spark.createDataFrame([("a b c",)], "phrase string"))
    assert [tuple(r) for r in found.collect()] == [("a b c", 1, 1, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
