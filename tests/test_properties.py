"""Results do not depend on partitioning, and written outputs keep their formats."""

import os

import pytest

from tallyspark.plans import movies, text, visits, weather
from tests.conftest import table_dir
from tests.rows import assert_same_rows

SMALL = table_dir("sf0.001")


@pytest.mark.parametrize("job", [
    lambda s: text.run_nonword_word_count(s, SMALL),
    lambda s: text.run_top_words_per_document(s, SMALL),
    lambda s: weather.run_station_yearly_summary(s, SMALL),
    lambda s: movies.run_genre_mean_rating(s, SMALL),
    lambda s: visits.run_co_visit_components(s, SMALL),
])
def test_same_result_for_any_partition_count(spark, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_word_letter_report_folders(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    rows = text.run_word_letter_report(spark, SMALL, 3, out).collect()
    assert {r.output for r in rows} == {"counts", "frequent", "letters"}
    assert sorted(os.listdir(out)) == ["counts", "frequent", "letters"]
    letters = []
    for part in sorted(p for p in os.listdir(f"{out}/letters") if p.startswith("part-")):
        letters += [l.rstrip("\n") for l in open(f"{out}/letters/{part}")]
    keys = [l[1:l.rindex(",")] for l in letters]
    assert keys == sorted(keys) and all(l.startswith("(") and l.endswith(")") for l in letters)


def test_top_rated_csv_header(spark, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    movies.run_top_rated_titles_csv(spark, SMALL, out=out).collect()
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    headers = {open(os.path.join(out, p)).readline().rstrip("\n") for p in parts}
    assert headers == {"MovieId,Genres,Rating,Title"}


def test_word_count_files_sorted_and_avro_schema(spark, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    text.run_word_count(spark, SMALL, out).collect()
    words = []
    for part in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        words += [l.rstrip("\n").rsplit("\t", 1)[0] for l in open(os.path.join(out, part))]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    avro_out = os.path.join(scratch_dir, "wc_avro")
    back = text.run_word_count_avro(spark, SMALL, avro_out)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [("key", "string"), ("value", "int")]
