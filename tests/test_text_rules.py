"""Tokenizer and text-job rules on small invented lines."""

from pyspark.sql import functions as F

from tallyspark.functions.tokens import characters, delimited_tokens, nonword_tokens, whitespace_tokens
from tallyspark.operators.relational import without
from tallyspark.plans import text


def _lines(spark, lines, doc_ids=None):
    rows = [(doc_ids[i] if doc_ids else 1, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_id bigint, line_no int, line string")


def _split(spark, fn, value):
    return spark.createDataFrame([(value,)], "line string").select(fn(F.col("line")).alias("t")).first().t


def test_whitespace_split_follows_jvm_rules(spark):
    assert _split(spark, whitespace_tokens, "") == [""]
    assert _split(spark, whitespace_tokens, " \t ") == []
    assert _split(spark, whitespace_tokens, "  a  b \t") == ["", "a", "b"]
    assert _split(spark, whitespace_tokens, "a\x0bb\x0cc\rd\ne") == ["a", "b", "c", "d", "e"]
    assert _split(spark, whitespace_tokens, "é 語 \t\n\x0b\x0c\r") == ["é", "語"]
    assert _split(spark, whitespace_tokens, "a\u2003 ") == ["a\u2003"]
    # a no-break space is not ASCII whitespace
    assert _split(spark, whitespace_tokens, "a b") == ["a b"]
    assert _split(spark, whitespace_tokens, "Hadoop, it's") == ["Hadoop,", "it's"]


def test_nonword_split_keeps_empty_tokens_between_separators(spark):
    assert _split(spark, nonword_tokens, "a, b.") == ["a", "", "b"]
    assert _split(spark, nonword_tokens, "café") == ["caf"]
    assert _split(spark, nonword_tokens, ",,,") == []
    assert _split(spark, nonword_tokens, ",a") == ["", "a"]
    assert _split(spark, nonword_tokens, "") == [""]
    assert _split(spark, nonword_tokens, "snake_case 42") == ["snake_case", "42"]
    assert _split(spark, nonword_tokens, None) is None
    # a character beyond 16 bits is one separator; other alphabets, digits and line ends are separators too
    assert _split(spark, nonword_tokens, "a\U0001f600b\U0001f600") == ["a", "b"]
    assert _split(spark, nonword_tokens, "\u0663a\u2028b\n\u0085c\r\n語") == ["", "a", "b", "", "c"]
    assert _split(spark, nonword_tokens, " " * 200_000) == []
    assert _split(spark, nonword_tokens, "a" * 200_000 + "." * 200_000) == ["a" * 200_000]


def test_nonword_split_looks_for_the_last_word_from_the_end(spark):
    plan = text.letter_frequency(_lines(spark, ["a, b."]))._jdf.queryExecution().toString()
    assert "regexp_extract" in plan and "regexp_replace" not in plan and "A-Z" not in plan


def test_delimited_tokens_never_empty(spark):
    assert _split(spark, delimited_tokens, "it's a|b\tc  d") == ["it", "s", "a", "b", "c", "d"]
    assert _split(spark, delimited_tokens, "||''") == []
    assert _split(spark, delimited_tokens, "x,y.z\r") == ["x,y.z\r"]


def test_characters_of_empty_word(spark):
    assert _split(spark, characters, "") == [""]
    assert _split(spark, characters, "aab") == ["a", "a", "b"]


def test_word_count_sums_to_token_count_and_ignores_partitioning(spark):
    lines = _lines(spark, ["", "  x y", "x\t", "   ", "Y y y.", "x"] * 3)
    counts = {r.word: r.n for r in text.word_count(lines).collect()}
    assert counts == {"": 6, "x": 9, "y": 6, "Y": 3, "y.": 3}
    assert sum(counts.values()) == lines.select(F.explode(whitespace_tokens(F.col("line")))).count()
    one = sorted(text.word_count(lines.repartition(1)).collect())
    many = sorted(text.word_count(lines.repartition(7)).collect())
    assert one == many


def test_keyword_count_matches_whole_lower_cased_tokens(spark):
    lines = _lines(spark, ["Hadoop, hadoop HADOOP", "java javascript", "hadoop"])
    assert sorted(map(tuple, text.keyword_count(lines).collect())) == [("hadoop", 3), ("java", 1)]
    assert text.keyword_count(lines, ["absent"]).count() == 0


def test_frequent_words_threshold_is_inclusive_and_sorted(spark):
    lines = _lines(spark, ["a"] * 24 + ["B"] * 25 + ["c"] * 26)
    assert [tuple(r) for r in text.frequent_words(lines, 25).collect()] == [("b", 25), ("c", 26)]


def test_words_above_threshold_is_strict(spark):
    lines = _lines(spark, ["is a is a is a", "java java java java"])
    counts = text.nonword_word_count(lines)
    got = sorted(map(tuple, text.words_above_threshold(counts, 3).collect()))
    assert got == [("java", 4)]


def test_letter_frequency_equals_subtracting_rare_words(spark):
    lines = _lines(spark, ["aa b, aa. c", "b b b aa", "zz"])
    expected_words = text.tokens(lines, tokenizer=nonword_tokens, lower=True)
    rare = text.nonword_word_count(lines).where(F.col("n") <= 1)
    kept = without(expected_words, rare, "word")
    expected = {
        r.letter: r.n
        for r in kept.select(F.explode(characters(F.col("word"))).alias("letter"))
        .groupBy("letter").count().withColumnRenamed("count", "n").collect()
    }
    got = {r.letter: r.n for r in text.letter_frequency(lines, 1).collect()}
    assert got == expected
    letters = [r.letter for r in text.letter_frequency(lines, 1).collect()]
    assert letters == sorted(letters)


def test_vocabulary_counts_empty_token_once(spark):
    lines = _lines(spark, ["", "", " A a", "b"])
    assert text.vocabulary_size(lines).first().n == 3
    assert text.vocabulary_size(lines.limit(0)).first().n == 0


def test_tab_and_matching_line_counts(spark):
    lines = _lines(spark, ["a\tb", "", "   ", "BSD license http://x", "bsd http", "BSD https"])
    assert text.tab_line_count(lines).first().n == 6
    assert text.matching_line_count(lines, ["BSD", "http"]).first().n == 2


def test_top_words_per_document_keeps_ties(spark):
    lines = _lines(spark, ["a a b b c d", "x"], doc_ids=[1, 2])
    got = sorted(map(tuple, text.top_words_per_document(lines, 1).collect()))
    assert got == [(1, "a", 2, 1), (1, "b", 2, 1), (2, "x", 1, 1)]
