"""Text statistics over a table of lines (``text_lines``: doc_id, line_no, line).

Three tokenizers give three different answers and are kept apart:

* whitespace tokens (runs of ASCII whitespace, punctuation attached, JVM split rules),
* non-word tokens (every single character other than ASCII letters, digits, underscore),
* delimited tokens (runs outside tab, pipe, apostrophe and space; never empty).

Every job is a scan, a generator (``explode``), and a partially aggregated ``groupBy``: a word
holding a third of all tokens costs one row per task in the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.parsing import contains_all
from tallyspark.functions.tokens import (
    characters,
    delimited_tokens,
    first_field,
    nonword_tokens,
    whitespace_tokens,
)
from tallyspark.operators.relational import count_rows, having_count, rank_within
from tallyspark.session import fresh_path, list_in_few_tasks, materialize, small_files_together
from tallyspark.sinks.files import (
    read_back_pairs,
    shard_of_file,
    write_delimited,
    write_hash_partitioned,
    write_outputs,
)
from tallyspark.sources.avro import read_avro, record_schema, write_avro
from tallyspark.sources.tables import read_table

# Keywords counted by default, and the terms a matching line must all contain.
DEFAULT_KEYWORDS = ("hadoop", "java")
DEFAULT_TERMS = ("BSD", "http")


def _lines(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, "text_lines", [*extra, "line"])


# --------------------------------------------------------------------------- word counts


def tokens(lines: DataFrame, tokenizer=whitespace_tokens, lower: bool = False,
           keep_empty: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence, in a ``word`` column."""
    text = F.lower(F.col("line")) if lower else F.col("line")
    out = lines.select(*keep, F.explode(tokenizer(text)).alias("word"))
    return out if keep_empty else out.where(F.col("word") != "")


def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive whitespace word count; the empty token is a word."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keyword_count(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Occurrences of the keywords as whole lower-cased whitespace tokens; an absent keyword
    gives no row.  The filter runs before the shuffle, so only keyword rows move."""
    return (
        tokens(lines, lower=True)
        .where(F.col("word").isin(list(keywords)))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_words(lines: DataFrame, min_count: int = 25) -> DataFrame:
    """Lower-cased whitespace words with ``n >= min_count``, sorted by word."""
    counts = tokens(lines, lower=True).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return having_count(counts, min_count, ">=").orderBy("word")


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Number of distinct lower-cased whitespace tokens, the empty token included."""
    return tokens(lines, lower=True).agg(F.count_distinct("word").alias("n"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of :func:`vocabulary_size`: fixed memory per task, no shuffle
    of the vocabulary."""
    return tokens(lines, lower=True).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n")
    )


def delimited_word_count(lines: DataFrame, delimiters: Sequence[str] = ("\t", "|", "'", " ")) -> DataFrame:
    """Case-sensitive count of runs of characters outside the delimiter set."""
    return (
        tokens(lines, tokenizer=lambda c: delimited_tokens(c, delimiters))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def nonword_word_count(lines: DataFrame) -> DataFrame:
    """Lower-cased count of tokens split at every single non-word character."""
    return (
        tokens(lines, tokenizer=nonword_tokens, lower=True)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def words_above_threshold(counts: DataFrame, threshold: int = 3) -> DataFrame:
    """Words whose count is strictly above ``threshold``."""
    return having_count(counts, threshold, ">")


def letter_frequency_from_counts(frequent: DataFrame) -> DataFrame:
    """Character totals weighted by word counts, sorted by character.

    Exploding the aggregated vocabulary (not every occurrence) gives the same totals as
    subtracting the infrequent words from all occurrences, with one row per distinct word.
    The empty word contributes to the empty letter.
    """
    return (
        frequent.select(F.explode(characters(F.col("word"))).alias("letter"), "n")
        .groupBy("letter")
        .agg(F.sum("n").alias("n"))
        .orderBy("letter")
    )


def letter_frequency(lines: DataFrame, threshold: int = 3) -> DataFrame:
    return letter_frequency_from_counts(words_above_threshold(nonword_word_count(lines), threshold))


def tab_line_count(lines: DataFrame) -> DataFrame:
    """Records of a tab-separated file after taking each line's first field: one per line."""
    return count_rows(lines.select(first_field(F.col("line"), "\t").alias("field")))


def matching_line_count(lines: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Lines containing every term as a case-sensitive substring."""
    return count_rows(lines.where(contains_all(F.col("line"), terms)))


def word_count_by_document(lines: DataFrame) -> DataFrame:
    """Lower-cased non-empty whitespace word counts per ``doc_id``."""
    return (
        tokens(lines, lower=True, keep_empty=False, keep=["doc_id"])
        .groupBy("doc_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words_per_document(lines: DataFrame, k: int = 3) -> DataFrame:
    """Each document's words ranked by count, ties sharing a rank, ``rank <= k``."""
    return rank_within(word_count_by_document(lines), "doc_id", [F.col("n").desc()], k)


def document_key_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic words of every document of ``doc_id, line`` rows.

    Words are runs of letters, marks and numbers of the lower-cased text.  A word scores its
    count in the document times ``ln(documents / documents with the word)``, rounded to 6
    decimals; equal scores go by word.  Counts and document frequencies are written before
    they are joined, so Spark can split the rows of a word that most documents hold.
    """
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    counts = materialize(
        lines.select("doc_id", F.explode(words).alias("word")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n")),
        "document-words",
    )
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")), "document-frequencies")
    documents = counts.select("doc_id").distinct().count()
    score = F.round(F.col("n") * F.log(F.lit(float(documents)) / F.col("n_docs")), 6)
    best = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), "word")
    return (
        counts.join(spread, "word").withColumn("score", score)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("doc_id", "rank", "word", "n", "n_docs", "score")
    )


def key_terms_of_files(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """:func:`document_key_terms` of text files stored as ``<folder>/doc_id=<id>/<any name>``."""
    list_in_few_tasks(spark)
    files = spark.read.option("lineSep", "\n").schema("value string, doc_id bigint").text(folder)
    with small_files_together(spark):  # the files are read inside, when their words are counted
        return document_key_terms(files.withColumnRenamed("value", "line"), k)


# Largest frequent-items sketch the job asks for (counters per task); Spark accepts up to
# one million.
MAX_SKETCH_ITEMS = 1 << 19
SKETCH_BUCKETS = 64


def approx_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words whose count exceeds ``share`` of all non-empty lower-cased tokens, with
    estimated counts, from one pass with a mergeable frequent-items sketch.

    Words are dealt by hash into buckets with a sketch of ``m`` counters each (Spark's
    ``approx_top_k``); tasks ship only sketches, never their vocabulary, and the buckets merge
    in parallel.  The estimate error is at most ``3.5 / m`` of a bucket's tokens, so with ``m >= 70 / share`` it stays within
    ``0.05 * share`` of the total.  Reporting words estimated above ``0.95 * share`` of the
    total then includes every word above ``share`` and excludes every word below
    ``0.9 * share``; at most ``1 / (0.9 * share)`` words can qualify, which bounds ``k``.
    For shares below about ``1.3e-4`` the sketches are sized for buckets that hold an even part
    of the tokens, twice over; a share too small even for that is an error.
    """
    m = 1
    while m * SKETCH_BUCKETS < 2 * 70.0 / share or m < 70.0 / share and m < MAX_SKETCH_ITEMS:
        m <<= 1
    if m > MAX_SKETCH_ITEMS:
        raise ValueError(f"share {share} is too small for sketches; count the words instead")
    k = min(m, math.ceil(1.0 / (0.9 * share)) + 1)
    words = tokens(lines, lower=True, keep_empty=False)
    found = materialize(
        words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCH_BUCKETS)).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {k}, {m})").alias("top")),
        "frequent-words",
    )
    total = found.agg(F.sum("n")).first()[0] or 0
    return (
        found.select(F.explode("top").alias("t"))
        .where(F.col("t.count") > 0.95 * share * total)
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n"))
    )


# --------------------------------------------------------------------------- runners


def run_word_count(spark: SparkSession, root: str, out: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Word count written as ``word<TAB>n`` text sorted by word; returns the rows read back."""
    out = out or fresh_path(spark, "word_count")
    write_delimited(word_count(_lines(spark, root)).orderBy("word"), out, "\t", mode)
    return read_back_pairs(spark, out, "word", "n")


def run_word_count_sharded(spark: SparkSession, root: str, out: str | None = None,
                           n: int = 2, mode: str = "errorifexists") -> DataFrame:
    """Word count written as ``n`` shards with disjoint words, each sorted by word."""
    out = out or fresh_path(spark, "word_count_sharded")
    counts = word_count(_lines(spark, root)).persist()
    write_hash_partitioned(counts, out, "word", n, "\t", mode)
    counts.unpersist()
    pairs = spark.read.option("lineSep", "\n").text(out).select("value", shard_of_file().alias("shard"))
    pattern = r"(?s)\A(.*)\t([0-9]+)\z"
    return pairs.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
        "shard",
    )


def run_keyword_count(spark: SparkSession, root: str,
                      keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    return keyword_count(_lines(spark, root), keywords)


def run_frequent_words(spark: SparkSession, root: str, min_count: int = 25) -> DataFrame:
    return frequent_words(_lines(spark, root), min_count)


def run_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size(_lines(spark, root))


def run_approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return approx_vocabulary_size(_lines(spark, root))


def run_delimited_word_count(spark: SparkSession, root: str) -> DataFrame:
    return delimited_word_count(_lines(spark, root))


# Avro record layout of the stored word count.
WORD_COUNT_AVRO_SCHEMA = record_schema("WordCount", [("key", "string"), ("value", "int")])


def run_word_count_avro(spark: SparkSession, root: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Word count stored as Avro ``{key: string, value: int}``; returns the records read back."""
    out = out or fresh_path(spark, "word_count_avro")
    pairs = word_count(_lines(spark, root)).select(
        F.col("word").alias("key"), F.col("n").cast("int").alias("value")
    )
    write_avro(pairs, out, WORD_COUNT_AVRO_SCHEMA, mode)
    return read_avro(spark, out)


def run_nonword_word_count(spark: SparkSession, root: str) -> DataFrame:
    return nonword_word_count(_lines(spark, root))


def run_words_above_threshold(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    return words_above_threshold(nonword_word_count(_lines(spark, root)), threshold)


def run_letter_frequency(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    return letter_frequency(_lines(spark, root), threshold)


def run_word_letter_report(spark: SparkSession, root: str, threshold: int = 3,
                           out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Three results of one job in ``counts``, ``frequent`` and ``letters`` folders of
    ``(key,n)`` lines.

    The word counts are computed once: they are written first and the two derived results
    are computed from the written counts, which also cuts the lineage.
    """
    out = (out or fresh_path(spark, "word_letter_report")).rstrip("/")
    write_outputs({"counts": nonword_word_count(_lines(spark, root))}, out, mode)
    counts = _read_report(spark, f"{out}/counts").withColumnRenamed("key", "word")
    frequent = words_above_threshold(counts, threshold)
    write_outputs(
        {"frequent": frequent, "letters": letter_frequency_from_counts(frequent)}, out, mode
    )
    return (
        _read_report(spark, f"{out}/counts").withColumn("output", F.lit("counts"))
        .unionByName(_read_report(spark, f"{out}/frequent").withColumn("output", F.lit("frequent")))
        .unionByName(_read_report(spark, f"{out}/letters").withColumn("output", F.lit("letters")))
        .select("output", "key", "n")
    )


def _read_report(spark: SparkSession, path: str) -> DataFrame:
    pattern = r"(?s)\A\((.*),([0-9]+)\)\z"
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def run_tab_line_count(spark: SparkSession, root: str) -> DataFrame:
    return tab_line_count(_lines(spark, root))


def run_matching_line_count(spark: SparkSession, root: str,
                            terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    return matching_line_count(_lines(spark, root), terms)


def run_word_count_by_document(spark: SparkSession, root: str) -> DataFrame:
    return word_count_by_document(_lines(spark, root, "doc_id"))


def run_top_words_per_document(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return top_words_per_document(_lines(spark, root, "doc_id"), k)


def run_approx_frequent_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    return approx_frequent_words(_lines(spark, root), share)


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over a view ``text_lines`` that state the exact results above.  The
# character class spells out the JVM's \s: space, tab, LF, VT, FF, CR.

_WS_TOKENS = r"""
tok AS (
  SELECT {keep} unnest(CASE
           WHEN line = '' THEN ['']
           WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
         END) AS word
  FROM (SELECT {keep} {text} AS line FROM text_lines))"""

_NONWORD_TOKENS = r"""
tok AS (
  SELECT unnest(CASE
           WHEN line = '' THEN ['']
           WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]')
         END) AS word
  FROM (SELECT lower(line) AS line FROM text_lines))"""

WORD_COUNT_SQL = "WITH " + _WS_TOKENS.format(keep="", text="line") + """
SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word"""

WORD_COUNT_AVRO_SQL = "WITH " + _WS_TOKENS.format(keep="", text="line") + """
SELECT word AS key, count(*)::INTEGER AS value FROM tok GROUP BY word"""

KEYWORD_COUNT_SQL = "WITH " + _WS_TOKENS.format(keep="", text="lower(line)") + """
SELECT word, count(*)::BIGINT AS n FROM tok WHERE word IN ('hadoop', 'java') GROUP BY word"""

FREQUENT_WORDS_SQL = "WITH " + _WS_TOKENS.format(keep="", text="lower(line)") + """
SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word HAVING count(*) >= 25"""

VOCABULARY_SIZE_SQL = "WITH " + _WS_TOKENS.format(keep="", text="lower(line)") + """
SELECT count(DISTINCT word)::BIGINT AS n FROM tok"""

DELIMITED_WORD_COUNT_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(line, '[^\t|'' ]+')) AS word FROM text_lines)
SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word"""

NONWORD_WORD_COUNT_SQL = "WITH " + _NONWORD_TOKENS + """
SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word"""

WORDS_ABOVE_THRESHOLD_SQL = "WITH " + _NONWORD_TOKENS + """
SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word HAVING count(*) > 3"""

LETTER_FREQUENCY_SQL = "WITH " + _NONWORD_TOKENS + """,
freq AS (SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word HAVING count(*) > 3),
letters AS (
  SELECT unnest(CASE WHEN word = '' THEN [''] ELSE string_split(word, '') END) AS letter, n
  FROM freq)
SELECT letter, sum(n)::BIGINT AS n FROM letters GROUP BY letter"""

WORD_LETTER_REPORT_SQL = "WITH " + _NONWORD_TOKENS + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word),
freq AS (SELECT word, n FROM counts WHERE n > 3),
letters AS (
  SELECT unnest(CASE WHEN word = '' THEN [''] ELSE string_split(word, '') END) AS letter, n
  FROM freq)
SELECT 'counts' AS output, word AS key, n FROM counts
UNION ALL SELECT 'frequent', word, n FROM freq
UNION ALL SELECT 'letters', letter, sum(n)::BIGINT FROM letters GROUP BY letter"""

DOCUMENT_KEY_TERMS_SQL = r"""
WITH lines AS (SELECT doc_id, any_value(line) AS line FROM text_lines GROUP BY doc_id, line_no),
words AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+')) AS word FROM lines),
counts AS (SELECT doc_id, word, count(*)::BIGINT AS n FROM words GROUP BY ALL),
spread AS (SELECT word, count(*)::BIGINT AS n_docs FROM counts GROUP BY word),
scored AS (
  SELECT doc_id, word, n, n_docs,
         round(n * ln((SELECT count(DISTINCT doc_id) FROM counts)::DOUBLE / n_docs), 6) AS score
  FROM counts JOIN spread USING (word))
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INT AS rank, word, n, n_docs, score
FROM scored QUALIFY rank <= 10"""

TAB_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM text_lines"

MATCHING_LINE_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM text_lines
WHERE contains(line, 'BSD') AND contains(line, 'http')"""

WORD_COUNT_BY_DOCUMENT_SQL = "WITH " + _WS_TOKENS.format(keep="doc_id,", text="lower(line)") + """
SELECT doc_id, word, count(*)::BIGINT AS n FROM tok WHERE word <> '' GROUP BY doc_id, word"""

TOP_WORDS_PER_DOCUMENT_SQL = "WITH " + _WS_TOKENS.format(keep="doc_id,", text="lower(line)") + """,
counts AS (SELECT doc_id, word, count(*)::BIGINT AS n FROM tok WHERE word <> '' GROUP BY doc_id, word),
ranked AS (SELECT *, rank() OVER (PARTITION BY doc_id ORDER BY n DESC)::INTEGER AS rank FROM counts)
SELECT doc_id, word, n, rank FROM ranked WHERE rank <= 3"""
