"""Phrase search in a text corpus, answered from a stored index of word positions.

The index has one row for each word of the corpus, with the two words after it.  Phrases of up to three
words are thus looked up directly.  A longer one is looked up by the rarest three neighbouring words in it;
only there are its other words looked up, each at its one possible place.  Searches read the word buckets
that they need and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

WORD = r"([\p{L}\p{M}\p{N}]+)"
# Lines of a document that are numbered together, so that no task needs a whole document.
CHUNK_LINES = 10_000
RUN = ["word", "next_word", "third_word"]


def phrase_words(text: Column) -> Column:
    """The runs of letters, marks and numbers in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(1))


def build_phrase_index(lines: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the index of ``lines`` (``doc_id, line_no, line``) to ``path``.

    Rows equal in document and line number are copies of one line.  Words follow each other in the order
    of lines, over their ends.  ``buckets`` divides the words into folders; take more for a large corpus.
    """
    parts = Window.partitionBy("doc_id").orderBy("chunk")
    in_part = Window.partitionBy("doc_id", "chunk").orderBy("line_no")
    earlier = (Window.unboundedPreceding, -1)

    def two(*words: Column) -> Column:
        """The first two of the words in these arrays, of which some may be null."""
        return F.slice(F.concat(*[F.coalesce(w, F.array().cast("array<string>")) for w in words]), 1, 2)

    own = lines.dropDuplicates(["doc_id", "line_no"]).select("doc_id", "line_no", phrase_words(F.col("line")).alias("words"))
    own = own.where(F.size("words") > 0).withColumn("chunk", F.floor(F.col("line_no") / CHUNK_LINES))
    begin = F.slice("words", 1, 2)
    numbered = materialize(own.select(
        "*", F.coalesce(F.sum(F.size("words")).over(in_part.rowsBetween(*earlier)), F.lit(0)).alias("first"),
        two(F.lead(begin).over(in_part), F.lead(begin, 2).over(in_part)).alias("following"),
    ), "numbered-words")
    chunks = numbered.groupBy("doc_id", "chunk").agg(
        F.sum(F.size("words")).alias("size"), F.min_by(two(F.col("words"), F.col("following")), "line_no").alias("begin")
    ).select(
        "doc_id", "chunk", F.coalesce(F.sum("size").over(parts.rowsBetween(*earlier)), F.lit(0)).alias("before"),
        two(F.lead("begin").over(parts), F.lead("begin", 2).over(parts)).alias("next_chunk"),
    )
    placed = numbered.join(materialize(chunks, "chunk-places"), ["doc_id", "chunk"]).select(
        "doc_id", "line_no", "words", (F.col("before") + F.col("first")).alias("first"),
        F.concat("words", two(F.col("following"), F.col("next_chunk"))).alias("text"),
    )
    text = F.col("text")
    runs = F.transform("words", lambda word, at: F.struct(
        word.alias("word"), F.get(text, at + 1).alias("next_word"), F.get(text, at + 2).alias("third_word")))
    (
        placed.select("doc_id", "line_no", "first", F.posexplode(runs).alias("at", "run"))
        .select(
            "run.*", "doc_id", (F.col("first") + F.col("at")).alias("place"), "line_no",
            F.pmod(F.xxhash64("run.word"), F.lit(buckets)).cast("int").alias("bucket"),
        )
        .hint("rebalance", "bucket").sortWithinPartitions("bucket", *RUN)
        .write.partitionBy("bucket").parquet(path)
    )
    spark = lines.sparkSession
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/_buckets")


def find_phrases(spark: SparkSession, path: str, phrases: DataFrame) -> DataFrame:
    """``phrase, doc_id, n, first_line`` for every document with one of the ``phrases`` (column ``phrase``).

    Case and punctuation don't matter; the result names a phrase by its words with single spaces.  ``n``
    counts its occurrences, which may overlap, and ``first_line`` is the line where the first one begins.
    Null phrases and those without words are found nowhere.
    """
    buckets = spark.read.parquet(f"{path}/_buckets").first().buckets
    words = F.col("words")
    wanted = phrases.select(phrase_words(F.col("phrase")).alias("words")).where(F.size(words) > 0).distinct()
    wanted = materialize(wanted.select(F.array_join(words, " ").alias("phrase"), "words"), "wanted-phrases")
    used = wanted.select(F.explode("words").alias("word")).select(F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket"))
    index = spark.read.parquet(path).where(F.col("bucket").isin([r.bucket for r in used.distinct().collect()])).drop("bucket")

    n = F.size(words)
    found = []
    for length in sorted(r.length for r in wanted.select(F.least(n, F.lit(len(RUN) + 1)).alias("length")).distinct().collect()):
        if length <= len(RUN):
            exact = wanted.where(n == length).select("phrase", *[F.get(words, F.lit(i)).alias(c) for i, c in enumerate(RUN[:length])])
            found.append(index.join(exact, RUN[:length]).select("phrase", "doc_id", "line_no"))
        else:
            found.append(_find_long(index, wanted.where(n >= length)))
    if not found:
        return index.select(F.lit("").alias("phrase"), "doc_id", F.lit(0).cast("long").alias("n"), F.col("line_no").alias("first_line")).limit(0)
    places = reduce(DataFrame.unionByName, found)
    return places.groupBy("phrase", "doc_id").agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))


def _find_long(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``phrase, doc_id, line_no`` of each occurrence of phrases with more words than a row of the index."""
    words, more = F.col("words"), len(RUN) - 1
    runs = wanted.select("phrase", "words", F.posexplode(F.slice(words, F.lit(1), F.size(words) - more)).alias("at", "word"))
    runs = runs.select("phrase", (F.size(words) - more).alias("runs"), "at", "word", *[F.get(words, F.col("at") + i).alias(c) for i, c in enumerate(RUN) if i])
    frequency = index.join(runs.select(*RUN).distinct(), RUN, "left_semi").groupBy(*RUN).count()
    counted = runs.join(materialize(frequency, "run-counts"), RUN)
    rarest = counted.groupBy("phrase").agg(F.min_by("at", F.struct("count", "at")).alias("at"), F.count("*").alias("known"), F.first("runs").alias("runs"))
    # A phrase with words that nowhere follow each other is left out here.
    anchors = materialize(rarest.where("known = runs").join(runs.drop("runs"), ["phrase", "at"]), "rarest-runs")
    starts = index.join(anchors, RUN).select("phrase", "doc_id", (F.col("place") - F.col("at")).alias("start"), "runs")
    checks = starts.join(runs.drop("runs"), "phrase").withColumn("place", F.col("start") + F.col("at"))
    return checks.join(index, [*RUN, "doc_id", "place"]).groupBy("phrase", "doc_id", "start").agg(
        F.count("*").alias("found"), F.first("runs").alias("runs"), F.min("line_no").alias("line_no")
    ).where("found = runs").select("phrase", "doc_id", "line_no")
