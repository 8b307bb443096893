"""Benchmark passages inside training texts, found with DataFrame functions only.

Windows as long as a benchmark item are laid where a text holds a shingle of the item, at the
place the item would start; anywhere else the similarity is zero, so leaving those windows out
loses nothing.  Every window is compared by the exact weighted similarity of word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
# Benchmark shingles (24 bytes each) that are sent to every executor; beyond, the join shuffles.
BROADCAST_SHINGLES = 4_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(ws: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - (WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i, F.lit(WORDS))))
    return F.when(F.size(ws) < WORDS, F.array().cast("array<bigint>")).otherwise(hashes)


def shingle_hashes(ws: str) -> Column:
    """Hash of each run of WORDS words of the array column ``ws``; none if it is shorter."""
    return F.transform(F.array(ws), _shingles)[0]


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, first_word, similarity`` for each document (``doc_id, text``) that
    holds a passage at least ``similarity`` alike to a benchmark item (``item_id, text``).

    Of several such passages the most similar, then first one is given.  A shingle that
    occurs in n differently worded items weighs 1/n, so phrases common to many items count
    little; one that the item lacks weighs as much as the item's mean shingle.  Null
    texts and items with fewer than five words hold no shingle and are never reported.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("ws")).where(F.size("ws") >= WORDS).distinct()
    items = materialize(items.select(F.xxhash64("item_id", "ws").alias("item"), "item_id", F.xxhash64("ws").alias("wording"), F.size("ws").alias("length"), shingle_hashes("ws").alias("hs")), "benchmark-items")
    places = items.select("item", "wording", "length", F.posexplode("hs").alias("at", "h"))
    weights = places.groupBy("h").agg((1 / F.count_distinct("wording")).alias("weight"))
    places = materialize(places.join(weights, "h"), "benchmark-shingles")
    small = places.count() <= BROADCAST_SHINGLES

    # The words are bound once for each text; a plain column would be computed for every shingle.
    both = F.transform(F.array(words(F.col("text"))), lambda ws: F.struct(ws.alias("ws"), _shingles(ws).alias("hs")))[0]
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", both.alias("both"))
    texts = texts.select("doc_id", F.col("both.ws").alias("ws"), F.posexplode("both.hs").alias("pos", "h"))
    found = places.select("h", "item", "length", "at")
    starts = texts.join(F.broadcast(found) if small else found, "h").select("doc_id", "item", "length", (F.col("pos") - F.col("at")).alias("start"), "ws")
    window = F.expr("slice(ws, greatest(start, 0) + 1, length + least(start, 0))")
    windows = starts.select("doc_id", "item", "start", window.alias("ws")).dropDuplicates(["doc_id", "item", "start"])
    candidates = windows.select("doc_id", "item", "start", F.array_distinct(shingle_hashes("ws")).alias("own"))
    weighed = places.dropDuplicates(["item", "h"]).groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct("h", "weight"))).alias("weights"), F.sum("weight").alias("total"))
    shared = "aggregate(own, 0D, (a, h) -> a + coalesce(try_element_at(weights, h), 0D))"
    alone = "size(filter(own, h -> NOT map_contains_key(weights, h)))"
    verified = candidates.join(weighed, "item").select("doc_id", "item", "start", F.expr(f"{shared} / (total + {alone} * total / size(weights))").alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return (
        verified.where(F.col("similarity") >= similarity - 1e-9).join(items.select("item", "item_id"), "item")
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("first_word"), "best.similarity")
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage.  Rows are told apart by id and text, so
    null and repeated ids are checked like any other."""
    own = F.xxhash64(docs["doc_id"], docs["text"])
    leaks = find_passages(docs.select(own.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak")).distinct()
    leaks = materialize(leaks, "contaminated")
    return docs.join(leaks, own == leaks["leak"], "left_anti")


def run_find_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document under ``folder``."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
