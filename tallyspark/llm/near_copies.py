"""Classes of near-duplicate texts by weighted Jaccard similarity of their word shingles.

Shingles weigh their count times a mild inverse document frequency.  Improved consistent
weighted sampling draws from each text samples that two texts share as often as they are
similar; runs of samples form bands.  Texts that share a band bucket are compared with the exact
similarity: first all pairs of small buckets and, in large ones, each text with a central one.
Linked texts and exact copies form classes.  Where a large bucket still holds several classes, all
its texts outside the largest class are then compared with all others, block by block, so no
link between texts of a bucket is lost and a large group of near copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.shingles import HASH_BITS, runs, shingles
from tallyspark.operators.graph import connected_components
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 12, 4
# A shingle in every text weighs 1, a rare one at most 1 + IDF_RANGE.  The range is narrow so
# that a large group of near copies, whose shingles are frequent, still counts as similar.
IDF_RANGE = 0.25
# Document frequencies are kept in this many counters, whatever the size of the corpus; the
# error is a fixed share of the number of texts.
COUNTERS = 1 << 16
ENTRIES = 1 << 12  # random draws per sample, picked by a shingle's hash
LEVEL = 0.1  # step of the logarithm of weights in sampling
SMALL = 8  # texts of a bucket whose pairs are all compared at once
# Texts and bytes of a block in larger buckets.  Buckets of some hundred texts have several
# blocks too, so that tasks share them.
BLOCK, BLOCK_BYTES, SHARES = 2048, 8 << 20, 8


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Weight of a shingle by its counter, from the document frequencies in all ``text`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS + 1, np.int64)  # the last one counts texts
        for batch in batches:
            counts[-1] += len(batch)
            for column in runs(batch.column("text")):
                hashed = shingles(column)[1]
                counts[:-1] += np.bincount((hashed % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS + 1)
    counts[found["counter"]] = found["n"]
    total = max(counts[-1], 1) + 1
    rarity = np.log(total / np.minimum(counts[:-1] + 1, total)) / np.log(total)
    return (1 + IDF_RANGE * rarity).astype(np.float32)


class Sampler:
    """Consistent weighted samples of texts, joined into band keys."""

    def __init__(self, weights: np.ndarray, seed: int = 11) -> None:
        draw, shape = np.random.default_rng(seed), (BANDS * ROWS, ENTRIES)
        self.weights, self.levels = weights, {}
        self.r, self.log_c, self.beta = draw.gamma(2, 1, shape), np.log(draw.gamma(2, 1, shape)), draw.random(shape)
        self.odd = draw.integers(0, 1 << 63, shape[0], np.uint64) * np.uint64(2) + np.uint64(1)

    def _level(self, level: int) -> np.ndarray:
        """For one weight the sampling value of each draw as ordered integers in the upper half
        of 64 bits.  Values depend on the weight only through its step, which makes samples
        of texts with nearly equal weights agree."""
        if level not in self.levels:
            step = np.floor(level * LEVEL / self.r + self.beta)
            value = (self.log_c - self.r * (step - self.beta + 1)).astype(np.float32).view(np.uint32)
            ordered = np.where(value >> 31, ~value, value | np.uint32(1 << 31))
            self.levels[level] = ordered.astype(np.uint64) << np.uint64(32)
        return self.levels[level]

    def bands(self, column: pa.Array) -> np.ndarray:
        """Keys of each text: one for each band, then one for each two neighbouring bands; rows
        without shingles have zeros."""
        row, hashed, count = shingles(column)
        keys = np.zeros((len(column), 2 * BANDS), np.int64)
        if not len(row):
            return keys
        level = np.rint(np.log(count * self.weights[(hashed % COUNTERS).astype(np.int64)]) / LEVEL).astype(np.int64)
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        low, present = hashed & np.uint64(0xFFFFFFFF), np.unique(level)
        place = np.searchsorted(present, level) * ENTRIES
        samples = np.empty((BANDS * ROWS, len(first)), np.uint64)
        tables = [self._level(int(k)) for k in present]
        shift = np.uint64(64 - ENTRIES.bit_length() + 1)
        for k in range(BANDS * ROWS):
            table = np.concatenate([t[k] for t in tables])
            draws = (hashed * self.odd[k] >> shift).astype(np.int64) + place
            samples[k] = np.minimum.reduceat(table[draws] | low, first)
        mixed = np.zeros((BANDS, len(first)), np.uint64)
        for k in range(ROWS):
            mixed = (mixed ^ samples[k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        both = (mixed ^ (np.roll(mixed, 1, axis=0) >> np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys[row[first]] = np.concatenate([mixed, both]).T.view(np.int64)
        return keys


def similarities(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row; 0 where neither has words."""
    out = []
    half = 500
    for at in range(0, len(left), half):
        a, b = left.slice(at, half), right.slice(at, half)
        n = len(a)
        row, hashed, count = shingles(pa.concat_arrays([a, b]))
        weight = count * _weight(weights, hashed)
        pair = row % n
        order = np.argsort((pair.astype(np.uint64) << np.uint64(HASH_BITS)) | hashed, kind="stable")
        pair, hashed, weight = pair[order], hashed[order], weight[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (hashed[1:] == hashed[:-1]))
        shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), n)
        total = np.bincount(pair, weight, n) - shared
        out.append(shared / np.maximum(total, 1e-9))
    return np.concatenate(out) if out else np.zeros(0)


def _weight(weights: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    return weights[(hashed % COUNTERS).astype(np.int64)].astype(np.float64)


def linked_classes(texts: pa.Array, classes: np.ndarray, seeks: np.ndarray, weights: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of different classes with a text each that are ``similarity`` alike, one of them
    marked in ``seeks``."""
    found, start = [], 0
    for column in runs(texts):
        row, hashed, count = shingles(column)
        found.append((row + start, hashed, count))
        start += len(column)
    row, hashed, count = (np.concatenate(parts) for parts in zip(*found, strict=True))
    weight = _weight(weights, hashed)
    total = np.bincount(row, count * weight, len(texts))
    # One column for each occurrence: two texts share a shingle as often as both have it.
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, weight, hashed = (np.repeat(values, count) for values in (row, weight, hashed))
    order = np.lexsort((nth, hashed))
    row, weight, hashed, nth = row[order], weight[order], hashed[order], nth[order]
    new = np.r_[True, (hashed[1:] != hashed[:-1]) | (nth[1:] != nth[:-1])]
    often = np.diff(np.r_[np.flatnonzero(new), len(new)]) > 1
    kept = often[np.cumsum(new) - 1]
    row, weight, place = row[kept], weight[kept], np.cumsum(new[kept]) - 1
    seekers = np.flatnonzero(seeks)
    shared, width = np.zeros((len(seekers), len(texts))), 2048
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = slice(*np.searchsorted(place, [at, at + width]))
        table = np.zeros((len(texts), width))
        table[row[part], place[part] - at] = np.sqrt(weight[part])
        shared += table[seekers] @ table.T
    alike = shared >= similarity * (total[seekers][:, None] + total - shared) - 1e-9
    left, right = np.nonzero(alike & (classes[seekers][:, None] != classes))
    pairs = np.stack([classes[seekers[left]], classes[right]], axis=1)
    return np.unique(np.sort(pairs, axis=1), axis=0)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """``slot, key, node, size, n``: the texts of every bucket with ``n`` > 1 of them."""
    slots = texts.select("node", "size", F.posexplode("bands").alias("slot", "key")).where("key != 0")
    shared = materialize(slots.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    return materialize(slots.join(shared, ["slot", "key"]), "bucket-members")


def _first_pairs(members: DataFrame) -> DataFrame:
    """``node, centre``: all pairs of small buckets, and each text with the most connected text of
    every bucket it shares."""
    known = materialize(members.groupBy("node").agg(F.sum("n").alias("known")), "connected-texts")
    central = (
        members.select("slot", "key", "node").join(known, "node")
        .groupBy("slot", "key").agg(F.max(F.struct("known", (-F.col("node")).alias("node"))).alias("most"))
        .select("slot", "key", (-F.col("most.node")).alias("centre"))
    )
    small = members.where((F.col("n") <= SMALL) & (F.col("slot") < BANDS)).select("slot", "key", "node")
    every = small.join(small.withColumnRenamed("node", "centre"), ["slot", "key"]).select("node", "centre")
    pairs = members.join(materialize(central, "central-texts"), ["slot", "key"]).select("node", "centre").unionByName(every)
    return pairs.where("node != centre").select(F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct()


def _open_links(members: DataFrame, classes: DataFrame, docs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """``a, b``: classes (``node, component``) that a link between two texts of a large bucket joins.

    Texts outside the largest class of their bucket seek links to all its texts.  A cell takes one
    block of the seekers and one of all texts, so no task holds a whole bucket.
    """
    large = members.where((F.col("n") > SMALL) & (F.col("slot") < BANDS)).drop("n").join(classes, "node", "left")
    large = materialize(large.withColumn("class", F.coalesce("component", "node")).drop("component"), "large-buckets")

    def blocks(n: str, size: str) -> Column:
        shares = F.least(F.lit(SHARES), F.ceil(F.col(n) * SHARES / BLOCK))
        return F.greatest(shares, F.ceil(F.col(n) / BLOCK), F.ceil(F.col(size) / BLOCK_BYTES), F.lit(1)).cast("int")

    mixed = (
        large.groupBy("slot", "key", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy("slot", "key").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "class", "size")).alias("main"), F.count("*").alias("classes"))
        .where("classes > 1").withColumn("others", F.col("n") - F.col("main.n")).withColumn("others_size", F.col("size") - F.col("main.size"))
        .select("slot", "key", F.col("main.class").alias("main"), blocks("others", "others_size").alias("rows"), blocks("n", "size").alias("columns"))
    )
    own = F.xxhash64("node")
    placed = large.join(materialize(mixed, "open-buckets"), ["slot", "key"]).select(
        "slot", "key", "node", "class", (F.col("class") != F.col("main")).alias("seeks"), "rows", "columns",
        F.pmod(own, "rows").cast("int").alias("row"), F.pmod(own, "columns").cast("int").alias("column"),
    )
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    cells = placed.withColumn("cell", F.explode(F.when(F.col("seeks"), F.array_union(down, across)).otherwise(down)))
    cells = cells.select("slot", "key", "cell.i", "cell.j", "node", "class", (F.col("seeks") & (F.col("row") == F.col("cell.i"))).alias("seeks"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        seeks = cell["seeks"].to_numpy()
        pairs = np.zeros((0, 2), np.int64)
        if seeks.any():
            pairs = linked_classes(pa.concat_arrays(cell["text"].chunks), cell["class"].to_numpy(), seeks, weights, similarity)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    texts = docs.select(F.col("doc_id").alias("node"), "text")
    return cells.join(texts, "node").groupBy("slot", "key", "i", "j").applyInArrow(compare, "a long, b long")


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest id of the class.  Equal texts are in one class, blank ones
    too; null texts are each in a class of their own.  Rows with a null id get a null class.
    """
    docs = docs.select("doc_id", "text")
    weights = shingle_weights(docs)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(weights)
        for batch in batches:
            start = 0
            for column in runs(batch.column("text")):
                keys = sampler.bands(column)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                ids = [batch.column(c).slice(start, len(column)) for c in ("doc_id", "h1", "h2", "size")]
                yield pa.RecordBatch.from_arrays([*ids, lists], ["doc_id", "h1", "h2", "size", "bands"])
                start += len(column)

    # Two hashes tell equal texts; a null text is told by its id.
    own = F.when(F.col("text").isNull(), F.col("doc_id"))
    hashed = docs.select("doc_id", "text", F.xxhash64("text", own).alias("h1"), F.xxhash64(F.lit(1), "text", own).alias("h2"), F.octet_length("text").alias("size"))
    prints = materialize(hashed.mapInArrow(sample, "doc_id long, h1 long, h2 long, size int, bands array<long>"), "text-samples")
    copies = materialize(prints.where("doc_id is not null").groupBy("h1", "h2").agg(F.min("doc_id").alias("node")), "distinct-texts")
    texts = prints.join(copies.select("node"), prints.doc_id == F.col("node"), "left_semi").select(F.col("doc_id").alias("node"), "size", "bands")
    members = _bucket_members(texts.dropDuplicates(["node"]))
    pairs = materialize(_first_pairs(members), "candidate-pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = similarities(batch.column("left"), batch.column("right"), weights) >= similarity
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("node", "centre")], ["node", "centre"]).filter(pa.array(alike))

    both = (
        pairs.join(docs.select(F.col("doc_id").alias("node"), F.col("text").alias("left")), "node")
        .join(docs.select(F.col("doc_id").alias("centre"), F.col("text").alias("right")), "centre")
        .select("node", "centre", "left", "right")
    )
    links = both.mapInArrow(verify, "node long, centre long")
    classes = materialize(connected_components(links, "node", "centre"), "first-classes")
    joined = materialize(_open_links(members, classes, docs, weights, similarity), "links-between-classes")
    if joined.limit(1).count():
        merged = connected_components(joined, "a", "b").select(F.col("node").alias("class"), F.col("component").alias("whole"))
        every = classes.unionByName(merged.select(F.col("class").alias("node"), F.col("class").alias("component"))).distinct()
        classes = every.join(merged, every["component"] == merged["class"], "left").select("node", F.coalesce("whole", "component").alias("component"))
        classes = materialize(classes, "near-copy-classes")
    named = copies.join(classes, "node", "left").select("h1", "h2", F.coalesce("component", "node").alias("class_id"))
    return prints.select("doc_id", "h1", "h2").join(materialize(named, "text-classes"), ["h1", "h2"], "left").select("doc_id", "class_id")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document under ``folder``."""
    return near_copy_classes(read_table(spark, folder, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id, null ids last.

    Rows are told apart by id and text, so different texts under one id, or without an id, are
    judged each by its own; of equal rows one stays.  Rows with a null text are all kept.
    """
    own = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.where(docs["text"].isNotNull()).select(own.alias("doc_id"), docs["doc_id"].alias("id"), "text")
    classes = near_copy_classes(rows).select(F.col("doc_id").alias("own"), "class_id")
    members = materialize(classes.groupBy("own", "class_id").agg(F.count("*").alias("n")), "document-classes")
    named = members.join(rows.select(F.col("doc_id").alias("own"), "id").distinct(), "own")
    first = named.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "own")).alias("first"))
    dropped = materialize(members.join(materialize(first, "kept-documents"), "class_id").where("own != first.own").select("own"), "dropped-copies")
    kept = docs.join(dropped, own == dropped["own"], "left_anti")
    if members.where("n > 1").limit(1).count():
        kept = kept.where("text is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("text is null"))
    return kept
