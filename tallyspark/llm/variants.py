"""Groups the spellings of a word: each rare spelling points to the frequent word one letter away.

One edit leaves either the first or the second half of a word as it is, so words meet in blocks
of equal halves and adjacent lengths.  In a block, one NumPy product of letter counts gives the
squared distances of all its words; one edit changes them by at most two.  Pairs within that
distance are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize

WORD = "[A-Za-zÀ-ÿ]+"
# Letters are counted in so many columns; letters that share one only make more pairs to compare.
LETTER_COLUMNS = 64
# Words of a block that one task compares with as many others; larger blocks are split.
TILE = 4096
# Small blocks are multiplied together up to this many words.
PANEL = 256
PAIRS = "word string, near string, near_n long"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_occurrences(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id, word``: every run of Latin letters with at least ``shortest`` of them, A to Z in lower
    case, once for each occurrence.  Null texts have none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"({WORD})"), F.lit(1))
    return docs.select("doc_id", F.explode(F.filter(runs, lambda w: F.length(w) >= shortest)).alias("word"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks of its own length and of the length below, by either half.

    A block of more than `TILE` words becomes one block for each pair of its parts.
    """
    length, places = F.length("word"), []
    for base in (length, length - 1):
        first = (base / 2).cast("int")
        for half, letters in ((0, F.substring("word", F.lit(1), first)), (1, F.right("word", base - first))):
            key = F.xxhash64(base, F.lit(half), letters)
            places.append(F.struct(base.alias("base"), F.lit(half).alias("half"), key.alias("block")))
    placed = words.select("word", "n", F.inline(F.array(*places)))
    large = placed.groupBy("block").count().where(F.col("count") > TILE)
    large = materialize(large.select("block", F.ceil(F.col("count") / TILE).cast("int").alias("parts")), "large-blocks")
    parts = F.coalesce("parts", F.lit(1))
    split = placed.join(large, "block", "left").select(
        "word", "n", "base", "half", "block",
        F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    return split.select(
        "word", "n", "base", "half",
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
    )


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of ``batches`` in tables that don't cut a block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1]))
        if last or (held and held[-1].column("block")[-1].as_py() != block[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _one_edit(codes: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of words, ``b`` as long as ``a`` or one letter longer: whether they are exactly one
    edit apart, and the length of their common beginning."""
    edit, common = np.zeros(len(a), bool), np.zeros(len(a), np.int64)
    for n in np.unique(length[a]):
        at = np.flatnonzero(length[a] == n)
        for some in np.array_split(at, len(at) * n // 4_000_000 + 1):
            more = length[b[some]] - n
            left = codes[start[a[some], None] + np.arange(n)]
            place = start[b[some], None] + np.arange(n)
            begins = np.logical_and.accumulate(left == codes[place], axis=1).sum(1)
            ends = np.logical_and.accumulate((left == codes[place + more[:, None]])[:, ::-1], axis=1).sum(1)
            edit[some] = np.where(more == 1, begins + ends >= n, begins + ends == n - 1)
            common[some] = begins
    return edit, common


def near_pairs(words: list[str], base: np.ndarray, half: np.ndarray, block: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that share a block and are one edit apart, each pair once over all blocks."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    start = np.cumsum(length) - length
    cell = np.repeat(np.arange(len(words)) * LETTER_COLUMNS, length) + codes % LETTER_COLUMNS
    counts = np.bincount(cell, minlength=len(words) * LETTER_COLUMNS).reshape(-1, LETTER_COLUMNS).astype(np.float32)
    square = np.einsum("ij,ij->i", counts, counts)
    edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
    found, first = [np.zeros((2, 0), np.int64)], 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + PANEL, "right")) - 1)
        end = edges[last]
        for row in range(edges[first], end, 1024):
            rows = slice(row, min(row + 1024, end))
            distance = square[rows, None] + square[None, row:end] - 2 * (counts[rows] @ counts[row:end].T)
            a, b = np.nonzero(distance < 2.5)
            near = np.stack([a, b]) + row
            found.append(near[:, (a < b) & (block[near[0]] == block[near[1]])])
        first = last
    a, b = np.concatenate(found, axis=1)
    a, b = np.where(length[a] <= length[b], (a, b), (b, a))
    fits = (length[a] == base[a]) & (length[b] <= length[a] + 1) & ((side[a] == 0) | (side[a] != side[b]))
    a, b = a[fits], b[fits]
    edit, common = _one_edit(codes, start, length, a, b)
    edit &= (half[a] == 0) | (common < base[a] // 2)  # words with equal first halves meet there already
    return a[edit], b[edit]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``, distinct) that are exactly one
    inserted, deleted or replaced letter apart, in both directions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            rows = rows.combine_chunks()
            word, n = rows.column("word"), rows.column("n").to_numpy()
            a, b = near_pairs(word.to_pylist(), *(rows.column(c).to_numpy() for c in ("base", "half", "block", "side")))
            one, other = pa.array(np.r_[a, b]), np.r_[b, a]
            found = pa.table([word.take(one), word.take(pa.array(other)), pa.array(n[other])], ["word", "near", "near_n"])
            yield from found.to_batches()

    return _blocks(words).repartition("block").sortWithinPartitions("block").mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the end of each chain of forms, reached by doubling steps."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(steps.join(further, "root", "left"), "word-roots")
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return steps


def group_variants(occurrences: DataFrame, shortest: int = 7, fewest: int = 2, dominance: int = 10) -> DataFrame:
    """The spellings among the ``word`` column of ``occurrences`` and the form each stands for.

    Words have at least ``shortest`` letters and ``fewest`` occurrences.  Returns ``word, form, root
    string, n, n_near, form_n long``: a word's form is its most frequent near word (ties: the smallest)
    if that occurs at least ``dominance`` times as often, else null; its root is the end of the chain of
    forms, or the word itself.  Null words are left out; an empty table gives no rows.
    """
    counted = occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counted.where(F.col("n") >= fewest), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    near = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    stands = F.col("form_n") >= dominance * F.col("n")
    judged = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, F.col("best.near")).alias("form"), F.when(stands, F.col("form_n")).alias("form_n"),
    ), "word-variants")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
