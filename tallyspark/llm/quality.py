"""Text quality scores from an additive model that can be read as tables.

Each feature of a text has a lookup table over its bins, and a few pairs of features have a
table over both; a score is the sum of the entries a text falls into.  The tables are grown by
boosting: feature after feature, round after round, adds a small tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.token_counts import slices
from tallyspark.sources.tables import read_table

FEATURES = (
    "log_bytes", "capitals", "digits", "sentence_marks", "other_marks", "bars", "spaces", "line_breaks", "non_ascii",
    "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "marks_per_word", "longest_word",
)
# Training rows that the model is fitted on at most, taken by a hash of their id; the fit runs
# in the driver, and its accuracy hardly changes beyond a few thousand rows.
MAX_TRAINING_ROWS = 20_000
BINS = 32
THRESHOLD = 0.3

_CLASS = np.zeros(256, np.int64)  # of each byte: 0 other (lower-case letters), then as below
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:'\"-()?!"]] = 3
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"]] = 4
_CLASS[ord("|")], _CLASS[ord(" ")], _CLASS[ord("\n")] = 5, 6, 7
_CLASS[128:] = 8


def text_features(text: str | None) -> list[float]:
    """The values of `FEATURES`; null counts as empty, whose values are all 0."""
    if not text:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_CLASS, np.bincount(data, minlength=256), 9) / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    same = sum(map(eq, words, islice(words, 1, None)))
    # Distinct words fall with length in any text, so they are counted against n^0.8.
    return [
        np.log(len(data)), *kinds[1:], len(text) / n, len(set(words)) / n ** 0.8, same / n, len(set(lines)) / len(lines),
        (kinds[3] + kinds[4]) * len(data) / n, min(200, max(map(len, words), default=0)),
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: ``intercept + sum of entries`` is the log-odds."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.intercept + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        for k, (i, j) in enumerate(self.pairs):
            total += self.pair_tables[k][b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _small_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3, least: float = 2.0) -> np.ndarray:
    """Step of each bin: the bins are cut into at most ``leaves`` ranges where that explains
    most of the gradients ``g`` with curvature ``h``."""
    cuts = [0, len(g)]
    cg, ch = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    gain = lambda a, b: (cg[b] - cg[a]) ** 2 / (ch[b] - ch[a] + 1)
    for _ in range(leaves - 1):
        best = (1e-6, None)
        for a, b in zip(cuts, cuts[1:]):
            c = np.arange(a + 1, b)
            c = c[(ch[c] - ch[a] >= least) & (ch[b] - ch[c] >= least)]
            if len(c):
                won = gain(a, c) + gain(c, b) - gain(a, b)
                best = max(best, (won.max(), int(c[won.argmax()])), key=lambda t: t[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.repeat([(cg[b] - cg[a]) / (ch[b] - ch[a] + 1) for a, b in zip(cuts, cuts[1:])], np.diff(cuts))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a pair's grid into four quadrants: its gain and the step of each cell."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    split = lambda c: (c, c[:, -1:] - c, c[-1:, :] - c, c[-1, -1] - c[:, -1:] - c[-1:, :] + c)
    gain = sum(a ** 2 / (b + 5) for a, b in zip(split(cg), split(ch)))
    i, j = np.unravel_index(gain[:-1, :-1].argmax(), gain[:-1, :-1].shape)
    step = np.empty_like(g)
    for part in ((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None))):
        step[part] = g[part].sum() / (h[part].sum() + 5)
    return float(gain[i, j] - cg[-1, -1] ** 2 / (ch[-1, -1] + 5)), step


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1).

    Without rows, or with one label only, the tables stay empty and every score is the
    smoothed share of label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    if len(set(y.tolist())) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.intercept)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(x.shape[1]):
            g, h = slope()
            step = rate * _small_tree(np.bincount(b[:, j], g, BINS), np.bincount(b[:, j], h, BINS))
            model.tables[j] += step
            total += step[b[:, j]]
    grid = lambda i, j, v: np.bincount(b[:, i] * BINS + b[:, j], v, BINS * BINS).reshape(BINS, BINS)
    g, h = slope()
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -_quadrants(grid(*p, g), grid(*p, h))[0])
    model.pairs, model.pair_tables = ranked[:pairs], np.zeros((len(ranked[:pairs]), BINS, BINS))
    for _ in range(rounds // 3):
        for k, (i, j) in enumerate(model.pairs):
            g, h = slope()
            step = rate * _quadrants(grid(i, j, g), grid(i, j, h))[1]
            model.pair_tables[k] += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(key.cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit quality on the labelled ``doc_id, text`` rows that are not held out.

    At most ``max_rows`` labels are used, the same ones in every run; null labels are ignored.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t) for _, rows in slices(batch.column("text")) for t in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    rows = texts.mapInArrow(run, "doc_id long, quality int, x array<double>").toPandas().sort_values(["doc_id", "quality"])
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``into`` (replaced if present).

    Every row is scored from its whole text; null texts score like empty ones.
    """
    kept = docs.drop(into)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t) for _, rows in slices(batch.column(text)) for t in rows]
            scores = model.predict(np.array(values, float).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, into])

    return kept.mapInArrow(run, f"{schema}`{into}` double")


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under ``folder``: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = score_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
