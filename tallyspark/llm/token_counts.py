"""Token counts of whole texts without building the tokens.

Parts of texts that the memo of the task doesn't know yet are laid out as one ragged NumPy
array of symbols.  In each round every part applies its own best-ranked pair at the same
time; when no part has a pair left, the surviving symbols are counted.  Long parts, such as
encoded files without a blank, keep their pairs by rank, so that a round visits only what is
due.  Counts equal those of the SentencePiece library for the same model file.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.pieces import Recent, Vocabulary, default_model, segments
from tallyspark.sources.tables import read_table

# Parts remembered per task and generation of the memo.
MEMO_PARTS = 400_000
NO_PAIR = np.int64(1) << 40
# Parts with more characters take many rounds, which then must not go over all symbols.
LONG_PART = 100


class SymbolCounter:
    """Counts the symbols that survive all merges of ``vocabulary``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        v = vocabulary
        self.vocabulary, self.memo = v, Recent(MEMO_PARTS)
        # Characters without a piece of their own become as many tokens as UTF-8 bytes;
        # their symbols lie above the piece ids.
        self.base = v.size + 5
        self.symbol = np.full(0x110000, v.size + 4, np.int64)
        self.symbol[:0x10000], self.symbol[:0x800], self.symbol[:0x80] = v.size + 3, v.size + 2, v.size + 1
        for piece, i in v.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.cost = np.ones(self.base, np.int64)
        self.cost[v.size:] = (0, 1, 2, 3, 4)  # the first one is no symbol: it marks gaps
        rank = np.array(v.rank + [0] * 5, np.int64)
        pairs, hasty = {}, np.zeros(self.base, bool)
        for piece, i in v.ids.items():
            for k in range(1, len(piece)):
                left, right = v.ids.get(piece[:k]), v.ids.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = i
                    # A merge into `left` or `right` may open a pair that is due before other
                    # occurrences of the same merge: these are then applied one by one.
                    hasty[left] |= rank[i] <= rank[left]
                    hasty[right] |= rank[i] <= rank[right]
        self.keys = np.array(sorted(pairs), np.int64)
        self.into = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.rank, self.hasty = rank, hasty

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbol and rank of each pair; NO_PAIR where the pair has no piece."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        into = self.into[at]
        return into, np.where(self.keys[at] == key, self.rank[into], NO_PAIR)

    def count(self, parts: list[str]) -> np.ndarray:
        """Surviving symbols of each part."""
        total, long = np.zeros(len(parts), np.int64), np.fromiter((len(p) > LONG_PART for p in parts), bool, len(parts))
        for chosen, count in ((~long, self._count_short), (long, self._count_long)):
            if chosen.any():
                total[chosen] = count([parts[i] for i in np.flatnonzero(chosen)])
        return total

    def _count_long(self, parts: list[str]) -> np.ndarray:
        """Surviving symbols of each part.  A round applies the lowest rank that is left in any
        part; pairs wait by rank, and merged symbols are linked past the gaps they leave."""
        gap = self.vocabulary.size
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1  # a gap ends each part
        part = np.repeat(np.arange(len(parts)), sizes)
        symbol = self.symbol[np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        symbol[np.cumsum(sizes) - 1] = gap
        last = len(symbol) - 1
        after, before = np.minimum(np.arange(1, last + 2), last), np.r_[last, np.arange(last)]
        into, rank = self._pairs(symbol, symbol[after])
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(at: np.ndarray) -> None:
            at = at[rank[at] != NO_PAIR]
            at = at[np.argsort(rank[at], kind="stable")]
            start = np.flatnonzero(np.r_[True, rank[at[1:]] != rank[at[:-1]]][:len(at)])
            for r, a, b in zip(rank[at[start]].tolist(), start.tolist(), [*start[1:].tolist(), len(at)]):
                if r not in waiting:
                    waiting[r] = []
                    heappush(ranks, r)
                waiting[r].append(at[a:b])

        wait(np.arange(last))
        while ranks:
            lowest = heappop(ranks)
            due = np.unique(np.concatenate(waiting.pop(lowest)))
            due = due[rank[due] == lowest]
            if not len(due):
                continue
            if self.hasty[into[due]].any():
                wait(self._merge_singly(due, symbol, into, rank, before, after))
                continue
            due = due[self._every_second(np.r_[True, due[1:] != after[due[:-1]]])]
            right = after[due]
            symbol[due], symbol[right], rank[right] = into[due], gap, NO_PAIR
            after[due] = after[right]
            before[after[due]] = due
            changed = np.unique(np.concatenate([due, before[due]]))
            into[changed], rank[changed] = self._pairs(symbol[changed], symbol[after[changed]])
            wait(changed)
        return np.add.reduceat(self.cost[symbol], np.cumsum(sizes) - sizes)

    def _merge_singly(self, due: np.ndarray, symbol: np.ndarray, into: np.ndarray, rank: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Apply the pairs ``due``, all of one rank, from the left, each followed by the pairs of
        that rank or a lower one that it opens.  Returns where other pairs may have changed."""
        lowest, changed = int(rank[due[0]]), set()
        queue = [(lowest, at) for at in due.tolist()]
        while queue:
            r, at = heappop(queue)
            if rank[at] != r:
                continue
            right = after[at]
            symbol[at], symbol[right], rank[right] = into[at], self.vocabulary.size, NO_PAIR
            after[at] = after[right]
            before[after[at]] = at
            for left in (int(before[at]), at):
                key = int(symbol[left]) * self.base + int(symbol[after[left]])
                k = min(int(self.keys.searchsorted(key)), len(self.keys) - 1)
                into[left] = self.into[k]
                rank[left] = new = int(self.rank[self.into[k]]) if self.keys[k] == key else int(NO_PAIR)
                if new <= lowest:
                    heappush(queue, (new, left))
                else:
                    changed.add(left)
        return np.array(sorted(changed), np.int64)

    @staticmethod
    def _every_second(new_run: np.ndarray) -> np.ndarray:
        """Of overlapping pairs (a a a) every second one merges, from the left."""
        place = np.arange(len(new_run))
        return (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0

    def _count_short(self, parts: list[str]) -> np.ndarray:
        """Surviving symbols of each part, all parts merged side by side."""
        total = np.zeros(len(parts), np.int64)
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        part = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        symbol = self.symbol[codes]
        into, rank = np.zeros_like(symbol), np.full(len(symbol), NO_PAIR)
        if len(symbol) > 1:
            into[:-1], rank[:-1] = self._pairs(symbol[:-1], symbol[1:])
            rank[:-1][part[:-1] != part[1:]] = NO_PAIR
        while len(symbol):
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            sizes = np.diff(np.r_[first, len(part)])
            best = np.minimum.reduceat(rank, first)
            done = best == NO_PAIR
            if done.any():  # finished parts are counted and leave the array
                out = np.repeat(done, sizes)
                total += np.bincount(part[out], self.cost[symbol[out]], len(total)).astype(np.int64)
                symbol, part, into, rank = symbol[~out], part[~out], into[~out], rank[~out]
                best, sizes = best[~done], sizes[~done]
                if not len(symbol):
                    break
            due = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of a hasty merge only the first one of each part is applied.
            leftmost = np.r_[True, part[due[1:]] != part[due[:-1]]]
            due = due[self._every_second(leftmost | np.r_[True, due[1:] != due[:-1] + 1]) & (leftmost | ~self.hasty[into[due]])]
            symbol[due] = into[due]
            keep = np.ones(len(symbol), bool)
            keep[due + 1] = False
            due = due - np.arange(len(due))  # positions after the right halves are gone
            symbol, part, into, rank = symbol[keep], part[keep], into[keep], rank[keep]
            for at in (due, due[due > 0] - 1):  # pairs with the new symbol on either side
                rank[at] = NO_PAIR
                at = at[at < len(symbol) - 1]
                at = at[part[at] == part[at + 1]]
                into[at], rank[at] = self._pairs(symbol[at], symbol[at + 1])
        return total

    def count_texts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null counts as empty."""
        split = [[self.vocabulary.parts(s) for s in segments(t)] if t else [] for t in texts]
        memo = self.memo
        memo.turn()
        new = [p for p in set(chain.from_iterable(chain.from_iterable(split))) if not memo.knows(p)]
        if new:
            memo.update(zip(new, self.count([self.vocabulary.spell(p) for p in new]).tolist()))
        return [sum(sum(map(memo.__getitem__, parts)) for parts in text) for text in split]


def slices(column: pa.Array, chars: int = 2_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of a string column in runs of about ``chars`` bytes, each with its first row."""
    sizes = np.cumsum([0 if n is None else n for n in pc.binary_length(column).to_pylist()])
    start = 0
    while start < len(column):
        reached = (sizes[start - 1] if start else 0) + chars
        end = max(start + 1, int(np.searchsorted(sizes, reached, "right")))
        yield start, column.slice(start, end - start).to_pylist()
        start = end


def count_tokens(texts: DataFrame, model: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``texts`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for the SentencePiece
    model at path ``model`` (readable on every executor), without begin or end tokens.

    Null texts count as empty: 0 bytes, 0 tokens.  Rows are never dropped; columns of
    ``texts`` named like a result column are replaced.
    """
    kept = texts.drop("n_bytes", "n_tokens", "over_limit")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.drop(text).schema)}, n_bytes long, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SymbolCounter(Vocabulary(model))
        for batch in batches:
            column = batch.column(text)
            counts = [n for _, rows in slices(column) for n in counter.count_texts(rows)]
            sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), sizes, pa.array(counts, pa.int64())], [*rest, "n_bytes", "n_tokens"])

    return kept.mapInArrow(run, schema.lstrip(", ")).withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts of every document under ``folder``: ``doc_id, n_bytes, n_tokens, over_limit``."""
    return count_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), model or default_model())
