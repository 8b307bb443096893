"""Encoding texts to SentencePiece ids and decoding ids to texts, in one pass over each text.

For every position the encoder keeps the one piece that ends the best path there and points
back to where that piece starts, looking back no further than the longest piece.  A piece may
follow another only if byte-pair merging would leave the two apart, which makes the best path
equal to the library's own result.  Once all paths that are still alive run through one
boundary, the ids before it are committed and the window moves on: paths are kept for the
window only, not for the whole text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.pieces import SPACE, Recent, Vocabulary, default_model, segments
from tallyspark.llm.token_counts import slices
from tallyspark.sources.tables import read_table

MEMO_PARTS = 150_000
MEMO_PAIRS = 250_000
# Longer parts are encoded each time they occur, so that the memo is bounded in bytes too.
MEMO_CHARS = 200
# Marks that end a word without joining it in any piece, unless the vocabulary says otherwise.
ENDS = ".,;:!?"


class StreamingEncoder:
    """Ids of texts for ``vocabulary``; `encode_texts` gives them as int32 arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        v = self.vocabulary = vocabulary
        self.memo = Recent(MEMO_PARTS)
        self.apart: dict[int, bool] = {}
        self.length = list(map(len, v.pieces))
        self.halves = self._last_merges()
        self.found = ahocorasick.Automaton()
        for piece, i in v.ids.items():
            if len(piece) == 1 or self.halves[i]:  # pieces that no merge reaches are never used
                self.found.add_word(piece, i)
        self.found.make_automaton()
        self.loose_ends = not any(a.isalpha() and b in ENDS for p in v.ids for a, b in zip(p, p[1:]))

    def _last_merges(self) -> list[tuple[int, int] | None]:
        """For each piece the two pieces that its last merge joins."""
        v = self.vocabulary
        halves: list[tuple[int, int] | None] = [None] * v.size
        for piece, i in v.ids.items():
            symbols = list(piece)
            while len(symbols) > 2:
                ranks = [v.rank[j] if (j := v.ids.get(a + b)) is not None else 1 << 40 for a, b in zip(symbols, symbols[1:])]
                k = ranks.index(min(ranks))
                if ranks[k] == 1 << 40:
                    break
                symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            if len(symbols) == 2:
                left, right = v.ids.get(symbols[0]), v.ids.get(symbols[1])
                if left is not None and right is not None:
                    halves[i] = left, right
        return halves

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces ends in exactly these two.

        Undoes their merges from the last one on; at each step the pieces that face each other
        must not have been joined before the merge that was just undone.
        """
        v, due = self.vocabulary, 1 << 40
        ids, pieces, rank, halves = v.ids, v.pieces, v.rank, self.halves
        while True:
            joined = ids.get(pieces[left] + pieces[right])
            if joined is not None and rank[joined] < due:
                return False
            if rank[left] > rank[right]:
                due = rank[left]
                left = halves[left][1]
            elif halves[right]:
                due = rank[right] + 1  # of equal merges the one further left comes first
                right = halves[right][0]
            elif halves[left]:
                due = rank[left]
                left = halves[left][1]
            else:
                return True

    def encode_part(self, part: str) -> list[int]:
        """Ids of one independently tokenized part."""
        if len(part) > 1 and part[-1] == SPACE:
            return self._spaces(len(part))
        out: list[int] = []
        window, size = 4 * self.vocabulary.max_length, self.vocabulary.size
        length, apart, base = self.length, self.apart, 0
        # The piece that ends the best path at each position from `base` on; -1: none.
        last = [-1] * (min(len(part), window) + 1)
        room = len(last)
        for stop, i in self.found.iter(part):  # by end, the longest piece first
            end = stop + 1 - base
            if end >= room:
                base += self._commit(part, last, base, out)
                end = stop + 1 - base
                last.extend([-1] * (end + window - len(last)))
                room = len(last)
            if last[end] >= 0:
                continue
            before = last[end - length[i]]
            if before < 0:  # the start, or a byte-encoded character, which never merges
                last[end] = i
                continue
            key = before * size + i
            if (fits := apart.get(key)) is None:
                if len(apart) > MEMO_PAIRS:
                    apart.clear()
                fits = apart[key] = self._stay_apart(before, i)
            if fits:
                last[end] = i
        last.extend([-1] * (len(part) - base + 1 - len(last)))
        self._emit(part, last, base, len(part) - base, out)
        return out

    def _spaces(self, n: int) -> list[int]:
        """Runs of spaces have merges of equal rank, which go from left to right."""
        ids, longest = self.vocabulary.ids, max(k for k in range(1, self.vocabulary.max_length + 1) if SPACE * k in self.vocabulary.ids)
        return [ids[SPACE * longest]] * (n // longest) + ([ids[SPACE * (n % longest)]] if n % longest else [])

    def _commit(self, part: str, last: list[int], base: int, out: list[int]) -> int:
        """Write out the ids up to the boundary that all paths still alive share, forget the
        positions before it, and return how many these are."""
        end = len(last) - 1
        alive = set(range(max(0, end - self.vocabulary.max_length + 1), end + 1))
        while len(alive) > 1:
            at = max(alive)
            alive.remove(at)
            alive.add(at - (self.length[last[at]] if last[at] >= 0 else 1))
        shared = alive.pop()
        self._emit(part, last, base, shared, out)
        del last[:shared]
        return shared

    def _emit(self, part: str, last: list[int], base: int, end: int, out: list[int]) -> None:
        """Append the ids of the path from ``base`` to ``end`` positions further."""
        found: list[int] = []
        while end > 0:
            i = last[end]
            if i < 0:
                found.extend(self.vocabulary.byte_ids[b] for b in reversed(part[base + end - 1].encode("utf-8", "surrogatepass")))
                end -= 1
            else:
                found.append(i)
                end -= self.length[i]
        found.reverse()
        out += found

    def _encode_key(self, key: str) -> bytes:
        """Ids of the part with that key; those of a word come from the memo if only marks follow it."""
        word = key.rstrip(ENDS)
        if self.loose_ends and len(word) < len(key) and word[-1:].isalpha():
            return self._recall(word) + self._recall("\1" + key[len(word):])
        return array("i", self.encode_part(self.vocabulary.spell(key))).tobytes()

    def _recall(self, key: str) -> bytes:
        if self.memo.knows(key):
            return self.memo[key]
        ids = self._encode_key(key)
        if len(key) <= MEMO_CHARS:
            self.memo[key] = ids
        return ids

    def encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as an int32 array; null and empty texts give none."""
        memo, vocabulary, out = self.memo, self.vocabulary, []
        for text in texts:
            found: list[bytes] = []
            for segment in segments(text) if text else ():
                memo.turn()
                parts = vocabulary.parts(segment)
                long = {}
                for p in filterfalse(memo.knows, filterfalse(memo.__contains__, set(parts))):
                    ids = self._recall(p)
                    if len(p) > MEMO_CHARS:
                        long[p] = ids
                if long:
                    found.append(b"".join(long[p] if p in long else memo[p] for p in parts))
                else:
                    found.append(b"".join(map(memo.__getitem__, parts)))
            out.append(np.frombuffer(b"".join(found), np.int32))
        return out


@lru_cache(maxsize=1)
def shared_encoder(model: str) -> StreamingEncoder:
    """The encoder of this Python process for the model at path ``model``.  Spark reuses its
    Python workers, so a task profits from the words that earlier tasks have encoded."""
    return StreamingEncoder(Vocabulary(model))


class Decoder:
    """Texts of id arrays, joined from the pieces' bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.bytes = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for p in set(range(vocabulary.size)) - set(vocabulary.ids.values()):
            self.bytes[p] = b""  # begin, end and unknown marks have no text
        for b, i in enumerate(vocabulary.byte_ids):
            self.bytes[i] = bytes([b])

    def decode(self, ids: list[int]) -> str:
        """The text without the space that encoding put before it; broken UTF-8 becomes U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _ddl(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def encode_pieces(texts: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``texts`` with ``token_ids array<int>``, equal to the SentencePiece library's ids for the
    model at path ``model`` without begin or end marks.

    Null and empty texts get an empty array.  An existing ``token_ids`` column is replaced.
    """
    kept = texts.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in batches:
            for start, rows in slices(batch.column(text)):
                ids = encoder.encode_texts(rows)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                part = batch.slice(start, len(rows))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, _ddl(kept) + "token_ids array<int>")


def decode_pieces(tokens: DataFrame, model: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each id array in column ``into``; null arrays give null."""
    kept = tokens.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Vocabulary(model))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [None if row is None else decoder.decode(row) for row in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, into])

    return kept.mapInArrow(run, _ddl(kept) + f"`{into}` string")


def run_encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document under ``folder`` as ids: ``doc_id, token_ids, n_tokens, restored``.

    ``restored`` tells whether decoding the ids gives the text back (a text that itself holds
    the space mark U+2581 comes back with spaces there).
    """
    return encode_frame(read_table(spark, folder, "documents", ["doc_id", "text"]), model or default_model())


def encode_frame(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode ``doc_id, text`` rows in one pass; see `run_encode_documents`."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        decoder = Decoder(encoder.vocabulary)
        for batch in batches:
            for start, texts in slices(batch.column("text"), 1_000_000):
                ids = encoder.encode_texts(texts)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(np.concatenate(ids)))
                restored = pa.array([decoder.decode(row.tolist()) == (text or "") for row, text in zip(ids, texts)])
                names = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([names, lists, pa.array(sizes), restored], ["doc_id", "token_ids", "n_tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens long, restored boolean")
