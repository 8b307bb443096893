"""Fixed-length training sequences packed from token ids, as binary Parquet rows.

Documents longer than a sequence are cut into consecutive pieces, so no token is lost.  Pieces
are placed longest first into the sequence with the least room that still holds them; a
segment tree over the free room finds it in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.pieces import Vocabulary, default_model, segments
from tallyspark.llm.token_counts import slices
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

# Tokens packed together in a task: enough for nearly full sequences, few enough for memory.
BUFFER_TOKENS = 4_000_000

PACKED = (
    "token_ids binary, n_tokens int, doc_ids array<bigint>, token_offsets array<bigint>, "
    "cumulative_lengths array<int>, position_resets array<int>"
)


class RoomTree:
    """Counts of open sequences by free room; finds the least room of at least a length."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def best_fit(self, length: int) -> int | None:
        """The smallest free room >= ``length`` of any open sequence."""
        at = length + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def pack(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1 to ``capacity``) by sequence, best fit decreasing."""
    lengths = list(lengths)
    tree, open_by_room, out = RoomTree(capacity), {}, []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.best_fit(lengths[i])
        if room is None:
            room, target = capacity, []
            out.append(target)
        else:
            target = open_by_room[room].pop()
            tree.add(room, -1)
        target.append(i)
        left = room - lengths[i]
        if left:
            open_by_room.setdefault(left, []).append(target)
            tree.add(left, 1)
    return out


def encode(model: sentencepiece.SentencePieceProcessor, text: str) -> np.ndarray:
    """Token ids of a text, a bounded stretch at a time."""
    return np.concatenate([np.array(model.encode(s), np.int32) for s in segments(text)])


def _sequences(buffer: list[tuple[int, np.ndarray]], capacity: int, pad: int, kind: np.dtype) -> pa.RecordBatch:
    """Pack the documents of ``buffer`` into rows of ``PACKED``."""
    pieces = [(d, at, ids[at:at + capacity]) for d, ids in buffer for at in range(0, len(ids), capacity)]
    rows = []
    for members in pack([len(p[2]) for p in pieces], capacity):
        chosen = [pieces[i] for i in members]
        ends = np.cumsum([len(p[2]) for p in chosen])
        line = np.full(capacity, pad, kind)
        line[:ends[-1]] = np.concatenate([p[2] for p in chosen])
        rows.append((line.tobytes(), int(ends[-1]), [p[0] for p in chosen], [p[1] for p in chosen], [0, *ends.tolist()], [0, *ends[:-1].tolist()]))
    types = [pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = [c.split()[0] for c in PACKED.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(docs: DataFrame, model: str, length: int = 4096, pad: int = 0) -> DataFrame:
    """Token ids of ``doc_id, text`` rows, packed into sequences of ``length`` ids.

    Each row holds one sequence: ``token_ids`` (little-endian, two bytes an id where the
    vocabulary allows it, else four; padded with ``pad``), ``n_tokens`` without padding, and
    for its segments the document, the offset of the segment in it, the cumulative lengths
    (from 0) and the places where positions start again at 0.  Null and empty texts have no
    tokens and so appear in no sequence; repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = Vocabulary(model).size  # fails for models whose texts can't be cut at spaces
        encoder, kind = sentencepiece.SentencePieceProcessor(model_file=model), np.dtype("<u2" if size <= 1 << 16 else "<u4")
        buffer, held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for start, texts in slices(batch.column("text")):
                for k, text in enumerate(texts, start):
                    if text:
                        buffer.append((ids[k], encode(encoder, text)))
                        held += len(buffer[-1][1])
                        if held >= BUFFER_TOKENS:
                            yield _sequences(buffer, length, pad, kind)
                            buffer, held = [], 0
        yield _sequences(buffer, length, pad, kind)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def run_pack_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Write every document under ``folder`` as packed sequences to the shared work folder and
    return them read back."""
    return materialize(pack_documents(read_table(spark, folder, "documents"), model or default_model()), "packed-tokens")
