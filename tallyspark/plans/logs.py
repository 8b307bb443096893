"""Message templates of logs whose formats nobody has listed.

A template is a message with ``<*>`` for each value that changes.  Messages of one length form a tree
with a level for each word.  At a place where some message has something else than a plain word, or where
more words than ``branches`` occur, stands a value; elsewhere each word leads to templates of its own.
More messages can only turn words into values, so tasks can build trees from any part of the log, and the
tree of all their templates is the tree of the whole log.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors get the functions of this module with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE = "<*>"
# A plain word: letters, with marks only before and after them.
WORD = r"^[^\p{L}\p{N}_]*\p{L}+[^\p{L}\p{N}_]*$"


def without_values(message: Column) -> Column:
    """The message with ``<*>`` for everything between spaces that is no plain word."""
    parts = F.transform(F.split(message, " "), lambda t: F.when((t == "") | t.rlike(WORD), t).otherwise(VALUE))
    return F.array_join(parts, " ")


def merge_templates(counts: dict[str, int], branches: int) -> dict[str, int]:
    """The templates of ``counts`` (messages or templates of parts of a log) with their numbers of messages."""
    by_length = defaultdict(dict)
    for text, n in counts.items():
        words = tuple(text.split(" "))
        by_length[len(words)][words] = n
    merged, open_nodes = {}, [(0, rows) for rows in by_length.values()]
    while open_nodes:
        at, rows = open_nodes.pop()
        if at == len(next(iter(rows))):
            for words, n in rows.items():
                merged[" ".join(words)] = n
            continue
        found = {words[at] for words in rows}
        if VALUE in found or len(found) > branches:
            same: dict = defaultdict(int)
            for words, n in rows.items():
                same[*words[:at], VALUE, *words[at + 1:]] += n
            open_nodes.append((at + 1, same))
        else:
            split: dict = defaultdict(dict)
            for words, n in rows.items():
                split[words[at]][words] = n
            open_nodes += [(at + 1, part) for part in split.values()]
    return merged


def log_templates(messages: DataFrame, branches: int = 10) -> DataFrame:
    """``template, n`` for the column ``message``; ``n`` counts messages, repeated ones too.

    Only templates, not messages, meet in one task in the end.  Null messages are left out.
    """

    def templates(rows: pa.Table | pa.RecordBatch) -> pa.Table:
        found = merge_templates(dict(zip(rows["template"].to_pylist(), rows["n"].to_pylist())), branches)
        return pa.table({"template": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from templates(batch).to_batches()

    counted = messages.where("message is not null").groupBy(without_values(F.col("message")).alias("template")).agg(F.count("*").alias("n"))
    parts = counted.mapInArrow(of_part, "template string, n long").groupBy("template").agg(F.sum("n").alias("n"))
    return parts.groupBy(F.size(F.split("template", " "))).applyInArrow(templates, "template string, n long")
