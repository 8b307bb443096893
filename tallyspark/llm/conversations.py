"""Repairs the turn structure of damaged conversations at the least cost.

A conversation should be empty or an optional system turn and then user and assistant in turns.
A generalised LR parser for this grammar reads the turns and tries every edit at once: keep,
delete, give another role, or insert an empty turn.  Its stacks share one graph.  Equal stack tops
merge into the one with the smallest cost and, among equals, the smallest audit (the initials of
the edits).

Conversations are cut into segments of bounded length, in their order over all partitions, so a
conversation that holds much of the corpus is parsed by many tasks: each segment is parsed from
every stack that can precede it, and the segments' results are then chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyspark.session import materialize

SEGMENT_TURNS = 10_000
SPACES = " \t\n\x0b\x0c\r"
KEEP, DELETE, REROLE, INSERT, KEEP_TRUNCATED = 0, 2, 1, 5, 5
# The edits and the role that each leaves; the audit doesn't tell the roles apart.
INSERTS, REROLES = {"I": "u", "J": "a"}, {"R": "u", "S": "a"}
AUDIT = str.maketrans("JS", "IR")

# LR tables of: log = nothing | turns;  turns = head u a | turns u a;  head = nothing | s
SHIFT = {(0, "s"): 1, (2, "u"): 3, (3, "a"): 4, (5, "u"): 6, (6, "a"): 7}
REDUCE = {1: ("head", 1), 4: ("turns", 3), 7: ("turns", 3)}
GOTO = {(0, "head"): 2, (0, "turns"): 5}
ACCEPT = (0, 5)


def _push(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a turn of that role; None if the grammar has none there."""
    if stack[-1] == 0 and role == "u":
        stack += (GOTO[0, "head"],)  # the empty head
    if (state := SHIFT.get((stack[-1], role))) is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        name, size = REDUCE[stack[-1]]
        stack = stack[:-size]
        stack += (GOTO[stack[-1], name],)
    return stack


def _stacks() -> list[tuple[int, ...]]:
    found = [(0,)]
    for stack in found:
        found += [after for role in "sua" if (after := _push(stack, role)) and after not in found]
    return found


# All stacks that the grammar can have between two turns.
STACKS = _stacks()


def _inserted(stack: tuple[int, ...]) -> list[tuple[tuple[int, ...], int, str]]:
    """The stacks that up to three inserted turns lead to, with cost and edits; more only repeat."""
    found = [(stack, 0, "")]
    for _ in range(3):
        stack, cost, edits = found[-1]
        found += [(after, cost + INSERT, edits + e) for e, role in INSERTS.items() if (after := _push(stack, role))]
    return found


@lru_cache
def _moves(kind: str) -> dict[tuple[int, ...], dict[tuple[int, ...], tuple[int, str]]]:
    """For a turn of that kind: from each stack, the stacks it can lead to with least cost and edits.

    Kinds are the role's initial (``o``: any other), in upper case for a truncated turn, or ``-`` for
    one that must go.
    """
    extra = KEEP_TRUNCATED if kind.isupper() else 0
    moves: dict = {}
    for start in STACKS:
        best = moves[start] = {}
        for stack, cost, edits in _inserted(start):
            options = [(stack, DELETE, "D")]
            if kind != "-":
                options.append((_push(stack, kind.lower()), KEEP + extra, "K"))
                options += [(_push(stack, role), REROLE + extra, e) for e, role in REROLES.items()]
            for after, more, e in options:
                if after:
                    best[after] = min(best.get(after, (1 << 60, "")), (cost + more, edits + e))
    return moves


def _advance(alive: dict, moves: dict) -> tuple[dict, dict]:
    """One step of all stacks: their new ``(cost, rank)`` and where each came from with which edits.

    All edits so far end with a turn's own edit and cover the same turns, so none begins another:
    their order is the order of what came before (the rank), then of the new edits.
    """
    best: dict = {}
    for stack, (cost, rank) in alive.items():
        for after, (more, edits) in moves[stack].items():
            new = (cost + more, rank, edits, stack)
            if after not in best or new < best[after]:
                best[after] = new
    ranks = {key: i for i, key in enumerate(sorted({new[1:3] for new in best.values()}))}
    return {s: (new[0], ranks[new[1:3]]) for s, new in best.items()}, {s: (new[3], new[2]) for s, new in best.items()}


def _trace(links: list[dict], stack: tuple[int, ...]) -> list[str]:
    """The edits of each step on the way to ``stack``."""
    edits = []
    for link in reversed(links):
        stack, step = link[stack]
        edits.append(step)
    return edits[::-1]


def parse_segment(kinds: str, start: tuple[int, ...]) -> dict[tuple[int, ...], tuple[int, str]]:
    """Least cost and edits, one word for each turn, from ``start`` to every stack after the turns."""
    alive, links = {start: (0, 0)}, []
    for kind in kinds:
        alive, link = _advance(alive, _moves(kind))
        links.append(link)
    return {stack: (cost, " ".join(_trace(links, stack))) for stack, (cost, _) in alive.items()}


def finish(segments: list[dict]) -> tuple[int, list[str]]:
    """The cheapest way through the segments of a whole conversation: cost and edits of each segment."""
    alive, links = {(0,): (0, 0)}, []
    for moves in segments:
        alive, link = _advance(alive, moves)
        links.append(link)
    ends = [
        (cost + more, rank, edits, stack)
        for stack, (cost, rank) in alive.items() for after, more, edits in _inserted(stack) if after[-1] in ACCEPT
    ]
    cost, _, last, stack = min(ends)
    edits = _trace(links, stack)
    edits[-1] += last
    return cost, edits


class _Segment:
    """What a task gathers about some consecutive turns of a conversation."""

    def __init__(self, conv: object, whole: bool) -> None:
        self.conv, self.whole = conv, whole  # whole: begins with the conversation's first turn
        self.kinds: list[str] = []
        self.roles: list[str] = []
        self.turns: list[int] = []
        self.faults = [0, 0, 0]


FAULTS = ("blank", "duplicate", "truncated")
STACK = pa.list_(pa.int32())
PATH = pa.struct({"start": STACK, "stop": STACK, "cost": pa.int64(), "edits": pa.string()})
SUMMARY = pa.struct(
    dict.fromkeys((*FAULTS, "illegal", "low", "high", "turns"), pa.int64())
    | {"first_role": pa.string(), "last_role": pa.string(), "paths": pa.list_(PATH)}
)


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


@lru_cache(200_000)
def _short_paths(kinds: str, whole: bool) -> list[dict]:
    starts = STACKS[:1] if whole else STACKS
    return [
        {"start": start, "stop": stop, "cost": cost, "edits": edits}
        for start in starts for stop, (cost, edits) in parse_segment(kinds, start).items()
    ]


def _summary(s: _Segment) -> dict:
    kinds = "".join(s.kinds)
    paths = (_short_paths if len(kinds) < 50 else _short_paths.__wrapped__)(kinds, s.whole)
    return dict(zip(FAULTS, s.faults)) | {
        "illegal": sum(map(_illegal, s.roles, s.roles[1:])), "first_role": s.roles[0], "last_role": s.roles[-1],
        "low": min(s.turns, default=None), "high": max(s.turns, default=None), "turns": len(set(s.turns)), "paths": paths,
    }


def _marked(turns: DataFrame) -> DataFrame:
    """The turns in order, with what tells their faults and whether an equal turn comes in an earlier place."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(SPACES))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    repeated = rows.groupBy(F.col("conv_id").alias("c"), F.col("h1").alias("r1"), F.col("h2").alias("r2")).agg(
        F.min(F.struct("turn")).alias("earliest"), F.count("*").alias("n")
    ).where("n > 1")
    repeated = materialize(repeated.drop("n"), "repeated-turns")
    same = rows["conv_id"].eqNullSafe(repeated["c"]) & (rows["h1"] == repeated["r1"]) & (rows["h2"] == repeated["r2"])
    later = F.col("earliest").isNotNull() & ~F.col("earliest.turn").eqNullSafe(F.col("turn"))
    order = ["conv_id", "turn", "h1", "h2"]
    joined = rows.join(repeated, same, "left").select(*rows.columns, later.alias("later"))
    return joined.repartitionByRange(*order).sortWithinPartitions(*order)


def _segments(turns: DataFrame) -> DataFrame:
    """The turns with segment and place, and one more row for each segment with its summary."""
    columns = {"role": pa.string(), "text": pa.string(), "segment": pa.int64(), "place": pa.int32(), "summary": SUMMARY}
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, " + ", ".join(f"{n} {from_arrow_type(t).simpleString()}" for n, t in columns.items())
    keys = ("conv_id", "turn", "h1", "h2", "role", "blank", "truncated", "later")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        now, before = None, (None, None, None, None)
        for batch in batches:
            fields = pa.schema({"conv_id": batch.schema.field("conv_id").type} | columns)
            done, segment, place = [], [], []
            for conv, turn, h1, h2, role, blank, truncated, later in zip(*(batch.column(n).to_pylist() for n in keys)):
                if now is None or now.conv != conv or len(now.kinds) == SEGMENT_TURNS:
                    if now:
                        done.append({"conv_id": now.conv, "segment": number, "summary": _summary(now)})
                        number += 1
                    # A task's first conversation may have begun in the task before.
                    now = _Segment(conv, bool(now) and now.conv != conv)
                again = later or before == (conv, turn, h1, h2)
                fault = 0 if blank else 1 if again else 2 if truncated else None
                if fault is not None:
                    now.faults[fault] += 1
                kind = role[0] if role[:1] in ("s", "u", "a") else "o"
                segment.append(number)
                place.append(len(now.kinds))
                now.kinds.append("-" if blank or again else kind.upper() if truncated else kind)
                now.roles.append(role[:1])
                if turn is not None:
                    now.turns.append(turn)
                before = conv, turn, h1, h2
            own = [batch.column(n) for n in ("conv_id", "role", "text")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(segment, pa.int64()), pa.array(place, pa.int32()), pa.nulls(len(batch), SUMMARY)], schema=fields)
            yield pa.RecordBatch.from_pylist(done, fields)
        if now:
            yield pa.RecordBatch.from_pylist([{"conv_id": now.conv, "segment": number, "summary": _summary(now)}], fields)

    return _marked(turns).mapInArrow(cut, schema)


def _report(conv: object, segments: list[dict]) -> list[dict]:
    """The edits of each segment of a conversation; the last one also has the conversation's report."""
    moves = []
    for s in segments:
        moves.append({})
        for p in s["paths"]:
            moves[-1].setdefault(tuple(p["start"]), {})[tuple(p["stop"])] = p["cost"], p["edits"]
    cost, edits = finish(moves)
    timed = [s for s in segments if s["turns"]]
    known = sum(s["turns"] for s in timed) - sum(a["high"] == b["low"] for a, b in zip(timed, timed[1:]))
    report = {n: sum(s[n] for s in segments) for n in (*FAULTS, "illegal")}
    report["illegal"] += sum(_illegal(a["last_role"], b["first_role"]) for a, b in zip(segments, segments[1:]))
    report["gaps"] = timed[-1]["high"] - timed[0]["low"] + 1 - known if timed else 0
    report |= {"cost": cost, "audit": "".join(edits).replace(" ", "").translate(AUDIT)}
    rows = [{"segment": s["segment"], "edits": e} for s, e in zip(segments, edits)]
    rows[-1] |= {"conv_id": conv, "report": report}
    return rows


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _chained(segments: DataFrame) -> DataFrame:
    """``segment, edits`` for each segment, and the report of each conversation with its last one."""
    report = pa.struct(dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), pa.int64()) | {"audit": pa.string()})
    kind = segments.schema["conv_id"].dataType.simpleString()

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        conv, fields = None, None
        for batch in batches:
            fields = pa.schema({"conv_id": batch.schema.field("conv_id").type, "segment": pa.int64(), "edits": pa.string(), "report": report})
            done = []
            for row in batch.to_pylist():
                if held and row["conv_id"] != conv:
                    done += _report(conv, held)
                    held = []
                conv = row["conv_id"]
                held.append(row["summary"] | {"segment": row["segment"]})
            yield pa.RecordBatch.from_pylist(done, fields)
        if held:
            yield pa.RecordBatch.from_pylist(_report(conv, held), fields)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(chain, f"conv_id {kind}, segment long, edits string, report struct<{REPORT.replace(' ', ':').replace(',:', ',')}>")


class Repair(NamedTuple):
    """``turns``: the repaired turns, ``conv_id, segment, place, step, role, text``, ordered by the three
    middle columns.  ``reports``: faults, cost and audit of each conversation."""

    turns: DataFrame
    reports: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair ``turns`` (``conv_id, turn, role, text``), each conversation in the order of ``turn``.

    Null turns come first and equal ones in the order of a hash; null roles and texts count as empty
    and rows with a null id are one conversation.  A turn is blank, else duplicate (role and text came
    earlier), else truncated (doesn't end with ``.``, ``!`` or ``?``), else sound.  Blank and duplicate
    turns are deleted.  Costs: another role 1, deletion 2, an inserted empty turn 5, keeping a truncated
    turn 5 more.  ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours whose roles
    can't follow each other.  An empty table gives empty results; other columns are left out.
    """
    rows = materialize(_segments(turns), "conversation-segments")
    chained = materialize(_chained(rows.where("summary is not null").select("conv_id", "segment", "summary")), "conversation-edits")
    edits = chained.select("segment", F.posexplode(F.split("edits", " ")).alias("place", "edits"))

    def turn(edit):
        empty, own = F.lit(""), F.col("text")
        role = F.when(edit.isin("I", "R"), "user").when(edit.isin("J", "S"), "assistant").otherwise(F.col("role"))
        return F.struct(edit.alias("edit"), role.alias("role"), F.when(edit.isin("I", "J"), empty).otherwise(own).alias("text"))

    steps = F.posexplode(F.transform(F.split("edits", ""), turn)).alias("step", "after")
    repaired = rows.where("summary is null").join(edits, ["segment", "place"]).select("conv_id", "segment", "place", steps)
    return Repair(
        repaired.where("after.edit not in ('D', '')").select("conv_id", "segment", "place", "step", "after.role", "after.text"),
        chained.where("report is not null").select("conv_id", "report.*"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the repaired ``role:text`` lines of each conversation, hashed as they
    stream by, so no conversation is held in memory."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "segment", "place", "step"]
    lines = turns.select(*order, F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, hashed, of = None, None, None
        for batch in batches:
            of, done = batch.schema.field("conv_id").type, []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if hashed and key == conv:
                    hashed.update(b"\n")
                else:
                    if hashed:
                        done.append((conv, hashed.hexdigest()))
                    conv, hashed = key, sha256()
                hashed.update(line)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], of), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array([conv], of), pa.array([hashed.hexdigest()])], ["conv_id", "sha256"])

    return lines.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(digest, f"conv_id {kind}, sha256 string")
