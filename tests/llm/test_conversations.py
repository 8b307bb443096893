"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import random
import re
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pytest

from tallyspark.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Least cost, then audit, and its lines: tries every edit at every place."""
    seen, kinds = set(), []
    for role, text in turns:
        gone = not text.strip(" \t\n\x0b\x0c\r") or (role, text) in seen
        seen.add((role, text))
        kinds.append((role, text, gone, text.rstrip(" \t\n\x0b\x0c\r")[-1:] not in tuple(".!?")))

    def follows(last, role):
        return role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(kinds) and last in ("", "a") else []
        if inserted < 3:
            for role in ("user", "assistant"):
                if follows(last, role[0]):
                    options.append(add(5, "I", (f"{role}:",), best(i, role[0], inserted + 1)))
        if i < len(kinds):
            role, text, gone, cut = kinds[i]
            options.append(add(2, "D", (), best(i + 1, last, 0)))
            if not gone:
                for new, cost, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                    if new[:1] and follows(last, new[0]):
                        options.append(add(cost + 5 * cut, edit, (f"{new}:{text}",), best(i + 1, new[0], 0)))
        return min(options, default=(10**9, "", ()))

    def add(cost, edit, lines, rest):
        return cost + rest[0], edit + rest[1], lines + rest[2]

    return best(0, "", 0)


@pytest.mark.parametrize("length", [conversations.SEGMENT_TURNS, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, length):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", length)
    pick = random.Random(7)
    rows = []
    for conv in [*range(120), None]:
        for turn in sorted(pick.sample(range(12), pick.randint(1, 9))):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, turn, role, pick.choice(["Yes.", "No!", "So", "", None, " \n", f"Number {turn}?", f"{turn} and"]), "x", 5))
    found = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segment string, place int"))
    reports = {r.conv_id: r for r in found.reports.collect()}
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(found.turns).collect()}
    lines = defaultdict(list)
    for r in sorted(found.turns.collect(), key=lambda r: (r.segment, r.place, r.step)):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        cost, audit, expected = cheapest(tuple((r[2] or "", r[3] or "") for r in turns))
        assert (reports[conv].cost, reports[conv].audit, tuple(lines[conv])) == (cost, audit, expected), turns
        assert SOUND.fullmatch("".join(line[0] for line in expected))
        assert reports[conv].gaps == turns[-1][1] - turns[0][1] + 1 - len(turns)
        roles = [(r[2] or "")[:1] for r in turns]
        assert reports[conv].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert digests.get(conv) == (sha256("\n".join(expected).encode()).hexdigest() if expected else None)


def test_faults_of_repeated_rows_null_turns_and_long_texts(spark):
    long = "word " * 200_000 + ".  "
    rows = [(1, None, "user", "Hi."), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", long), (1, 9, "user", " " * 100_000), (2, None, "user", "And")]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in repair.reports.collect()}
    assert found[1].asDict() == {"conv_id": 1, "gaps": 3, "blank": 1, "duplicate": 2, "truncated": 0, "illegal": 2, "cost": 6, "audit": "KDDKD"}
    assert found[2].asDict() == {"conv_id": 2, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 1, "illegal": 0, "cost": 2, "audit": "D"}
    empty = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert empty.reports.count() == 0 == conversations.conversation_digests(empty.turns).count()
