"""Conversation repair, against a search over all edits. All turns here are made up."""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

from hypothesis import given, settings, strategies as st

from reviewlens.llm import conversations as cv

TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", " "]), st.sampled_from([None, None, None, "blank", "duplicate", "truncated"])), max_size=9)


def every_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """The least (cost, letters) and its speakers, by trying all edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at: int, speaker: str, inserts: int):
        found = [(0, "", "")] if at == len(turns) and speaker in ("", "a") else []
        add = lambda cost, letter, who, tail: found.append((cost + tail[0], letter + tail[1], who + tail[2])) if tail else None
        if inserts < 3:
            for new in follows[speaker].replace("s", ""):
                add(3, "I", new, rest(at, new, inserts + 1))
        if at < len(turns):
            role, fault = turns[at]
            add(4, "D", "", rest(at + 1, speaker, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                for new in follows[speaker]:
                    if role[0] == new:
                        add(extra, "K", new, rest(at + 1, new, 0))
                    elif new != "s":
                        add(3 + extra, "R", new, rest(at + 1, new, 0))
        return min(found, default=None)

    return rest(0, "", 0)


@given(TURNS, st.sampled_from([1, 3, 64]))
@settings(max_examples=400, deadline=None)
def test_repairs_are_the_cheapest(turns, check):
    before, cv.CHECK_TURNS = cv.CHECK_TURNS, check
    try:
        edits = list(cv.cheapest_edits((k, role, "text", fault) for k, (role, fault) in enumerate(turns)))
    finally:
        cv.CHECK_TURNS = before
    cost = sum(cv.COST[e.kind] + (3 if e.row and e.row[3] == "truncated" and e.kind != "Delete" else 0) for e in edits)
    speakers = "".join(e.speaker for e in edits if e.kind != "Delete")
    assert (cost, "".join(e.kind[0] for e in edits), speakers) == every_repair(turns)
    assert re.fullmatch("(s?(ua)+)?", speakers)


def test_edits_come_before_a_long_conversation_ends():
    taken = 0

    def turns():
        nonlocal taken
        for k in range(100_000):
            taken += 1
            yield k, "user" if k % 5 else "assistant", f"Turn {k}.", None

    edits = cv.cheapest_edits(turns())
    for _ in range(1000):
        next(edits)
    assert taken < 2000


def test_report_counts_faults_and_repairs(spark):
    rows = [
        (1, 0, "user", "How?"), (1, 1, "assistant", "So."), (1, 4, "assistant", "So."), (1, 5, "user", "  "),
        (2, None, None, None), (3, 7, "assistant", "No end"), (4, 2, "user", "Hello."), (4, 3, "user", "Hello again!\n"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(k,) for k in range(1, 6)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(turns, ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got[1] == (2, 1, 1, 0, 1, 8, "KKDD", digest("user:How?\nassistant:So."))
    assert got[2] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert got[3] == (0, 0, 0, 1, 0, 4, "D", digest(""))
    assert got[4] == (0, 0, 0, 0, 1, 3, "KR", digest("user:Hello.\nassistant:Hello again!\n"))
    assert got[5] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert cv.repair_report(turns.limit(0)).collect() == []


def test_edits_keep_the_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "What?"), (1, 1, "user", "Well?")], "conv_id long, turn long, role string, text string")
    got = [(r.place, r.edit, r.turn, r.old_role, r.role, r.text) for r in cv.edited_turns(turns).orderBy("place").collect()]
    assert got == [(0, "Keep", 0, "user", "user", "What?"), (1, "Rerole", 1, "user", "assistant", "Well?")]
