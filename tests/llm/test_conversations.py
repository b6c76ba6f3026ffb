"""Conversation repair against a search over all edits; the chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from eventide.llm import jobs
from eventide.llm.conversations import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def faults_of(rows) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\x0b\x0c")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults) -> tuple[int, str, str]:
    """The least (cost, audit) over all edits, by searching them in that order."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(kept)
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], (*kept, role + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] in (None, "truncated"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + role[:1], (*kept, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, roles + other[0], (*kept, f"{other}:{text}")))


def expected(rows) -> tuple:
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults = faults_of(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, text = cheapest(rows, faults)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            sha256(text.encode()).hexdigest())


def invented(rng: random.Random, length: int) -> list[tuple]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["", " \n", "Yes.", "No!", "Well", "Né?  ", None]
    return [(None if rng.random() < 0.03 else t + t // 7, rng.choice(roles) if rng.random() < 0.4 else roles[1 + t % 2],
             rng.choice(texts) if rng.random() < 0.4 else f"Text {t}" + rng.choice(["", ".", ".", "."])) for t in range(length)]


@pytest.mark.parametrize("chunk_bits", [0, 2, 11])
def test_equals_a_search_over_all_edits(spark, chunk_bits):
    rng = random.Random(7)
    chats = {i: invented(rng, rng.choice([1, 2, 3, 5, 9, 24])) for i in range(60)}
    rows = [(i, *r, "x") for i, chat in chats.items() for r in chat]
    rng.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, SCHEMA), chunk_bits).collect()}
    assert got == {i: expected(chat) for i, chat in chats.items()}


def test_one_long_conversation_of_copies(spark):
    rows = [(1, t, "user", "Same.", "x") for t in range(3000)] + [(1, 3000, "assistant", "Reply.", "x")] * 2
    got = repair_report(spark.createDataFrame(rows, SCHEMA), 1).collect()
    assert len(got) == 1 and got[0]["audit"] == "K" + "D" * 2999 + "KD" and got[0]["cost"] == 6000


def test_edited_rows_and_missing_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", "x"), (1, 1, "user", "Well", "x")], SCHEMA)
    assert [(r["edit"], r["role"], r["text"]) for r in repair_turns(turns).collect()] == [
        ("D", "user", "Hello."), ("D", "user", "Well")]
    ids = spark.createDataFrame([(1,), (2,)], "conv_id long")
    empty = [r for r in jobs.repaired_conversations(turns, ids).collect() if r["conv_id"] == 2][0]
    assert tuple(empty) == (2, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert repair_report(turns.limit(0)).count() == 0
