"""Conversation repair against a search over all edits of short conversations."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import groupby

import numpy as np

from tsrefinery.llm.conversation_repair import digest_conversations, repair_conversations

FULL = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """The report and the repaired turns of one conversation, by trying edits in the order of cost and letters."""
    rows, seen = [], set()
    turns = [(turn, role or " ", " " if text is None else text) for turn, role, text in turns]
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [turn for turn, *_ in turns if turn is not None]
    initials = [role[0] for role, *_ in rows]
    counts = [sum(fault == name for *_, fault in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0

    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        text = "".join(role[0] for role, _ in out)
        if at == len(rows) and audit.endswith("$"):
            return [gaps, *counts, illegal, cost, audit[:-1]], [*out]
        if at == len(rows) and FULL.fullmatch(text):
            # The end sorts before any letter, so it is marked by one that does.
            heapq.heappush(heap, (cost, audit + "$", at, out))
        if not any(FULL.fullmatch(text + rest) for rest in ("", "a", "ua")):
            continue
        if len(out) < 2 * len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, said, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*out, (role, said))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, (*out, (new, said))))


def made_up_turns():
    """Made-up short conversations with all kinds of faults, NULLs and repeated turns."""
    pick = np.random.default_rng(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Hi.", "Yes!", "And then", "What? ", " \n", "", None, "So be it.\t"]
    rows = []
    for conv_id in [None, *range(150)]:
        turn = 0
        for _ in range(pick.integers(1, 6)):
            turn += int(pick.choice([1, 1, 1, 2, 4]))
            rows.append((conv_id, None if not rows or turn == 3 and conv_id == 7 else turn, roles[pick.integers(7)], texts[pick.integers(8)], "x"))
    return rows + [row for row in rows if row[0] == 3]


def test_repair_equals_a_search_over_all_edits(spark):
    rows = made_up_turns()
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, signature string"))
    digests = {row[0]: row[1] for row in digest_conversations(repaired).collect()}
    found = {row.conv_id: [*row][1:] for row in report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    turns = {}
    for row in repaired.orderBy("conv_id", "place").collect():
        assert row.place == len(turns.setdefault(row.conv_id, []))
        turns[row.conv_id].append((row.role, row.text))

    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2] or " ", hashlib.md5((" " if row[3] is None else row[3]).encode()).hexdigest())
    for conv_id, own in groupby(sorted(rows, key=order), lambda row: row[0]):
        want, out = plain_repair([row[1:4] for row in own])
        assert (found.pop(conv_id), turns.get(conv_id, [])) == (want, out), conv_id
        text = "\n".join(f"{role}:{said}" for role, said in out)
        assert digests.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if out else None)
    assert not found


def test_long_and_missing_conversations(spark):
    # A made-up conversation of 5,000 user turns, which alternate after repair.
    rows = [(1, k, "user", f"Turn {k}.") for k in range(5000)]
    schema = "conv_id long, turn long, role string, text string"
    report, repaired = repair_conversations(spark.createDataFrame(rows, schema))
    assert report.first().cost == 5000 and repaired.count() == 5000
    report, repaired = repair_conversations(spark.createDataFrame([], schema))
    assert report.collect() == repaired.collect() == digest_conversations(repaired).collect() == []
