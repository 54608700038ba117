"""Conversation repair against a search over all edits, on small invented conversations."""

from __future__ import annotations

import heapq
import re
from hashlib import sha256

import numpy as np
import pytest

from backlogkit.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def plain_repair(rows, gone, cut_off):
    """The cheapest edits by trying them in order of cost, then of the alphabet; and the messages they give."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        roles = "".join(m[0][:1] or "-" for m in out)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, out
        state = at, roles[-1:], len(roles) == 1
        if state in seen or not any(LEGAL.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if at not in gone:
                more = 3 * (at in cut_off)
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, (*out, (role, rows[at][1]))))


def plain_report(rows):
    """``rows``: (turn, role, text) in order."""
    said = [(" " if r is None else r, " " if t is None else t) for _, r, t in rows]
    blank = {i for i, (_, t) in enumerate(said) if not re.search(r"[^\x20\x09-\x0D]", t)}
    again = {i for i, s in enumerate(said) if s in said[:i]} - blank
    cut_off = {i for i, (_, t) in enumerate(said) if t.strip(" \t\n\v\f\r")[-1:] not in (".", "!", "?")} - blank - again
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for r, _ in said]
    cost, audit, out = plain_repair(said, blank | again, cut_off)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, len(blank), len(again), len(cut_off),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def invented(count):
    """Conversations with every kind of fault; turns may be missing or null, roles unknown."""
    draw = np.random.default_rng(6)
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "Ünï!", "a.\t"]
    for conv_id in range(count):
        turns = sorted(draw.choice(20, draw.integers(1, 9), replace=False).tolist())
        for turn in turns:
            role = draw.choice(["user", "assistant", "system", "tool", "", None], p=[.4, .35, .1, .05, .05, .05])
            row = (conv_id, None if turn == turns[0] and conv_id % 3 == 0 else turn, role, f"{turn}{texts[draw.integers(8)]}"
                   if draw.integers(2) else texts[draw.integers(8)])
            yield row
            if draw.integers(8) == 0:
                yield row


def test_repairs_match_a_search_over_all_edits(spark):
    rows = list(invented(400))
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, copies int")
    named = spark.createDataFrame([(i,) for i in (5, 5, 7000, None)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.repaired(frame.repartition(7), frame.select("conv_id").union(named)).collect()}
    assert found.pop(7000) == (0,) * 6 + ("", sha256().hexdigest())
    assert set(found) == set(range(400))
    for conv_id, report in found.items():
        assert report == plain_report([r[1:] for r in rows if r[0] == conv_id]), [r for r in rows if r[0] == conv_id]


def test_a_long_conversation_is_read_in_parts(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(30_001)] + [(2, 0, "user", "Hi.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.repaired(frame).collect()}
    assert (found[1]["cost"], found[1]["audit"]) == (3, "K" * 30_001 + "I")
    messages = [f"{r}:{t}" for _, _, r, t in rows[:-1]] + ["assistant:"]
    assert found[1]["repaired_sha256"] == sha256("\n".join(messages).encode()).hexdigest()
    assert conversations.repaired(frame.limit(0)).count() == 0


@pytest.mark.parametrize("sequences", [["uuuu" * 50, "u", "", "ua" * 300], ["suauauS1A", "UaOo2", "1234"]])
def test_the_grammar_gives_what_single_rows_give(sequences):
    found = list(conversations.Grammar(sequences).repairs())
    for sequence, repair in zip(sequences, found, strict=True):
        paths = [(0, ""), None, None, None]
        for letter in sequence:
            paths = conversations.onward(paths, conversations.row_table(letter))
        paths = conversations.onward(paths, conversations.INSERTS)
        cost, edits = conversations.cheaper(paths[0], paths[3])
        assert repair == (cost, conversations.written(edits))
