"""Conversation repair against a plain search for the cheapest audit (all turns are made up for the tests)."""

import collections
import hashlib
import random
import re

import pytest

from incident_analytics.llm import conversations
from incident_analytics.llm.conversations import repair_conversations

INSERTED = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def plain_repair(turns):
    """Faults, cost, audit and lines of one conversation, by keeping the best audit for every last role."""
    numbers = [t for t, *_ in turns if t is not None]
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def better(table, key, way):
        if key not in table or way[:2] < table[key][:2]:
            table[key] = way
            return True
        return False

    def inserted(table):
        while any([better(table, INSERTED[s], (c + 2, a + "I", lines + ((INSERTED[s], ""),))) for s, (c, a, lines) in list(table.items())]):
            pass
        return table

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for s, (c, a, lines) in inserted(best).items():
            better(after, s, (c + 3, a + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            c += fault == "truncated"
            due = INSERTED[s]
            better(after, due, (c + 2, a + "R", lines + ((due, text),)))
            if role[:1] == due[:1] or (role[:1], s) == ("s", ""):
                better(after, due if role[:1] == due[:1] else "system", (c, a + "K", lines + ((role, text),)))
        best = after
    cost, audit, lines = min((inserted(best)[s] for s in ("", "assistant") if s in best), key=lambda w: w[:2])
    initials = [r[1][:1] for r in rows]
    times = collections.Counter(faults)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, times["blank"], times["duplicate"], times["truncated"],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest(),
    )


def made_up(seed, n):
    r = random.Random(seed)
    texts = ["Hello.", "What now?", "cut off", "", " \n", "Yes! ", None, "é中.", "x" * 3000 + "."]
    rows = []
    for conv in range(n):
        for _ in range(r.randint(1, 12)):
            text = r.choice(texts) if r.random() < 0.5 else f"Turn {r.random()}" + r.choice([".", "?", ""])
            rows.append((conv if conv else None, r.choice([None, *range(12)]), r.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), text, "other"))
    return rows


def compare(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(df).collect()}
    want = collections.defaultdict(list)
    for conv, *turn, _ in rows:
        want[conv].append(tuple(turn))
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert got[conv] == plain_repair(turns), turns


def test_equals_plain_search(spark):
    compare(spark, made_up(1, 400))


def test_long_conversation_in_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_BITS", 3)
    r = random.Random(3)
    rows = [(7, r.randint(0, 300), r.choice(["system", "user", "assistant"]), r.choice(["ok.", "", f"{i}.", f"{i}."]), "") for i in range(700)]
    compare(spark, rows + rows[:50] * 3 + made_up(4, 5))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).count() == 0


@pytest.mark.parametrize("roles,audit", [("ua", "KK"), ("su", "KKI"), ("u", "KI"), ("s", "D"), ("uu", "KR"), ("", "")])
def test_cheapest_audits(roles, audit):
    codes = "".join(conversations.code(x, "k") for x in roles)
    if codes:
        states, _ = conversations.boundary_states([[conversations.forward(codes, s) for s in range(4)]])
        assert conversations.audit_between(codes, 0, states[1]) + conversations.ENDINGS[states[1]] == audit
