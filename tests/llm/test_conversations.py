"""Conversation repair against a search over all edits.  All turns are made
up for the tests."""

import heapq
import random

import pytest

from pubsentry.llm import conversations
from pubsentry.llm.conversations import Audits, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def search(turns):
    """Cost, audit and repaired turns of the cheapest repair, by Dijkstra's
    algorithm over (turns used, roles so far: none, s, u, a)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], (*out, (due, ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if fault in ("blank", "duplicate"):
            continue
        cost += 3 * (fault == "truncated")
        heapq.heappush(heap, (cost + 3, audit + "R", i + 1, due[0], (*out, (due, text))))
        if role and last + role[:1] in ("s", "u", "su", "ua", "au"):
            heapq.heappush(heap, (cost, audit + "K", i + 1, role[:1], (*out, (role, text))))


def judged(turns):
    seen, out = set(), []
    for role, text in turns:
        stripped = text.strip(SPACE)
        ended = stripped[-1:] in (".", "!", "?")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None if ended else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def random_conversation(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(rng.choice(roles), rng.choice(["", " \n", f"Yes {rng.randrange(9)}.", f"No {rng.randrange(9)}", "Ok?\t"])) for _ in range(n)]


def test_shared_texts_sort_like_plain_ones():
    rng = random.Random(1)
    audits, texts = Audits(), {0: ""}
    for _ in range(400):
        node, letter = rng.choice(list(texts)), rng.choice("DI")
        texts[audits.add(node, letter)] = texts[node] + letter
    for _ in range(3000):
        a, b = rng.choice(list(texts)), rng.choice(list(texts))
        assert audits.less(a, b) == (texts[a] < texts[b])


def test_equal_hashes_are_checked(monkeypatch):
    monkeypatch.setattr(Audits, "MODULUS", 2)
    test_shared_texts_sort_like_plain_ones()


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_the_cheapest_and_least(seed):
    rng = random.Random(seed)
    for _ in range(60):
        turns = judged(random_conversation(rng, rng.randrange(12)))
        found = cheapest_edits([(r[:1], f) for r, _, f in turns], conversations.NOTHING)
        cost, audit = min((c, a.replace("L", "K")) for end, c, a in found if end in (conversations.NOTHING, conversations.ANSWERED))
        assert (cost, audit) == search(turns)[:2]


@pytest.mark.parametrize("block_bits", [14, 1])
def test_conversations_against_the_search(spark, monkeypatch, block_bits):
    """Blocks of two turns give what whole conversations give."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(7)
    given = {c: random_conversation(rng, rng.randrange(1, 30)) for c in range(25)}
    rows = [(c, 2 * i, *turn) for c, turns in given.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    findings, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    out = {c: [] for c in given}
    for r in repaired.orderBy("conv_id", "position").collect():
        assert r.position == len(out[r.conv_id])
        out[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: r for r in findings.collect()}
    assert set(found) == set(given)
    for c, turns in given.items():
        cost, audit, expected = search(judged(turns))
        r = found[c]
        assert (r.cost, r.audit, out[c]) == (cost, audit, expected)
        faults = [f for *_, f in judged(turns)]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.gaps == len(turns) - 1


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [
        (None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."),
        (5, None, "user", "A?"), (5, None, "assistant", "B."), (6, 3, "user", "word " * 50_000 + "."),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' at", "'x' `a.b`", "'x' conv")
    findings, repaired = repair_conversations(df)
    found = {r.conv_id: tuple(r)[1:] for r in findings.collect()}
    assert found[None] == (0, 1, 1, 0, 2, 8, "DKDK")
    # Turns of one number are taken by role, so the answer comes first.
    assert found[5] == (0, 0, 0, 0, 0, 6, "IKKI")
    assert found[6] == (0, 0, 0, 0, 0, 3, "KI")
    assert repaired.where("conv_id = 6").count() == 2
    assert [t.count() for t in repair_conversations(df.limit(0))] == [0, 0]
