"""Repairs against a search over all edits, on conversations made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from heatwise.llm import conversation_repair
from heatwise.llm.conversation_repair import find_repairs

GOOD = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        bare = text.rstrip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and repaired turns, by trying edits in order of cost and then of letters."""
    found = faults(turns)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, left = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in left)
        if i == len(turns) and GOOD.fullmatch(initials):
            return cost, audit, left
        state = (i, initials[-1:])
        if state in done:
            continue
        done.add(state)
        options = [(5, "I", i, (role, "")) for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            options.append((2, "D", i + 1, None))
            if found[i] in (None, "truncated"):
                more = 5 * (found[i] == "truncated")
                options += [(more, "K", i + 1, (role, text))] + [(1 + more, "R", i + 1, (r, text)) for r in ("user", "assistant")]
        for price, letter, at, turn in options:
            after = left if turn is None else (*left, turn)
            begun = "".join(role[:1] for role, _ in after)
            if GOOD.fullmatch(begun) or GOOD.fullmatch(begun + "a") or GOOD.fullmatch(begun + "ua"):
                heapq.heappush(queue, (cost + price, audit + letter, at, after))


def expected(turns):
    turns = sorted(((n, r or " ", " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    cost, audit, left = cheapest(turns)
    numbers = {n for n, *_ in turns if n is not None}
    found = faults(turns)
    pairs = zip(turns, turns[1:])
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": found.count("blank"), "duplicate": found.count("duplicate"), "truncated": found.count("truncated"),
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs), "cost": cost, "audit": audit,
    }, left


def conversations():
    rng = random.Random(11)
    out = {None: [(None, "user", "a."), (3, "assistant", "b.")], -1: [(1, None, None)], -2: [(1, "system", "s.")]}
    for i in range(120):
        roles = ["system", "user", "assistant", "user", "assistant", "tool"]
        out[i] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(["", "x", "one.", "two!", " ", "three? \n", f"{n}."])) for n in range(rng.choice([1, 2, 5, 9]))]
    return out


@pytest.mark.parametrize("bits", [1, 2, 16])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", bits)
    talks = conversations()
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    repairs = find_repairs(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, chunk string"))
    found = {r.conv_id: r.asDict() for r in repairs.audits().collect()}
    digests = {r.conv_id: r.digest for r in repairs.digests().collect()}
    left = {}
    for r in sorted(repairs.repaired().collect(), key=lambda r: (r.place, r.step)):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == set(digests) == set(talks)
    for conv, turns in talks.items():
        report, best = expected(turns)
        assert {k: v for k, v in found[conv].items() if k != "conv_id"} == report, turns
        assert left.get(conv, []) == list(best)
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best).encode()).hexdigest()


def test_a_wrong_guess_is_put_right_by_fix_up_passes(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", 1)
    # Each turn can only be kept, so the end decides on the edits far before it.
    turns = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(41)]
    repairs = find_repairs(spark.createDataFrame([(7, *t) for t in turns], "conv_id int, turn int, role string, text string"))
    assert repairs.audits().first().audit == expected(turns)[0]["audit"]


def test_no_conversations(spark):
    repairs = find_repairs(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert repairs.audits().count() == repairs.repaired().count() == repairs.digests().count() == 0
