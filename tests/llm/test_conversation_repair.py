"""Repair of conversations against an exhaustive search. All turns are made up."""

from __future__ import annotations

import re
from heapq import heappop, heappush
from random import Random

import pytest

from placeflow.llm import turn_costs as costs
from placeflow.llm.common import joined_sha256
from placeflow.llm.conversation_repair import conversation_audits, repair_conversations, repaired_turns

RIGHT = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"s?(ua)*u?\Z")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """(cost, edits) by trying everything; a turn is its initial, must go, cut off."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heappop(waiting)
        if at == len(turns) and RIGHT.match(roles):
            return cost, edits
        if not BEGUN.match(roles):
            continue
        for role in "ua":
            heappush(waiting, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            heappush(waiting, (cost + 2, edits + "D", at + 1, roles))
            if not must_go:
                heappush(waiting, (cost + 5 * cut_off, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heappush(waiting, (cost + 1 + 5 * cut_off, edits + "R", at + 1, roles + role))


def conversation(draw: Random) -> list[tuple[int | None, str | None, str | None]]:
    roles, texts = ["user", "assistant", "user", "assistant", "system", "other", None], ["Hi.", "So?", "and", " \n", None]
    said = [f"{draw.randint(0, 99)}!" for _ in range(3)]
    return [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts + said)) for _ in range(draw.randint(1, 6))]


def expected(turns) -> tuple:
    rows = sorted((t is not None, t or 0, r or "", x or "") for t, r, x in turns)
    seen, kinds, faults = set(), [], [0, 0, 0]
    for _, _, role, text in rows:
        blank, again = not text.strip(), (role, text) in seen
        cut_off = not (blank or again) and text[-1] not in ".!?"
        for k, fault in enumerate((blank, again and not blank, cut_off)):
            faults[k] += fault
        kinds.append((role[:1] or "-", blank or again, cut_off))
        seen.add((role, text))
    pairs = [a[0] + b[0] for a, b in zip(kinds, kinds[1:])]
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults, sum(p not in ("su", "ua", "au") for p in pairs), *cheapest(kinds)


@pytest.mark.parametrize("chunk_turns", [4096, 3, 1])
def test_repair_against_exhaustive_search(spark, chunk_turns):
    draw = Random(11)
    conversations = {k: conversation(draw) for k in range(150)}
    rows = [(k, *turn, "x", 0) for k, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string, cost int")
    repaired = repair_conversations(turns, chunk_turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in conversation_audits(repaired).collect()}
    assert found == {k: expected(v) for k, v in conversations.items()}
    for_each: dict = {}
    for r in repaired_turns(repaired).orderBy("conv_id", "part", "chunk", "pos").collect():
        for_each.setdefault(r.conv_id, []).append(r.role[0])
    assert for_each and all(RIGHT.match("".join(roles)) for roles in for_each.values())


def test_long_conversation_in_chunks(spark):
    # Two of three turns in a row are the user's, and every fifth text is said again.
    turns = [(1, k, "user" if k % 3 else "assistant", f"{k - k % 5 * (k % 5 == 4)}.") for k in range(3000)]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    whole, parts = (conversation_audits(repair_conversations(rows, n)).collect() for n in (4096, 70))
    assert whole == parts and len(whole[0].audit) >= 3000
    assert repair_conversations(rows.limit(0)).count() == 0


def test_second_run_ends_early():
    codes = bytes([costs.USER, costs.ASSISTANT] * 500)
    guess = costs.costs_before(codes, costs.END)[0]
    after = costs.costs_before(bytes([costs.USER]), costs.END)[0]
    found, steps = costs.rerun(codes, costs.END, guess, after)
    assert found == costs.costs_before(codes, after)[0] and steps < 10


def test_joined_digests(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, "")], "k bigint, n int, v string")
    found = joined_sha256(rows, "k", ["n"], "v", ",").orderBy("k").collect()
    assert [r.sha256[:8] for r in found] == ["1eb7c54d", "e3b0c442"]
