"""The prefix trie against one built in plain Python. All turns are made up."""

from __future__ import annotations

from random import Random

import pytest

from placeflow.llm import prefix_trie as module

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = {}, {}
    for k, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(k)
        ends.setdefault(tuple(said), []).append(k)
    rows = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        rows.append(
            (min(found), len(path), parent, len(found), len(ends.get(path, ())), len(children), len(leaves), saved)
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_cells", [2**25, 16, 1])
def test_trie_against_plain_python(spark, monkeypatch, most_cells):
    monkeypatch.setattr(module, "MOST_CELLS", most_cells)
    draw = Random(3)
    texts = ["good day", "yes", "", None, "tell me more"]
    given = {
        k: [(draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.randint(1, 6))]
        for k in range(0, 240, 2)
    }
    given |= {k: given[0] for k in range(1001, 1040)}
    rows = [(k, n, *said, 5, "x") for k, turns in given.items() for n, said in enumerate(turns)]
    kinds = "conv_id bigint, turn bigint, role string, text string, depth int, node string"
    silent = spark.createDataFrame([(7,), (9,), (0,)], "conv_id bigint")
    turns = spark.createDataFrame(rows, kinds)
    nodes, ends = module.prefix_trie(turns, turns.select("conv_id").union(silent))
    said = {k: [(r, t or "") for r, t in turns] for k, turns in given.items()} | {7: [], 9: []}
    assert sorted((tuple(r) for r in nodes.select(COLUMNS).collect()), key=str) == plain_trie(said)
    assert sorted(r.conv_id for r in ends.collect()) == sorted(said)


def test_one_conversation_and_none(spark):
    turns = spark.createDataFrame([(5, None, "user", "a b"), (5, 1, None, None)], "conv_id bigint, turn bigint, role string, text string")
    nodes, _ = module.prefix_trie(turns)
    found = sorted((tuple(r) for r in nodes.select(COLUMNS).collect()), key=lambda r: r[1])
    assert found == [(5, 0, None, 1, 0, 1, 1, 0), (5, 1, 5, 1, 0, 1, 1, 0), (5, 2, 5, 1, 1, 0, 1, 0)]
    assert all(table.count() == 0 for table in module.prefix_trie(turns.limit(0)))
