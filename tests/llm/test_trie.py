"""The tree of shared beginnings against one that is built from whole conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from contrail.llm import trie

FIELDS = "conv_id long, turn long, role string, text string, depth string, upto string"
BRANCHES = "conv_id long, base_id long, head long"


def plain_tree(conversations: dict, branches: dict) -> set:
    whole = {}
    for c, turns in conversations.items():
        base, head = branches.get(c, (None, 0))
        whole[c] = tuple(conversations.get(base, [])[:head] + turns[head:])
    nodes: dict = {}
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    below = lambda top: [n for n in nodes if n[: len(top)] == top]
    children = lambda top: [n for n in below(top) if len(n) == len(top) + 1]
    out = set()
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if whole[c] == node)
        spared = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        leaves = sum(not children(n) for n in below(node))
        parent = min(nodes[node[:-1]]) if node else None
        out.add((min(members), len(node), parent, len(members), len(children(node)), leaves, spared, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int) -> tuple[dict, dict]:
    """Invented conversations of few different turns, so that many begin alike."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "tell me more", "é  no"]))
    conversations = {c: [turn() for _ in range(draw.choice([1, 2, 3, 6]))] for c in draw.sample(range(-50, 9000), 60)}
    some = list(conversations)
    return conversations, {c: (draw.choice([*some, 99_999]), draw.randrange(5)) for c in some[::2]} | {77_777: (some[0], 2)}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_tree(spark, seed):
    conversations, branches = made_up(seed)
    rows = [(c, i or None, role or None, text or None, "clash", "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    edits = spark.createDataFrame([(c, *b) for c, b in branches.items()], BRANCHES)
    got = trie.prefix_tree(spark.createDataFrame(rows, FIELDS).repartition(4), edits).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_tree(conversations, branches)))


def test_one_long_conversation_and_empty_table(spark):
    # Over 4,096 turns, so the conversation is cut into blocks; repeated rows are turns of their own.
    rows = [(1, i, "user", f"step {i}", "", "") for i in range(5000)] + [(2, 0, "user", "step 0", "", "")] * 2
    turns = spark.createDataFrame(rows, FIELDS)
    got = {(r["conv_id"], r["depth"]): r for r in trie.prefix_tree(turns, spark.createDataFrame([(1, 2, 1)], BRANCHES)).collect()}
    assert len(got) == 5000 + 1 + 1
    assert (got[1, 0]["n_leaves"], got[1, 1]["n_convs"], got[1, 1]["n_children"], got[1, 1]["saved_tokens"]) == (2, 2, 2, 2)
    assert (got[1, 5000]["parent_conv_id"], got[1, 5000]["n_leaves"]) == (1, 1)
    assert trie.prefix_tree(turns.limit(0), spark.createDataFrame([], BRANCHES)).count() == 0


def test_colliding_fingerprints_are_found(spark):
    # With a base of zero all beginnings have the same fingerprint.
    conversations, branches = made_up(3)
    rows = [(c, i, *turn, "", "") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns, edits = spark.createDataFrame(rows, FIELDS), spark.createDataFrame([], BRANCHES)
    with pytest.raises(ValueError, match="fingerprint"):
        trie.prefix_tree(turns, edits, (0,))
    assert trie.prefix_tree(turns, edits, (0, 17)).count() == len(plain_tree(conversations, {}))
