"""The trie equals one built turn by turn; all conversations here are made up."""

import random
from collections import defaultdict

from quoteflow.llm.prefix_trie import conversation_blocks, conversation_ends, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(
            saved[child] for child in children[node])
    return {
        (min(own), len(node)): (min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                                leaves[node], saved[node])
        for node, own in members.items()
    }


def _trie(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    blocks = conversation_blocks(turns, named)
    nodes = prefix_trie(blocks).collect()
    ends = {r.conv_id: r.key for r in conversation_ends(blocks).collect()}
    return nodes, ends


def test_short_and_long_conversations_share_their_beginnings(spark):
    rng = random.Random(5)
    script = [("user" if i % 2 else "assistant", "said " * rng.randint(0, 3) + str(i)) for i in range(70)]
    told = {}
    for conv_id in range(1, 60):
        turns = script[: rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 40, 70])]
        turns += [(rng.choice("ab"), rng.choice("xy")) for _ in range(rng.choice([0, 0, 1, 2, 9, 30]))]
        told[conv_id] = turns
    rows = [(c, i, role, text, None) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    nodes, ends = _trie(spark, rows, told)
    got = {(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens) for n in nodes}
    assert len(got) == len(nodes) and got == _plain_trie(told)
    at = {n.key: n for n in nodes}
    assert {c: at[key].depth for c, key in ends.items()} == {c: len(turns) for c, turns in told.items()}
    assert all(at[key].conv_id <= c for c, key in ends.items())


def test_null_turns_roles_texts_and_ids(spark):
    rows = [(1, 0, "user", None, "x"), (1, None, None, "first", "x"), (2, 5, "", "first", None),
            (2, 6, "user", "", None), (None, 1, "user", "lost", None), (3, 1, "user", "a", None),
            (3, 1, "user", "a", None)]
    nodes, ends = _trie(spark, rows)
    got = sorted((n.depth, n.n_convs, n.n_children, n.conv_id or 0) for n in nodes)
    assert got == [(0, 4, 3, 1), (1, 1, 0, 0), (1, 1, 1, 3), (1, 2, 1, 1), (2, 1, 0, 3), (2, 2, 0, 1)]
    assert ends[1] == ends[2]
    assert _trie(spark, []) == ([], {})
