"""Shared prefixes against a plain trie; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from flightdeck.llm.parentheses import BalancedParentheses
from flightdeck.llm.prefix_trie import prefix_savings


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        bytes_ = len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * bytes_
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, ids in members.items())


def made_up_conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    words = ["hi", "", "é", "how are you", "x" * 30]
    out = {}
    for i in rng.sample(range(10 * n), n):
        base = out[rng.choice(list(out))] if out and rng.random() < 0.5 else []
        out[i] = (base[:rng.randrange(9)] + [(rng.choice(["user", "", "bot"]), rng.choice(words))
                                             for _ in range(rng.choice([0, 0, 1, 2, 5]))])
    return out


@pytest.mark.parametrize("size", [1, 2, 5, 300, 5000])
def test_find_close(size):
    rng = random.Random(size)
    bits, stack, want = [1], [0], {}
    while stack:
        if len(bits) < size and rng.random() < 0.55:
            stack.append(len(bits))
            bits.append(1)
        else:
            want[stack.pop()] = len(bits)
            bits.append(0)
    opens = np.flatnonzero(bits)
    assert BalancedParentheses(np.array(bits, np.uint8)).find_close(opens).tolist() == [want[i] for i in opens.tolist()]


@pytest.mark.parametrize("range_turns", [500_000, 40, 3])
def test_nodes_equal_a_plain_trie(spark, range_turns):
    conversations = made_up_conversations(range_turns, 150)
    conversations |= {5000 + i: [("user", "hi")] * 3 for i in range(60)}  # copies, more than a range holds
    conversations[7000] = [("user", "hi")] * 400
    rows = [(c, t, role or None, text or None, -1) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_savings(spark, turns, ids, range_turns=range_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    key = lambda r: (r[0], r[1], r[7], r[3])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_nodes(conversations), key=key)


def test_null_turns_repeated_rows_and_empty_table(spark):
    rows = [(1, None, "u", "first"), (1, 0, "u", "b"), (1, 0, "u", "b"), (None, 0, "u", "no conversation")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_savings(spark, turns).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2, 3] and {r.n_convs for r in got} == {1}
    assert prefix_savings(spark, turns.limit(0)).count() == 0
