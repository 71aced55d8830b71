"""The trie of conversation prefixes against a plain one."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tacfreq.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(sequences):
    """Nodes by definition, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    out = []
    for path, own in members.items():
        ends = sorted(c for c in own if len(sequences[c]) == len(path))
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below(path) if p)
        leaves = sum(not children[p] for p in below(path))
        parent = min(members[path[:-1]]) if path else None
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(own), len(path), parent, len(own), len(children[path]), leaves, saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_nodes_match_a_plain_trie(spark, prose, limit):
    r = random.Random(5)
    # Made up for the test: chats that share beginnings, some whole.
    sequences = {}
    for c in range(-3, 90):
        hot = [("system", "be kind  and\tbrief")] * (c % 3 == 0)
        sequences[c] = hot + [(r.choice(["user", ""]), r.choice(["", "hi there", prose(n, 3)])) for n in range(r.randint(0, 4))]
    sequences |= {c: [("user", "the same"), ("user", "the same")] for c in range(9_990, 10_020)}
    rows = [(c, n or None, role or None, text or None) for c, turns in sequences.items() for n, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    got = conversations.prefix_trie(spark.createDataFrame(rows, TURNS), named, limit)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(sequences)


def test_repeated_rows_are_turns_and_ties_go_by_role_and_text(spark):
    # Made up for the test.
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "bot", "z"), (2, 5, "bot", "z"), (2, 5, "bot", "z")]
    turns = spark.createDataFrame([(*row, 7) for row in rows], f"{TURNS}, depth int")
    expected = {1: [("bot", "z"), ("user", "a"), ("user", "b")], 2: [("bot", "z")] * 2}
    assert sorted(map(tuple, conversations.prefix_trie(turns).collect()), key=str) == plain_trie(expected)
    assert conversations.prefix_trie(turns.limit(0)).count() == 0
