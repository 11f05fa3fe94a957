"""Prefix tries against a plain walk over invented conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path int, shard string"


def trie(conversations):
    """Every node by its turns, from dictionaries of members and ends."""
    members, ends = defaultdict(set), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(i)
        ends[tuple(turns)].append(str(i))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    for path, some in members.items():
        tree = list(below(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in tree if p)
        leaves = sum(not children[p] for p in tree)
        above = min(members[path[:-1]]) if path else None
        listed = hashlib.sha256(",".join(ends[path]).encode()).hexdigest()
        yield min(some), len(path), above, len(some), len(children[path]), leaves, saved, listed


@pytest.mark.parametrize("shard", [1024, 7])
def test_nodes(spark, monkeypatch, shard):
    monkeypatch.setattr("eventide.llm.prefix_trie.SHARD", shard)
    rng = random.Random(6)
    conversations, rows = {i: [] for i in range(300, 320)}, []
    for i in rng.sample(range(300), 200):
        # Made up for the test: short turns, so that prefixes meet; every third conversation is the same.
        length = rng.randrange(1, 6)
        turns = [("user", "hé"), ("", "b")] if i % 3 == 0 else [(rng.choice(["user", "bot"]), rng.choice(["a", "", "long é"])) for _ in range(length)]
        conversations[i] = turns
        rows += [(i, n or None, role or None, text or None, 0, "x") for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "a", 0, "x"))
    rng.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    key = lambda row: (row[0], row[1], row[2] or -1)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(trie(conversations), key=key)


def test_repeated_turns_and_long_conversations(spark):
    rows = [(1, 0, "user", "a", 0, ""), (1, 0, "user", "a", 0, ""), (2, 0, "user", "a", 0, "")] + [(3, n, "bot", "x", 0, "") for n in range(5000)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 1 + 2 + 5000
    assert (found[1, 1].n_convs, found[1, 1].n_children, found[1, 1].saved_tokens) == (2, 1, 1)
    assert found[3, 5000].n_leaves == found[3, 1].n_leaves == 1


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
