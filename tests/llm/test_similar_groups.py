"""Groups of similar documents against all pairs of small invented sets."""

import random
import re

import numpy as np
import pytest

from eventide.llm.components import connected_components
from eventide.llm.part_enum import group_similar, parity_bits, stack_bits

SCHEMA = "doc_id long, text string, n string, component long"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def brute_force(rows, size, percent):
    sets = [(r[0], shingles(r[1], size)) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i][1], sets[j][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    ids = {}
    for (i, _), x in zip(sets, label, strict=True):
        ids.setdefault(x, []).append(i)
    return [(i, len(s), min((y for y in ids[x] if y is not None), default=None)) for (i, s), x in zip(sets, label, strict=True)]


def documents(seed, lengths):
    """Made-up documents: bases, copies with a few words changed, and odd rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(14):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice(lengths))]
        for _ in range(rng.randint(1, 8)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8])):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], [f"w{rng.randrange(400)}"], [words[at], "extra"]])
                words = words or ["x"]
            rows.append((len(rows) * 3 % 1000, " ".join(w.upper() if rng.random() < 0.1 else w for w in words), "x", 5))
    return [*rows, (2001, None, None, None), (2002, " \n", "x", 0), (2003, "one", "x", 0), (2004, "ONE", "x", 0), (None, rows[0][1], "x", 0), (None, rows[2][1] + " end", "x", 0), (None, rows[5][1], "x", 0), (2005, "É a", "x", 0), (2006, "é a", "x", 0)]


@pytest.mark.parametrize(("seed", "lengths", "size", "percent"), [(1, [5, 9, 14, 20], 4, 85), (2, [30, 60, 120], 4, 85), (3, [40, 300], 5, 80), (4, [100, 101], 4, 60)])
def test_groups_match_all_pairs(spark, seed, lengths, size, percent):
    rows = documents(seed, lengths)
    found = group_similar(spark.createDataFrame(rows, SCHEMA).repartition(4), shingle=size, percent=percent).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found), key=key) == sorted(brute_force(rows, size, percent), key=key)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (103, 101), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100, 103: 100}


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parity_bits_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for size, other, common in [(0, 3, 0), (5, 5, 5), (900, 1100, 850), (4000, 4200, 0), (9000, 7300, 7000), (300, 310, 250)]:
        pool = rng.integers(0, 1 << 63, size + other - common, dtype=np.uint64)
        values, sizes = np.concatenate([pool[:size], pool[size - common :]]), np.array([size, other])
        bits = parity_bits(np.repeat([0, 1], sizes), values, sizes).to_pylist()
        a, b = stack_bits(bits, min(map(len, bits)))
        apart, bound = size + other - 2 * common, int(np.bitwise_count(a ^ b).sum())
        assert bound <= apart
        # At a similarity of 0.8, at most a ninth of all shingles may differ.
        assert bound >= 0.8 * min(apart, (size + other) / 9)
