"""Test items found in documents, against a plain search over invented texts."""

import random
import re

from eventide.llm.containment import match_items

DOCS, ITEMS = "doc_id long, text string, matches string, row int", "item_id long, text string"


def words(text):
    return re.findall(r"[a-z0-9\u0080-￿]+", (text or "").lower())


def shingles(text, size=5):
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}


def test_matches_equal_exact_containment(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    items = [(i, text(i % 6 + 1 if i < 12 else rng.randint(3, 70)).capitalize() + ".") for i in range(40)]
    docs = []
    for d in range(80):
        parts = [text(rng.randint(0, 900))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items)[1].split(" ")
            for _ in range(rng.choice([0, 0, 1, 3])):
                passage[rng.randrange(len(passage))] = "changed"
            parts += [" ".join(passage).upper() if rng.random() < 0.3 else ", ".join(passage), text(20)]
        docs.append((d, "\n".join(parts), "x", 1))
    docs += [(100, None, None, None), (101, "", "x", 0), (None, docs[5][1], "x", 0), (5, docs[5][1], "x", 0)]
    items += [(50, None), (51, ""), (52, items[9][1]), (None, items[9][1])]
    expected = []
    for d in docs:
        found = []
        for i, t in items:
            size = min(5, len(words(t)))
            if size and d[1]:
                wanted = shingles(t, size)
                found.append((i, len(wanted & shingles(d[1], size)) / len(wanted)))
        expected.append((d[0], sorted((repr(x) for x in found if x[1] >= 0.8))))
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    for block_bytes in (1 << 20, 2000):
        found = match_items(*frames, block_bytes=block_bytes).collect()
        got = [(r.row.doc_id, sorted(repr((m.item, m.containment)) for m in r.matches)) for r in found]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(len(m) for _, m in expected) > 40


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", "x", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert [list(r.matches) for r in match_items(docs, items).collect()] == [[]]
    assert match_items(docs.limit(0), spark.createDataFrame([(1, "a b c d e")], ITEMS)).collect() == []
