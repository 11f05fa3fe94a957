"""Copied passages and bytes against a brute-force search over small invented texts."""

import hashlib
import random
import re

import pytest

from eventide.llm.relative_lz import drop_copied_passages
from eventide.llm.suffix_dedup import drop_copied_bytes

SCHEMA = "doc_id long, text string, key string, copied long"


def texts(seed: int, alphabet: int, passage: int) -> list[tuple]:
    """Made-up documents that share passages of about the minimal length, with odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyzé") * rng.randint(1, 3) + str(rng.randrange(alphabet))
    shared = [[word() for _ in range(passage + rng.randint(-3, 12))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [[word() for _ in range(rng.randint(0, 30))]]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(shared)
            cut = rng.randint(0, 4)
            parts += [p[cut:], [word() for _ in range(rng.randint(0, 9))]]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p), "x", 1))
    rows += [(100, None, None, None), (101, "", "x", 0), (102, "  \n ", "x", 0), (103, "same " * 90, "x", 0), (104, "same " * 70, "x", 0), (105, rows[3][1], "x", 0), (None, rows[3][1], "x", 0)]
    return rows


def removed(sequences: dict, size: int) -> dict:
    """Brute force: positions covered by a window that starts in a sequence with a smaller id."""
    order = sorted(sequences, key=lambda i: (i is None, i))
    seen, out = set(), {}
    for i in order:
        s = sequences[i]
        windows = [tuple(s[p : p + size]) for p in range(len(s) - size + 1)]
        out[i] = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + size)}
        seen.update(windows)
    return out


@pytest.mark.parametrize(("seed", "alphabet"), [(1, 50), (2, 2), (3, 500)])
def test_passages_match_brute_force(spark, seed, alphabet):
    rows = texts(seed, alphabet, 12)
    split = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    gone = removed(split, 12)
    found = {r.id: r for r in drop_copied_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), min_words=12).collect()}
    assert found.keys() == split.keys()
    for i, words in split.items():
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone[i]))
        assert re.findall(r"[^\x20\x09-\x0D]+", found[i].kept) == [w for p, w in enumerate(words) if p not in gone[i]]
        assert {q for f in found[i].factors for q in range(f.start, f.start + f.length)} == gone[i]


@pytest.mark.parametrize(("seed", "alphabet"), [(4, 50), (5, 2), (6, 500)])
def test_bytes_match_brute_force(spark, seed, alphabet):
    rows = texts(seed, alphabet, 12)
    split = {r[0]: (r[1] or "").encode() for r in rows}
    gone = removed(split, 50)
    found = {r.id: r for r in drop_copied_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for i, text in split.items():
        kept = bytes(b for p, b in enumerate(text) if p not in gone[i])
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(text), len(gone[i]), kept)
        runs = sum(p - 1 not in gone[i] for p in gone[i])
        assert len(found[i].spans) == runs


def test_passage_in_several_surroundings_of_one_task(spark):
    """Made-up texts: one task has a passage three times, one of them as the other task's earlier document has it."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    words = lambda n: [word() for _ in range(n)]
    early, late = {}, {}
    for i in range(0, 400, 10):
        passage = words(12)
        shared = words(20) + passage + words(20)
        early |= {i: shared, i + 2: words(20)}
        late[i + 1] = shared + words(20) + passage + words(20)
        late[i + 5] = words(20) + passage + words(20)
    rows = [(i, " ".join(w)) for i, w in (*early.items(), *late.items())]
    gone = removed(early | late, 12)
    halves = spark.sparkContext.parallelize(rows, 2)
    found = drop_copied_passages(spark.createDataFrame(halves, "doc_id long, text string"), min_words=12).collect()
    assert {r.id: r.n_removed for r in found} == {i: len(g) for i, g in gone.items()}


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_that_share_an_id_are_cut_apart(spark, shared_id):
    """Made-up texts: under one id, some copy an earlier document at various places, others are clean or short."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    first = words(60)
    clean = words(90)
    rows = [(1, first, 0), (shared_id, words(70) + first[:30], 30), (shared_id, clean, 0), (shared_id, clean, 0), (shared_id, first[5:20] + words(3), 15)]
    rows += [(shared_id, words(20), 0), (shared_id, words(5), 0), (shared_id, [], 0)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w, _ in rows], "doc_id long, text string").repartition(3)
    passages = drop_copied_passages(table, min_words=12).collect()
    assert sorted((r.n_words, r.n_removed) for r in passages) == sorted((len(w), n) for _, w, n in rows)
    assert {r.id for r in passages} == {1, shared_id}
    kept = sorted(len(r.kept) for r in drop_copied_bytes(table).collect() if r.n_removed == 0)
    assert kept == sorted(len(" ".join(w)) for _, w, n in rows if n == 0)


def test_untouched_text_is_returned_unchanged(spark):
    text = " two  spaces\n and a line "
    row = drop_copied_passages(spark.createDataFrame([(1, text, "x", 1)], SCHEMA)).first()
    assert (row.kept, row.n_words, row.factors) == (text, 5, [])
    assert hashlib.sha256(bytes(drop_copied_bytes(spark.createDataFrame([(1, text, "x", 1)], SCHEMA)).first().kept)).digest() == hashlib.sha256(text.encode()).digest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_copied_passages(empty).collect() == []
    assert drop_copied_bytes(empty).collect() == []
