"""Text counts against plain Python, the outlier rules and the classifier on held-out documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm.quality_classifier import score_quality
from eventide.llm.robust_outliers import COUNTS, count_text, flag_outliers

SCHEMA = "doc_id long, text string, lang string, source string, x0 int, distance int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))


def prose(rng, junk=False):
    """Made-up prose, or junk with a symbol after every word."""
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    return "\n".join(" ".join(word() + ("#$%"[rng.randrange(3)] if junk else "") for _ in range(rng.randint(5, 40))) for _ in range(rng.randint(1, 9)))


ODD = [None, "", " \n\t", "a", "same line\nsame line\nsame line", "é ü é ü é ü é ü é ü é ü", "x " * 500, "\n\n a\n a\na", "#" * 40]


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng) for _ in range(30)), *("a b c d e " * k + "f g" for k in range(4))]
    rows = [(i, t, "en", "s", 0, 0) for i, t in enumerate(texts)]
    found = count_text(spark.createDataFrame(rows, SCHEMA).repartition(3), keep={"id": F.col("doc_id")}).collect()
    assert {r.id: tuple(r[c] for c in COUNTS) for r in found} == {i: counts(t) for i, t in enumerate(texts)}


def test_outliers_are_junk(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, junk=i % 6 == 0), ["en", "de", None][i // 6 % 3], "s", 0, 0) for i in range(900)]
    rows += [(1000 + i, t, "zz", None, 0, 0) for i, t in enumerate(ODD)] + [(None, rows[1][1], "de", "s", 0, 0)]
    found = {r.id: r for r in flag_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    ordinary = [i for i in range(900) if i % 6 and not found[i].base_failed]
    assert sum(found[i].kept for i in ordinary) >= 0.995 * len(ordinary)
    assert not any(found[i].kept for i in range(0, 900, 6))
    assert not any(found[1000 + i].kept for i in range(5))
    assert found[None].kept
    assert flag_outliers(spark.createDataFrame([], SCHEMA)).collect() == []


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, junk=i % 5 == 0), "en", "s", 0, 0) for i in range(600)] + [(900 + i, t, "en", "s", 0, 0) for i, t in enumerate(ODD)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(600)] + [(5000, 1), (901, None), (None, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r.score for r in score_quality(docs, labels, F.col("id") % 2 == 0).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == (i % 5 != 0) for i in range(1, 600, 2)]
    assert sum(right) >= 0.98 * len(right)
    assert {r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
