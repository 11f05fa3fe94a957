"""Stages of the corpus pipeline on stored documents."""

import os
import random

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == columns
        assert 0 < kept.count() <= before
        docs, before = kept, kept.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {"doc_id", "text", "copies"} <= set(mixed.columns)
    assert mixed.count() > 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, Taken int, key string, row int"


def _texts(spark, tmp_path):
    """Invented documents with odd rows and clashing column names, and a folder with one test item."""
    rng = random.Random(5)
    text = lambda n: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    passage, item = text(60), text(20)
    texts = {1: text(200), 2: text(120) + " " + passage, 3: passage + " " + text(120), 4: text(80) + " " + item, 5: None, 6: "", 7: "short"}
    texts[8] = texts[1] + " more"
    rows = [(i, t, "en", None if i == 3 else "web", len(t or ""), "x", 1, "k", i) for i, t in texts.items()]
    rows += [rows[1], (None, text(150), None, "web", None, None, None, None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA).repartition(3), passage, str(tmp_path)


def test_stages_on_odd_rows(spark, tmp_path):
    docs, passage, folder = _texts(spark, tmp_path)
    ids = lambda frame: sorted(r.doc_id or 0 for r in frame.select("doc_id").collect())
    assert not {5, 6, 7} & set(ids(corpus_pipeline.quality_rules(spark, docs, folder)))
    assert ids(corpus_pipeline.near_duplicates(spark, docs, folder)) in ([0, 1, 2, 3, 4, 5, 6, 7], [0, 2, 3, 4, 5, 6, 7, 8])
    cut = corpus_pipeline.copied_passages(spark, docs, folder)
    assert len(ids(cut)) == docs.count()
    assert [passage in r.text for r in cut.where("doc_id = 3").collect()] == [False]
    assert ids(corpus_pipeline.decontamination(spark, docs, folder)) == [0, 1, 2, 2, 3, 5, 6, 7, 8]
    mixed = corpus_pipeline.source_mix(spark, docs, folder)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "row", "copies", "n_words", "taken"]
    assert all(r.taken == r.copies * r.n_words and 0 < r.copies <= 3 for r in mixed.collect())


def test_stages_on_an_empty_table(spark, tmp_path):
    docs, _, folder = _texts(spark, tmp_path)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
