"""Prepare a text corpus for training: stages from raw documents to a weighted mix.

Each stage takes the documents that its predecessor kept and all but the last
return the columns of ``documents``, whatever their names.  Ids may be null or
repeat: documents are told apart by all their columns.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.containment import match_items
from eventide.llm.mixing import mix_sources
from eventide.llm.part_enum import group_similar
from eventide.llm.queries import cycle_weights
from eventide.llm.relative_lz import drop_copied_passages
from eventide.llm.robust_outliers import flag_outliers
from eventide.session import fresh_path, prepare, table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as a struct ``row`` under a ``key`` that only equal rows share."""
    return docs.select(F.xxhash64(*docs.columns).alias("key"), F.struct("*").alias("row"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose statistics are not those of ordinary text.

    Null, empty and very short texts go.  Equal rows go or stay together.
    """
    keyed = _keyed(docs)
    judged = flag_outliers(keyed.select("key", "row.text", "row.lang", "row.source"), id_col="key")
    return keyed.join(judged.where("kept").select(F.col("id").alias("key")), "key", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies.

    Null and empty texts are near copies of nothing, but of equal rows only one stays.
    """
    keyed = _keyed(docs)
    groups = group_similar(keyed.select("key", "row.text"), id_col="key", shingle=5, percent=80)
    first = keyed.join(groups.where("id = component").select(F.col("id").alias("key")), "key", "left_semi")
    # Equal rows share a key; one of them stays.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return first.withColumn("copy", copy).where("copy = 1").select("row.*")


def copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has.

    Every document stays, if need be with an empty text.  Documents without an id
    count as the last.
    """
    found = drop_copied_passages(docs, min_words=50, carry=True)
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return found.select(*(changed.get(c, F.col("row")[c] if c != "text" else None).alias(c) for c in docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item.  Null and empty texts contain none."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return match_items(docs, items).where(F.size("matches") == 0).select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often each document enters the training mix; those that never do are left out.

    Adds ``copies``, ``n_words`` and ``taken``, in place of columns of the documents
    with these names.  Null and empty texts have no words and come in only with a
    source that is taken whole.  Equal rows are drawn together.
    """
    mixed = mix_sources(docs, cycle_weights, max_epochs=3).where("copies > 0")
    added = {"copies": F.col("copies"), "n_words": F.col("size"), "taken": F.col("taken")}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return mixed.select(*kept, *(value.alias(name) for name, value in added.items()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("copied_passages", copied_passages),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written and read again."""
    docs = prepare(spark).read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
