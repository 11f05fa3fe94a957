"""Corpus queries: each applies one operator to a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import (
    containment,
    host_reputation,
    mixing,
    part_enum,
    postings_search,
    quality_classifier,
    relative_lz,
    robust_outliers,
    suffix_dedup,
    text_density,
    unigram_tokens,
)
from eventide.session import prepare, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of 50 words that an earlier one has are cut."""
    kept = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return relative_lz.drop_copied_passages(_table(spark, data_dir, "documents"), min_words=50).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left of every document once strings of 50 bytes that an earlier one has are cut."""
    return suffix_dedup.drop_copied_bytes(_table(spark, data_dir, "documents"), min_bytes=50).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return part_enum.group_similar(_table(spark, data_dir, "documents"), shingle=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def ordinary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the statistics of ordinary text in their language and source."""
    return robust_outliers.flag_outliers(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a test item, with the item and the share of it that it has."""
    found = containment.match_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("row.doc_id").alias("doc_id"), F.explode("matches").alias("match")).select(
        "doc_id", F.col("match.item").alias("item_id"), F.col("match.containment").alias("containment")
    )


def cycle_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, by source name in code point order, documents without a source last."""
    position = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), position % 3 + 1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, none more than three times."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), cycle_weights, max_epochs=3)
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels, by a hash of the id, is held out."""
    held_out = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit(""))) % 3 == 1
    scored = quality_classifier.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), train=~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


#: Hosts and path prefixes that are decided by hand.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by the labelled quality of its host's pages.

    A page's path ends in the number of the document that it shows, whose quality
    label is the page's outcome.
    """
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    number = F.regexp_extract(host_reputation.split_url(F.col("url"))[1], r"/([0-9]{1,18})(?:/|\.html)?$", 1)
    shown = pages.select("page_id", "url", F.when(number != "", number).cast("long").alias("shown"))
    known = labels.groupBy(F.col("doc_id").alias("shown")).agg(F.max("quality").alias("good"))
    outcomes = shown.join(known, "shown", "left")
    return host_reputation.judge_urls(outcomes, F.col("good"), URL_RULES).withColumnRenamed("id", "page_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model with the pieces of a public vocabulary."""
    vocabulary = unigram_tokens.Vocabulary.from_model_file(unigram_tokens.default_model())
    return unigram_tokens.count_tokens(_table(spark, data_dir, "documents"), vocabulary).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = text_density.extract_text(_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    found = postings_search.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
    return found.withColumnRenamed("id", "vec_id")
