"""Word counting and tokenising over lines of text.

Tokens are the pieces between single spaces: trailing empty pieces are
dropped, other empty pieces kept, no case folding or trimming of tabs and
CR.  Positions are 0-based within a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators.scan import Measure, running
from eventide.sources.tables import read_table


def tokens(lines: DataFrame, separator: str = " ", regex: bool = False) -> DataFrame:
    """One row per token: ``line_id``, ``position``, ``token``."""
    return lines.select(
        "line_id", F.posexplode(split_tokens("value", separator, regex)).alias("position", "token")
    ).select("line_id", F.col("position").cast("int").alias("position"), "token")


def word_count(lines: DataFrame, separator: str = " ") -> DataFrame:
    """Occurrences of every token over all lines (map-side partial counts)."""
    return (
        lines.select(F.explode(split_tokens("value", separator)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str, separator: str = " ") -> DataFrame:
    """Every line split into positioned tokens."""
    return tokens(_lines(spark, data_dir), separator)


_TOKENS_CTE = """
WITH s AS (
  SELECT line_id, value, regexp_replace(value, ' +$', '') AS stripped FROM text_lines
), p AS (
  SELECT line_id,
         CASE WHEN value <> '' AND stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ' ') END AS parts
  FROM s
), t AS (
  SELECT line_id, CAST(g.i - 1 AS INTEGER) AS position, parts[g.i] AS token
  FROM p, LATERAL generate_series(1, len(parts)) AS g(i)
)
"""

TOKENIZE_LINES_SQL = _TOKENS_CTE + "SELECT line_id, position, token FROM t"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each word over all lines."""
    return word_count(_lines(spark, data_dir))


BATCH_WORD_COUNT_SQL = _TOKENS_CTE + "SELECT token AS word, count(*) AS count FROM t GROUP BY 1"


def token_filter_union(spark: SparkSession, data_dir: str, a: str = "stream", b: str = "window") -> DataFrame:
    """Union of two literal token filters, duplicates kept; ``source`` names the filter."""
    t = tokens(_lines(spark, data_dir))
    fa = t.where(F.col("token") == a).select(F.lit("a").alias("source"), "*")
    fb = t.where(F.col("token") == b).select(F.lit("b").alias("source"), "*")
    return fa.unionByName(fb)


TOKEN_FILTER_UNION_SQL = _TOKENS_CTE + """
SELECT 'a' AS source, line_id, position, token FROM t WHERE token = 'stream'
UNION ALL
SELECT 'b' AS source, line_id, position, token FROM t WHERE token = 'window'
"""


def running_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of all tokens, reported under the very first token.

    The count is a prefix over (line_id, position) across the whole text,
    computed with the range-split scan; the first token is a scalar
    ``min_by`` aggregate.
    """
    t = tokens(_lines(spark, data_dir))
    first_word = t.agg(F.min_by("token", F.struct("line_id", "position"))).scalar()
    totals = running(t, [], ["line_id", "position"], [Measure("total", "count")])
    return totals.select("line_id", "position", first_word.alias("first_word"), "total")


RUNNING_TOKEN_TOTAL_SQL = _TOKENS_CTE + """
SELECT line_id, position,
       first_value(token) OVER (ORDER BY line_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_word,
       count(*) OVER (ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS total
FROM t
"""


def running_word_counts(lines: DataFrame, separator: str = " ") -> DataFrame:
    """For each token occurrence, the count of its word so far in (line_id, position) order."""
    t = tokens(lines, separator).withColumnRenamed("token", "word")
    return running(t, ["word"], ["line_id", "position"], [Measure("count", "count")]).select(
        "line_id", "position", "word", "count"
    )


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word at every occurrence, as the stream emits them."""
    return running_word_counts(_lines(spark, data_dir))


STREAMING_WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT line_id, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS count
FROM t
"""
