"""Readers for the stored event tables.

Tables are parquet files ``<data_dir>/<name>.parquet``.  The schema is passed
explicitly so no footer has to be sampled on the driver, and downstream
``select``/``where`` reach the scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES
from eventide.session import prepare, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table by name, with its declared schema."""
    prepare(spark)
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of one table, read as a stream; ``path`` is their folder, or a pattern for files or folders."""
    prepare(spark)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def from_values(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small literal table (tests, lookups, parameters); the schema is always explicit."""
    return spark.createDataFrame(rows, schema)
