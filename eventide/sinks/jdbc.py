"""Database sinks: append, upsert and replace, idempotent per micro-batch.

Rows go to the database through Spark's parallel JDBC writer into a staging
table; one statement, run on the database, then moves them into the target
inside a transaction together with a marker of the batch id.  A replayed
micro-batch finds its marker and changes nothing.  Column names are quoted as
the database does it.  Merging is ``MERGE``, or on MySQL an insert that updates
on a duplicate key.  Table names and connection options come from the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key (partial ``max_by`` before the shuffle)."""
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def _run_statements(spark: SparkSession, url: str, props: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def column_quoter(spark: SparkSession, url: str) -> Callable[[str], str]:
    """Quotes column names for the database behind ``url``."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier


def append_statements(columns: list[str], table: str, staging: str, job: str, batch_id: int, batch_table: str,
                      quote: Callable[[str], str]) -> list[str]:
    """Statements that move staged rows into ``table`` unless the batch has its marker."""
    cols, name = ", ".join(map(quote, columns)), job.replace("'", "''")
    new = f"NOT EXISTS (SELECT 1 FROM {batch_table} WHERE job = '{name}' AND batch_id = {batch_id})"
    return [
        f"CREATE TABLE IF NOT EXISTS {batch_table} (job VARCHAR(200), batch_id BIGINT, PRIMARY KEY (job, batch_id))",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} WHERE {new}",
        f"INSERT INTO {batch_table} (job, batch_id) SELECT DISTINCT '{name}', {batch_id} FROM {staging} WHERE {new}",
        f"DROP TABLE {staging}",
    ]


def upsert_statements(columns: list[str], keys: list[str], updated: list[str], table: str, staging: str,
                      quote: Callable[[str], str], mysql: bool) -> list[str]:
    """Statements that merge staged rows, one per key, into ``table``."""
    cols, source = ", ".join(map(quote, columns)), ", ".join(f"s.{quote(c)}" for c in columns)
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in updated)
    if mysql:
        merge = f"INSERT INTO {table} ({cols}) SELECT {source} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"
    else:
        on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
        merge = (
            f"MERGE INTO {table} t USING {staging} s ON {on} WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({source})"
        )
    return [merge, f"DROP TABLE {staging}"]


def append(df: DataFrame, url: str, table: str, props: dict[str, str], job: str, batch_id: int,
           batch_table: str = "eventide_batches") -> None:
    """Append ``df`` to ``table`` once per (job, batch id).  ``job`` is part of the staging table's name."""
    staging = f"{table}_stage_{job}_{batch_id}"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    quote = column_quoter(df.sparkSession, url)
    _run_statements(df.sparkSession, url, props,
                    append_statements(df.columns, table, staging, job, batch_id, batch_table, quote))


def upsert(df: DataFrame, url: str, table: str, keys: list[str], order: str, props: dict[str, str],
           replace_all: bool = True, update_cols: list[str] | None = None) -> None:
    """Merge the latest row per key into ``table``: insert new keys, update known ones.

    ``update_cols`` limits which columns an update overwrites; by default
    every non-key column is (the replace form).  Merging the same rows again
    leaves the table unchanged, so a replayed batch is harmless.  On MySQL the
    table needs a unique key on ``keys``.
    """
    latest = latest_per_key(df, keys, order)
    staging = f"{table}_stage"
    latest.write.jdbc(url, staging, mode="overwrite", properties=props)
    updated = update_cols if (update_cols and not replace_all) else [c for c in latest.columns if c not in keys]
    quote = column_quoter(df.sparkSession, url)
    _run_statements(df.sparkSession, url, props,
                    upsert_statements(latest.columns, keys, updated, table, staging, quote, url.startswith("jdbc:mysql:")))
