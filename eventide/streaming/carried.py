"""One row that a stream hands from each micro-batch to the next.

``foreachBatch`` jobs that look at the whole stream so far (its largest event
time, its number of rows, its latest control message) need one small value of
the earlier batches.  Each batch stores that value under its own number, and the
next batch reads it from there, also after a restart.  A batch that runs again
reads the same value as before and stores an equal one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession


class Carried:
    """Values of the columns ``schema``, in one folder per micro-batch below ``path``.

    ``path`` belongs to one query and one checkpoint: batch numbers start at 0 and
    leave none out.
    """

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path.rstrip("/"), schema

    def before(self, spark: SparkSession, batch_id: int) -> Row | None:
        """What the previous batch stored; null before the first."""
        if batch_id == 0:
            return None
        return spark.read.schema(self.schema).parquet(f"{self.path}/{batch_id - 1}").first()

    def store(self, row: DataFrame, batch_id: int) -> None:
        """Keep the one row of ``row`` for the next batch."""
        # Appended, because a batch that runs again may find its equal row there.
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/{batch_id}")
