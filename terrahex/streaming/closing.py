"""When a stream's event times can't change any more.

Every micro-batch notes the newest event time that it brought.  What lies longer before the newest of all than the allowed lateness is closed:
later rows for it are dropped, so its results can be written once and for all.  Notes are kept per batch and replaced if the batch is repeated, so a
restart comes to the same limits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def note_newest(rows: DataFrame, column: str, folder: str, batch_id: int) -> None:
    """Notes the newest time of a batch's rows."""
    rows.agg(F.max(F.col(column).cast("timestamp")).alias("newest")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/newest/batch_id={batch_id}")


def closed_until(spark: SparkSession, folder: str, lateness: dt.timedelta, batch_id: int | None = None) -> dt.datetime:
    """Up to when everything is closed, after all batches or those up to ``batch_id``; long ago if nothing is."""
    long_ago = dt.datetime(1, 1, 2)
    if batch_id is not None and batch_id < 0:
        return long_ago
    notes = spark.read.schema("newest timestamp, batch_id long").parquet(f"{folder}/newest")
    if batch_id is not None:
        notes = notes.where(F.col("batch_id") <= batch_id)
    newest = notes.agg(F.max("newest")).first()[0]
    return newest - lateness if newest else long_ago
