"""Streaming air-quality jobs: exactly-once append of landed readings and cross-batch deduplication.

Both jobs read a landing folder of Parquet files as a stream, so newly landed
files are picked up by the next trigger.  Progress lives in the checkpoint
folder: a restarted query resumes at the first unfinished micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terrahex.operators.air import AIR_COLUMNS, quarantine_reasons
from terrahex.streaming.closing import closed_until, note_newest

DEDUP_KEY = ["datetime", "sensor_id", "parameter"]

_TYPES = {"datetime": T.TimestampType(), "value": T.DoubleType(), "sensor_id": T.LongType(), "location_id": T.LongType(), "location_name": T.StringType(),
          "city": T.StringType(), "country": T.StringType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(), "parameter": T.StringType(),
          "unit": T.StringType(), "fetched_at": T.TimestampType()}


def landed_readings(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """The landing folder (or file) of air readings as a streaming DataFrame.

    ``file_glob`` picks the files of one feed when the folder holds several.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _ingestable():
    v, lat = F.col("value"), F.col("latitude")
    return F.coalesce(F.col("datetime").isNotNull() & v.isNotNull() & ~F.isnan(v) & lat.between(-90, 90), F.lit(False))


def ingest_valid(df: DataFrame) -> DataFrame:
    """Readings fit for the long table: a time, a finite value and a latitude on the globe."""
    return df.where(_ingestable())


def start_air_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Starts the append of valid readings, partitioned by country and date, and of rejected ones.

    The Parquet file sink commits each micro-batch in its metadata log together
    with the source offsets in the checkpoint, so a batch replayed after a
    failure is written once: the table holds every input row exactly once per
    occurrence, with no repeats added by restarts.  Rejected rows go to a
    quarantine table with their reasons.
    """
    valid = ingest_valid(stream)
    out = valid.select(*[c for c in AIR_COLUMNS if c != "fetched_at"]).withColumn("date", F.to_date("datetime"))
    rejected = quarantine_reasons(stream.where(~_ingestable()))
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = (out.writeStream.format("parquet").partitionBy("country", "date").outputMode("append")
             .option("checkpointLocation", f"{checkpoint}/table").trigger(**trig).start(table_dir))
    q2 = (rejected.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trig).start(quarantine_dir))
    return [q1, q2]


#: How much older than the newest reading another one may be.
LATENESS = dt.timedelta(days=30)


def start_air_dedup(stream: DataFrame, folder: str, checkpoint: str, lateness: dt.timedelta = LATENESS,
                    available_now: bool = True) -> StreamingQuery:
    """Starts the cross-batch deduplication of readings; see :func:`deduplicated`.

    Each micro-batch is reduced to its best row per (datetime, sensor, parameter) and stored by date as candidates.  Readings that are later than ``lateness``
    are dropped.  Once a time is too old for further readings, the best candidates are appended to ``<folder>/final`` and the
    others are never read again, so the work of a batch depends on the lateness and not on how long the stream has run.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = closed_until(spark, folder, lateness, batch_id - 1)
        timely = batch.select(*AIR_COLUMNS).where(F.col("datetime") > F.lit(before))
        own = f"{folder}/candidates/batch_id={batch_id}"
        best_per_key(timely).withColumn("date", F.to_date("datetime")).write.mode("overwrite").partitionBy("date").parquet(own)
        note_newest(timely, "datetime", folder, batch_id)
        now = closed_until(spark, folder, lateness, batch_id)
        ready = _candidates(spark, folder, before, now).where(F.col("batch_id") <= batch_id)
        best_per_key(ready).write.mode("overwrite").parquet(f"{folder}/final/batch_id={batch_id}")

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(**trig).start())


def _candidates(spark: SparkSession, folder: str, after: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Stored candidates with a time after one limit and up to another; other dates' files aren't read."""
    schema = T.StructType([T.StructField(n, t) for n, t in _TYPES.items()]).add("batch_id", "long").add("date", "date")
    c = spark.read.schema(schema).parquet(f"{folder}/candidates").where((F.col("datetime") > F.lit(after)) & (F.col("date") >= F.lit(after).cast("date")))
    return (c if until is None else c.where((F.col("datetime") <= F.lit(until)) & (F.col("date") <= F.lit(until).cast("date")))).drop("date")


def best_per_key(df: DataFrame) -> DataFrame:
    """One row per key: smallest fetched_at, then smallest value with NULL last."""
    rest = [c for c in df.columns if c not in DEDUP_KEY and c != "batch_id"]
    order = F.struct(F.col("fetched_at"), F.col("value").isNull(), F.col("value"))
    kept = df.groupBy(*DEDUP_KEY).agg(F.min_by(F.struct(*rest), order).alias("r"))
    return kept.select(*DEDUP_KEY, *[F.col(f"r.{c}").alias(c) for c in rest])


def deduplicated(spark: SparkSession, folder: str, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The deduplicated readings: the final ones, and the best so far of the times still open."""
    columns = ["datetime", "sensor_id", "parameter", "value", "location_id", "unit", "fetched_at"]
    current = best_per_key(_candidates(spark, folder, closed_until(spark, folder, lateness)))
    return spark.read.parquet(f"{folder}/final").select(columns).union(current.select(columns))
