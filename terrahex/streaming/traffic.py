"""Streaming hexagon-hour road traffic.

Count lines are read from a landing folder as they arrive.  Exact repeats are dropped with watermarked state, and so are lines later than ``lateness``.
Each micro-batch is reduced to partial summaries per hexagon and hour.  Once an hour is too old for further lines, its partials are merged
exactly and the result is appended to the table of finished hours.  Both are stored per batch id and replaced if the batch is repeated, so a restart
from the checkpoint neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terrahex.operators import traffic
from terrahex.session import materialize
from terrahex.streaming.closing import closed_until, note_newest


def landed_lines(spark: SparkSession, source: str, files_per_batch: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """The landing folder (or file) of raw traffic lines as a streaming DataFrame.

    ``file_glob`` picks the files of one feed when the folder holds several.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in traffic.TRAFFIC_COLUMNS])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


#: How much older than the newest line another one may be.
LATENESS = dt.timedelta(days=7)


def start_traffic_cell_hour(stream: DataFrame, folder: str, checkpoint: str, lateness: dt.timedelta = LATENESS,
                            available_now: bool = True) -> StreamingQuery:
    """Starts the incremental traffic cell-hour job, which appends each finished hour to ``<folder>/finished``; see also :func:`cell_hours`."""
    t = traffic.drop_reasons(stream.select(*traffic.TRAFFIC_COLUMNS))
    t = t.where(F.col("drop_reason").isNull()).withWatermark("timestamp", f"{int(lateness.total_seconds())} seconds")
    # The state keeps a hash of each line instead of its text.
    t = traffic.line_hashes(t).select("h1", "h2", "timestamp", "link_number", "volume", "mesh_code").dropDuplicates(["h1", "h2", "timestamp"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lat, lon, _ = traffic.mesh_centre(F.col("mesh_code"))
        # Stored, since its places are listed first: that would look for repeats in the whole batch once more.
        lines = materialize(batch.select("timestamp", "link_number", F.col("volume").alias("traffic_volume"), "mesh_code", F.lit(batch_id).alias("batch_id")))
        clean = lines.select("*", lat.alias("latitude"), lon.alias("longitude"))
        own = f"{folder}/partials/batch_id={batch_id}"
        traffic.traffic_partials(clean, batch="batch_id", lines=lines).drop("batch_id").write.mode("overwrite").parquet(own)
        note_newest(spark.read.parquet(own), "timestamp", folder, batch_id)
        before, now = (closed_until(spark, folder, lateness, b) for b in (batch_id - 1, batch_id))
        stored = spark.read.parquet(f"{folder}/partials").where(F.col("batch_id") <= batch_id)
        over = _hour_end()
        merged_cell_hours(stored.where((over <= F.lit(now)) & (over > F.lit(before)))).write.mode("overwrite").parquet(f"{folder}/finished/batch_id={batch_id}")

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return t.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def _hour_end() -> Column:
    return F.col("timestamp") + F.expr("INTERVAL 1 HOUR")


def merged_cell_hours(partials: DataFrame) -> DataFrame:
    return traffic.merge_traffic_partials(partials).select(
        "timestamp", "cell_id", "avg_traffic_volume", "max_traffic_volume", "measurement_count", "unique_links")


def finished_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The hexagon-hours that no line can change any more, each written once."""
    return spark.read.parquet(f"{folder}/finished").drop("batch_id")


def cell_hours(spark: SparkSession, folder: str, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """All hexagon-hours: the finished ones, and those still open as they are now."""
    still_open = _hour_end() > F.lit(closed_until(spark, folder, lateness))
    return finished_hours(spark, folder).unionByName(merged_cell_hours(spark.read.parquet(f"{folder}/partials").where(still_open)))
