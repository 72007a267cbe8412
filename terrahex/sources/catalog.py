"""Catalog of stored data files: what each file holds, how big it is and which time span it covers.

File facts (path, size, modification time) come from Spark's ``binaryFile``
listing without reading any content.  Row counts and observed time spans come
from one aggregate per feed grouped by the input file, so a folder of many
files is profiled in parallel and nothing is read on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed table -> (source name, column holding its observation time).
FEEDS = {
    "air_readings": ("openaq", "datetime"),
    "weather_readings": ("weather", "timestamp"),
    "pbl_slices": ("era5", "valid_time"),
    "fire_detections": ("firms", "acq_date"),
    "traffic_lines": ("jartic", "observed_at"),
    "elevation_points": ("elevation", None),
}

# Country codes and yyyyMMdd or yyyy-MM-dd dates as they appear in stored file names.
COUNTRY_IN_NAME = r"(?:^|[_\-/])([A-Z]{2})(?:[_\-.]|$)"
DATES_IN_NAME = r"(\d{4}-?\d{2}-?\d{2})"


def _observed(df: DataFrame, time_col: str | None) -> tuple:
    if time_col is None:
        return F.lit(None).cast("timestamp"), F.lit(None).cast("timestamp")
    t = F.col(time_col)
    if dict(df.dtypes)[time_col] == "string":
        t = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd")), F.try_to_timestamp(t, F.lit("yyyy/MM/dd HH:mm")),
                       F.try_to_timestamp(t))
    return F.min(t), F.max(t)


def _name_date(c):
    return F.to_date(F.regexp_replace(c, "-", ""), "yyyyMMdd")


def data_catalog(spark: SparkSession, root: str, feeds: dict | None = None) -> DataFrame:
    """One row per stored data file of the feeds under ``root`` (``<root>/<feed>.parquet``, a file or folder)."""
    feeds = feeds or FEEDS
    base = root.rstrip("/")
    profiles = []
    for feed, (source, time_col) in feeds.items():
        df = spark.read.parquet(f"{base}/{feed}.parquet")
        lo, hi = _observed(df, time_col)
        file = df.select("*", F.col("_metadata").alias("__file"))
        profiles.append(file.groupBy(F.col("__file.file_path").alias("path"), F.col("__file.file_size").alias("length"),
                                     F.col("__file.file_modification_time").alias("modificationTime")).agg(
            F.count("*").alias("rows"), lo.alias("observed_from"), hi.alias("observed_to"))
            .withColumns({"source": F.lit(source), "feed": F.lit(feed), "columns": F.lit(len(df.columns))}))
    files = reduce(DataFrame.unionByName, profiles)
    name = F.element_at(F.split("path", "/"), -1)
    dates = F.regexp_extract_all(name, F.lit(DATES_IN_NAME), 1)
    return files.select(
        "path", name.alias("file_name"), "source", "feed",
        F.regexp_extract("path", COUNTRY_IN_NAME, 1).alias("country"),
        F.round(F.col("length") / (1024 * 1024), 3).alias("size_mb"),
        F.col("modificationTime").alias("modified_at"),
        F.when(F.size(dates) > 0, _name_date(F.element_at(dates, 1))).alias("name_date_from"),
        F.when(F.size(dates) > 0, _name_date(F.element_at(dates, -1))).alias("name_date_to"),
        "rows", "columns", "observed_from", "observed_to",
    ).withColumn("country", F.when(F.col("country") != "", F.col("country")))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Per source: file count, total megabytes and sorted distinct countries, then a grand total row."""
    g = catalog.groupBy("source").agg(
        F.count("*").alias("file_count"), F.round(F.sum("size_mb"), 3).alias("total_mb"),
        F.array_join(F.array_sort(F.collect_set("country")), ",").alias("countries"))
    total = catalog.agg(
        F.lit("TOTAL").alias("source"), F.count("*").alias("file_count"), F.round(F.sum("size_mb"), 3).alias("total_mb"),
        F.array_join(F.array_sort(F.collect_set("country")), ",").alias("countries"))
    return g.unionByName(total)
