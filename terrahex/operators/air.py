"""Air-quality operators: deduplication, validation, units, cell-hour statistics, wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrahex.functions import vocab
from terrahex.operators import cells
from terrahex.sources import storage

AIR_COLUMNS = ["datetime", "value", "sensor_id", "location_id", "location_name", "city", "country",
               "latitude", "longitude", "parameter", "unit", "fetched_at"]


def has_value(c: str = "value"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def dedup_readings(df: DataFrame) -> DataFrame:
    """One reading per (datetime, sensor_id, parameter): the earliest fetch wins.

    Ties go to the smallest value (NULL last), then the smallest unit.  This is a
    hash aggregate with map-side partial aggregation, so a hot sensor is reduced
    on every partition before the shuffle instead of being sorted in one task.
    """
    cols = [c for c in AIR_COLUMNS if c in df.columns]
    order = F.struct(F.col("fetched_at"), F.col("value").isNull(), F.col("value"), F.col("unit"))
    kept = (df.where(F.col("datetime").isNotNull())
              .groupBy("datetime", "sensor_id", "parameter")
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("r")))
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def air_long(df: DataFrame) -> DataFrame:
    """Deduplicated readings with a value, valid coordinates and a canonical variable."""
    d = dedup_readings(df.drop("location_name", "city"))
    d = d.where(has_value() & cells.valid_point(F.col("latitude"), F.col("longitude")))
    return (d.withColumn("variable", vocab.map_lookup(vocab.AIR_VARIABLES, F.col("parameter")))
             .where(F.col("variable").isNotNull())
             .withColumn("timestamp", F.date_trunc("hour", F.col("datetime"))))


def air_cell_hour(readings: DataFrame) -> DataFrame:
    """Hourly pollutant statistics per hexagon: mean of station means, spread, extremes, stations."""
    long = air_long(readings)
    out = cells.station_then_cell(long, extra={"country": F.min("country")},
                                  places=readings.select("latitude", "longitude"))
    return out.select("timestamp", "cell_id", "cell_lat", "cell_lon", "variable", "mean", "std", "min", "max",
                      "station_count", "country", F.lit("openaq").alias("data_source"))


def store_cell_hours(cell_hours: DataFrame, path: str, load: int) -> None:
    """Stores hexagon-hours by date; days that are stored already are replaced."""
    rows = cell_hours.withColumns({"load": F.lit(load), "date": F.to_date("timestamp")})
    storage.replace_partitions(rows, path, "date", order=("timestamp", "cell_id"))


def stored_cell_hours(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``store_cell_hours`` writes."""
    return spark.read.parquet(path)


def refresh_cell_hours(readings: DataFrame, late, path: str, load: int) -> None:
    """Recomputes the days touched by any reading fetched at or after ``late``, from all readings, and replaces them.

    Days are whole in UTC, and a repeat of a reading has the same time, so other days can't change.
    """
    day = F.to_date("datetime")
    touched = readings.where(F.col("fetched_at") >= F.lit(late)).select(day.alias("date")).distinct()
    of_days = readings.withColumn("date", day).join(F.broadcast(touched), "date", "left_semi").drop("date")  # there are few days
    store_cell_hours(air_cell_hour(of_days), path, load)


def normalize_units(df: DataFrame) -> DataFrame:
    """Maps free-text unit spellings onto unit codes, flagging unknown units."""
    code = vocab.map_lookup(vocab.UNIT_CODES, F.lower(F.trim(F.col("unit"))))
    return df.select("datetime", "sensor_id", "parameter", "value", "unit",
                     code.alias("unit_code"), code.isNotNull().alias("unit_known"))


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: every validation failure of a reading, joined with ','."""
    lat, lng, v = F.col("latitude"), F.col("longitude"), F.col("value")
    bad_coords = (lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng) | ~lat.between(-90, 90) | ~lng.between(-180, 180))
    param = F.lower(F.col("parameter"))
    reasons = F.array_compact(F.array(
        F.when(F.col("datetime").isNull(), F.lit("missing_time")),
        F.when(v.isNull() | F.isnan(v), F.lit("missing_value")),
        F.when(bad_coords, F.lit("bad_coordinates")),
        F.when(param.isNull() | ~param.isin(*vocab.KNOWN_AIR_PARAMETERS), F.lit("unknown_parameter")),
        F.when((v < 0) & ~F.coalesce(param.isin("temperature", "dew_point"), F.lit(False)), F.lit("negative_value")),
    ))
    return df.withColumn("reasons", F.when(F.size(reasons) > 0, F.array_join(reasons, ",")))


def quarantined(df: DataFrame) -> DataFrame:
    """Readings that fail validation, one row per failing input row, with the reasons."""
    return (quarantine_reasons(df).where(F.col("reasons").isNotNull())
            .select("datetime", "sensor_id", "parameter", "value", "latitude", "longitude", "reasons"))


def split_clean(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) of a reading table."""
    tagged = quarantine_reasons(df)
    return tagged.where(F.col("reasons").isNull()).drop("reasons"), tagged.where(F.col("reasons").isNotNull())


def station_hour_wide(readings: DataFrame) -> DataFrame:
    """Station-hour table with one mean column per canonical pollutant."""
    d = dedup_readings(readings).where(has_value())
    d = d.withColumn("variable", vocab.map_lookup(vocab.AIR_VARIABLES, F.col("parameter"))).where(F.col("variable").isNotNull())
    d = d.withColumn("hour", F.date_trunc("hour", F.col("datetime")))
    first = F.min_by(F.struct("location_name", "latitude", "longitude"), F.struct("datetime", "sensor_id"))
    wide = (d.groupBy("location_id", "hour")
             .agg(first.alias("f"), *[F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in vocab.AIR_VARIABLE_ORDER]))
    return wide.select("location_id", "hour", "f.location_name", "f.latitude", "f.longitude", *vocab.AIR_VARIABLE_ORDER)


def station_hour_wide_by_unit(readings: DataFrame, parameters: list[str] = vocab.KNOWN_AIR_PARAMETERS) -> DataFrame:
    """Station-hour means with the hour rounded (ties to even), one column per (parameter, unit).

    Known units are mapped to unit codes; others keep their own text in lower case, so different units are never averaged together.
    There is always a column for each of ``parameters`` and each code.  Other pairs in the readings follow in the order of their names;
    a missing parameter or unit is called ``none``.  City and country are part of the key.
    """
    d = readings.where(F.col("datetime").isNotNull() & has_value())
    epoch_h = F.unix_micros(F.col("datetime")) / F.lit(3600_000_000.0)
    d = d.withColumn("hour", F.timestamp_seconds(F.bround(epoch_h, 0).cast("long") * 3600))
    text = F.lower(F.trim("unit"))
    unit = F.coalesce(vocab.map_lookup(vocab.UNIT_CODES, text), text, F.lit("none"))
    d = d.withColumn("pu", F.concat_ws("_", F.coalesce(F.lower("parameter"), F.lit("none")), unit))
    known = [f"{p}_{u}" for p in parameters for u in dict.fromkeys(vocab.UNIT_CODES.values())]
    others = sorted(r.pu for r in d.where(~F.col("pu").isin(known)).select("pu").distinct().collect())  # column names, so there are few
    key = ["location_id", "location_name", "city", "country", "hour"]
    # The pairs that a station has are few, so they stay in a map until the end: rows with all columns would fill a task's memory.
    means = d.repartition("location_id", "hour").groupBy(*key, "pu").agg(F.avg("value").alias("mean"))
    wide = means.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("pu", "mean"))).alias("means"))
    return wide.select(*key, *[F.try_element_at("means", F.lit(c)).alias(c) for c in known + others])


def stations_from_readings(readings: DataFrame, prefix: str = "om") -> DataFrame:
    """Distinct air stations re-keyed as places to sample weather, fields from their first row."""
    v = readings.where(cells.valid_point(F.col("latitude"), F.col("longitude")))
    first = F.min_by(F.struct(F.trim("location_name").alias("location_name"), "city", "country", "latitude", "longitude"),
                     F.struct("datetime", "fetched_at", "sensor_id"))
    s = v.groupBy("location_id").agg(first.alias("f"))
    return s.select("location_id", F.concat(F.lit(prefix + "_"), F.col("location_id").cast("string")).alias("weather_location_id"),
                    "f.location_name", "f.city", "f.country", "f.latitude", "f.longitude")


def read_range(readings: DataFrame, country: str, start, end, parameters: list[str]) -> DataFrame:
    """Readings of one country with datetime in [start, end] and a parameter in the list."""
    return readings.where((F.col("country") == country) & F.col("datetime").between(F.lit(start), F.lit(end))
                          & F.col("parameter").isin(*parameters))


def latest_registry(sensors: DataFrame) -> DataFrame:
    """Registry with repeats of a sensor collapsed to the row with the greatest datetime_last."""
    order = F.struct(F.col("datetime_last").isNotNull(), F.col("datetime_last"), F.col("datetime_first"), F.col("location_id"))
    cols = sensors.columns
    return (sensors.groupBy("sensor_id").agg(F.max_by(F.struct(*cols), order).alias("r"))
                   .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def active_sensors(sensors: DataFrame, parameters: list[str], since) -> DataFrame:
    """Sensors of wanted parameters whose location reported on or after ``since``."""
    reg = latest_registry(sensors)
    kept = reg.where(F.col("parameter").isin(*parameters) & (F.col("datetime_last") >= F.lit(since)))
    counts = kept.groupBy("parameter").agg(F.count("*").alias("parameter_count"))
    return kept.join(counts, "parameter").select("sensor_id", "location_id", "parameter", "datetime_last", "parameter_count")


def sensors_per_parameter(sensors: DataFrame, n: int = 5) -> DataFrame:
    """At most n sensors per parameter, most recently reporting first."""
    reg = latest_registry(sensors)
    w = Window.partitionBy("parameter").orderBy(F.col("datetime_last").desc_nulls_last(), F.col("sensor_id"))
    return (reg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
               .select("parameter", "rank", "sensor_id", "location_id", "datetime_last"))


def top_locations(sensors: DataFrame, n: int = 10) -> DataFrame:
    """The n locations with the most distinct sensors."""
    g = sensors.groupBy("location_id").agg(F.count_distinct("sensor_id").alias("sensor_count"),
                                           F.min("location_name").alias("location_name"))
    w = Window.orderBy(F.col("sensor_count").desc(), F.col("location_id"))
    top = g.orderBy(F.col("sensor_count").desc(), F.col("location_id")).limit(n)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "location_id", "location_name", "sensor_count")


def station_points(sensors: DataFrame) -> DataFrame:
    """One point per registry location: its smallest valid (latitude, longitude) pair."""
    v = sensors.where(cells.valid_point(F.col("latitude"), F.col("longitude")))
    p = v.groupBy("location_id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return p.select("location_id", "p.latitude", "p.longitude")


# DuckDB SQL (tables as views under their names) stating the
# results of the jobs above; the test suite checks the Spark jobs against them.

DEDUP_READINGS_SQL = """
SELECT datetime, value, sensor_id, location_id, location_name, city, country, latitude, longitude,
       parameter, unit, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY datetime, sensor_id, parameter
                                   ORDER BY fetched_at, value NULLS LAST, unit) AS rn
      FROM air_readings WHERE datetime IS NOT NULL)
WHERE rn = 1
"""

READ_RANGE_SQL = """
SELECT datetime, value, sensor_id, location_id, location_name, city, country, latitude, longitude,
       parameter, unit, fetched_at
FROM air_readings
WHERE country = 'JP' AND parameter IN ('pm25', 'no2')
  AND datetime BETWEEN TIMESTAMPTZ '2024-02-01 00:00:00+00' AND TIMESTAMPTZ '2024-02-29 00:00:00+00'
"""

TOP_LOCATIONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sensor_count DESC, location_id) AS INTEGER) AS rank,
         location_id, location_name, sensor_count
  FROM (SELECT location_id, min(location_name) AS location_name, count(DISTINCT sensor_id) AS sensor_count
        FROM sensors GROUP BY location_id))
WHERE rank <= 10
"""
