"""Road-traffic station lists, landed as CSV and JSON texts with differing field names.

Every list names its fields in Japanese or English.  All records become maps, whose names are looked up in one vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.operators.cells import valid_point
from terrahex.sources.files import csv_records

#: Names of each station field, in lower case; the first that has a value counts.
STATION_FIELDS = {
    "station_id": ["station_id", "point_number", "point_id", "id", "code", "地点番号", "観測地点番号", "観測地点id"],
    "name": ["name", "station_name", "point_name", "地点名", "観測地点名", "地点名称"],
    "latitude": ["latitude", "lat", "緯度"],
    "longitude": ["longitude", "lon", "lng", "経度"],
}
#: Values that stand for none.
MISSING = ["", "n/a", "null", "-"]


def json_records(files: DataFrame) -> DataFrame:
    """Each station of JSON texts (``file_id``, ``body``) as a map from field name to value.

    A text is an array of stations, an object with the array under ``stations`` or ``locations``, or a single station; others give none.
    """
    many = "array<map<string, string>>"
    whole = F.from_json("body", "map<string, string>")
    nested = F.coalesce(F.try_element_at(whole, F.lit("stations")), F.try_element_at(whole, F.lit("locations")))
    found = F.when(F.ltrim("body").startswith("["), F.from_json("body", many)).when(nested.isNotNull(), F.from_json(nested, many)).otherwise(F.array(whole))
    return files.where(F.try_parse_json("body").isNotNull()).select("file_id", F.explode(found).alias("record")).where("record is not null")


def merge_stations(files: DataFrame) -> DataFrame:
    """One row per station id with usable coordinates, from all lists (``file_id``, ``file_name``, ``format``, ``body``).

    Of several, one with a name is taken, then that with the smallest coordinates.  ``listings`` tells in how many different
    files the station is; coordinates of zero are missing ones.
    """
    listed = csv_records(files.where("format = 'csv'")).union(json_records(files.where("format = 'json'")))
    lower = F.transform_keys("record", lambda k, _: F.lower(F.trim(k)))

    def field(names: list[str]):
        values = [F.trim(F.try_element_at("fields", F.lit(n))) for n in names]
        return F.coalesce(*[F.when(~F.lower(v).isin(*MISSING), v) for v in values])

    rows = listed.withColumn("fields", lower).select("file_id", *[field(names).alias(k) for k, names in STATION_FIELDS.items()])
    lat, lon = (F.col(c).try_cast("double") for c in ("latitude", "longitude"))
    usable = rows.withColumns({"latitude": lat, "longitude": lon}).where(
        F.col("station_id").isNotNull() & valid_point(F.col("latitude"), F.col("longitude")) & ((F.col("latitude") != 0) | (F.col("longitude") != 0)))
    named = usable.join(files.select("file_id", "file_name"), "file_id")
    best = F.min_by(F.struct("name", "latitude", "longitude"), F.struct(F.col("name").isNull(), "latitude", "longitude", "name"))
    return named.groupBy("station_id").agg(best.alias("b"), F.count_distinct("file_name").alias("listings")).select("station_id", "b.*", "listings")
