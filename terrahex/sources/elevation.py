"""Elevation lookups: answered elevations paired with the lattice points that were asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KM_PER_DEGREE = 111.0
ANSWER = "results array<struct<elevation: double>>"


def pair_lookups(lookups: DataFrame) -> DataFrame:
    """Each point asked for with its elevation, country and grid step.

    A lookup has ``latitudes`` and ``longitudes`` of up to some thousand points, and ``body``, the JSON answer with one result per point in
    the same order.  Question and answer are in one row, so nothing is joined.  Where there is no whole answer, or one with
    another number of results, points can't be paired and have a NULL elevation, so that they can be asked for again.
    """
    answered = lookups.withColumn("results", F.when(F.try_parse_json("body").isNotNull(), F.from_json("body", ANSWER)["results"]))
    asked = F.arrays_zip(F.col("latitudes").alias("latitude"), F.col("longitudes").alias("longitude"))
    whole = F.size("results") == F.size("latitudes")
    points = answered.withColumn("results", F.when(whole, F.col("results"))).select(
        "lookup_id", "country", "grid_resolution_deg", "results", F.posexplode(asked).alias("position", "p"))
    return points.select("lookup_id", "position", "p.latitude", "p.longitude", F.get("results", F.col("position"))["elevation"].alias("elevation_m"),
                         "country", "grid_resolution_deg", (F.col("grid_resolution_deg") * KM_PER_DEGREE).alias("grid_resolution_km"))
