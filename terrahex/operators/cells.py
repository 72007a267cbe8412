"""Binning to hexagon cells and the shared hexagon-hour statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrahex.functions import hexgrid


def valid_point(lat: Column, lng: Column) -> Column:
    """Coordinates present, finite and inside [-90, 90] x [-180, 180]."""
    return (lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
            & lat.between(-90, 90) & lng.between(-180, 180))


def index_points(df: DataFrame, lat: str = "latitude", lng: str = "longitude", res: int = 8,
                 out: str = "cell_id", centre: tuple[str, str] | None = ("cell_lat", "cell_lon"),
                 places: DataFrame | None = None) -> DataFrame:
    """Attaches the hexagon of each row's point, indexing each distinct point once.

    The distinct points (stations, grid nodes, mesh squares) are a small set
    next to the readings, so the Python indexing step runs on that set and
    the result is joined back on the coordinates.  Rows without a valid point
    get NULL cells.  ``places`` (columns ``lat`` and ``lng``) may name a
    cheaper source of the same points, such as the raw table scanned for its
    two coordinate columns only, so a long pipeline behind ``df`` is not
    evaluated a second time just to list its places.
    """
    src = df if places is None else places
    pts = (src.select(F.col(lat).alias("__lat"), F.col(lng).alias("__lng"))
             .where(valid_point(F.col("__lat"), F.col("__lng"))).distinct())
    pts = hexgrid.with_cell(pts, "__lat", "__lng", out, res)
    if centre is not None:
        pts = hexgrid.with_cell_centre(pts, out, centre[0], centre[1])
    joined = df.join(pts, (F.col(lat) == F.col("__lat")) & (F.col(lng) == F.col("__lng")), "left")
    return joined.drop("__lat", "__lng")


def add_centre(df: DataFrame, cell: str = "cell_id", lat_out: str = "cell_lat", lng_out: str = "cell_lon") -> DataFrame:
    """Adds cell centres, computing each distinct cell once."""
    cells = df.select(cell).where(F.col(cell).isNotNull()).distinct()
    cells = hexgrid.with_cell_centre(cells, cell, lat_out, lng_out)
    return df.join(cells, cell, "left")


def centre_of() -> list[Column]:
    """The centre of a group's cell, which is the same in all its rows, so that it needn't be looked up again."""
    return [F.min(c).alias(c) for c in ("cell_lat", "cell_lon")]


def stats_of(values: Column, prefix: str = "") -> list[Column]:
    """mean, sample std, min, max of a column, named ``<prefix>mean`` ..."""
    return [F.avg(values).alias(f"{prefix}mean"), F.stddev_samp(values).alias(f"{prefix}std"),
            F.min(values).alias(f"{prefix}min"), F.max(values).alias(f"{prefix}max")]


def station_then_cell(long: DataFrame, keys: list[str] | None = None, extra: dict[str, Column] | None = None,
                      places: DataFrame | None = None) -> DataFrame:
    """Two-stage cell-hour statistics: mean per station, hour and variable, then over stations.

    ``long`` has location_id, timestamp (already the UTC hour), variable, value,
    latitude, longitude.  Stage 1 averages each station's readings; its point is
    the smallest coordinate pair it reported in that hour.  Stage 2 gives the
    mean of station means, their sample spread, extremes and the station count
    per (hour, cell, variable).  ``extra`` holds per-station aggregates whose
    smallest value is carried to the cell, such as the station's country.
    ``places`` is an optional cheap source of every station coordinate pair
    (see :func:`index_points`).
    """
    keys = keys or []
    extra = extra or {}
    stage1 = (long.groupBy("location_id", "timestamp", "variable", *keys)
                  .agg(F.avg("value").alias("station_mean"),
                       F.min(F.struct("latitude", "longitude")).alias("pt"),
                       *[c.alias(n) for n, c in extra.items()]))
    stage1 = stage1.withColumns({"latitude": F.col("pt.latitude"), "longitude": F.col("pt.longitude")}).drop("pt")
    stage1 = index_points(stage1, places=places)
    extras = [F.min(n).alias(n) for n in extra]
    return (stage1.where(F.col("cell_id").isNotNull())
                  .groupBy("timestamp", "cell_id", "variable", *keys)
                  .agg(*centre_of(), *stats_of(F.col("station_mean")), F.count("station_mean").alias("station_count"), *extras))
