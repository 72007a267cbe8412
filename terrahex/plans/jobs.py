"""Jobs over a folder of landed tables, one function per report or table.

Each job takes ``(spark, root)``, where ``root`` holds the feed tables as
Parquet (``<root>/<table>.parquet``), and returns a DataFrame.  Jobs that keep a
table write it with the sinks in ``terrahex.sources.storage`` and return what is stored.  Its place is
``out``, or a new folder under the session's checkpoint folder where that isn't given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrahex.session import materialize, prepare
from terrahex.streaming import air as air_stream
from terrahex.streaming import traffic as traffic_stream
from terrahex.operators import air, cells, fill, fire, profile, spatial, terrain, traffic, weather
from terrahex.plans import unified
from terrahex.sources import archives, catalog, elevation, files, stations, storage
from terrahex.sources import payloads as pl

UTC = dt.timezone.utc


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed feed table, with the session's zone set to UTC."""
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


# ----------------------------------------------------------------------------- air quality

def _stored(df: DataFrame, name: str, out: str | None, *keys: str, dates: str | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` by ``keys`` (and by the UTC date of the column ``dates``), replacing their partitions, and returns the stored table."""
    spark = df.sparkSession
    path = out or storage.run_folder(spark, name)
    rows, keys = (df.withColumn("date", F.to_date(dates)), (*keys, "date")) if dates else (df, keys)
    storage.replace_partitions(rows, path, *keys, order=order)
    return storage.read_table(spark, path, rows).select(df.columns)


def _air_cells(spark, root):
    return air.air_cell_hour(table(spark, root, "air_readings"))


def air_cell_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly pollutant statistics per hexagon from the air readings, stored by date."""
    return _stored(_air_cells(spark, root), "air-cell-hour", out, dates="timestamp", order=("timestamp", "cell_id"))


def air_cell_hour_refresh(spark: SparkSession, root: str, late: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The hexagon-hour air table built by a first load, and brought up to date with what was fetched from ``late`` on.

    The second load replaces only the days that late readings touch; ``load`` tells which one wrote a row.
    """
    readings, late = table(spark, root, "air_readings"), late or ts(2024, 2, 15)
    path = out or storage.run_folder(spark, "air-cells")
    first = readings.where(F.col("fetched_at") < F.lit(late))
    air.store_cell_hours(air.air_cell_hour(first), path, load=1)
    air.refresh_cell_hours(readings, late, path, load=2)
    return air.stored_cell_hours(spark, path).select("timestamp", "cell_id", "variable", "mean", "std", "min", "max", "station_count", "country", "load")


def weather_history_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The long weather history, to which the collected readings are appended month by month.

    The last month is loaded twice, as after a run that was cut off, and still counts once.
    """
    readings = storage.long_measurements(table(spark, root, "weather_readings"))
    path = out or storage.run_folder(spark, "weather-history")
    month = F.date_format("timestamp", "yyyy-MM")
    months = sorted(r[0] for r in readings.select(month).distinct().collect())
    rows = readings.withColumn("date", F.to_date("timestamp"))
    for m in [*months, *months[-1:]]:
        start = F.lit(f"{m}-01 00:00:00").cast("timestamp")
        of_month = rows.where((F.col("timestamp") >= start) & (F.col("timestamp") < F.add_months(start, 1).cast("timestamp")))
        storage.append_load(of_month, path, m, "country", "date")
    return storage.read_table(spark, path, rows).select(readings.columns) if months else readings


def air_reading_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One air reading per (datetime, sensor, parameter), earliest fetch first."""
    return air.dedup_readings(table(spark, root, "air_readings"))


def unit_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Air readings with their unit mapped to the fixed unit vocabulary."""
    return air.normalize_units(table(spark, root, "air_readings"))


def measurement_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Air readings that fail validation, with every reason; they and the clean ones are stored in tables of their own."""
    path = out or storage.run_folder(spark, "air-validation")
    clean, held_back = air.split_clean(table(spark, root, "air_readings"))
    storage.replace_partitions(clean.withColumn("date", F.to_date("datetime")), f"{path}/clean", "country", "date")
    storage.replace_partitions(held_back, f"{path}/quarantine", "country")
    return storage.read_table(spark, f"{path}/quarantine", held_back).select("datetime", "sensor_id", "parameter", "value", "latitude", "longitude", "reasons")


def station_hour_wide(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour table with one column per canonical pollutant."""
    return air.station_hour_wide(table(spark, root, "air_readings"))


def station_hour_wide_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour means per (parameter, unit) column, keyed also by city and country."""
    return air.station_hour_wide_by_unit(table(spark, root, "air_readings"))


def stations_from_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct air stations keyed as weather sampling places."""
    return air.stations_from_readings(table(spark, root, "air_readings"))


def read_time_range(spark: SparkSession, root: str) -> DataFrame:
    """February 2024 PM2.5 and NO2 readings of Japan."""
    return air.read_range(table(spark, root, "air_readings"), "JP", ts(2024, 2, 1), ts(2024, 2, 29), ["pm25", "no2"])


def active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors of PM2.5, PM10, NO2 and O3 that reported since March 2024."""
    return air.active_sensors(table(spark, root, "sensors"), ["pm25", "pm10", "no2", "o3"], ts(2024, 3, 1))


def sensors_per_parameter(spark: SparkSession, root: str) -> DataFrame:
    """At most five most recently reporting sensors per parameter."""
    return air.sensors_per_parameter(table(spark, root, "sensors"), 5)


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The ten registry locations with the most sensors."""
    return air.top_locations(table(spark, root, "sensors"), 10)


def cell_index(spark: SparkSession, root: str) -> DataFrame:
    """Each registry station's resolution-8 hexagon and its centre."""
    pts = air.station_points(table(spark, root, "sensors"))
    return cells.index_points(pts).select("location_id", "latitude", "longitude", "cell_id", "cell_lat", "cell_lon")


# ----------------------------------------------------------------------------- shared inputs


SPINE_START, SPINE_END = ts(2024, 1, 1), ts(2024, 1, 7, 23)


def _fires(spark, root):
    return fire.fires_from_raw(table(spark, root, "fire_detections"))


def _clean_traffic(spark, root):
    return traffic.clean_lines(table(spark, root, "traffic_lines"))


def _pm25_observed(spark, root):
    ach = _air_cells(spark, root)
    return ach.where(F.col("variable") == "pm25_ugm3").select("timestamp", "cell_id", F.col("mean").alias("pm25_ugm3"))


# ----------------------------------------------------------------------------- weather and boundary layer

def weather_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon statistics of the forecast-grid weather variables."""
    return weather.weather_cell_hour(table(spark, root, "weather_readings"))


def satellite_weather_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon statistics of satellite-derived weather variables."""
    return weather.satellite_weather_cell_hour(table(spark, root, "weather_readings"))


def boundary_layer_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Gridded boundary-layer slices flattened to one row per time and node."""
    return weather.flatten_boundary_layer(table(spark, root, "pbl_slices"))


def boundary_layer_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon statistics of boundary-layer height."""
    return weather.boundary_layer_cell_hour(table(spark, root, "pbl_slices"))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean boundary-layer height by hour of day, with an overall row."""
    return weather.diurnal_profile(weather.flatten_boundary_layer(table(spark, root, "pbl_slices")))


def grid_sample_at_stations(spark: SparkSession, root: str) -> DataFrame:
    """Each air station's boundary-layer series at its nearest 0.25-degree node."""
    nodes = weather.flatten_boundary_layer(table(spark, root, "pbl_slices"))
    return weather.sample_grid_at_stations(nodes, air.station_points(table(spark, root, "sensors")))


def weather_sensor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Weather sensor dimension, one row per location and parameter."""
    return weather.weather_sensor_dimension(table(spark, root, "weather_readings"))


def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weather table totals, rows per location and per-parameter rows, mean and unit."""
    return profile.weather_summary(table(spark, root, "weather_readings"))


def ventilation_index(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon ventilation from boundary-layer height and wind speed."""
    wind = weather_cell_hour(spark, root).where(F.col("variable") == "wind_speed_ms")
    return spatial.ventilation_index(boundary_layer_cell_hour(spark, root), wind)


def pollution_episode_risk(spark: SparkSession, root: str) -> DataFrame:
    """Hexagon-hours at risk of a pollution episode."""
    wind = weather_cell_hour(spark, root).where(F.col("variable") == "wind_speed_ms")
    pm = _air_cells(spark, root).where(F.col("variable") == "pm25_ugm3")
    return spatial.pollution_episode_risk(boundary_layer_cell_hour(spark, root), wind, pm)


# ----------------------------------------------------------------------------- fires

def fire_detection_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated fire detections as three long rows per fire, stored by date.

    ``<out>/dropped`` counts each product's rows and those dropped as malformed.
    """
    path = out or storage.run_folder(spark, "fires")
    typed = fire.type_detections(table(spark, root, "fire_detections"))
    storage.replace_partitions(typed.groupBy("product").agg(F.count("*").alias("rows"), F.count_if("malformed").alias("malformed")), f"{path}/dropped", "product")
    return _stored(fire.fire_long(_fires(spark, root)), "fires", f"{path}/table", dates="timestamp")


def fire_detection_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One detection per rounded location and hour across products."""
    d = fire.dedup_detections(fire.type_detections(table(spark, root, "fire_detections")))
    return d.select("lat3", "lon3", "hour", "product", "latitude", "longitude", "acq_time", "satellite", "frp")


def fire_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Emission rate and impact radius per fire."""
    return fire.fire_emissions(_fires(spark, root))


def fire_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fire detections overall and per intensity class."""
    return fire.fire_summary(_fires(spark, root))


def nearest_fire_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per hexagon with fires, distance to the nearest fire in another hexagon."""
    return fire.nearest_fire_distance(_fires(spark, root))


def fire_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon fire activity."""
    return fire.fire_cell_hour(_fires(spark, root))


def fire_station_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Smoke exposure index of each fire at each weather station within 200 km."""
    return fire.fire_station_exposure(fire.fire_station_pairs(_fires(spark, root), table(spark, root, "weather_readings")))


def smoke_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Hours until each fire's smoke reaches each weather station within 200 km."""
    return fire.smoke_arrival(fire.fire_station_pairs(_fires(spark, root), table(spark, root, "weather_readings")))


# ----------------------------------------------------------------------------- traffic

def traffic_clean_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed five-minute traffic counts in UTC with mesh-square centres, stored by prefecture and date.

    See ``traffic_drop_report`` for the lines dropped.
    """
    return _stored(_clean_traffic(spark, root), "traffic", out, "prefecture", dates="timestamp")


def traffic_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive member, how many raw traffic lines were kept, repeated or dropped for which reason."""
    return traffic.drop_report(table(spark, root, "traffic_lines"))


def mesh_centres(spark: SparkSession, root: str) -> DataFrame:
    """Centre of each distinct grid-square code of the traffic feed."""
    return traffic.mesh_centres(table(spark, root, "traffic_lines"))


def traffic_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-hexagon traffic statistics."""
    lines = table(spark, root, "traffic_lines")
    return traffic.traffic_cell_hour(traffic.distinct_counts(lines, *traffic.CELL_HOUR_INPUT), lines)


def traffic_cell_hour_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Traffic cell-hours merged exactly from partial summaries, which are stored for each archive."""
    lines = table(spark, root, "traffic_lines")
    counts = traffic.distinct_counts(lines, "member_name", "timestamp", "link_number", "traffic_volume", "latitude", "longitude", by_cell_hour=True)
    partials = traffic.traffic_partials(counts)
    return traffic.merge_traffic_partials(_stored(partials, "traffic-partials", out, "member_name"))


def approx_links_per_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct road links per hexagon-hour."""
    lines = table(spark, root, "traffic_lines")
    return traffic.approx_links_per_cell_hour(traffic.distinct_counts(lines, *traffic.CELL_HOUR_INPUT), lines=lines)


# ----------------------------------------------------------------------------- terrain

def slope_aspect(spark: SparkSession, root: str) -> DataFrame:
    """Slope and aspect at every elevation lattice point."""
    return terrain.slope_aspect(table(spark, root, "elevation_points")).drop("country")


def terrain_cells(spark: SparkSession, root: str) -> DataFrame:
    """Static per-hexagon terrain statistics."""
    return terrain.terrain_cells(table(spark, root, "elevation_points"))


def elevation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-country elevation summary."""
    return terrain.elevation_summary(table(spark, root, "elevation_points"))


# ----------------------------------------------------------------------------- profiles

def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the air reading table."""
    return profile.dataset_overview(table(spark, root, "air_readings"))


def sensor_details(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and station: rows, parameters and time span."""
    return profile.sensor_details(table(spark, root, "air_readings"))


def parameter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter statistics with interpolated percentiles."""
    return profile.parameter_stats(table(spark, root, "air_readings"))


def approx_parameter_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-parameter percentiles."""
    return profile.approx_parameter_percentiles(table(spark, root, "air_readings"))


def sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor expected versus actual readings."""
    return profile.sensor_coverage(table(spark, root, "air_readings"))


def low_coverage_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The five worst-covered sensors under 50%."""
    return profile.low_coverage_sensors(profile.sensor_coverage(table(spark, root, "air_readings")))


def spatial_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and size of all station coordinates."""
    return profile.spatial_extent(table(spark, root, "air_readings"))


def table_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation issues of the air reading table."""
    return profile.table_validation(table(spark, root, "air_readings"))


def feature_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-variable profile of the hexagon-hour air table."""
    return profile.feature_table_profile(_air_cells(spark, root))


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Latest progress per output file of the ingest ledger."""
    return profile.ingest_progress(table(spark, root, "ingest_ledger"))


def pending_locations(spark: SparkSession, root: str) -> DataFrame:
    """Registry locations not yet loaded."""
    return profile.pending_locations(table(spark, root, "sensors"), table(spark, root, "ingest_ledger"))


def missing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Months of Q1 2024 without readings per registry location."""
    return profile.missing_periods(table(spark, root, "sensors"), table(spark, root, "air_readings"), "2024-01-01", "2024-03-31")


def sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The earliest five gaps over two hours per sensor."""
    return profile.sensor_gaps(table(spark, root, "air_readings"))


# ----------------------------------------------------------------------------- fills

def fill_forward(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 sensor series with values carried up to three hours forward."""
    return fill.fill_forward(fill.hourly_series(table(spark, root, "air_readings")))


def fill_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 sensor series with short gaps interpolated."""
    return fill.fill_interpolate(fill.hourly_series(table(spark, root, "air_readings")))


def fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour pollutant table with NULLs replaced by column means."""
    from terrahex.functions import vocab
    w = station_hour_wide(spark, root).select("location_id", "hour", *vocab.AIR_VARIABLE_ORDER)
    return fill.fill_mean(w, vocab.AIR_VARIABLE_ORDER)


def fill_tiered(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour pollutant table imputed column by column by missing share."""
    from terrahex.functions import vocab
    w = station_hour_wide(spark, root).select("location_id", "hour", *vocab.AIR_VARIABLE_ORDER)
    return fill.fill_tiered(w, vocab.AIR_VARIABLE_ORDER, key="location_id", order="hour")


# ----------------------------------------------------------------------------- spine, features, spatial

def _station_cells(spark, root, country=None):
    """Hexagons with an air station, with their country and the hours of their first and last reading."""
    r = table(spark, root, "air_readings").where(cells.valid_point(F.col("latitude"), F.col("longitude")) & F.col("datetime").isNotNull())
    if country:
        r = r.where(F.col("country") == country)
    hour = F.date_trunc("hour", "datetime")
    pts = r.groupBy("latitude", "longitude").agg(F.min("country").alias("country"), F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"))
    c = cells.index_points(materialize(pts), centre=None).groupBy("cell_id").agg(
        F.min("country").alias("country"), F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))
    return cells.add_centre(c)


def cell_hour_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every observed Japanese station hexagon paired with every hour of the first week of 2024."""
    return unified.cell_hour_spine(_station_cells(spark, root, "JP"), SPINE_START, SPINE_END)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields for every hexagon-hour of the spine."""
    s = cell_hour_spine(spark, root)
    return unified.calendar_features(s).select("timestamp", "cell_id", "hour", "day_of_week", "month", "is_weekend", "is_daytime")


def cross_source_features(spark: SparkSession, root: str) -> DataFrame:
    """Heat index and PM2.5 to PM10 ratio per hexagon-hour."""
    a = _air_cells(spark, root)
    w = weather_cell_hour(spark, root)
    av = a.groupBy("timestamp", "cell_id").agg(
        F.first(F.when(F.col("variable") == "pm25_ugm3", F.col("mean")), ignorenulls=True).alias("pm25"),
        F.first(F.when(F.col("variable") == "pm10_ugm3", F.col("mean")), ignorenulls=True).alias("pm10"))
    wv = w.groupBy("timestamp", "cell_id").agg(
        F.first(F.when(F.col("variable") == "temperature_c", F.col("mean")), ignorenulls=True).alias("t"),
        F.first(F.when(F.col("variable") == "humidity_pct", F.col("mean")), ignorenulls=True).alias("rh"))
    j = av.join(wv, ["timestamp", "cell_id"], "full")
    return unified.cross_source_features(j, "t", "rh", "pm25", "pm10").select("timestamp", "cell_id", "heat_index", "pm_ratio")


def cell_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Hexagons within two rings of every station hexagon."""
    return spatial.cell_neighbors(cell_index(spark, root), 2)


def neighbor_fill(spark: SparkSession, root: str) -> DataFrame:
    """Spine hexagon-hours without PM2.5 filled from observed neighbours within two rings."""
    return spatial.neighbor_fill(cell_hour_spine(spark, root), _pm25_observed(spark, root), "pm25_ugm3", 2)


def neighbor_features(spark: SparkSession, root: str) -> DataFrame:
    """Ring-one neighbour statistics of PM2.5 per observed hexagon-hour."""
    return spatial.neighbor_features(_pm25_observed(spark, root), "pm25_ugm3")


def resolution_rollup(spark: SparkSession, root: str, cell_hours: DataFrame | None = None) -> DataFrame:
    """Air cell-hour statistics, or those given, rolled up exactly to resolution-7 parent cells."""
    from terrahex.functions import hexgrid
    ch = (_air_cells(spark, root) if cell_hours is None else cell_hours).withColumn("parent", hexgrid.parent_cell(F.col("cell_id"), 8, 7))
    r = spatial.rollup_stats(ch, ["timestamp", "parent", "variable"], "station_count", "mean", "std", "min", "max")
    r = cells.add_centre(r.withColumnRenamed("parent", "cell_id"))
    return r.select("timestamp", "cell_id", "cell_lat", "cell_lon", "variable", "mean", "std", "min", "max", "station_count")


def air_cell_hour_regional(spark: SparkSession, root: str) -> DataFrame:
    """Hourly air values for all hexagons of each region that has a station, observed or the region's mean."""
    # No time is missing, but saying so gives both uses of the cell-hours the same plan, and they are computed once.
    cell_hours = _air_cells(spark, root).where(F.col("timestamp").isNotNull())
    return spatial.spread_to_children(cell_hours, resolution_rollup(spark, root, cell_hours), points=table(spark, root, "air_readings"))


def cell_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Extent of the station hexagons."""
    return spatial.cell_coverage(cell_index(spark, root))


def cell_density(spark: SparkSession, root: str) -> DataFrame:
    """How evenly air readings spread over hexagons."""
    r = table(spark, root, "air_readings").select("latitude", "longitude")
    return spatial.cell_density(cells.index_points(r, centre=None))


def cells_in_polygon(spark: SparkSession, root: str) -> DataFrame:
    """Station hexagons whose centre lies strictly inside a country boundary polygon."""
    polys = spatial.box_polygons(table(spark, root, "country_boxes"))
    return spatial.cells_in_polygon(cell_index(spark, root), polys)


def geojson_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly PM2.5 per hexagon, written as one GeoJSON collection; returns the lines of its files."""
    a = _air_cells(spark, root).where(F.col("variable") == "pm25_ugm3")
    path = out or storage.run_folder(spark, "geojson")
    spatial.write_geojson(spatial.geojson_features(materialize(a.select("cell_id", "timestamp", "mean", "station_count"))), path)
    return spark.read.text(path)


def coordinate_lattice(spark: SparkSession, root: str) -> DataFrame:
    """One-degree lattice over each country's boxes."""
    return spatial.coordinate_lattice(table(spark, root, "country_boxes"), 1.0)


def country_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Air stations matched to the country boxes and tiles that contain them."""
    s = table(spark, root, "sensors")
    hits = spatial.country_assignment(s, table(spark, root, "country_boxes"))
    own = s.groupBy("location_id").agg(F.min("country").alias("reported_country"))
    j = hits.join(own, "location_id", "left")
    return j.select("location_id", "box_country", "tile", "reported_country",
                    (F.col("box_country") == F.col("reported_country")).alias("matches_reported"))


def _unified(spark, root, start=None, end=None, country=None):
    spine = unified.cell_hour_spine(_station_cells(spark, root, country), start or F.col("first_hour"), end or F.col("last_hour"))
    lines = table(spark, root, "traffic_lines")
    return unified.unified_dataset(
        _air_cells(spark, root), weather_cell_hour(spark, root), satellite_weather_cell_hour(spark, root), boundary_layer_cell_hour(spark, root),
        fire_cell_hour(spark, root), traffic.traffic_cell_hour(traffic.distinct_counts(lines, *traffic.CELL_HOUR_INPUT), lines).drop("prefecture"), terrain_cells(spark, root), spine)


def unified_dataset(spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    country: str | None = None, out: str | None = None) -> DataFrame:
    """The flagship hexagon-hour feature table, stored by country and date.

    It has all countries, and for each hexagon the hours from its first air reading to its last, unless told otherwise.  What no source knows stays NULL.
    """
    return _stored(_unified(spark, root, start, end, country), "unified", out, "country", dates="timestamp", order=("timestamp", "cell_id"))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready hexagon-hour table with neighbour statistics and PM2.5 lags."""
    base = _unified(spark, root)
    obs = materialize(_pm25_observed(spark, root))  # for the neighbours and lags as well
    base = base.join(obs, ["timestamp", "cell_id"], "left")
    return unified.training_table(base, obs, "pm25_ugm3")


# ----------------------------------------------------------------------------- landed payloads

def air_quality_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed measurement pages as deduplicated long readings, appended to the long table by country and date.

    The load is named after the newest payload, so ingesting the same ones again adds nothing.  Payloads that can't be parsed are set aside in ``<out>/failed``.
    """
    payloads = table(spark, root, "payloads").where("feed = 'openaq_measurements'")
    path = out or storage.run_folder(spark, "air-quality")
    newest = payloads.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd-HH-mm-ss")).first()[0] or "empty"
    storage.append_load(pl.failed(payloads), f"{path}/failed", newest)
    readings = pl.air_measurements(payloads, table(spark, root, "sensors"))
    rows = readings.withColumn("date", F.to_date("datetime"))
    storage.append_load(rows, f"{path}/table", newest, "country", "date")
    return storage.read_table(spark, f"{path}/table", rows).select(readings.columns)


def payload_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that must be fetched again, per feed and landing day."""
    return pl.parse_failures(table(spark, root, "payloads"))


def sensor_registry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed location pages as one registry row per sensor."""
    return pl.sensor_registry(table(spark, root, "payloads"))


def openmeteo_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed gridded-forecast responses as long weather rows."""
    return pl.openmeteo_hourly(table(spark, root, "payloads"))


def nasapower_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed satellite-weather responses as long rows."""
    return pl.nasapower_hourly(table(spark, root, "payloads"))


def amedas_station_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed station map as a weather-station dimension."""
    return pl.amedas_stations(table(spark, root, "payloads"))


def amedas_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed all-station snapshots as long rows."""
    return pl.amedas_snapshots(table(spark, root, "payloads")).drop("file_name")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed station snapshot only."""
    return pl.latest_snapshot(table(spark, root, "payloads"))


def weather_feed_union(spark: SparkSession, root: str) -> DataFrame:
    """The three landed weather feeds as one long table."""
    return pl.weather_feed_union(table(spark, root, "payloads"))


# ----------------------------------------------------------------------------- landed files

def traffic_archive_decode(spark: SparkSession, root: str) -> DataFrame:
    """The count lines in the landed monthly archives, as text."""
    return archives.decode_archives(table(spark, root, "traffic_archives"))


def traffic_archive_check(spark: SparkSession, root: str) -> DataFrame:
    """Which landed archives are damaged or incomplete, down to the files inside."""
    return archives.check_archives(table(spark, root, "traffic_archives"))


def traffic_station_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per road-traffic station from all landed lists."""
    return stations.merge_stations(table(spark, root, "traffic_station_files"))


def mixed_encoding_read(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings from landed CSV files in several encodings, typed like the long weather table."""
    return files.read_mixed_encoding(table(spark, root, "weather_files"), table(spark, root, "weather_readings").schema)


def elevation_lookup_pairing(spark: SparkSession, root: str) -> DataFrame:
    """The lattice points of all elevation lookups with the answered elevations."""
    return elevation.pair_lookups(table(spark, root, "elevation_lookups"))


# ----------------------------------------------------------------------------- streams

def landed(root: str, name: str) -> str:
    """A pattern for a table to stream from, which may be one file or a folder of them."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_air_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the air readings into the long table, drained once, and returns the appended table."""
    prepare(spark)
    run = storage.run_folder(spark, "air-ingest")
    stream = air_stream.landed_readings(spark, landed(root, "air_readings"), table(spark, root, "air_readings").schema)
    for q in air_stream.start_air_ingest(stream, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{run}/table").select(*[c for c in air.AIR_COLUMNS if c != "fetched_at"])


def stream_air_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streams the air readings through cross-batch deduplication, drained once."""
    prepare(spark)
    run = storage.run_folder(spark, "air-dedup")
    stream = air_stream.landed_readings(spark, landed(root, "air_readings"), table(spark, root, "air_readings").schema)
    air_stream.start_air_dedup(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return air_stream.deduplicated(spark, f"{run}/table")


def stream_traffic_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """Streams the traffic lines into hexagon-hour partials, drained once, and merges them."""
    prepare(spark)
    run = storage.run_folder(spark, "traffic-cell-hour")
    stream = traffic_stream.landed_lines(spark, landed(root, "traffic_lines"))
    traffic_stream.start_traffic_cell_hour(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return traffic_stream.cell_hours(spark, f"{run}/table")


# ----------------------------------------------------------------------------- catalog

def data_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stored feed file with source, size, name dates, rows, columns and observed span."""
    prepare(spark)
    return catalog.data_catalog(spark, root)


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """The file catalog summarised per source, with a grand total row."""
    return catalog.catalog_summary(data_catalog(spark, root))
