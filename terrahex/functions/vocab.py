"""Fixed vocabularies: parameter names, units and classes used by the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air-quality parameter -> cell-hour variable (no unit conversion).
AIR_VARIABLES = {
    "pm25": "pm25_ugm3", "pm10": "pm10_ugm3", "no2": "no2_ugm3", "so2": "so2_ugm3",
    "o3": "o3_ugm3", "co": "co_ppm", "bc": "bc_ugm3",
}
AIR_VARIABLE_ORDER = ["pm25_ugm3", "pm10_ugm3", "no2_ugm3", "so2_ugm3", "o3_ugm3", "co_ppm", "bc_ugm3"]

# Forecast-grid weather parameter -> variable; both spellings of wind are accepted.
OPENMETEO_VARIABLES = {
    "temperature": "temperature_c", "humidity": "humidity_pct", "pressure": "pressure_hpa",
    "wind_speed": "wind_speed_ms", "windspeed": "wind_speed_ms",
    "wind_direction": "wind_direction_deg", "winddirection": "wind_direction_deg",
    "precipitation": "precipitation_mm", "solar_radiation": "solar_radiation_wm2",
    "cloud_cover": "cloud_cover_pct", "dew_point": "dew_point_c", "visibility": "visibility_m",
    "apparent_temperature": "apparent_temp_c", "surface_pressure": "surface_pressure_hpa",
}

# Satellite weather parameter -> variable.
NASAPOWER_VARIABLES = {
    "temperature": "nasa_temperature_c", "humidity": "nasa_humidity_pct", "pressure": "nasa_pressure_hpa",
    "wind_speed": "nasa_wind_speed_ms", "windspeed": "nasa_wind_speed_ms",
    "wind_direction": "nasa_wind_direction_deg", "winddirection": "nasa_wind_direction_deg",
    "precipitation": "nasa_precipitation_mm", "solar_radiation": "nasa_solar_radiation_wm2",
    "cloud_cover": "nasa_cloud_cover_pct", "dew_point": "nasa_dew_point_c",
}

# Free-text unit spelling (trimmed, lower case) -> unit code.
UNIT_CODES = {
    "µg/m³": "ugm3", "ug/m3": "ugm3", "ppm": "ppm", "ppb": "ppb", "c": "celsius", "f": "fahrenheit",
    "%": "percent", "hpa": "hpa", "m/s": "ms", "degrees": "degrees",
}

# Parameters an air-quality reading may carry.
KNOWN_AIR_PARAMETERS = [
    "pm25", "pm10", "pm1", "no2", "o3", "co", "so2", "no", "nox", "bc",
    "temperature", "relativehumidity", "pressure", "windspeed", "winddirection",
]

# Open-Meteo hourly variable -> (parameter, unit).
OPENMETEO_FIELDS = {
    "temperature_2m": ("temperature", "C"), "relative_humidity_2m": ("humidity", "%"),
    "surface_pressure": ("pressure", "hPa"), "wind_speed_10m": ("wind_speed", "m/s"),
    "wind_direction_10m": ("wind_direction", "degrees"), "precipitation": ("precipitation", "mm"),
    "direct_radiation": ("solar_radiation", "W/m2"), "visibility": ("visibility", "m"),
    "cloud_cover": ("cloud_cover", "%"), "dew_point_2m": ("dew_point", "C"),
}

# NASA POWER code -> (parameter, unit).
NASAPOWER_FIELDS = {
    "T2M": ("temperature", "C"), "RH2M": ("humidity", "%"), "PS": ("pressure", "kPa"),
    "WS10M": ("wind_speed", "m/s"), "WD10M": ("wind_direction", "degrees"),
    "PRECTOTCORR": ("precipitation", "mm"), "ALLSKY_SFC_SW_DWN": ("solar_radiation", "W/m2"),
    "CLOUD_AMT": ("cloud_cover", "%"), "T2MDEW": ("dew_point", "C"),
}

# AMeDAS snapshot field -> (parameter, unit).
AMEDAS_FIELDS = {
    "temp": ("temperature", "C"), "humidity": ("humidity", "%"), "pressure": ("pressure", "hPa"),
    "wind": ("wind_speed", "m/s"), "windDirection": ("wind_direction", "16-point"),
    "precipitation1h": ("precipitation", "mm"), "sun1h": ("sunshine", "h"), "snow": ("snow", "cm"),
}

# Satellite fire products, in order of preference (older instrument first).
FIRE_PRODUCTS = ["MODIS_NRT", "VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT"]


def map_lookup(mapping: dict, key: Column) -> Column:
    """mapping[key] as a column, NULL for keys not in the mapping."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.try_element_at(m, key)


def intensity_class(frp: Column) -> Column:
    """Fire intensity class by radiative power (MW)."""
    return (F.when(frp < 10, "low").when(frp < 50, "moderate").when(frp < 100, "high")
            .when(frp < 500, "very_high").otherwise("extreme"))
