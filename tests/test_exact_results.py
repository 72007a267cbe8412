"""Percentiles, wide tables and map files checked against plain computations on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from pathlib import Path

import numpy as np

from terrahex.operators import air
from terrahex.operators.percentiles import exact_percentiles

HOUR = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def test_percentiles_equal_numpy_for_ties_hot_groups_and_a_null_group(spark):
    rng = np.random.default_rng(3)
    groups = {"hot": rng.normal(size=5000).round(2), "ties": np.repeat([1.0, 2.0, 5.0], [400, 3, 1]), "one": np.array([7.0]), None: np.array([4.0, 1.0, 3.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), ("empty", None)]
    shares = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: r.percentiles for r in exact_percentiles(spark.createDataFrame(rows, "g string, x double").repartition(7), "g", "x", shares).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, shares), rtol=1e-12)


def test_each_unit_has_a_mean_of_its_own(spark):
    readings = [("pm25", "µg/m³", 4.0), ("pm25", "UG/M3 ", 6.0), ("pm25", "mg/m3", 1.0), ("pm25", "grains", 9.0), ("ch4", "ppb", 3.0), ("pm25", None, 2.0)]
    df = spark.createDataFrame([(HOUR, 1, "Station", "City", "XX", *r) for r in readings],
                               "datetime timestamp, location_id long, location_name string, city string, country string, parameter string, unit string, value double")
    row = air.station_hour_wide_by_unit(df).collect()
    assert len(row) == 1
    row = row[0].asDict()
    assert {k: v for k, v in row.items() if isinstance(v, float)} == {"pm25_ugm3": 5.0, "pm25_mg/m3": 1.0, "pm25_grains": 9.0, "ch4_ppb": 3.0, "pm25_none": 2.0}
    assert "o3_ppm" in row  # known pairs have a column even without readings


def test_units_become_columns_only_at_the_end(spark, capsys):
    df = spark.createDataFrame([(HOUR, 1, None, None, "XX", "pm25", u, v) for u, v in (("ppb", 1.0), ("ppb", 3.0), ("a.b", 5.0))],
                               "datetime timestamp, location_id long, location_name string, city string, country string, parameter string, unit string, value double")
    wide = air.station_hour_wide_by_unit(df)
    capsys.readouterr()
    wide.explain()
    assert "pivotfirst" not in capsys.readouterr().out.lower()  # its rows have all columns while they are grouped
    row, = wide.collect()
    assert (row["pm25_ppb"], row["pm25_a.b"], row["o3_ppm"]) == (2.0, 5.0, None)


def _document(folder: Path) -> dict:
    return json.loads("".join(p.read_text() for p in sorted(folder.glob("part-*"))))
